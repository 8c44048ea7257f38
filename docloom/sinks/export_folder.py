"""The export output folder: one table per collection, run logs and quarantined rows."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from docloom.frames import rename_columns_by_position, create_local_df
from docloom.functions.names import escape_name
from docloom.functions.sql_text import identifier
from docloom.session import get_case_sensitive_session, bind_to_session
from docloom.sinks.publish import (
    recover_interrupted_publishes,
    publishing,
    archive_target,
)
from docloom.sinks.run_log import RunLog
from docloom.sources.storage import Storage, split_path
from docloom.sources.tables import read_table, table_path, build_string_schema

EXPORTED = "exported"
FAILED = "failed"
NOT_FOUND = "not_found"

MANIFEST_FILENAME = "_export.json"


@dataclass(frozen=True)
class ExportResult:
    """The outcome of exporting one collection. ``written_by`` names the run that wrote its table, if it has one.

    ``rejected_doc_seq`` identifies the first document that can't be flattened, if that is why the export failed.
    """

    collection_name: str
    outcome: str
    route: str | None = None
    documents: int = 0
    quarantined: int = 0
    rows_written: int = 0
    columns: Sequence[str] = ()
    filled_cells: int = 0
    size_bytes: int = 0
    written_by: str | None = None
    error: str | None = None
    rejected_doc_seq: int | None = None

    @property
    def success(self) -> bool:
        return self.outcome == EXPORTED

    @property
    def columns_written(self) -> int:
        return len(self.columns)


class ExportError(Exception):
    """Raised when a collection's export fails for a reason other than a rejected document."""


def raise_on_error(results: list[ExportResult]) -> list[ExportResult]:
    """Return ``results``, raising ``ExportError`` for any failure not caused by a rejected document.

    Use this before reading the tables, where a missing table would otherwise be mistaken for an empty one.
    """
    for result in results:
        if result.outcome == FAILED and result.rejected_doc_seq is None:
            raise ExportError(
                f"The export of {result.collection_name} failed: {result.error}"
            )
    return results


class ExportFolder:
    """A folder of ``COLLECTION.parquet`` tables, each committed together with its manifest in a single rename.

    A manifest therefore marks its table as complete, which is the only state needed to resume an export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage = Storage(spark)
        self.log_folder = f"{self.path}/logs"
        self.metadata_folder = f"{self.path}/metadata"

    def table_path(self, collection: str) -> str:
        return table_path(self.path, escape_name(collection))

    def quarantine_path(self, run_name: str, kind: str = "documents") -> str:
        return f"{self.path}/quarantine/{kind}/run={run_name}"

    def start_run(self, run_name: str) -> RunLog:
        """Recover any publishes interrupted by a crash and open a new run log."""
        recover_interrupted_publishes(self.storage, self.path)
        return RunLog(self.storage, f"{self.log_folder}/run_{run_name}")

    def manifest(self, collection: str) -> ExportResult | None:
        """Load the export result from the collection's manifest, or return ``None`` if it has no complete table."""
        path = f"{self._readable_path(collection)}/{MANIFEST_FILENAME}"
        if not self.storage.exists(path):
            return None
        return ExportResult(**json.loads(self.storage.read_text(path)))

    def write_table(self, df: DataFrame, result: ExportResult) -> ExportResult:
        """Publish a collection's table and return the result updated with metrics observed during the write."""
        if not result.collection_name:
            raise ValueError("a table needs a name")
        columns = df.columns
        observation = Observation()
        non_null_counts_sql = ", ".join(
            f"count(c{position})" for position in range(len(columns))
        )
        observed_df = bind_to_session(
            rename_columns_by_position(df),
            self._session_minding_case(_has_case_collision(columns)),
        ).observe(
            observation,
            expr("count(*) AS rows"),
            expr(f"array({non_null_counts_sql}) AS filled"),
        )
        with publishing(
            self.storage, self.table_path(result.collection_name)
        ) as staging_path:
            observed_df.toDF(*columns).write.parquet(staging_path)
            metrics = observation.get
            result = replace(
                result,
                rows_written=metrics["rows"],
                columns=columns,
                filled_cells=sum(metrics["filled"]),
                size_bytes=self.storage.size(staging_path),
            )
            self.storage.write_text(
                f"{staging_path}/{MANIFEST_FILENAME}",
                json.dumps(asdict(result), indent=2),
            )
        return result

    def retire_table(self, collection: str) -> None:
        """Archive the stale table of a collection that no longer has data, so it isn't read as current."""
        if self.manifest(collection):
            archive_target(self.storage, self.table_path(collection))

    def read(self, collection: str, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` from a collection's table. Missing columns are null; a missing table yields no rows."""
        manifest = self.manifest(collection)
        if manifest is None:
            return create_local_df(
                self.spark,
                [],
                ", ".join(f"{identifier(name)} string" for name in columns),
            )
        session = self._session_minding_case(
            _has_case_collision(columns, manifest.columns)
        )
        return read_table(
            session, self._readable_path(collection), build_string_schema(columns)
        )

    def tables(self, results: Sequence[ExportResult]) -> dict[str, DataFrame]:
        """Return the full table for each result that has one, keyed by collection name."""
        columns_by_collection = {
            result.collection_name: result.columns
            for result in results
            if result.columns
        }
        session = self._session_minding_case(
            any(
                _has_case_collision(columns)
                for columns in columns_by_collection.values()
            )
        )
        return {
            name: read_table(
                session, self._readable_path(name), build_string_schema(columns)
            )
            for name, columns in columns_by_collection.items()
        }

    def _readable_path(self, collection: str) -> str:
        """Return the table's path, or its backup path if a replacement is between its two renames."""
        path = self.table_path(collection)
        backups = (
            [] if self.storage.exists(path) else self.storage.half_replaced(self.path)
        )
        return {entry.name: entry.path for entry in backups}.get(
            split_path(path)[1], path
        )

    def _session_minding_case(self, case_sensitive: bool) -> SparkSession:
        return get_case_sensitive_session(self.spark) if case_sensitive else self.spark


def _has_case_collision(
    requested_columns: Sequence[str], stored_columns: Sequence[str] = ()
) -> bool:
    """Return whether a requested column name differs only in case from another requested or stored name."""
    variant_counts = Counter(
        name.lower() for name in {*requested_columns, *stored_columns}
    )
    return any(variant_counts[name.lower()] > 1 for name in requested_columns)
