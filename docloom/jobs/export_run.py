"""Run tracking, logging, table publishing and result reporting shared by all export jobs."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import create_local_df
from docloom.functions import log_format
from docloom.operators.collections import NestingSample
from docloom.operators.layout import InferredLayout
from docloom.session import generate_unique_name
from docloom.sinks.export_folder import FAILED, NOT_FOUND, ExportFolder, ExportResult
from docloom.sources.tables import READ_ERRORS, describe_error

_RESULT_COLUMNS = {
    "collection_name": "string",
    "outcome": "string",
    "route": "string",
    "success": "boolean",
    "documents": "bigint",
    "quarantined": "bigint",
    "rows_written": "bigint",
    "columns_written": "int",
    "filled_cells": "bigint",
    "size_bytes": "bigint",
    "written_by": "string",
    "error": "string",
}


class ExportRun:
    """Context manager for a single export run. Logs and records each collection's result."""

    def __init__(self, folder: ExportFolder, name: str | None = None):
        self.folder = folder
        self.name = name or generate_unique_name()
        self.log = folder.start_run(self.name)
        self.results: dict[str, ExportResult] = {}

    def __enter__(self) -> "ExportRun":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        with self.log:
            if exc_type is None:
                self.log.finished(
                    sum(result.success for result in self.results.values()),
                    len(self.results),
                )

    def route(self, collection: str, spec: str | NestingSample) -> str:
        """Log and return a started collection's route. ``spec`` is an explicit route or a sample to infer it from."""
        if isinstance(spec, NestingSample):
            if spec.size:
                nested_percent = f"{100 * spec.nested / spec.size:.1f}"
                self.log.info(
                    log_format.ANALYSED.format(spec.nested, spec.size, nested_percent),
                    collection,
                )
            spec = spec.route
        self.log.info(log_format.ROUTED.format(spec), collection)
        return spec

    def write(
        self,
        base_result: ExportResult,
        build: Callable[[], tuple[DataFrame | None, InferredLayout]],
    ) -> None:
        """Build and publish a started collection's table, or retire the existing one if ``build`` returns no table.

        A failure is recorded for this collection and doesn't affect the others.
        """
        name = base_result.collection_name
        try:
            df, layout = build()
            if df is None:
                self.folder.retire_table(name)
            result = (
                base_result
                if df is None
                else self.folder.write_table(
                    df, replace(base_result, written_by=self.name)
                )
            )
        except (*READ_ERRORS, ValueError) as error:
            self.fail(base_result, describe_error(error))
            return
        if layout.group_count:
            self.log.info(
                log_format.DENORMALIZING.format(
                    layout.group_count, layout.numbered_columns
                ),
                name,
            )
            self.log.info(
                log_format.DENORMALIZED.format(result.documents, result.rows_written),
                name,
            )
        self.log.completed(
            name, result.documents, result.rows_written, result.size_bytes
        )
        self.results[name] = result

    def fail(self, base_result: ExportResult, error: str) -> None:
        """Mark a started collection as failed, leaving its table unchanged."""
        self.log.failed(base_result.collection_name, error)
        self.results[base_result.collection_name] = replace(
            base_result, outcome=FAILED, error=error
        )

    def not_found(self, collection: str) -> None:
        """Record that the collection doesn't exist in the store."""
        self.log.not_found(collection)
        self.results[collection] = ExportResult(collection, NOT_FOUND)

    def keep(self, previous_result: ExportResult) -> None:
        """Reuse a table completed by a previous run."""
        self.log.info(
            f"Keeping the table of {previous_result.collection_name} from run {previous_result.written_by}"
        )
        self.results[previous_result.collection_name] = previous_result


def build_results_df(spark: SparkSession, results: Sequence[ExportResult]) -> DataFrame:
    """Return the results as a DataFrame, with each result's 1-based position in the run as ``place``."""
    rows = [
        (*(getattr(result, name) for name in _RESULT_COLUMNS), index)
        for index, result in enumerate(results, 1)
    ]
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()
    )
    return create_local_df(spark, rows, f"{schema_ddl}, place int")


def summarize_run(results_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_results_df` into a single summary row."""
    failures_expr = "sort_array(collect_list(struct(place, collection_name)) FILTER (WHERE NOT success))"
    return results_df.selectExpr(
        "count(*) AS total",
        "count_if(success) AS successful",
        "count_if(NOT success) AS failed",
        "try_divide(100 * count_if(success), count(*)) AS success_rate",
        f"array_join({failures_expr}.collection_name, ', ') AS failed_names",
        "coalesce(sum(rows_written), 0) AS rows_written",
    )
