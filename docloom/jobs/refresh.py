"""Apply the changes captured since a dump to the current-state document table and to the exported tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import materialize, materialize_as_table
from docloom.functions.json_walk import Tags
from docloom.functions.sql_text import is_in
from docloom.jobs.export import DocumentDecoder, export_collections
from docloom.operators import changes as versions
from docloom.operators import flatten
from docloom.session import run_steps_concurrently, generate_unique_name
from docloom.sinks.export_folder import ExportFolder, ExportResult
from docloom.sinks.publish import publish_table
from docloom.sinks.upsert_table import UpsertTable
from docloom.sources.stores import DocumentStore


def get_document_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores each document's latest version, including tombstones for deletes."""
    return UpsertTable(
        spark,
        path,
        versions.VERSIONS_SCHEMA,
        versions.VERSION_KEYS,
        versions.LATEST_VERSION_AGGS,
    )


def load_dump(
    table: UpsertTable, dump_df: DataFrame, quarantine_path: str, tags: Tags = ()
) -> None:
    """Upsert a dump into the document table, deduplicating by ``_id`` and keeping the last occurrence."""
    validated_df = materialize_as_table(versions.validate_dump(dump_df, tags))
    run_steps_concurrently(
        table.spark,
        lambda: table.upsert(
            versions.deduplicate_dump(versions.extract_dump_versions(validated_df)),
            reduced=True,
        ),
        partial(
            publish_table, versions.get_invalid_rows(validated_df), quarantine_path
        ),
    )


def merge_changes(
    table: UpsertTable, changes_df: DataFrame, quarantine_path: str
) -> None:
    """Merge insert, replace and delete events into the document table. The merge is idempotent."""
    validated_df = materialize(versions.validate_changes(changes_df))
    run_steps_concurrently(
        table.spark,
        partial(table.upsert, versions.extract_change_versions(validated_df)),
        partial(
            publish_table, versions.get_invalid_rows(validated_df), quarantine_path
        ),
    )


def refresh_exports(
    store: DocumentStore, changes_df: DataFrame, folder: ExportFolder
) -> list[ExportResult]:
    """Re-export the collections that have at least one valid change, leaving the other tables untouched.

    Each collection keeps the route inferred from the dump. Its table is fully rebuilt, because a single change that
    introduces a new repeating group adds a padding row to all other documents. Dump rows that are unreadable or have
    no valid ``_id`` are quarantined and counted.
    """
    validated_df = materialize(versions.validate_changes(changes_df))
    run_name = generate_unique_name()
    latest_df, _ = run_steps_concurrently(
        store.spark,
        lambda: materialize(
            versions.get_latest_versions(versions.extract_change_versions(validated_df))
        ),
        partial(
            publish_table,
            versions.get_invalid_rows(validated_df),
            folder.quarantine_path(run_name, "changes"),
        ),
    )
    changed_collections = {
        name for (name,) in latest_df.select("collection_name").distinct().collect()
    }
    names = [name for name in store.collection_names() if name in changed_collections]
    return export_collections(
        store,
        folder,
        names,
        run_name=run_name,
        decoding=_ChangeApplyingDecoder(latest_df),
    )


@dataclass(frozen=True)
class _ChangeApplyingDecoder(DocumentDecoder):
    """Applies the ``latest`` change for each key on top of the dump, decoding the dump only once."""

    latest: DataFrame

    def decode(
        self, store: DocumentStore, names: Sequence[str], is_nested: str
    ) -> DataFrame:
        dump_df = versions.decode_dump(
            store.spread(store.documents(names)), is_nested, store.tags
        )
        upserts_df = self.latest.filter(
            f"doc IS NOT NULL AND {is_in('collection_name', names)}"
        )
        changed_df = upserts_df.selectExpr(
            f"{versions.POST_DUMP_SEQ_EXPR} AS doc_seq", "collection_name", "doc"
        )
        return dump_df.unionByName(
            flatten.decode(changed_df, is_nested, store.tags), allowMissingColumns=True
        )

    def choose(self, staged_df: DataFrame) -> DataFrame:
        return versions.drop_superseded_rows(staged_df, self.latest)
