"""Export the collections of a document store to all-string Parquet tables.

Documents are read and decoded once, regardless of how many collections are requested:

1. Sample the first documents of each collection to select its route, simple or nested.
2. Decode all documents into cells in one pass and stage them in shared temporary storage, partitioned by collection.
   On a read failure, bisect the collections into smaller batches until the failing ones are isolated.
3. Infer every collection's columns and repeating groups in a single aggregation over the staged field names.
4. Write each table directly from its staged partition. These jobs run concurrently, and one failure doesn't stop
   the others.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from docloom.frames import aggregate
from docloom.functions.json_walk import MIXED_LIST
from docloom.functions.sql_text import is_in, string_array
from docloom.jobs.export_run import ExportRun
from docloom.operators import denormalize, flatten
from docloom.operators.collections import (
    HEAD_SIZE,
    NESTED,
    ROUTE_SAMPLE_SIZE,
    NestingSample,
    sample_heads,
    sample_nesting,
)
from docloom.operators.layout import InferredLayout, find_layouts
from docloom.session import (
    map_concurrently,
    run_steps_concurrently,
    generate_unique_name,
)
from docloom.sinks.export_folder import EXPORTED, FAILED, ExportFolder, ExportResult
from docloom.sinks.publish import publish_table
from docloom.sources.storage import Storage, temporary_folder
from docloom.sources.stores import DocumentStore, run_with_failure_isolation
from docloom.sources.tables import READ_ERRORS, describe_error, read_table, spread

TRIAL_COLLECTION_COUNT = 3

# The steps between staging and writing are shared by all collections in a batch and idempotent, so they are retried.
SHARED_STEP_ATTEMPTS = 2

# Staged cells are always read in full, so Parquet statistics and dictionary encoding of values would only add overhead.
STAGING_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary#cells.key_value.value": "false",
}


class DocumentDecoder:
    """Decodes and selects the documents to export. By default, all documents in the store are included."""

    def decode(
        self, store: DocumentStore, names: Sequence[str], is_nested: str
    ) -> DataFrame:
        """Decode the documents of the named collections with :func:`docloom.operators.flatten.decode`."""
        return flatten.decode(
            store.spread(store.documents(names)), is_nested, store.tags
        )

    def choose(self, staged_df: DataFrame) -> DataFrame:
        """Return the staged rows to include in the export."""
        return staged_df


def export_collections(
    store: DocumentStore,
    folder: ExportFolder,
    names: Sequence[str] | None = None,
    *,
    routes: Mapping[str, str] | None = None,
    resume: bool = False,
    run_name: str | None = None,
    decoding: DocumentDecoder = DocumentDecoder(),
) -> list[ExportResult]:
    """Export the named collections (all by default) and return one result per distinct name, in request order.

    Rows that aren't JSON objects are quarantined. A nested collection with a document that can't be flattened
    fails and keeps its existing table. ``routes`` overrides the sampled route for the given collections.
    With ``resume``, collections that already have a complete table are skipped.
    """
    available = dict.fromkeys(store.collection_names())
    requested = list(available if names is None else dict.fromkeys(names))
    with ExportRun(folder, run_name) as run:
        run.log.info(f"Starting export of collections: {requested}")
        for name in requested:
            if name not in available:
                run.not_found(name)
            elif resume and (previous_result := folder.manifest(name)):
                run.keep(previous_result)
            else:
                run.log.started(name)
        pending = [name for name in requested if name not in run.results]
        with temporary_folder(store.spark, "cells") as temp_dir:
            batches = []

            def stage_batch(batch: Sequence[str]) -> None:
                batches.append(
                    _StagedPartitions(
                        store,
                        decoding,
                        batch,
                        routes or {},
                        f"{temp_dir}/{generate_unique_name()}",
                    )
                )

            for name, error in run_with_failure_isolation(stage_batch, pending).items():
                run.fail(ExportResult(name, FAILED), error)
            for batch_number, partitions in enumerate(batches, 1):
                _write_tables(
                    run,
                    partitions,
                    f"{folder.quarantine_path(run.name)}/pass={batch_number}",
                )
    return [run.results[name] for name in requested]


def export_trial(store: DocumentStore, folder: ExportFolder) -> list[ExportResult]:
    """Export the store's first few collections in full to smoke-test the setup before a complete run."""
    return export_collections(
        store, folder, store.collection_names()[:TRIAL_COLLECTION_COUNT]
    )


def parse_names(raw_names: str) -> list[str]:
    """Parse a comma-separated list of collection names."""
    return [name.strip() for name in raw_names.split(",")]


def sample_collections(
    store: DocumentStore, names: Sequence[str]
) -> dict[str, NestingSample]:
    """Sample each collection's first documents for nesting, using the ``store.heads`` fast path when sufficient."""
    heads = store.heads(names, HEAD_SIZE) if names else None
    samples = {} if heads is None else sample_heads(heads, store.tags)
    if undersampled := [
        name
        for name in names
        if samples.get(name, NestingSample()).size < ROUTE_SAMPLE_SIZE
    ]:
        samples |= sample_nesting(store.documents(undersampled), store.tags)
    return {name: samples.get(name, NestingSample()) for name in names}


class _CollectionStats(NamedTuple):
    """A collection's document count, quarantined row count, and the first ``doc_seq`` that can't be flattened."""

    documents: int = 0
    quarantined: int = 0
    first_mixed: int | None = None


class _StagedPartitions:
    """Decoded documents staged in ``folder``, partitioned by ``shelf``: 0 for invalid rows, then one per collection."""

    def __init__(
        self,
        store: DocumentStore,
        decoding: DocumentDecoder,
        names: Sequence[str],
        routes: Mapping[str, str],
        folder: str,
    ):
        self._folder, self._names = folder, list(names)
        samples = sample_collections(
            store, [name for name in names if name not in routes]
        )
        self.routes = {name: routes.get(name) or samples[name] for name in names}
        nested_names = [
            name
            for name in names
            if (routes.get(name) or samples[name].route) == NESTED
        ]
        self._is_nested = is_in("collection_name", nested_names)
        decoded_df = decoding.decode(store, names, self._is_nested).selectExpr(
            "* EXCEPT (doc)",
            "if(reason IS NULL, NULL, doc) AS doc",
            f"if(reason IS NULL, array_position({string_array(names)}, collection_name), 0) AS shelf",
        )
        decoded_df.write.options(**STAGING_OPTIONS).partitionBy("shelf").parquet(folder)
        self._staged = decoding.choose(
            read_table(store.spark, folder, decoded_df.schema)
        )

    def tallies(self) -> dict[str, _CollectionStats]:
        stats_df = aggregate(
            self._staged,
            ["collection_name"],
            f"count_if(reason IS NULL OR reason = '{MIXED_LIST}')",
            f"count_if(reason != '{MIXED_LIST}')",
            f"min(if(reason = '{MIXED_LIST}', doc_seq, NULL))",
        )
        return {
            name: _CollectionStats(*metrics) for name, *metrics in stats_df.collect()
        }

    def layouts(self) -> Mapping[str, InferredLayout]:
        return find_layouts(self._staged.filter("shelf > 0"), self._is_nested)

    def quarantine(self, path: str) -> None:
        if Storage(self._staged.sparkSession).exists(f"{self._folder}/shelf=0"):
            publish_table(flatten.rejected(self._staged.filter("shelf = 0")), path)

    def table(
        self, name: str, layout: InferredLayout
    ) -> tuple[DataFrame | None, InferredLayout]:
        partition_id = self._names.index(name) + 1
        cells_df = self._staged.filter(f"shelf = {partition_id}")
        if layout.groups:
            cells_df = spread(
                cells_df, f"{self._folder}/shelf={partition_id}", "doc_seq"
            )
        return denormalize.denormalize_collection(cells_df, layout), layout


def _write_tables(
    run: ExportRun, partitions: _StagedPartitions, quarantine_path: str
) -> None:
    """Write the tables of one staged batch. The store isn't read here, so errors never cause it to be restaged."""
    spark = run.folder.spark
    routes = {name: run.route(name, spec) for name, spec in partitions.routes.items()}
    steps = (
        partitions.layouts,
        partitions.tallies,
        partial(partitions.quarantine, quarantine_path),
    )
    for attempts_left in reversed(range(SHARED_STEP_ATTEMPTS)):
        try:
            layouts, stats, _ = run_steps_concurrently(spark, *steps)
            break
        except READ_ERRORS as error:
            if not attempts_left:
                for name, route in routes.items():
                    run.fail(ExportResult(name, FAILED, route), describe_error(error))
                return
    stats = {name: stats.get(name, _CollectionStats()) for name in routes}

    def write_collection(name: str) -> None:
        doc_count, quarantined_count, first_mixed_seq = stats[name]
        result = ExportResult(
            name,
            EXPORTED,
            routes[name],
            doc_count,
            quarantined_count,
            rejected_doc_seq=first_mixed_seq,
        )
        if first_mixed_seq is None:
            run.write(result, partial(partitions.table, name, layouts[name]))
        else:
            run.fail(
                result,
                f"a list in document {first_mixed_seq} mixes objects with other values",
            )

    map_concurrently(
        spark, write_collection, sorted(routes, key=lambda name: -stats[name].documents)
    )
