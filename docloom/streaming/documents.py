"""Streaming jobs for documents and their change events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docloom.frames import create_local_df
from docloom.functions.sql_text import identifier, literal
from docloom.jobs.refresh import get_document_table
from docloom.operators import changes, denormalize, flatten
from docloom.operators.layout import Layout
from docloom.session import run_steps_concurrently
from docloom.sinks.upsert_table import UpsertTable
from docloom.sources.storage import Storage
from docloom.sources.stores import CHANGES_SCHEMA, DOCUMENTS_SCHEMA
from docloom.sources.tables import read_table
from docloom.streaming.once import start_deduplicated_upsert
from docloom.streaming.runner import Stream, append_batch, kept


def start_export(stream: Stream, collection: str, layout: Layout) -> StreamingQuery:
    """Flatten and denormalize a collection's incoming documents and append them to a table.

    The layout is fixed up front because columns and fill values can't be added to rows already written. Fields
    outside the layout are ignored, and invalid documents are quarantined.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(flatten.decode(batch_df)) as decoded_df:
            denormalized_df = denormalize.denormalize_with_layout(
                flatten.accepted(decoded_df), layout
            )
            run_steps_concurrently(
                batch_df.sparkSession,
                lambda: append_batch(denormalized_df, stream.table_path, batch_id),
                lambda: append_batch(
                    flatten.rejected(decoded_df), stream.quarantine_path, batch_id
                ),
            )

    return stream.start(
        stream.read(DOCUMENTS_SCHEMA).filter(
            f"collection_name = {literal(collection)}"
        ),
        write_batch,
    )


def read_exported_rows(stream: Stream, layout: Layout) -> DataFrame:
    """Read the rows that :func:`start_export` has written so far."""
    columns_ddl = "".join(f", {identifier(name)} string" for name in layout.columns)
    schema = f"doc_seq bigint, group_name string, item_index bigint{columns_ddl}"
    if not Storage(stream.spark).exists(stream.table_path):
        return create_local_df(stream.spark, [], schema)
    return read_table(stream.spark, stream.table_path, schema).drop("batch_id")


def start_applying_changes(stream: Stream) -> StreamingQuery:
    """Maintain a table of each changed document's latest version. The streaming query itself is stateless."""
    table = get_document_table(stream.spark, stream.table_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(changes.validate_changes(batch_df)) as validated_df:
            run_steps_concurrently(
                batch_df.sparkSession,
                lambda: table.upsert(
                    changes.extract_change_versions(validated_df), batch_id
                ),
                lambda: append_batch(
                    changes.get_invalid_rows(validated_df),
                    stream.quarantine_path,
                    batch_id,
                ),
            )

    return stream.start(stream.read(CHANGES_SCHEMA), write_batch)


def latest_changes(stream: Stream) -> DataFrame:
    """Return the latest version of each document written by :func:`start_applying_changes`."""
    versions_df = get_document_table(stream.spark, stream.table_path).read()
    return versions_df.selectExpr(
        *changes.VERSION_KEYS,
        "change_id",
        "changed_at",
        "doc IS NULL AS deleted",
        "doc",
    )


def start_field_catalog(stream: Stream, dump: DataFrame) -> StreamingQuery:
    """Maintain a catalog of the flattened columns in incoming changes, to detect when an export needs new columns.

    The table is seeded once with the dump's columns as version 0, so micro-batches never have to read the dump.
    """
    table = _get_field_table(stream)
    if table.version() < 0:
        table.upsert(
            _fields(
                dump,
                "0L AS changes",
                "CAST(NULL AS BIGINT) AS first_change_id",
                "true AS in_dump",
            ),
            0,
        )

    def extract_change_fields(changes_df: DataFrame) -> DataFrame:
        return _fields(
            changes_df,
            "1L AS changes",
            "change_id AS first_change_id",
            "false AS in_dump",
        )

    upserts_df = (
        stream.read(CHANGES_SCHEMA)
        .filter("op IN ('insert', 'replace')")
        .select("change_id", "collection_name", "doc")
    )
    return start_deduplicated_upsert(
        stream, upserts_df, ["change_id"], table, extract_change_fields
    )


def field_catalog(stream: Stream) -> DataFrame:
    """Return the columns :func:`start_field_catalog` has seen in changes. ``is_new`` flags those not in the dump."""
    return (
        _get_field_table(stream)
        .read()
        .filter("changes > 0")
        .selectExpr("* EXCEPT (in_dump)", "NOT in_dump AS is_new")
    )


def _fields(documents_df: DataFrame, *metric_exprs: str) -> DataFrame:
    flattened_df = flatten.flatten_documents(documents_df)
    return flattened_df.selectExpr(
        "collection_name", "explode(map_keys(cells)) AS column_name", *metric_exprs
    )


def _get_field_table(stream: Stream) -> UpsertTable:
    return UpsertTable(
        stream.spark,
        stream.table_path,
        "collection_name string, column_name string, changes bigint, first_change_id bigint, in_dump boolean",
        keys=("collection_name", "column_name"),
        merge=(
            "sum(changes) AS changes",
            "min(first_change_id) AS first_change_id",
            "bool_or(in_dump) AS in_dump",
        ),
    )
