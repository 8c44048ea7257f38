"""Export a typed collection, such as a Parquet table, to an all-string table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docloom.frames import materialize, union_all
from docloom.functions.sql_text import identifier, literal
from docloom.jobs.export_run import ExportRun
from docloom.operators import denormalize, typed
from docloom.operators.collections import NESTED, SIMPLE
from docloom.operators.layout import InferredLayout, find_layouts
from docloom.sinks.export_folder import EXPORTED, ExportFolder, ExportResult


def export_typed(
    rows: DataFrame, folder: ExportFolder, name: str, json_columns: Sequence[str] = ()
) -> ExportResult:
    """Export ``rows`` as the collection ``name``, selecting the route based on the schema.

    Structs, maps and arrays of them are flattened and denormalized like the equivalent JSON documents. A flat table
    keeps its rows and columns. ``json_columns`` contain JSON objects as strings and are flattened in place; in a
    flat table their arrays remain numbered columns.
    """
    route, build = (
        (NESTED, _denormalize_rows)
        if typed.is_nested(rows.schema)
        else (SIMPLE, _stringify_rows)
    )
    with ExportRun(folder) as run:
        run.log.started(name)
        run.route(name, route)
        run.write(
            ExportResult(name, EXPORTED, route, documents=rows.count()),
            lambda: build(rows, json_columns),
        )
    return run.results[name]


def _denormalize_rows(
    rows: DataFrame, json_columns: Sequence[str]
) -> tuple[DataFrame | None, InferredLayout]:
    parsed = _parse_json_columns(rows, json_columns)
    layout = find_layouts(
        _as_collection(typed.flatten_rows(parsed, outline=True), "rows")
    )["rows"]
    documents = (
        typed.split_rows(parsed)
        if typed.has_plain_names(parsed.schema)
        else typed.flatten_rows(parsed)
    )
    return (
        denormalize.denormalize_collection(_as_collection(documents, "rows"), layout),
        layout,
    )


def _stringify_rows(
    rows: DataFrame, json_columns: Sequence[str]
) -> tuple[DataFrame, InferredLayout]:
    if not json_columns:
        return typed.stringify_columns(rows), InferredLayout()
    parsed = _parse_json_columns(rows, json_columns)
    json_dfs = (
        _as_collection(parsed.selectExpr(f"{identifier(column)} AS cells"), column)
        for column in json_columns
    )
    layouts = find_layouts(union_all(json_dfs), unfold="false")
    keys_by_column = {column: layouts[column].parent_columns for column in json_columns}
    return typed.stringify_columns(parsed, keys_by_column), InferredLayout()


def _parse_json_columns(rows: DataFrame, json_columns: Sequence[str]) -> DataFrame:
    """Parse any JSON columns and materialize the result, since both layout inference and the table write read it."""
    return (
        materialize(typed.parse_json_columns(rows, json_columns))
        if json_columns
        else rows
    )


def _as_collection(cells_df: DataFrame, name: str) -> DataFrame:
    """Add ``doc_seq`` and ``collection_name``. Typed rows have no sequence number, so scan order sets column order."""
    return cells_df.selectExpr(
        "monotonically_increasing_id() AS doc_seq",
        f"{literal(name)} AS collection_name",
        "*",
    )
