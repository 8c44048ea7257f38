"""Convert all-string exports to typed tables for analysis."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import rename_columns_by_position, create_local_df, union_all
from docloom.functions.rendering import type_name
from docloom.functions.sql_text import literal
from docloom.operators.columns import TableColumn, Tables, resolve_session
from docloom.operators.conversion import TypeInference, convert, infer_types, misfits
from docloom.session import bind_to_session, run_steps_concurrently
from docloom.sinks.publish import publish_table
from docloom.sources.tables import index_by_table_name, run_on_valid_tables, table_path

QUARANTINE_PATH = "quarantine/cells"

_REJECTED_CELLS_SCHEMA = (
    "table_name string, column_name string, _id string, cell string"
)


def convert_tables(spark: SparkSession, paths: Sequence[str], folder: str) -> DataFrame:
    """Write each table to ``folder`` with inferred types, overwriting any existing one, and return column statistics.

    Cells that don't match their column's type are written to ``quarantine/cells`` in that folder. Each result row has
    a column's type, value count and rejected cell count, plus its null count, sum and timestamp range as written.
    """
    return run_on_valid_tables(
        spark, index_by_table_name(paths), partial(_convert, folder)
    )


def _convert(folder: str, tables: Tables) -> DataFrame:
    spark = resolve_session(tables)
    inferences = infer_types(tables)
    types_by_table = {
        name: {
            col: inference
            for col, inference in inferences.items()
            if col.table_name == name
        }
        for name in tables
    }
    tables_with_rejects = [
        name
        for name in tables
        if any(inference.misfits for inference in types_by_table[name].values())
    ]
    rejected_dfs = [
        bind_to_session(misfits(tables[name], types_by_table[name]), spark)
        for name in tables_with_rejects
    ]
    quarantine_df = union_all(
        [create_local_df(spark, [], _REJECTED_CELLS_SCHEMA), *rejected_dfs]
    )

    def write_typed_table(name: str) -> DataFrame:
        written_df = publish_table(
            convert(tables[name], types_by_table[name]), table_path(folder, name)
        )
        return bind_to_session(
            _describe_columns(written_df, types_by_table[name]), spark
        )

    _, *stats_dfs = run_steps_concurrently(
        spark,
        partial(publish_table, quarantine_df, f"{folder}/{QUARANTINE_PATH}"),
        *(partial(write_typed_table, name) for name in tables),
    )
    return union_all(stats_dfs)


def _describe_columns(
    df: DataFrame, inferences: Mapping[TableColumn, TypeInference]
) -> DataFrame:
    def build_stats_expr(column: TableColumn, inference: TypeInference) -> str:
        numeric_expr = (
            column.value
            if inference.data_type in ("BIGINT", "DECIMAL(24,6)")
            else "NULL"
        )
        timestamp_expr = (
            column.value
            if inference.data_type == "TIMESTAMP_NTZ"
            else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        return f"""struct(
            {literal(column.table_name)} AS table_name,
            {literal(column.name)} AS column_name,
            {literal(type_name(df.schema[column.position].dataType))} AS column_type,
            {inference.values}L AS value_count,
            {inference.misfits}L AS rejected_cells,
            count(*) - count({column.value}) AS null_count,
            sum(CAST({numeric_expr} AS DECIMAL(38, 6))) AS number_total,
            min({timestamp_expr}) AS earliest,
            max({timestamp_expr}) AS latest)"""

    stats_sql = ", ".join(
        build_stats_expr(column, inference) for column, inference in inferences.items()
    )
    return (
        rename_columns_by_position(df)
        .selectExpr(f"array({stats_sql}) AS columns")
        .selectExpr("inline(columns)")
    )
