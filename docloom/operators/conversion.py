"""Full-scan type inference and casting for all-string tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from docloom.frames import aggregate, rename_columns_by_position
from docloom.functions.names import PRIMARY_KEY
from docloom.functions.sql_text import literal
from docloom.functions.text import ISO_TIMESTAMP_PATTERN, has_value, matches
from docloom.operators.columns import TableColumn, Tables, list_columns, unpivot_columns

# A column is assigned the first type that matches at least this percentage of its values.
MIN_MATCH_PERCENT = 95
TYPE_PATTERNS = {
    "BOOLEAN": "True|False",
    "BIGINT": "-?[0-9]{1,18}",
    "DECIMAL(24,6)": r"-?[0-9]{1,18}(\.[0-9]{1,6})?",
    "TIMESTAMP_NTZ": f"(?!0000){ISO_TIMESTAMP_PATTERN}",
}


class TypeInference(NamedTuple):
    """A column's inferred type (``None`` if unchanged), value count and number of cast failures."""

    data_type: str | None
    values: int
    misfits: int


def infer_types(tables: Tables) -> dict[TableColumn, TypeInference]:
    """Infer all column types in one scan, ignoring nulls, fillers and stored nulls. Primary keys stay strings."""
    columns = list_columns(tables)
    match_count_exprs = (
        f"count({_safe_cast_expr('cell', data_type)})" for data_type in TYPE_PATTERNS
    )
    counts_df = aggregate(
        unpivot_columns(tables, columns).filter(has_value("cell")),
        ["column_id"],
        "count(*)",
        *match_count_exprs,
    )
    counts_by_column = {column_id: counts for column_id, *counts in counts_df.collect()}

    def infer_column_type(column: TableColumn) -> TypeInference:
        value_count, *match_counts = counts_by_column.get(column.column_id, [0])
        for data_type, match_count in zip(TYPE_PATTERNS, match_counts):
            if (
                100 * match_count >= MIN_MATCH_PERCENT * value_count
                and column.is_text
                and column.name != PRIMARY_KEY
            ):
                return TypeInference(data_type, value_count, value_count - match_count)
        return TypeInference(None, value_count, 0)

    return {column: infer_column_type(column) for column in columns}


def convert(
    table: DataFrame, inferences: Mapping[TableColumn, TypeInference]
) -> DataFrame:
    """Cast columns to their inferred types, keeping every row. Values that don't match the type become null."""
    exprs = [
        (
            _safe_cast_expr(c.value, inference.data_type)
            if inference.data_type
            else c.value
        )
        for c, inference in inferences.items()
    ]
    return rename_columns_by_position(table).selectExpr(*exprs).toDF(*table.columns)


def misfits(
    table: DataFrame, inferences: Mapping[TableColumn, TypeInference]
) -> DataFrame:
    """Return the values that :func:`convert` fails to cast, with their table, column and primary key.

    At least one column must have a cast failure.
    """
    key_expr = next(
        (column.comparable for column in inferences if column.name == PRIMARY_KEY),
        "CAST(NULL AS STRING)",
    )
    failure_exprs = [
        f"{literal(column.table_name)}, {literal(column.name)}, "
        f"if({_safe_cast_expr(column.value, inference.data_type)} IS NULL, {column.value}, NULL)"
        for column, inference in inferences.items()
        if inference.misfits
    ]
    stack_expr = f"stack({len(failure_exprs)}, {', '.join(failure_exprs)}) AS (table_name, column_name, cell)"
    cells_df = rename_columns_by_position(table).selectExpr(
        f"{key_expr} AS {PRIMARY_KEY}", stack_expr
    )
    return cells_df.filter(has_value("cell")).select(
        "table_name", "column_name", PRIMARY_KEY, "cell"
    )


def _safe_cast_expr(cell_expr: str, data_type: str) -> str:
    return f"if({matches(cell_expr, TYPE_PATTERNS[data_type])}, try_cast({cell_expr} AS {data_type}), NULL)"
