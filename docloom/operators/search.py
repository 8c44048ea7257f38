"""Search text columns for rows that match a regular expression (Java syntax)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from docloom.frames import rename_columns_by_position, union_all
from docloom.functions.sql_text import identifier, literal, string_array
from docloom.functions.text import STORED_NULL
from docloom.operators.columns import Tables, resolve_session
from docloom.session import bind_to_session


def search_rows(
    df: DataFrame, pattern: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (all by default) and keep the rows where any selected text column matches, ignoring case."""
    selected_df = df.select(*map(identifier, columns)) if columns else df
    return (
        rename_columns_by_position(selected_df)
        .filter(_any_cell_matches(selected_df, pattern))
        .toDF(*selected_df.columns)
    )


def match_counts(tables: Tables, patterns: Sequence[str]) -> DataFrame:
    """Count matching and total rows per table and pattern, scanning each table once."""
    spark = resolve_session(tables)

    def count_matches(name: str, df: DataFrame) -> DataFrame:
        counts_sql = ", ".join(
            f"struct({literal(pattern)} AS pattern, count_if({_any_cell_matches(df, pattern)}) AS matching_rows)"
            for pattern in patterns
        )
        positional_df = bind_to_session(rename_columns_by_position(df), spark)
        totals_df = positional_df.selectExpr(
            f"array({counts_sql}) AS counts", "count(*) AS total_rows"
        )
        return totals_df.selectExpr(
            f"{literal(name)} AS table_name", "inline(counts)", "total_rows"
        )

    return union_all(count_matches(name, df) for name, df in tables.items())


def count_column_matches(tables: Tables, pattern: str) -> DataFrame:
    """Count matching cells per column (null for non-text columns), along with each table's matching and total rows."""
    spark = resolve_session(tables)

    def count_matches(name: str, df: DataFrame) -> DataFrame:
        count_exprs = {
            position: f"count_if({predicate})"
            for position, predicate in _build_match_predicates(df, pattern).items()
        }
        totals_df = bind_to_session(rename_columns_by_position(df), spark).selectExpr(
            f"array({', '.join(count_exprs.get(position, 'bigint(NULL)') for position in range(len(df.columns)))}) AS cells",
            f"count_if({_any_cell_matches(df, pattern)}) AS matching_rows",
            "count(*) AS total_rows",
        )
        per_column_expr = f"inline(arrays_zip({string_array(df.columns)}, cells)) AS (column_name, matching_cells)"
        return totals_df.selectExpr(
            f"{literal(name)} AS table_name",
            per_column_expr,
            "matching_rows",
            "total_rows",
        )

    return union_all(count_matches(name, df) for name, df in tables.items())


def _any_cell_matches(df: DataFrame, pattern: str) -> str:
    return " OR ".join(_build_match_predicates(df, pattern).values()) or "false"


def _build_match_predicates(df: DataFrame, pattern: str) -> dict[int, str]:
    """Build a predicate per text column, keyed by position. Nulls are matched as ``None``, their display value."""
    regex = literal(f"(?iu){pattern}")
    text_positions = [
        position
        for position, field in enumerate(df.schema)
        if isinstance(field.dataType, StringType)
    ]
    return {
        position: f"coalesce(c{position}, {literal(STORED_NULL)}) RLIKE {regex}"
        for position in text_positions
    }
