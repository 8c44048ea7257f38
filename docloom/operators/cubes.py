"""Cube aggregations that shuffle the input once instead of once per grouping set.

A ``cell`` is a struct of ``grouping_mask`` and the dimensions. Dimensions excluded from the grouping set are null
and have their mask bit set. The first dimension maps to the most significant bit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docloom.frames import aggregate


def cube_counts(df: DataFrame, dimensions: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per cube cell and distinct ``value_col``. Sums and quantiles can be derived from these counts."""
    base_counts_df = aggregate(df, [*dimensions, value_col], "count(*) AS rows")
    return aggregate(
        _with_cube_cells(base_counts_df, dimensions),
        ["cell", value_col],
        "sum(rows) AS rows",
    )


def cube_distinct_counts(
    df: DataFrame, dimensions: Sequence[str], key_col: str, output_col: str
) -> DataFrame:
    """Return the exact distinct count of non-null ``key_col`` values per cube cell.

    A key whose rows share all dimension values, as one document's rows do, falls in one cell per grouping set,
    so counts of such keys are additive. Only the remaining keys are deduplicated within each grouping set.
    """
    df = df.filter(f"{key_col} IS NOT NULL")
    dimensions_expr = f"struct({', '.join(dimensions)})"
    bounds_df = aggregate(
        df,
        [key_col],
        f"min({dimensions_expr}) AS lowest",
        f"max({dimensions_expr}) AS highest",
    )
    additive_df = aggregate(
        bounds_df.filter("lowest = highest").select("lowest.*"),
        dimensions,
        "count(*) AS keys",
    )
    multi_cell_df = df.select(key_col, *dimensions).join(
        bounds_df.filter("lowest != highest"), key_col, "left_semi"
    )
    deduped_df = (
        _with_cube_cells(multi_cell_df, dimensions).select("cell", key_col).distinct()
    )
    counts_df = (
        _with_cube_cells(additive_df, dimensions)
        .select("cell", "keys")
        .union(deduped_df.selectExpr("cell", "1"))
    )
    return aggregate(counts_df, ["cell"], f"sum(keys) AS {output_col}")


def _with_cube_cells(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    fields = ", ".join(
        f"if(getbit(mask, {len(dimensions) - 1 - position}) = 1, NULL, {dimension}) AS {dimension}"
        for position, dimension in enumerate(dimensions)
    )
    expanded_df = df.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS mask"
    )
    return expanded_df.selectExpr(
        "*", f"struct(mask AS grouping_mask, {fields}) AS cell"
    )
