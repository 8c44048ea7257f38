"""Exact quantiles for groups of any size. Spark's ``percentile`` would hold each group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docloom.frames import aggregate, materialize
from docloom.operators.ordered import SlicedOrder


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    weight_expr: str = "1",
    **percentiles: float,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value_expr`` per group, with one column per named percentile.

    Rows are weighted by ``weight_expr`` and null values are ignored.
    """
    values_df = rows.selectExpr(
        *keys, f"{value_expr} AS _value", f"{weight_expr} AS _rows"
    ).filter("_value IS NOT NULL")
    counts_df = materialize(
        aggregate(values_df, [*keys, "_value"], "sum(_rows) AS _rows")
    )
    return quantiles_from_counts(counts_df, keys, "_value", "_rows", **percentiles)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rows: str,
    **percentiles: float,
) -> DataFrame:
    """Compute exact quantiles from materialized counts (one row per group and value), ranking by cumulative count."""
    counts = counts.filter(f"{value_column} IS NOT NULL")
    ranked_df = SlicedOrder.of(counts, keys, [value_column]).running_sums(
        counts, with_totals=True, upto=rows
    )

    def value_at_rank_expr(rank: str) -> str:
        return (
            f"max(if({rank} BETWEEN upto - {rows} AND upto - 1, {value_column}, NULL))"
        )

    def quantile_expr(percentile: float) -> str:
        position = f"{percentile}BD * (upto_total - 1)"
        low = value_at_rank_expr(f"floor({position})")
        high = value_at_rank_expr(f"ceil({position})")
        return f"CAST(if({low} = {high}, {low}, {low} + ({high} - {low}) * max({position} % 1)) AS DOUBLE)"

    return aggregate(
        ranked_df,
        keys,
        *(
            f"{quantile_expr(percentile)} AS {name}"
            for name, percentile in percentiles.items()
        ),
    )
