"""Approximate profiling. Each function scans the data once and shuffles only fixed-size sketches, never raw values."""

from pyspark.sql import DataFrame

from docloom.frames import aggregate, broadcast_if_small
from docloom.functions.text import has_value
from docloom.operators.columns import (
    PAIR_NAMES,
    TableColumn,
    Tables,
    list_columns,
    join_catalog_with_metrics,
    with_column_metadata,
    build_pair_catalog,
    unpivot_columns,
)
from docloom.operators.profile import QUARTILES, unpivot_numeric_columns

# Log2 of the number of sketch entries, sized for a standard error under one percent.
DISTINCT_BITS = 14
SIMILARITY_BITS = 13

# Accuracy (1 / rank error) of the approximate quartiles.
RANK_ACCURACY = 1000


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    columns = list_columns(tables)

    def hash_expr(column: TableColumn) -> str:
        value_expr = (
            column.value if column.is_text or column.is_numeric else column.comparable
        )
        return f"if({column.value} IS NULL, NULL, xxhash64({value_expr}))"

    metrics_df = aggregate(
        unpivot_columns(tables, columns, hash_expr, "bigint"),
        ["column_id"],
        "count(cell) AS non_null_count",
        f"hll_sketch_estimate(hll_sketch_agg(cell, {DISTINCT_BITS})) AS distinct_estimate",
    )
    estimates_df = join_catalog_with_metrics(columns, metrics_df).fillna(0)
    return estimates_df.select(
        "table_name", "column_name", "non_null_count", "distinct_estimate"
    )


def estimate_quartiles(tables: Tables) -> DataFrame:
    """Return each numeric column's exact count, min and max, and its quartiles within a 0.1 percent rank error."""
    columns, cells_df = unpivot_numeric_columns(tables)
    percentiles_sql = ", ".join(f"{percentile}D" for percentile in QUARTILES.values())
    metrics_df = aggregate(
        cells_df,
        ["column_id"],
        "count(*) AS value_count",
        "min(cell) AS min_value",
        f"percentile_approx(cell, array({percentiles_sql}), {RANK_ACCURACY}) AS quartiles",
        "max(cell) AS max_value",
    )
    return join_catalog_with_metrics(columns, metrics_df).selectExpr(
        "table_name",
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "min_value",
        *(f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
        "max_value",
    )


def find_frequent_values(tables: Tables, min_frequency: float = 0.015) -> DataFrame:
    """Find values whose estimated fraction of a text column's non-null cells is at least ``min_frequency``.

    The sketch's error has a hard bound of a few counts per tracked item, here under a tenth of ``min_frequency``.
    """
    columns = [column for column in list_columns(tables) if column.is_text]
    top_k = int(2 / min_frequency)
    max_items_tracked = int(40 / min_frequency)
    top_k_df = aggregate(
        unpivot_columns(tables, columns).filter("cell IS NOT NULL"),
        ["column_id"],
        "count(*) AS non_null_count",
        f"approx_top_k(cell, {top_k}, {max_items_tracked}) AS frequent",
    )
    values_df = top_k_df.selectExpr(
        "column_id", "non_null_count", "inline(frequent) AS (cell, count_estimate)"
    )
    frequent_df = with_column_metadata(
        columns, values_df.filter(f"count_estimate >= {min_frequency} * non_null_count")
    )
    return frequent_df.select(
        "table_name", "column_name", "cell", "non_null_count", "count_estimate"
    )


def find_similar_columns(tables: Tables, min_similarity: float = 0.15) -> DataFrame:
    """Find text columns whose values overlap with those of a column in a later table, regardless of name.

    Jaccard similarity is estimated from one theta sketch per column, so comparing pairs reads no source rows.
    """
    columns = [column for column in list_columns(tables) if column.is_text]
    cells_df = unpivot_columns(tables, columns).filter(has_value("cell"))
    sketch_expr = f"theta_sketch_agg(xxhash64(cell), {SIMILARITY_BITS}) AS sketch"
    sketches_df = broadcast_if_small(aggregate(cells_df, ["column_id"], sketch_expr))
    pairs = [
        (left, right)
        for left in columns
        for right in columns
        if left.table_order < right.table_order
    ]
    intersection_size = (
        "theta_sketch_estimate(theta_intersection(from_sketch, to_sketch))"
    )
    union_size = (
        f"theta_sketch_estimate(theta_union(from_sketch, to_sketch, {SIMILARITY_BITS}))"
    )
    return (
        build_pair_catalog(cells_df.sparkSession, pairs)
        .join(sketches_df.toDF("from_id", "from_sketch"), "from_id")
        .join(sketches_df.toDF("to_id", "to_sketch"), "to_id")
        .selectExpr(
            *PAIR_NAMES,
            f"least({intersection_size} / {union_size}, 1D) AS similarity_estimate",
        )
        .filter(f"similarity_estimate >= {min_similarity}")
    )
