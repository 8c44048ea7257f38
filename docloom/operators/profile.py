"""Exact table profiling: schemas, null and distinct counts, frequent values, duplicates and numeric statistics."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from docloom.frames import (
    aggregate,
    rename_columns_by_position,
    create_local_df,
    materialize,
    union_all,
)
from docloom.functions.sql_text import literal
from docloom.functions.text import STORED_NULL, is_object_id
from docloom.operators.columns import (
    TableColumn,
    Tables,
    catalog,
    list_columns,
    join_catalog_with_metrics,
    with_column_metadata,
    resolve_session,
    unpivot_columns,
)
from docloom.operators.quantiles import exact_quantiles, quantiles_from_counts
from docloom.session import bind_to_session

PREVIEW_ROWS = 100
MAX_DISPLAY_COLUMNS = 10

# Top values are reported only for low-cardinality columns among each table's first few text columns.
TOP_VALUE_COLUMNS = 5
TOP_VALUE_MAX_DISTINCT = 20
TOP_VALUES = 10

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Accuracy (1 / rank error) of the approximate percentiles that bracket each quartile, and their offset on each side.
BRACKET_ACCURACY = 2000
BRACKET_MARGIN = 3 / BRACKET_ACCURACY


def describe_schemas(tables: Tables) -> DataFrame:
    """Return each column's position and type, with the number of columns of that type in its table."""
    type_count_expr = (
        "count(*) OVER (PARTITION BY table_name, column_type) AS columns_of_type"
    )
    return catalog(resolve_session(tables), list_columns(tables)).selectExpr(
        "* EXCEPT (column_id)", type_count_expr
    )


def paginate_rows(
    table: DataFrame, order_by: Sequence[Column | str], limit: int, skip: int = 0
) -> DataFrame:
    """Return one page of sorted rows, with a 1-based row number in ``row_no``.

    Each partition keeps only its top N rows, which avoids a full sort and shuffle. The result is a single
    sorted partition, so the monotonically increasing IDs are consecutive row positions.
    """
    top_df = table.orderBy(*order_by).limit(skip + limit).coalesce(1)
    return top_df.selectExpr("monotonically_increasing_id() + 1 AS row_no", "*").filter(
        f"row_no > {skip}"
    )


def preview(
    table: DataFrame, rows: int = PREVIEW_ROWS, columns: int | None = None
) -> DataFrame:
    """Return up to ``rows`` rows of the leading columns, reading as few files as possible."""
    column_names = table.columns[:columns]
    return (
        rename_columns_by_position(table)
        .select(*(f"c{position}" for position in range(len(column_names))))
        .limit(rows)
        .toDF(*column_names)
    )


def sample_tables(tables: Tables, rows: int) -> Tables:
    """Return each table's first rows ordered by all columns, so the sample is independent of storage layout."""

    def sample_table(df: DataFrame) -> DataFrame:
        positional_df = rename_columns_by_position(df)
        return (
            positional_df.orderBy(*positional_df.columns).limit(rows).toDF(*df.columns)
        )

    return {name: sample_table(table) for name, table in tables.items()}


def profile_columns(tables: Tables) -> DataFrame:
    """Compute exact per-column counts of nulls, distinct values, empty strings, stored nulls and ID-like values.

    Value counts are partially aggregated before the shuffle, and string predicates run once per distinct value.
    """
    columns = list_columns(tables)
    conditions = {
        "row_count": "true",
        "non_null_count": "cell IS NOT NULL",
        "null_count": "cell IS NULL",
        "empty_count": "cell = ''",
        "none_count": f"cell = {literal(STORED_NULL)}",
        "id_like_cells": is_object_id("cell"),
    }
    metrics_df = aggregate(
        aggregate(
            unpivot_columns(tables, columns), ["column_id", "cell"], "count(*) AS rows"
        ),
        ["column_id"],
        *(
            f"sum(if({condition}, rows, 0)) AS {name}"
            for name, condition in conditions.items()
        ),
        "count(cell) AS distinct_count",
    )
    return (
        join_catalog_with_metrics(columns, metrics_df)
        .fillna(0)
        .selectExpr(
            "* EXCEPT (id_like_cells)",
            "if(column_type = 'VARCHAR', id_like_cells, 0) AS id_like_cells",
            "try_divide(100 * null_count, row_count) AS null_pct",
        )
    )


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in ``copies``."""
    positional_df = rename_columns_by_position(table)
    return (
        aggregate(positional_df, positional_df.columns, "count(*) AS copies")
        .filter("copies > 1")
        .toDF(*table.columns, "copies")
    )


def summarize_tables(tables: Tables, profile_df: DataFrame) -> DataFrame:
    """Summarize each table's shape, null percentage and duplicate count, given its :func:`profile_columns` output.

    A table with a unique column can't have duplicate rows, so it isn't scanned again.
    """
    spark = resolve_session(tables)
    columns = list_columns(tables)
    has_unique_key_expr = "bool_or(distinct_count = row_count)"
    table_stats = aggregate(
        profile_df,
        ["table_name"],
        "max(row_count)",
        "sum(null_count)",
        has_unique_key_expr,
    ).collect()
    column_counts = Counter(column.table_name for column in columns)
    text_counts = Counter(column.table_name for column in columns if column.is_text)
    numeric_counts = Counter(
        column.table_name for column in columns if column.is_numeric
    )
    summary_df = create_local_df(
        spark,
        [
            (
                name,
                row_count,
                column_counts[name],
                text_counts[name],
                numeric_counts[name],
                null_count,
            )
            for name, row_count, null_count, _ in table_stats
        ],
        "table_name string, row_count bigint, column_count int, string_columns int, numeric_columns int, "
        "null_cells bigint",
    )
    duplicate_count_dfs = [
        create_local_df(spark, [], "table_name string, surplus bigint")
    ] + [
        duplicate_rows(
            bind_to_session(rename_columns_by_position(tables[name]), spark)
        ).selectExpr(f"{literal(name)} AS table_name", "sum(copies - 1) AS surplus")
        for name, *_, has_unique_key in table_stats
        if not has_unique_key
    ]
    return summary_df.join(
        broadcast(union_all(duplicate_count_dfs)), "table_name", "left"
    ).selectExpr(
        "* EXCEPT (null_cells, surplus)",
        "row_count * column_count AS total_cells",
        "null_cells",
        "coalesce(try_divide(100 * null_cells, row_count * column_count), 0) AS null_pct",
        "coalesce(surplus, 0) AS duplicate_rows",
    )


def top_values(
    tables: Tables, low_cardinality_ids: Collection[int] | None = None
) -> DataFrame:
    """Return the most frequent values of the low-cardinality columns among each table's leading text columns.

    ``low_cardinality_ids`` lists the candidate column IDs. If omitted, an approximate distinct count first
    excludes high-cardinality columns such as identifiers, so their values are never shuffled.
    """
    text_columns = [column for column in list_columns(tables) if column.is_text]
    leading_columns = [
        c
        for name in tables
        for c in [c for c in text_columns if c.table_name == name][:TOP_VALUE_COLUMNS]
    ]
    if low_cardinality_ids is None:
        estimates_df = aggregate(
            unpivot_columns(tables, leading_columns),
            ["column_id"],
            "approx_count_distinct(cell, 0.1) AS estimate",
        )
        low_cardinality_ids = {
            row.column_id
            for row in estimates_df.filter(
                f"estimate <= {2 * TOP_VALUE_MAX_DISTINCT}"
            ).collect()
        }
    columns = [
        column for column in leading_columns if column.column_id in low_cardinality_ids
    ]
    cells_df = unpivot_columns(tables, columns).filter("cell IS NOT NULL")
    ranked_df = aggregate(
        cells_df, ["column_id", "cell"], "count(*) AS row_count"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY column_id ORDER BY row_count DESC, cell) AS value_rank",
        "count(*) OVER (PARTITION BY column_id) AS distinct_count",
    )
    top_df = ranked_df.filter(
        f"distinct_count <= {TOP_VALUE_MAX_DISTINCT} AND value_rank <= {TOP_VALUES}"
    )
    metric_names = ("row_count", "value_rank", "distinct_count")
    return with_column_metadata(columns, top_df).select(
        "table_name", "column_name", "cell", *metric_names
    )


def unpivot_numeric_columns(tables: Tables) -> tuple[list[TableColumn], DataFrame]:
    """Return the integer and floating-point columns and their values unpivoted as doubles, excluding null and NaN."""
    columns = [column for column in list_columns(tables) if column.is_numeric]
    cells_df = unpivot_columns(
        tables, columns, lambda column: f"CAST({column.value} AS DOUBLE)", "double"
    )
    return columns, cells_df.filter("cell IS NOT NULL")


def numeric_statistics(tables: Tables) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    The first pass also brackets each quartile between two approximate percentiles. The second rounds values outside
    the brackets down to the nearest bound (or up to the lowest one). This preserves ranks within each bracket and
    leaves well under one percent of the distinct values to shuffle and sort. It also counts the values below and
    within each bracket, and falls back to ranking the full column if a bracket doesn't contain its quartile.
    """
    columns, cells_df = unpivot_numeric_columns(tables)
    percentiles_sql = ", ".join(
        f"{percentile - BRACKET_MARGIN}D, {percentile + BRACKET_MARGIN}D"
        for percentile in QUARTILES.values()
    )
    stats_df = aggregate(
        cells_df,
        ["column_id"],
        "count(*) AS value_count",
        "avg(cell) AS mean",
        "stddev_samp(cell) AS std",
        "min(cell) AS min_value",
        "max(cell) AS max_value",
        f"percentile_approx(cell, array({percentiles_sql}), {BRACKET_ACCURACY}) AS ends",
    )
    stats_df = materialize(stats_df)
    quartiles_df = _bracketed_quartiles(cells_df.join(broadcast(stats_df), "column_id"))
    return join_catalog_with_metrics(
        columns, quartiles_df.join(broadcast(stats_df), "column_id")
    ).selectExpr(
        "table_name",
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        *("mean", "std", "min_value", *QUARTILES, "max_value"),
    )


def _bracketed_quartiles(cells: DataFrame) -> DataFrame:
    """Compute exact quartiles from cells joined with their column's ``value_count`` and bracket bounds (``ends``)."""
    when_clauses = " ".join(
        f"WHEN cell >= ends[{lower_index}] THEN least(cell, ends[{lower_index + 1}])"
        for lower_index in (4, 2, 0)
    )
    is_bracketed = f"value_count >= {2 * BRACKET_ACCURACY}"
    clamped_df = cells.selectExpr(
        "*",
        f"CASE WHEN NOT {is_bracketed} THEN cell {when_clauses} ELSE ends[0] END AS value",
    )
    count_exprs, miss_conditions = [], []
    for index, (name, percentile) in enumerate(QUARTILES.items()):
        position = f"{percentile}BD * (value_count - 1)"
        count_exprs.append(f"count_if(cell < ends[{2 * index}]) AS before_{name}")
        count_exprs.append(f"count_if(cell <= ends[{2 * index + 1}]) AS upto_{name}")
        miss_conditions.append(
            f"floor({position}) < sum(before_{name}) OR ceil({position}) >= sum(upto_{name})"
        )
    bracket_counts_df = materialize(
        aggregate(
            clamped_df,
            ["column_id", "value_count", "value"],
            "count(*) AS copies",
            *count_exprs,
        )
    )
    validation_df = aggregate(
        bracket_counts_df.filter(is_bracketed),
        ["column_id", "value_count"],
        f"{' OR '.join(miss_conditions)} AS missed",
    )
    counts_df = bracket_counts_df.select("column_id", "value", "copies")
    quartiles_df = quantiles_from_counts(
        counts_df, ["column_id"], "value", "copies", **QUARTILES
    )
    if missed_ids := [
        row.column_id for row in validation_df.filter("missed").collect()
    ]:
        needs_fallback = col("column_id").isin(missed_ids)
        return quartiles_df.filter(~needs_fallback).union(
            exact_quantiles(
                cells.filter(needs_fallback), ["column_id"], "cell", **QUARTILES
            )
        )
    return quartiles_df
