"""Tests that sliced windows, quantiles and joins match their standard equivalents and split hot keys."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from docloom import frames
from docloom.frames import create_local_df, materialize
from docloom.operators import joins, ordered
from docloom.operators.cubes import cube_distinct_counts
from docloom.operators.ordered import SlicedOrder, with_row_number, top_n_per_group
from docloom.operators.quantiles import exact_quantiles
from tests.helpers import assert_same_rows, get_physical_plan

WINDOW = "OVER (PARTITION BY k ORDER BY t, id)"


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the minimum slice size so that small test datasets are still sliced."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 10)


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a third of the keys are ``hot`` and a fifth are null. Timestamps include ties and nulls."""
    rng = random.Random(11)
    keys = rng.choices(
        ["hot", None, *map(str, range(70))], weights=[50, 30, *[1] * 70], k=3000
    )
    timestamps = [
        None,
        *(
            datetime(2024, 3, 10) + timedelta(microseconds=n * 60_000_001)
            for n in range(400)
        ),
    ]
    data = [
        (n, key, rng.choice(timestamps), rng.choice([None, *range(-5, 40)]))
        for n, key in enumerate(keys)
    ]
    return materialize(
        create_local_df(spark, data, "id int, k string, t timestamp_ntz, v bigint")
    )


@pytest.mark.parametrize("slices", [1, 12, 3000])
def test_sliced_windows_match_native_windows(rows, slices):
    order = SlicedOrder.of(rows, ["k"], ["t", "id"], slices)
    marker_expr = "if(v = 3, struct(t, id), NULL)"
    result_df = order.running_sums(rows, with_totals=True, total="coalesce(v, 0)")
    result_df = order.neighbours(
        order.carry_forward(result_df, marker_expr, "mark"),
        "v",
        back=-1,
        further=-2,
        ahead=2,
    )
    expected_df = rows.selectExpr(
        "*",
        f"sum(coalesce(v, 0)) {WINDOW}",
        "sum(coalesce(v, 0)) OVER (PARTITION BY k)",
        f"last({marker_expr}, true) {WINDOW}",
        *(f"{function} {WINDOW}" for function in ("lag(v)", "lag(v, 2)", "lead(v, 2)")),
    )
    assert_same_rows(result_df, expected_df.collect())


def test_hot_key_is_split_into_small_slices(rows):
    order = SlicedOrder.of(rows, ["k"], ["t", "id"], slices=30)
    slice_counts = (
        rows.selectExpr("k", f"{order.slice_number} AS slice")
        .groupBy("k", "slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < 300


def test_slice_boundaries_are_plan_literals(spark):
    df = spark.range(1000).selectExpr("0 AS k", "id")
    assert "from_json" not in get_physical_plan(with_row_number(df, ["k"], ["id"], "n"))


def test_global_row_number_avoids_single_partition(spark):
    numbered_df = with_row_number(
        spark.range(2000).selectExpr("-id AS x"), [], ["x"], "n"
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert_same_rows(numbered_df, [(n - 2000, n) for n in range(1, 2001)])


@pytest.mark.parametrize("limit", [3, 1001])
def test_top_n_per_group(spark, limit):
    top_df = top_n_per_group(
        spark.range(9000).selectExpr("id % 3 AS k", "id"), ["k"], "id", limit
    )
    assert (
        "_salt" in get_physical_plan(top_df)
        if limit > 1000
        else "Partial" in get_physical_plan(top_df)
    )
    assert_same_rows(top_df, [(n % 3, n, n // 3 + 1) for n in range(3 * limit)])


def test_exact_quantiles_with_weights(rows):
    values_by_key = defaultdict(list)
    for row in rows.filter("v IS NOT NULL").collect():
        values_by_key[row.k] += [row.v * row.id] * (1 + row.id % 3)
    result_df = exact_quantiles(
        rows, ["k"], "v * id", "1 + id % 3", least=0, low=0.1, median=0.5, most=1
    )
    assert_same_rows(
        result_df,
        [
            (key, *np.quantile(values, [0, 0.1, 0.5, 1]).tolist())
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join(rows, how):
    lookup_df = rows.filter("k != '5'").groupBy("k").count()
    result_df = joins.lookup_join(rows, lookup_df, ["k"], how)
    assert "_salt" in get_physical_plan(result_df)
    assert_same_rows(result_df, rows.join(lookup_df, "k", how).collect())


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "timeline"]
)
def test_as_of_join_matches_brute_force(rows, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", limit)
    versions_df = rows.filter("id % 10 = 0").selectExpr("k", "t AS since", "v AS price")
    version_rows = versions_df.dropna().collect()

    def get_effective_version(row):
        candidates = [
            (since, price)
            for key, since, price in version_rows
            if key == row.k and row.t and since <= row.t
        ]
        return max(candidates, default=(None, None))

    result_df = joins.as_of_join(rows, versions_df, "k", "t", ["since", "price"])
    assert (
        "hashpartitioning"
        in get_physical_plan(result_df).partition("BroadcastExchange")[0]
    ) == (limit == 0)
    assert_same_rows(
        result_df.select("id", "since", "price"),
        [(row.id, *get_effective_version(row)) for row in rows.collect()],
    )


def test_filtered_as_of_join_keeps_plan_small_with_long_history(spark):
    versions_df = spark.range(100_000).selectExpr(
        "0 AS k", "2 * id AS since", "-id AS price"
    )
    joined_df = joins.as_of_join(
        spark.range(9).selectExpr("0 AS k", "id AS t"),
        versions_df,
        "k",
        "t",
        ["since", "price"],
    )
    assert len(get_physical_plan(joined_df.filter("price = -2"))) < 10_000
    assert_same_rows(joined_df.filter("price = -2"), [(0, 4, 4, -2), (0, 5, 4, -2)])


def test_event_count_window_includes_start_and_excludes_end(rows):
    non_null_df = rows.dropna(subset=["k", "t"])
    events_df = non_null_df.filter("id % 2 = 0")
    window_duration = timedelta(microseconds=5 * 60_000_001)
    event_rows = events_df.collect()
    expected = [
        (
            row.id,
            sum(
                e.k == row.k and row.t <= e.t < row.t + window_duration
                for e in event_rows
            ),
        )
        for row in non_null_df.collect()
    ]
    result_df = joins.count_events_in_window(
        non_null_df, events_df, "k", "t", "INTERVAL '300.000005' SECOND", "n"
    )
    assert_same_rows(result_df.select("id", "n"), expected)


def test_complete_grid_uses_equi_join(spark):
    grid_df = joins.build_complete_grid(
        spark.range(7).toDF("a"), spark.range(5).toDF("b")
    )
    assert "Cartesian" not in get_physical_plan(
        grid_df
    ) and "NestedLoop" not in get_physical_plan(grid_df)
    assert_same_rows(grid_df, [(a, b) for a in range(7) for b in range(5)])


def test_cube_distinct_counts_with_single_and_multi_cell_keys(spark):
    df = spark.range(600).selectExpr(
        "if(id < 300, id, -(id DIV 7)) key", "nullif(id % 3, 0) a", "id % 5 b"
    )
    expected_df = spark.sql(
        "SELECT grouping_id(), a, b, count(DISTINCT key) FROM {rows} GROUP BY CUBE (a, b)",
        rows=df,
    )
    assert_same_rows(
        cube_distinct_counts(df, ["a", "b"], "key", "n").select("cell.*", "n"),
        expected_df.collect(),
    )
