"""Tests for profiling and search edge cases, and for the error bounds of approximate profiles."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from docloom.frames import create_local_df
from docloom.jobs.explore import explore
from docloom.operators import profile, search, sketches
from docloom.plans import profiles, relations
from docloom.plans.inputs import ANALYSED_TABLES, BILLING_TABLES
from docloom.plans.profiles_sql import WITH_CELLS
from docloom.session import clone_session
from tests.helpers import assert_same_rows, connect_duckdb, get_physical_plan


@pytest.fixture(scope="module")
def value_counts(data_dir):
    """Exact value counts for the sample data, keyed by (table, column)."""
    counts = defaultdict(dict)
    sql = f"{WITH_CELLS} SELECT table_name, column_name, cell, count(*) FROM cells WHERE cell NOT NULL GROUP BY ALL"
    for table, column, value, count in connect_duckdb(data_dir).sql(sql).fetchall():
        counts[table, column][value] = count
    return counts


def test_profile_treats_nan_as_null_merges_signed_zeros_and_is_case_sensitive(spark):
    rows = [
        ("x", 0.0, None),
        ("X", -0.0, None),
        ("", math.nan, None),
        ("None", None, None),
        (None, 1.5, None),
    ]
    result_df = profile.profile_columns(
        {"t": create_local_df(spark, rows, "`a.b` string, n double, void int")}
    )
    assert_same_rows(
        result_df.select(
            "column_name",
            "null_count",
            "empty_count",
            "none_count",
            "distinct_count",
            "null_pct",
        ),
        [
            ("a.b", 1, 1, 1, 4, 20.0),
            ("n", 2, 0, 0, 2, 40.0),
            ("void", 5, 0, 0, 0, 100.0),
        ],
    )


def test_top_values_are_limited_to_twenty_distinct_values_and_five_columns(spark):
    columns = [
        "id",
        *(
            f"string(id % {cardinality}) AS m{cardinality}"
            for cardinality in (20, 21, 1000, 2, 1, 3)
        ),
    ]
    result = profile.top_values({"t": spark.range(1000).selectExpr(*columns)}).collect()
    assert {row.column_name for row in result} == {"m20", "m2", "m1"}
    ranked = sorted(
        (row.value_rank, row.cell) for row in result if row.column_name == "m20"
    )
    assert ranked == list(enumerate(sorted(map(str, range(20)))[:10], 1))


@pytest.mark.parametrize(
    ("size", "margin"),
    [
        *((size, profile.BRACKET_MARGIN) for size in (1, 2, 4001, 150_002)),
        (50_002, 0),
        (4001, -0.1),
    ],
)
def test_quartiles_are_exact_even_outside_estimated_bounds(
    spark, monkeypatch, size, margin
):
    monkeypatch.setattr(profile, "BRACKET_MARGIN", margin)
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.lognormal(0, 3, size),
        "rising": np.arange(size),
        "lumpy": np.where(rng.random(size) < 0.34, 7.0, rng.normal(7, 1, size)),
        "halves": np.arange(size) % 2,
    }
    result_df = profile.numeric_statistics(
        {"t": spark.createDataFrame(pa.table(columns))}
    )
    expected = [
        (
            name,
            size,
            float(values.mean()),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist(),
        )
        for name, values in columns.items()
    ]
    assert_same_rows(result_df.drop("table_name", "std"), expected)


def test_numeric_statistics_include_infinities_and_all_null_columns(spark):
    rows = [
        (value, None)
        for value in (-math.inf, 1.0, 2.0, math.inf, math.inf, math.inf, math.nan)
    ]
    result_df = profile.numeric_statistics(
        {"t": create_local_df(spark, rows, "x double, y int")}
    ).drop("table_name")
    assert_same_rows(
        result_df,
        [
            ("x", 6, math.nan, math.nan, -math.inf, 1.25, *[math.inf] * 3),
            ("y", 0, *[None] * 7),
        ],
    )


def test_search_ignores_case_but_not_accents_and_finds_nulls(spark):
    rows = [
        ("DÉJÀ vu", "a", 1),
        ("deja", "x\nvoid", 2),
        (None, "Voided", 3),
        ("re", "fund", 4),
    ]
    df = create_local_df(spark, rows, "a string, b string, n int")
    assert_same_rows(search.search_rows(df, "refund|déjà|^void"), [rows[0], rows[2]])
    counts_df = search.match_counts({"t": df, "numbers": df.select("n")}, ["none", "1"])
    assert_same_rows(
        counts_df,
        [
            ("t", "none", 1, 4),
            ("t", "1", 0, 4),
            ("numbers", "none", 0, 4),
            ("numbers", "1", 0, 4),
        ],
    )


def test_pagination_avoids_global_sort(spark):
    page_df = profile.paginate_rows(
        spark.range(100_000), [desc("id")], limit=2, skip=5000
    )
    assert "TakeOrderedAndProject" in get_physical_plan(page_df)
    assert_same_rows(page_df, [(5001, 94_999), (5002, 94_998)])


def test_pagination_when_limit_exceeds_known_row_count(spark):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    page_df = profile.paginate_rows(session.range(40), [desc("id")], limit=100)
    assert_same_rows(
        page_df, [(row_number, 40 - row_number) for row_number in range(1, 41)]
    )


def test_report_handles_nested_types_and_columns_differing_only_by_case(
    spark, tmp_path
):
    reviews_table = pa.table(
        {"rating": ["1", "1", None], "Rating": [2, 2, 5], "tags": [["a"], ["a"], []]}
    )
    pq.write_table(reviews_table, tmp_path / "reviews_stage1_20240102_030405.parquet")
    pq.write_table(pa.table({"k": ["a", "b"]}), tmp_path / "plain.parquet")
    paths = sorted(map(str, tmp_path.glob("*.parquet")))

    summary_df = explore(spark, paths, str(tmp_path / "report"))
    assert_same_rows(
        summary_df.select(
            "collection_name", "stamp", "row_count", "null_cells", "duplicate_rows"
        ),
        [
            ("plain", "Simple naming", 2, 0, 0),
            ("reviews", "2024-01-02 03:04:05", 3, 1, 1),
        ],
    )
    row_counts = {
        name: pq.read_table(tmp_path / "report" / f"{name}.parquet").num_rows
        for name in ("columns", "numeric_statistics", "top_values", "previews/plain")
    }
    assert row_counts == {
        "columns": 4,
        "numeric_statistics": 1,
        "top_values": 3,
        "previews/plain": 2,
    }


def test_distinct_estimates_are_within_error_bounds(spark, data_dir, value_counts):
    estimates = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert {(table, column) for table, column, *_ in estimates} >= set(value_counts)
    for table, column, non_null_count, estimate in estimates:
        counts = value_counts.get((table, column), {})
        assert non_null_count == sum(counts.values())
        assert abs(estimate - len(counts)) <= max(2, 0.05 * len(counts))


def test_quartile_estimates_are_within_error_bounds(spark, data_dir, value_counts):
    estimates = profiles.approx_numeric_quartiles(spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == [
        "battery",
        "drift",
        "joules",
        "pulses",
        "reading",
    ]
    for column, count, min_value, *quartiles, max_value in estimates:
        counts = value_counts["meter_readings", column]
        values = np.repeat(list(map(float, counts)), list(counts.values()))
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_frequent_value_estimates_are_within_error_bounds(
    spark, data_dir, value_counts
):
    estimates = {
        tuple(row[:3]): row[3:]
        for row in profiles.approx_frequent_values(spark, data_dir).collect()
    }
    for (table, column), counts in value_counts.items():
        total = sum(counts.values())
        for value, count in counts.items():
            if estimate := estimates.pop((table, column, value), None):
                assert (
                    estimate[0] == total
                    and count >= 0.01 * total
                    and abs(estimate[1] - count) <= 0.01 * total
                )
            else:
                assert count < 0.02 * total or table not in BILLING_TABLES
    assert not estimates


def test_column_similarity_estimates_are_within_error_bounds(
    spark, data_dir, value_counts
):
    estimates = {
        tuple(row[:4]): row[4]
        for row in relations.approx_column_overlap(spark, data_dir).collect()
    }
    string_columns = connect_duckdb(data_dir).sql(
        f"{WITH_CELLS} SELECT table_name, column_name FROM cols WHERE column_type = 'VARCHAR'"
    )
    columns = sorted(
        string_columns.fetchall(), key=lambda column: ANALYSED_TABLES.index(column[0])
    )
    assert estimates
    for left, right in combinations(columns, 2):
        if left[0] != right[0]:
            a, b = (
                value_counts.get(column, {}).keys() - {"", "None"}
                for column in (left, right)
            )
            jaccard = len(a & b) / max(1, len(a | b))
            estimate = estimates.pop((*left, *right), None)
            assert (
                jaccard < 0.2
                if estimate is None
                else jaccard >= 0.1 and abs(estimate - jaccard) <= 0.05
            )
    assert not estimates


def test_sketches_stay_accurate_in_estimation_mode(spark):
    num_rows = 300_000
    tables = {
        "a": spark.range(num_rows).selectExpr(
            "string(id) AS k", "string(if(id % 40 = 0, -1, id)) AS skewed"
        ),
        "b": spark.range(num_rows).selectExpr(
            f"string(id + {num_rows // 2}) AS half", "string(-id - 2) AS none"
        ),
    }
    estimates = {
        row.column_name: row.distinct_estimate
        for row in sketches.estimate_distinct_counts(tables).collect()
    }
    assert estimates["k"] == pytest.approx(num_rows, rel=0.03)
    (frequent_row,) = sketches.find_frequent_values(tables).collect()
    assert (frequent_row.cell, frequent_row.count_estimate) == (
        "-1",
        pytest.approx(num_rows / 40, abs=num_rows / 500),
    )
    similarities = {
        (row.from_column, row.to_column): row[-1]
        for row in sketches.find_similar_columns(tables).collect()
    }
    assert similarities == pytest.approx(
        {("k", "half"): 1 / 3, ("skewed", "half"): 0.328}, abs=0.02
    )
