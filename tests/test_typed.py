"""Tests that typed values are converted to the same strings that Python produces."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa

from docloom.frames import create_local_df
from docloom.functions.rendering import json_text
from docloom.operators import typed
from docloom.operators.denormalize import denormalize_collection
from docloom.operators.layout import find_layouts
from tests.helpers import assert_same_rows, get_physical_plan


def collect_as_strings(spark, values, sql_type):
    df = typed.stringify_columns(
        create_local_df(spark, [(value,) for value in values], f"v {sql_type}")
    )
    return [row.v for row in df.collect()]


def cells(df):
    rows = typed.flatten_rows(df).selectExpr("map_entries(cells)").collect()
    return [list(map(tuple, entries)) for (entries,) in rows]


def test_doubles_match_python_repr_at_all_magnitudes(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [
            rng.integers(-(2**63), 2**63 - 1, 40_000).view(np.float64),
            10 ** rng.uniform(-8, 27, 80_000),
            rng.normal(0, 0.1, 40_000).astype(np.float32).astype(np.float64),
            [
                float(f"{digits}e{power}")
                for digits in (1, 2, 9, 101, 999)
                for power in range(-30, 31)
            ],
            [2.0**power for power in range(-1074, 1024)],
            np.arange(1, 3000).view(np.float64),
            [0.0, -0.0, math.inf, -math.inf, math.nan, 9999999999999998.0, 12345678.5],
        ]
    )
    result = (
        typed.stringify_columns(spark.createDataFrame(pa.table({"v": values})))
        .toArrow()["v"]
        .to_pylist()
    )
    assert result == [repr(value) for value in values.tolist()]


def test_stringifies_scalar_types(spark):
    assert collect_as_strings(spark, [True, False, None], "boolean") == [
        "True",
        "False",
        None,
    ]
    assert collect_as_strings(
        spark, [Decimal("1.50"), Decimal("-0.05")], "decimal(10,2)"
    ) == ["1.50", "-0.05"]
    assert collect_as_strings(spark, [date(2024, 1, 2)], "date") == ["2024-01-02"]
    assert collect_as_strings(spark, [0.1], "float") == ["0.10000000149011612"]
    assert collect_as_strings(spark, [b"\x0a\xff"], "binary") == ["0aff"]


def test_timestamp_formatting_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        dst_gap_timestamp,
        datetime(2024, 1, 2, 3, 4, 5, 120000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    assert collect_as_strings(spark, timestamps, "timestamp_ntz") == [
        ts.isoformat() for ts in timestamps
    ]
    utc_df = spark.sql(
        "SELECT explode(array(TIMESTAMP '2024-11-03 05:30:00Z', TIMESTAMP '2024-11-03 06:30:00.5Z'))"
    )
    result = [row[0] for row in typed.stringify_columns(utc_df).collect()]
    assert result == ["2024-11-03T05:30:00", "2024-11-03T06:30:00.500000"]


def test_string_escaping_in_arrays_matches_python_and_json(spark):
    rng = random.Random(5)
    alphabet = list("ab '\"\\\n\r\t\b\f\x00\x1f\x7f\x85\xa0\xadé$%")
    alphabet += map(chr, (0x2028, 0x3042, 0x1F69C, 0xE0001))
    arrays = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 5))), None] for _ in range(3000)
    ] + [[]]
    df = create_local_df(spark, [(value,) for value in arrays], "v array<string>")
    assert collect_as_strings(spark, arrays, "array<string>") == list(map(str, arrays))
    json_rows = df.selectExpr(json_text("v", df.schema["v"].dataType)).collect()
    assert [row[0] for row in json_rows] == list(map(json.dumps, arrays))


def test_stringifies_nested_types_as_python_literals(spark):
    values = [[[{"a": 1e-5, "b": None, "m": [("k", True)]}, None], None], None]
    result = collect_as_strings(
        spark, values, "array<array<struct<a double, b int, m map<string, boolean>>>>"
    )
    assert result == ["[[{'a': 1e-05, 'm': {'k': True}}, None], None]", None]


def test_flatten_omits_nulls_and_preserves_array_indexes(spark):
    schema = "id int, site struct<`a.b` string>, tasks array<struct<code string, spares array<struct<qty int>>>>"
    tasks = [None, {"code": None, "spares": []}, {"spares": [{"qty": 2}]}]
    rows = [(1, {"a.b": "x"}, tasks), (2, None, []), (None, None, None)]
    assert cells(create_local_df(spark, rows, schema)) == [
        [
            ("id", "1"),
            ("site_a.b", "x"),
            ("tasks_1_spares", "[]"),
            ("tasks_2_spares_0_qty", "2"),
        ],
        [("id", "2"), ("tasks", "[]")],
        [],
    ]


def test_name_collisions_keep_last_value_at_first_position(spark):
    schema = "a struct<b int>, l array<struct<x int>>, m map<string, int>, a_b int, l_0_x int, m_k int"
    rows = [
        ({"b": 1}, [{"x": 2}], [("k", 3)], 4, 5, 6),
        ({"b": 1}, None, None, None, None, None),
    ]
    assert cells(create_local_df(spark, rows, schema)) == [
        [("a_b", "4"), ("l_0_x", "5"), ("m_k", "6")],
        [("a_b", "1")],
    ]
    nested_maps_df = spark.sql(
        "SELECT map('a', map('b_c', 1), 'a_b', map('c', 2)) AS m"
    )
    assert cells(nested_maps_df) == [[("m_a_b_c", "2")]]


def test_split_and_flattened_rows_denormalize_to_same_result(spark):
    rng = random.Random(9)

    def make_array(gen):
        return rng.choice(
            [
                None,
                [],
                *(
                    [rng.choice([None, gen(), gen()]) for _ in range(size)]
                    for size in (1, 3)
                ),
            ]
        )

    def make_task():
        return {
            "id": rng.choice([None, " ", "t"]),
            "box": {"spares": make_array(lambda: {"qty": rng.choice([None, 2])})},
        }

    schema = "id int, tasks array<struct<id string, box struct<spares array<struct<qty int>>>>>, tags array<int>"
    df = create_local_df(
        spark,
        [(n, make_array(make_task), make_array(lambda: 1)) for n in range(200)],
        schema,
    )
    flat_df, split_df = (
        documents_df.selectExpr("1L AS doc_seq", "'c' AS collection_name", "*")
        for documents_df in (typed.flatten_rows(df), typed.split_rows(df))
    )
    layout = find_layouts(flat_df)["c"]
    assert typed.has_plain_names(df.schema)
    assert "regexp_extract" not in get_physical_plan(
        denormalize_collection(split_df, layout)
    )
    assert_same_rows(
        denormalize_collection(split_df, layout),
        denormalize_collection(flat_df, layout).collect(),
    )


def test_has_plain_names_rejects_digits_maps_and_colliding_paths(spark):
    for schema in (
        "bay_2_label int",
        "a struct<`1` struct<b int>>",
        "m map<string, int>",
        "a struct<b int>, a_b int",
    ):
        assert not typed.has_plain_names(create_local_df(spark, [], schema).schema)


def test_flatten_rows_uses_no_python_udfs(spark):
    df = spark.range(3).selectExpr(
        "array(struct(id / 7 AS x, array('é') AS tags)) AS items"
    )
    assert "Python" not in get_physical_plan(typed.flatten_rows(df))
