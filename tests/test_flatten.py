"""Tests for decoding and flattening individual documents. The malformed JSON inputs are synthetic."""

import json

import pytest
from hypothesis import strategies as st
from docloom.operators import flatten
from tests.helpers import assert_same_rows, documents, get_physical_plan

KEYS = st.text("ab_01", max_size=3)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=3),
    lambda children: st.lists(children)
    | st.dictionaries(KEYS, children)
    | st.lists(st.dictionaries(KEYS, children)),
    max_leaves=12,
)


def cells(spark, document, transform=flatten.flatten_documents, **options):
    rows = flatten.cell_rows(transform(documents(spark, document), **options)).collect()
    return [(row.column_name, row.cell) for row in rows]


def test_cells_preserve_source_field_order(spark):
    document = {
        "z": 1,
        "a": {"c": None, "b": {}},
        "gear": [{"qty": True}, {}, {"qty": 1.0}],
        "tags": [],
        "m": "x",
    }
    assert cells(spark, document) == [
        ("z", "1"),
        ("a_c", "None"),
        ("gear_0_qty", "True"),
        ("gear_2_qty", "1.0"),
        ("tags", "[]"),
        ("m", "x"),
    ]


def test_numbers_use_shortest_representation(spark):
    text = '{"a": 1.50, "b": 1E16, "c": 0.00001, "d": -0.0, "e": 123456789012345678901234567890, "f": 1e2}'
    expected = [
        "1.5",
        "1e+16",
        "1e-05",
        "-0.0",
        "123456789012345678901234567890",
        "100.0",
    ]
    assert [cell for _, cell in cells(spark, text)] == expected


def test_lists_not_starting_with_object_are_serialized_as_json(spark):
    text = '{"a": [ 1,{"k":[{"x":1},2]} ,null,true,"é🚜"]}'
    assert cells(spark, text) == [
        ("a", json.dumps([1, {"k": [{"x": 1}, 2]}, None, True, "é🚜"]))
    ]


def test_simple_route_writes_python_literals(spark):
    document = {
        "a": ["it's", 'say "x"', None, "é\n"],
        "b": {"k": True},
        "c": {},
        "d": [{"x": 1}, 2],
    }
    assert cells(spark, document, flatten.stringify_documents) == [
        ("a", """["it's", 'say "x"', None, 'é\\n']"""),
        ("b", "{'k': True}"),
        ("c", "{}"),
        ("d", "[{'x': 1}, 2]"),
    ]


def test_duplicate_keys_keep_last_value_at_first_position(spark):
    assert cells(spark, '{"k": 1, "a": {"b": 2}, "x": 0, "a_b": 3, "k": 4}') == [
        ("k", "4"),
        ("a_b", "3"),
        ("x", "0"),
    ]


def test_nesting_depth_can_exceed_recursion_limit(spark):
    depth = 3000
    assert cells(spark, '{"a":' * depth + "1" + "}" * depth) == [
        ("_".join("a" * depth), "1")
    ]


def test_lone_surrogate_does_not_fail_task(spark):
    text = json.dumps({"a": "x" + chr(0xD83D), "b": "y"})
    assert cells(spark, text) == [("a", "x\N{REPLACEMENT CHARACTER}"), ("b", "y")]


def test_rejection_reasons(spark):
    cases = [
        (None, "missing", None),
        ("", "missing", None),
        (" ", "invalid_json", None),
        ("{'a': 1}", "invalid_json", None),
        ('{"a": NaN}', "invalid_json", None),
        ('{"a": 1} x', "invalid_json", None),
        ('{"a": 1,}', "invalid_json", None),
        ('{"a": "line\nbreak"}', "invalid_json", None),
        ("null", "not_object", None),
        ("[{}]", "not_object", None),
        ('{"a": [{}, null]}', "mixed_list", "a"),
        ('{"a": [{"b": [{}, 1]}, 2]}', "mixed_list", "a_0_b"),
        ('{"a": [{}, 2, {"b": [{}, 1]}]}', "mixed_list", "a"),
    ]
    decoded_df = flatten.decode(
        documents(spark, *(text for text, *_ in cases), ' {"fine": [1, [{}, 1]]}\n')
    )
    assert_same_rows(
        flatten.rejected(decoded_df).select("doc", "reason", "list_name"), cases
    )


def test_large_integers_keep_full_precision(spark):
    digits = "7" * 5000
    for transform in flatten.flatten_documents, flatten.stringify_documents:
        actual = cells(spark, f'{{"n": -{digits}, "l": [{digits}]}}', transform)
        assert actual == [("n", f"-{digits}"), ("l", f"[{digits}]")]


def test_nesting_beyond_decoder_limit_is_rejected_as_too_deep(spark):
    decoded_df = flatten.decode(
        documents(spark, '{"a":' * 500_000 + "1" + "}" * 500_000)
    )
    assert decoded_df.first().reason == "too_deep"


def test_collisions_are_reported_even_for_equal_values(spark):
    df = documents(
        spark,
        {"a": {"b_c": 1, "b": {"c": 2}}, "a_b_c": 3, "x": {"y": 1}, "x_y": 1, "X_y": 5},
        {"k": 1},
    )
    assert_same_rows(
        flatten.name_collisions(df),
        [(1, "c", "a_b_c", 3, "1", "3"), (1, "c", "x_y", 2, "1", "1")],
    )


def test_child_rows_keep_positions_and_parent_values(spark):
    document = {
        "_id": 1,
        "y": {"2024": {"n": 5}},
        "box": {"parcels": [{"_id": 2}, {"scans": [{"at": {"hub": ""}}]}]},
    }
    assert_same_rows(
        flatten.child_rows(documents(spark, document)).drop(
            "doc_seq", "collection_name"
        ),
        [
            ("", "", "_id", "1"),
            ("", "", "y_2024_n", "5"),
            ("box_parcels", "0", "_id", "2"),
            ("box_parcels_scans", "1.0", "at_hub", ""),
        ],
    )


def test_each_document_is_decoded_once_and_not_shuffled(spark):
    plan = get_physical_plan(
        flatten.cell_rows(flatten.flatten_documents(documents(spark, {"a": 1})))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
