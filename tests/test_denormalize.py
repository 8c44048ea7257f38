"""Tests for layout inference and denormalization, using handwritten and randomly generated documents."""

import random

import pytest

from docloom.frames import create_local_df
from docloom.functions.names import (
    extract_index_digits,
    extract_group,
    parse_index,
    extract_slot,
    extract_suffix,
)
from docloom.operators import denormalize, flatten, layout
from docloom.sources.stores import DOCUMENTS_SCHEMA
from tests import brute_force
from tests.helpers import (
    EDGE_CASE_KEYS,
    EDGE_CASE_VALUES,
    assert_same_rows,
    make_document_rows,
    documents,
    get_physical_plan,
    make_random_document,
)


def table(spark, *docs):
    flat_df = flatten.flatten_documents(documents(spark, *docs))
    return denormalize.denormalize_collection(
        flat_df, layout.find_layouts(flat_df)["c"]
    )


@pytest.fixture(scope="module")
def random_dump():
    rng = random.Random(7)
    return make_document_rows(
        {
            f"c{n}": [make_random_document(rng) for _ in range(rng.randint(1, 8))]
            for n in range(400)
        }
    )


def test_groups_are_unioned_with_placeholder_rows(spark):
    result_df = table(
        spark,
        {
            "_id": 1,
            "addr": {"city": "X"},
            "items": [{"sku": "s1", "qty": 2}, {"sku": "s2", "qty": None}],
        },
        {"_id": 2, "items": []},
        {"_id": 3, "items": [{"sku": "s3", "parts": [{"p": "x"}, {"p": "y"}]}]},
    )
    assert result_df.columns == ["_id", "addr_city", "items", "sku", "qty", "p"]
    assert_same_rows(
        result_df,
        [
            ("1", "X", None, "s1", "2", None),
            ("1", "X", None, "s2", "None", None),
            ("1", "X", None, None, None, ""),
            ("2", None, "[]", "", "", None),
            ("2", None, "[]", None, None, ""),
            ("3", None, None, "s3", None, None),
            ("3", None, None, None, None, "x"),
            ("3", None, None, None, None, "y"),
        ],
    )


def test_child_and_placeholder_overwrite_parent_value_but_blank_child_does_not(spark):
    result_df = table(
        spark, {"_id": "P", "a": [{"_id": "C"}, {"_id": " ", "q": 1}]}, {"_id": "Q"}
    )
    assert_same_rows(result_df, [("C", None), ("P", "1"), ("", "")])


def test_all_blank_suffix_becomes_column_only_with_placeholder_row(spark):
    assert table(spark, {"a": [{"n": "", "m": "v"}]}).columns == ["m"]
    assert table(spark, {"a": [{"n": "", "m": "v"}]}, {}).columns == ["n", "m"]


def test_index_format_seen_later_in_collection_takes_precedence(spark):
    df = table(
        spark,
        {"m_01_h": "first"},
        {"m_1_h": "wins", "m_01_h": "loses"},
        {"m_1_h": "", "m_01_h": "stays"},
    )
    assert_same_rows(df, [("first",), ("wins",), ("stays",)])


def test_fixed_layout_ignores_unknown_columns_and_resolves_index_collisions_per_document(
    spark,
):
    fixed_layout = layout.Layout(["_id"], {"m": ["h"]})
    flat_df = flatten.flatten_documents(
        documents(spark, {"m_01_h": "z", "m_1_h": "a"}, {"_id": 2, "m_0_x": 1, "k": 1})
    )
    result_df = denormalize.denormalize_with_layout(flat_df, fixed_layout)
    assert_same_rows(result_df, [(1, "m", 1, None, "a"), (2, "m", -1, "2", "")])


def test_overflowing_index_still_produces_row(spark):
    assert_same_rows(
        table(spark, {"k": {"9" * 30: {"v": 1}, "9" * 31: {"v": 2}}}), [("1",), ("2",)]
    )


def test_wide_collection_with_edge_case_keys(spark):
    rng = random.Random(8)
    keys = [f"{key}{letter}" for key in EDGE_CASE_KEYS for letter in "xX"] + [""]

    def make_record():
        return {
            key: rng.choice([*EDGE_CASE_VALUES, '"\\\x00🚜'])
            for key in rng.sample(keys, 25)
        }

    docs = [
        make_record() | {"list": [make_record(), make_record()]} for _ in range(10)
    ] + [{}]
    result_df = table(spark, *docs)
    assert_same_rows(
        result_df,
        brute_force.project(brute_force.export(docs, "nested"), result_df.columns),
    )


def test_explodes_large_array(spark):
    result_df = table(spark, {"_id": 1, "a": [{"n": n} for n in range(30_000)]})
    assert_same_rows(result_df, [("1", str(n)) for n in range(30_000)])


def test_column_name_parsing_matches_brute_force(spark):
    rng = random.Random(3)
    names = {
        "".join(rng.choices("a_01\n", weights=(3, 4, 2, 2, 1), k=rng.randint(1, 10)))
        for _ in range(5000)
    }
    parts_expr = f"struct({extract_group('slot')}, {parse_index(extract_index_digits('slot'))}, {extract_suffix('name', 'slot')})"
    df = create_local_df(spark, [(name,) for name in names], "name string").selectExpr(
        "*", f"{extract_slot('name')} slot"
    )
    actual = df.selectExpr("name", f"if(slot = '', NULL, {parts_expr})").collect()
    assert dict(actual) == {name: brute_force.split_name(name) for name in names}


def test_plan_has_no_hash_shuffle_or_inlined_group_names(spark):
    plan = get_physical_plan(table(spark, {"some_list": [{"n": 1}]}))
    assert "hashpartitioning" not in plan
    assert "some_list" not in plan


def test_thousands_of_groups_produce_narrow_table(spark):
    parts = [{f"f{n}": n for n in range(10)}]
    result_df = table(spark, {"_id": 1, "a": [{"parts": parts}] * 2001}, {"_id": 2})
    assert result_df.columns == ["_id", *parts[0]]
    assert_same_rows(result_df, [("1", *"0123456789"), ("2", *[""] * 10)] * 2001)


@pytest.mark.parametrize("width", [20, 21, 500])
def test_preserves_reserved_and_long_keys_at_any_width(spark, width):
    cells = {"_corrupt_record": "kept", "k" * 60_000: "long"} | {
        f"k{n}": str(n) for n in range(width - 2)
    }
    for document in cells, {"list": [cells]}:
        assert [row.asDict() for row in table(spark, document).collect()] == [cells]


def test_layout_counts_groups_and_numbered_columns(spark):
    flat_df = flatten.flatten_documents(
        documents(spark, {"a": [{"n": 1, "b": [{"m": 1}]}, {"n": 2}]}, {"a_01_n": 3})
    )
    actual = layout.find_layouts(flat_df)["c"]
    assert (
        actual.parent_columns,
        actual.suffixes,
        actual.group_count,
        actual.numbered_columns,
    ) == ([], ["n", "m"], 2, 4)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (flatten.cell_rows, brute_force.Dump.flatten_documents),
        (layout.column_layout, brute_force.Dump.flattened_column_layout),
        (layout.group_catalog, brute_force.Dump.numbered_group_catalog),
        (denormalize.denormalized_cells, brute_force.Dump.denormalize_documents),
        (denormalize.fanout, brute_force.Dump.denormalize_fanout),
        (
            denormalize.overwritten_parent_values,
            brute_force.Dump.overwritten_parent_values,
        ),
    ],
)
def test_operators_match_brute_force_on_random_documents(
    spark, random_dump, operator, expected
):
    flat_df = flatten.flatten_documents(
        create_local_df(spark, random_dump, DOCUMENTS_SCHEMA).repartition(5)
    )
    assert_same_rows(operator(flat_df), expected(brute_force.Dump(random_dump)))


def test_child_rows_and_collisions_match_brute_force_on_random_documents(
    spark, random_dump
):
    documents_df = create_local_df(spark, random_dump, DOCUMENTS_SCHEMA)
    reference = brute_force.Dump(random_dump)
    assert_same_rows(flatten.child_rows(documents_df), reference.child_rows_lossless())
    assert_same_rows(
        flatten.name_collisions(documents_df), reference.flatten_name_collisions()
    )
