"""Tests for relationship inference, metadata persistence and graph traversal. Corrupt files are synthetic."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docloom.frames import create_local_df
from docloom.jobs import relate
from docloom.operators import diagram, graphs, relationships
from tests import brute_force
from tests.helpers import assert_same_rows, get_physical_plan

A, B, C = "a" * 24, "B" * 24, "0" * 24


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def found(tables, **options):
    candidates = relationships.collect_candidate_ids(
        relationships.classify_column_roles(tables)
    )
    return [
        edge[:5]
        for edge in relationships.find_relationships(tables, candidates, **options)
    ]


def test_foreign_key_requires_strict_majority_of_id_values(spark):
    data = {
        "_id": [A, B, C, A],
        "half": [A, B, "", "None"],
        "most": [A, B, f"{A}\n", None],
        "xRef": [None] * 4,
    }
    roles_df = relationships.classify_column_roles({"t": table(spark, **data)})
    assert_same_rows(
        roles_df.select("column_name", "id_like_cells", "characteristics"),
        [
            ("_id", 4, "Primary Key, Reference Field"),
            ("half", 2, "Regular Field"),
            ("most", 2, "Foreign Key"),
            ("xRef", 0, "Reference Field"),
        ],
    )


def test_empty_string_matches_as_common_field_but_not_foreign_key(spark):
    tables = {
        "a": table(spark, x_id=[""], Name=[""], k=[None]),
        "b": table(spark, _id=[""], name=[""], k=[None]),
    }
    assert found(tables) == [("a", "Name", "b", "name", "common_field")]


def test_foreign_keys_to_earlier_tables_require_both_directions(spark):
    tables = {
        "parents": table(spark, _id=["1"]),
        "children": table(spark, _id=["2"], parentId=["1"]),
    }
    assert found(tables) == []
    assert found(tables, both_directions=True) == [
        ("children", "parentId", "parents", "_id", "foreign_key")
    ]


def test_reference_is_orphaned_only_if_missing_from_all_target_tables(spark):
    tables = {
        "cars": table(spark, owner_id=["u", "f", "f", "gone", "gone", "", None]),
        "users": table(spark, _id=["u"]),
        "firms": table(spark, _id=["f"]),
    }
    orphans_df = relationships.find_orphaned_references(
        tables, relationships.find_relationships(tables, {0})
    )
    assert_same_rows(orphans_df, [("cars", "owner_id", "firms, users", "gone", 2)])


def test_finds_relationships_when_column_count_exceeds_bitmask_width(spark):
    rng = random.Random(2)
    names = ["_id", *(f"k{n}" for n in range(40)), *(f"r{n}_id" for n in range(15))]
    data = {
        t: {name: [str(rng.randrange(12)) for _ in range(3)] for name in names}
        for t in "abc"
    }
    rows = {
        t: [dict(zip(names, row)) for row in zip(*columns.values())]
        for t, columns in data.items()
    }
    tables = {t: table(spark, **columns) for t, columns in data.items()}
    assert_same_rows(
        found(tables), [edge[:5] for edge in brute_force.relationships(rows)]
    )


def test_computes_join_cardinality_without_materializing_join(spark):
    df = spark.range(2_000_000).selectExpr("'same' AS status")
    overlap_df = relationships.compute_common_field_overlap({"a": df, "b": df})
    assert "SortMergeJoin" not in get_physical_plan(overlap_df)
    assert_same_rows(overlap_df, [("a", "b", "status", 1, 1, 1, 4 * 10**12)])


def test_foreign_key_probe_finds_values_near_end_of_table(spark):
    df = spark.range(5000).selectExpr(
        "lpad(id, 4, '0') AS _id", "if(id < 4990, '', string(id)) AS owner_id"
    )
    tables = {"a": df, "b": table(spark, _id=["", "4990", "4998", "4998", "4999"])}
    assert_same_rows(
        relationships.probe_foreign_keys(tables),
        [("a", "_id", "b", 10, 0, False), ("a", "owner_id", "b", 10, 2, True)],
    )


def test_metadata_and_diagram_are_saved_overwritten_and_loaded(spark, tmp_path, caplog):
    pq.write_table(
        pa.table({"owner": [A], "_id": ["1"], "n": [1], "N": [None]}),
        tmp_path / "orders.parquet",
    )
    pq.write_table(pa.table({"_id": [A, None]}), tmp_path / "all users.parquet")
    (tmp_path / "broken.parquet").write_text("not Parquet")
    paths = [f"{tmp_path}/{name}.parquet" for name in ("orders", "broken", "all users")]
    folder = tmp_path / "meta"

    relate.infer_file_relationships(spark, paths[:1], str(folder))
    relate.infer_file_relationships(spark, paths, str(folder))
    assert "broken.parquet" in caplog.text
    metadata = json.loads((folder / relate.METADATA_FILE).read_text())
    assert metadata["selected_files"] == ["orders", "all users"]
    assert list(metadata["summary"].values()) == [2, 1, 1, 0]
    (key,) = metadata["tables"]["all users"]["columns"]
    assert (
        key["type"],
        key["is_primary_key"],
        key["unique_values"],
        key["null_count"],
    ) == ("VARCHAR", True, 1, 1)

    lines = [
        row.line
        for row in relate.regenerate_diagram(spark, str(folder))
        .orderBy("line_no")
        .collect()
    ]
    assert lines[:4] == [
        "erDiagram",
        "    orders {",
        "        VARCHAR _id PK",
        "        VARCHAR owner FK",
    ]
    assert lines[-1] == '    orders ||--o{ all users : "owner -> _id"'
    assert (folder / relate.DIAGRAM_FILE).read_text().splitlines() == lines


@pytest.mark.parametrize(
    "content", [None, b"", b'{"tables": {', b"[1]", b"{}", b"\xff"]
)
def test_regenerate_diagram_returns_none_for_missing_or_invalid_metadata(
    spark, tmp_path, content
):
    if content is not None:
        (tmp_path / relate.METADATA_FILE).write_bytes(content)
    assert relate.regenerate_diagram(spark, str(tmp_path)) is None


def test_returns_no_edges_without_readable_tables(spark, tmp_path):
    assert diagram.edges(
        relate.infer_file_relationships(
            spark, [f"{tmp_path}/absent.parquet"], str(tmp_path)
        )
    ).isEmpty()


def test_join_paths_match_brute_force_on_random_graph(spark):
    rng = random.Random(4)
    edges = [tuple(rng.sample("ABCDEFGHIJabcdefghijklmn", 2)) for _ in range(26)] + [
        ("y", "z"),
        ("z", "y"),
    ]
    paths_df = graphs.find_shortest_join_paths(
        create_local_df(spark, edges, "from_table string, to_table string")
    )
    assert_same_rows(paths_df, brute_force.find_join_paths(edges))


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain_edges = [(n, n - 1) for n in range(1500)]
    cyclic_edges = [(-2, -2), (-3, -4), (-4, -5), (-5, -3), (-6, -5), (-7, -6)]
    nodes_df = create_local_df(
        spark, [*chain_edges, *cyclic_edges, (-9, None)], "id int, parent int"
    )
    expected = (
        [(n, 0, n, False) for n, _ in chain_edges]
        + [(n, None, None, True) for n, _ in cyclic_edges]
        + [(-9, -9, 0, False)]
    )
    assert_same_rows(graphs.find_roots(nodes_df, "id", "parent"), expected)
