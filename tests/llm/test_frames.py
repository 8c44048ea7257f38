"""Tests for the DataFrame utilities shared by the operators."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, spark_partition_id

from docloom.frames import create_local_df
from docloom.llm.components import connected_components
from docloom.llm.frames import (
    join_lookup,
    join_sparse_lookup,
    add_group_offsets,
    salted_join,
    materialize_to_scratch,
)
from docloom.session import get_checkpoint_root, clone_session
from tests.helpers import assert_same_rows
from tests.llm.helpers import find_connected_components


def test_skewed_group_offsets_are_exact_and_distributed_across_tasks(spark):
    rng = random.Random(2)
    groups = rng.choices(["hot", "a", None], weights=(20, 1, 1), k=3000)
    rows = [(group, rng.getrandbits(64) - 2**63, rng.randrange(9)) for group in groups]
    running_totals, expected = Counter(), []
    for group, sort_key, size in sorted(rows, key=lambda row: row[1]):
        expected.append((group, sort_key, size, running_totals[group]))
        running_totals[group] += size
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = create_local_df(session, rows, "name string, draw long, size long")
    offsets_df = add_group_offsets(df, ["name"], ["draw"], "size", "before")
    assert_same_rows(offsets_df, expected)
    assert (
        max(
            Counter(
                row.task
                for row in offsets_df.withColumn("task", spark_partition_id()).collect()
            ).values()
        )
        < 900
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = clone_session(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "40"}
    )
    skewed_df = session.range(0, 60_000, 1, 20).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = materialize_to_scratch(
        skewed_df.filter("id != 1")
        .groupBy("key")
        .agg(count("*").alias("uses"), F.min("id").alias("first"))
    )
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {row.id: row.first for row in joined} == {
        n: n if n % 3 else 0 for n in range(60_000)
    } | {1: None}
    assert len(joined) == 60_000
    assert max(Counter(row.task for row in joined).values()) < 6000


def test_join_lookup_matches_null_keys_and_replaces_only_same_named_columns(spark):
    df = create_local_df(
        spark,
        [("a", 1, 1), (None, 2, 2), ("c", 3, 3)],
        "name string, value int, _key0 int",
    )
    lookup_df = create_local_df(
        spark, [("a", 10), (None, 20)], "wanted string, value int"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, wanted=col("name")),
        [("a", 10, 1), (None, 20, 2), ("c", None, 3)],
    )


@pytest.mark.parametrize("bits", [1, 256, 1 << 24], ids=["full", "crowded", "sparse"])
def test_join_sparse_lookup_returns_each_row_once_at_any_bitmap_density(
    spark, monkeypatch, bits
):
    monkeypatch.setattr("docloom.llm.frames.SIEVE_BITS", bits)
    keys = [None, 3, 4, *range(-200, 200)]
    lookup = {None: 7} | {n: 10 * n for n in range(-300, 300, 3)}
    df = create_local_df(
        spark,
        [(n, 1, 2, 3) for n in keys],
        "number int, value int, _block0 int, _bits0 int",
    )
    joined_df = join_sparse_lookup(
        df,
        create_local_df(spark, lookup.items(), "wanted long, value int"),
        wanted=col("number"),
    )
    assert_same_rows(joined_df, [(n, lookup.get(n), 2, 3) for n in keys])


def test_materialize_writes_under_checkpoint_root_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    files = materialize_to_scratch(spark.range(3)).inputFiles()
    assert files
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in path for path in files
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, tmp_path, edges_per_task
):
    rng = random.Random(3)
    nodes = [rng.getrandbits(64) - 2**63 for _ in range(1500)]
    edges = [(nodes[n], nodes[n + 1]) for n in range(499)] + [
        (nodes[500], node) for node in nodes[501:900]
    ]
    edges += [tuple(rng.sample(nodes[900:], 2)) for _ in range(300)]
    edges_df = create_local_df(spark, [*edges, *edges[:9], (5, 5)], "a long, b long")
    actual = dict(
        connected_components(edges_df, str(tmp_path), edges_per_task).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([], []),
        ([(4, 4), (None, 1)], []),
        ([(1, 2)], [{1, 2}]),
        ([(1, 2), (2, 1), (8, 9)], [{1, 2}, {8, 9}]),
    ],
)
def test_connected_components_of_trivial_graphs(spark, tmp_path, edges, expected):
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), str(tmp_path)
    )
    groups = (
        components_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in groups) == list(map(sorted, expected))
    assert all(row.component in row.nodes for row in groups)
