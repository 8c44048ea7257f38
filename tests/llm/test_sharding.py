"""Tests for rendezvous hashing: shard assignment, balance and minimal data movement on resharding."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from docloom.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    find_moved_records,
    select_shard,
    write_shards,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    add_colliding_columns,
)

NUM_RECORDS = 90_000


def spark_hash(first, second):
    """Reproduce Spark's xxhash64, which seeds each argument's hash with the previous hash, starting from 42."""
    return xxhash.xxh64_intdigest(second, xxhash.xxh64_intdigest(first, 42))


def pick_rendezvous_shard(key, weights):
    key_hash = spark_hash(bytes(4), str(key).encode()).to_bytes(8, "little")

    def score_shard(shard):
        uniform = (
            (spark_hash(key_hash, shard.to_bytes(4, "little")) >> 12) + 0.5
        ) / 2**52
        return weights[shard] / -math.log(uniform)

    return max(weights, key=score_shard)


def assert_slots_are_contiguous(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def test_assigns_highest_scoring_shard_regardless_of_partitioning(records):
    weights = {0: 1, 1: 2.5, 7: 0.5, 8: 0}
    subset_df = records.filter("doc_id < 3000")
    rows = assign_shards(subset_df, weights).collect()
    assert {row.doc_id: row.shard for row in rows} == {
        doc_id: pick_rendezvous_shard(doc_id, weights) for doc_id in range(3000)
    }
    assert_slots_are_contiguous(rows)
    assert_same_rows(
        assign_shards(
            subset_df.repartition(5).selectExpr("int(doc_id) AS doc_id"), weights
        ),
        rows,
    )


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = dict(
        records.groupBy(select_shard("doc_id", {0: 1, 1: 2, 2: 6})).count().collect()
    )
    assert sizes == pytest.approx({0: 10_000, 1: 20_000, 2: 60_000}, rel=0.03)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (equal_shard_weights(9), "to_shard", 8, 1 / 9),
        (equal_shard_weights(7), "from_shard", 7, 1 / 8),
        (equal_shard_weights(8) | {3: 3}, "to_shard", 3, 3 / 10 - 1 / 8),
    ],
    ids=["grown", "shrunk", "reweighted"],
)
def test_resharding_minimizes_data_movement(records, after, side, shard, share):
    moved_df = find_moved_records(records, equal_shard_weights(8), after)
    assert "Exchange" not in get_physical_plan(moved_df)
    assert dict(moved_df.groupBy(side).count().collect()) == pytest.approx(
        {shard: NUM_RECORDS * share}, rel=0.03
    )


def test_writes_shard_records_in_slot_order(records, tmp_path):
    assigned_df = assign_shards(records.filter("doc_id < 100"), equal_shard_weights(2))
    write_shards(assigned_df, str(tmp_path / "out"), rows_per_part=20)
    files = sorted(tmp_path.glob("out/*/*/*.parquet"))
    written_ids = [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id for row in assigned_df.orderBy("shard", "slot").collect()
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = assign_shards(
        add_colliding_columns(documents(spark, make_edge_case_rows()), "shard", "slot"),
        equal_shard_weights(3),
    ).collect()
    assert_same_rows([row[:4] for row in rows], make_edge_case_rows())
    assert_colliding_columns_preserved(rows)
    assert_slots_are_contiguous(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert assign_shards(documents(spark, []), equal_shard_weights(3)).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}, {0: math.inf}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        select_shard("doc_id", weights)
