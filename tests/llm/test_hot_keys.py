"""Tests for row-numbering operators on skewed synthetic input, where one hot key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, struct

from docloom.llm.packing import pack_documents
from docloom.llm.queries import word_vocabulary
from docloom.llm.sharding import assign_shards, equal_shard_weights
from docloom.session import clone_session

ROWS = 3000


@pytest.fixture(scope="module")
def session(spark):
    return clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def crowded(session, num_partitions):
    """Create a skewed DataFrame in which every third row has a null ``doc_id`` and all rows share the same text."""
    columns = (
        "id",
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "'the same few words' AS text",
        "'web' AS source",
    )
    return session.range(0, ROWS, 1, num_partitions).selectExpr(*columns)


def collect_and_assert_no_skew(df):
    """Collect the rows, asserting that every partition holds less than a quarter of them."""
    rows = df.select(
        struct("*").alias("row"), spark_partition_id().alias("task")
    ).collect()
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 4
    )
    return [row for row, _ in rows]


def test_hot_key_maps_to_one_shard_and_is_numbered_without_skew(session):
    rows, rerun_rows = (
        collect_and_assert_no_skew(
            assign_shards(crowded(session, num_partitions), equal_shard_weights(4))
        )
        for num_partitions in (2, 5)
    )
    assert sorted(row.id for row in rows) == list(range(ROWS))
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )
    assert {(row.doc_id, row.shard, row.slot) for row in rows} == {
        (row.doc_id, row.shard, row.slot) for row in rerun_rows
    }


def test_packs_all_duplicate_rows_without_skew(session):
    vocabulary = word_vocabulary()
    chunks, rerun_chunks = (
        collect_and_assert_no_skew(
            pack_documents(crowded(session, num_partitions), vocabulary, window=64)
        )
        for num_partitions in (2, 5)
    )
    assert Counter(chunks) == Counter(rerun_chunks)
    first_chunk_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert first_chunk_counts == Counter(n if n % 3 else None for n in range(ROWS))
    token_positions = [
        64 * chunk.sequence_id + chunk.offset + i
        for chunk in chunks
        for i in range(chunk.length)
    ]
    assert sorted(token_positions) == list(range(ROWS * chunks[0].doc_tokens))
