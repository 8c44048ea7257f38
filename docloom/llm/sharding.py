"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (record, shard) pair is scored by a hash of both, scaled by the shard's weight, and the record is assigned to the
highest-scoring shard. Scores are independent of other shards, so adding a shard only moves records into it, and
removing a shard only moves its own records. Each shard's share of the records is proportional to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from docloom.functions.sql_text import identifier
from docloom.llm.frames import column, add_group_offsets, rehash_hot_keys


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards ``0..num_shards-1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def select_shard(key: str, weights: Mapping[int, float], seed: int = 0) -> Column:
    """Return the highest-scoring shard for each value of the ``key`` column. Shards with weight 0 get no records.

    The key is hashed as a string, so widening the id column's type doesn't change shard assignments.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    score_exprs = []
    for shard, weight in weights.items():
        if weight:
            hash_bits = f"shiftrightunsigned(xxhash64({_key_hash(key, seed)}, {int(shard)}), 12)"
            uniform = f"({hash_bits} + 0.5D) / {2**52}D"
            score_exprs.append(
                f"struct({float(weight)!r}D / -ln({uniform}) AS bid, {int(shard)} AS shard)"
            )
    return expr(f"array_max(array({', '.join(score_exprs)})).shard")


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based position within the shard in seeded random order.

    Records with the same key, including null, go to the same shard, and their relative order is unspecified. Other
    columns of any type are preserved, but existing ``shard`` and ``slot`` columns are replaced. Empty input returns no
    rows. Each shard is numbered in slices and hot keys are spread across them, so neither bottlenecks on a single task.
    """
    sharded = records.select(
        struct("*").alias("record"),
        select_shard(key, weights, seed).alias("shard"),
        expr(_key_hash(key, seed)).alias("draw"),
        column(key).cast("string").alias("key"),
        lit(1).cast("long").alias("size"),
    )
    numbered = add_group_offsets(
        rehash_hot_keys(sharded, "draw"), ["shard"], ["draw", "key"], "size", "slot"
    )
    passthrough_cols = records.drop("shard", "slot").columns
    return numbered.select(
        *(col("record")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def find_moved_records(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the records that move during resharding, with ``from_shard`` and ``to_shard``. Requires no shuffle."""
    shard_cols = {
        "from_shard": select_shard(key, old_weights, seed),
        "to_shard": select_shard(key, new_weights, seed),
    }
    return records.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot."""
    parts = sharded.withColumn("part", expr(f"slot DIV {int(rows_per_part)}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _key_hash(key: str, seed: int) -> str:
    return f"xxhash64({int(seed)}, CAST({identifier(key)} AS STRING))"
