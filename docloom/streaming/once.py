"""Exactly-once aggregation of sequence-numbered streaming rows, no matter how late duplicates arrive.

A watermark would drop late rows, and Spark's built-in deduplication keeps a state entry per row indefinitely. Instead,
each row sets one bit in a bitmap table of 64-bit words, merged with bitwise OR. The query itself is stateless.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docloom.frames import aggregate, broadcast_if_small
from docloom.sinks.upsert_table import UpsertTable
from docloom.streaming.runner import Stream

_BITMAP_MERGE_EXPR = "bit_or(seen) AS seen"


def start_deduplicated_upsert(
    stream: Stream,
    df: DataFrame,
    id_columns: Sequence[str],
    table: UpsertTable,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Deduplicate a stream on ``id_columns``, apply ``transform_fn`` to the new rows and upsert the result.

    The ID columns must be longs, and the last one must be an increasing sequence number.

    The bitmap is updated only after a batch's output is committed. Both tables skip versions they already have, so a
    failure between the two writes causes no data loss or duplicates. Version 0 of ``table`` is reserved for the caller.
    """
    *group_columns, sequence_column = id_columns
    bitmap_keys = [*group_columns, "word"]
    schema = ", ".join(f"{name} bigint" for name in (*bitmap_keys, "seen"))
    bitmap_table = UpsertTable(
        stream.spark, f"{stream.folder}/seen", schema, bitmap_keys, [_BITMAP_MERGE_EXPR]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = batch_df = batch_df.selectExpr(
            "*",
            f"shiftright({sequence_column}, 6) AS word",
            f"int({sequence_column} & 63) AS bit",
        )
        if bitmap_table.version() >= 0:
            matched_df = bitmap_table.unmerged().join(
                broadcast_if_small(batch_df.select(bitmap_keys).distinct()),
                bitmap_keys,
                "semi",
            )
            bitmap_df = broadcast_if_small(
                aggregate(matched_df, bitmap_keys, _BITMAP_MERGE_EXPR)
            )
            unseen_df = batch_df.join(bitmap_df, bitmap_keys, "left").filter(
                "getbit(coalesce(seen, 0), bit) = 0"
            )
        table.upsert(
            transform_fn(unseen_df.dropDuplicates(list(id_columns))), batch_id + 1
        )
        bitmap_table.upsert(
            batch_df.selectExpr(*bitmap_keys, "shiftleft(1L, bit) AS seen"),
            batch_id + 1,
        )

    return stream.start(df, write_batch)
