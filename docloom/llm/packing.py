"""Pack documents into training sequences that each match the target source proportions.

1. Each document is tokenized once, and the token ids are materialized.
2. Each source's documents form a queue in seeded random order. A distributed prefix sum assigns their positions.
3. Deficit round-robin interleaves the queues into one stream, which is split into context windows. Each task derives
   its output offsets from the positions alone, including the deficits carried over from earlier windows and partitions.

Token ids are shuffled once, no source is funnelled through a single task, and only the final sequence needs padding.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from docloom.llm.batches import (
    chunk_batches,
    list_array,
    sizes_to_offsets,
    find_run_starts,
)
from docloom.llm.frames import (
    column,
    add_group_offsets,
    rehash_hot_keys,
    materialize_to_scratch,
)
from docloom.llm.round_robin import Turns
from docloom.llm.tokens import Vocabulary, binary_array, token_ids

WINDOW = 2048

# Without explicit weights, this many of the largest sources get a dedicated queue, and the rest share one extra queue.
OWN_QUEUES = 64

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PORTION_BYTES = 1 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    window: int = WINDOW,
    weights: Mapping[str | None, float] | None = None,
    other_weight: float = 1.0,
    text: str = "text",
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Split all documents into pieces that fill sequences of ``window`` tokens.

    Each piece has its document's ``keys``, ``source`` and ``doc_tokens``, its ``start`` and ``length`` in the document,
    its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32 values.

    ``weights`` are the target token proportions by source; unlisted sources share one queue with weight
    ``other_weight``. When a source is exhausted, the others keep their relative proportions. The default targets are
    each source's share of all tokens, which every sequence up to the last can meet.

    A null or empty text yields only the end token, a long text spans multiple sequences, and null is a valid source.
    Every row is packed, even with null or duplicate keys. Rows with the same keys, source and text are adjacent in
    their queue, unless they form a hot key and are rehashed across it. Other columns are ignored. Empty input returns
    no rows. The result is independent of partitioning.
    """
    if window < 1 or not all(
        0 < weight < math.inf for weight in (*(weights or {}).values(), other_weight)
    ):
        raise ValueError("The window and all weights must be positive.")
    id_type = vocabulary.id_type()
    tokenized = docs.select(
        struct(*map(column, keys)).alias("key"),
        column(source).cast("string").alias("source"),
        token_ids(docs.sparkSession, column(text), vocabulary, id_type).alias("ids"),
    )
    size_expr = f"length(ids) DIV {id_type.itemsize} AS doc_tokens"
    hash_expr = f"xxhash64({int(seed)}, key, ids) AS draw"
    tokens = materialize_to_scratch(tokenized.selectExpr("*", size_expr, hash_expr))

    names = _get_largest_sources(tokens) if weights is None else list(weights)
    tokens = tokens.withColumn("queue", _get_queue_index(names))
    tokens_by_queue = dict(tokens.groupBy("queue").sum("doc_tokens").collect())
    queue_lengths = [tokens_by_queue.get(queue, 0) for queue in range(len(names) + 1)]
    turns = Turns.of(
        queue_lengths,
        queue_lengths if weights is None else [*weights.values(), other_weight],
        window,
    )

    tokens = rehash_hot_keys(tokens, "draw", ["source"])
    queued = add_group_offsets(
        tokens, ["queue"], ["draw", "key", "source"], "doc_tokens", "position"
    )
    schema = StructType(
        [*queued.select("key", "source").schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    pieces = queued.mapInArrow(partial(_split_batches, turns, window, id_type), schema)
    return pieces.select("key.*", *schema.names[1:])


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``input_ids`` (padded to ``window``), ``length`` and ``piece_offsets``.

    The offsets mark where attention should be reset, since the pieces come from different documents.
    """

    def pad_sequences(sequences: pa.Array) -> pa.Array:
        ids = np.full((len(sequences), window), pad_id, np.int32)
        for row, sequence in zip(ids, sequences.to_pylist()):
            row[: len(sequence) // 4] = np.frombuffer(sequence, "<u4")
        return list_array(np.arange(len(sequences) + 1) * window, ids.ravel())

    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    concatenated = grouped.selectExpr(
        "*", "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return concatenated.select(
        "sequence_id",
        arrow_udf(pad_sequences, "array<int>")("ids").alias("input_ids"),
        expr("length(ids) DIV 4 AS length"),
        col("pieces.offset").alias("piece_offsets"),
    )


def _get_largest_sources(tokens: DataFrame) -> list[str | None]:
    sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    return [
        row.source
        for row in sizes.orderBy(desc("size"), "source").limit(OWN_QUEUES).collect()
    ]


def _get_queue_index(names: Sequence[str | None]) -> Column:
    """Return the index of each row's source in ``names``, or ``len(names)`` for an unlisted source."""
    cases = [
        when(col("source").eqNullSafe(name), index) for index, name in enumerate(names)
    ]
    return coalesce(*cases, lit(len(names)))


def _split_batches(
    turns: Turns, window: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "ids", _PORTION_BYTES):
        gaps = (
            batch["position"].to_numpy()
            - sizes_to_offsets(batch["doc_tokens"].to_numpy())[:-1]
        )
        bounds = [
            *find_run_starts(batch["queue"].to_numpy(), gaps).tolist(),
            len(batch),
        ]
        yield pa.concat_batches(
            [
                _split_documents(turns, window, id_type, batch[start:end])
                for start, end in pairwise(bounds)
            ]
        )


def _split_documents(
    turns: Turns, window: int, id_type: np.dtype, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Split consecutive documents from one queue at every document, round-robin turn and sequence boundary."""
    positions = docs["position"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    end = positions[-1] + sizes[-1]
    turn_starts, output_starts = turns.runs(docs["queue"][0].as_py(), positions[0], end)
    # A turn is no longer than a window, so at most one sequence begins inside it.
    sequence_starts = turn_starts + -output_starts % window
    sequence_starts = sequence_starts[sequence_starts < np.append(turn_starts[1:], end)]
    starts = np.unique(np.concatenate([positions, turn_starts, sequence_starts]))
    doc_idx = np.searchsorted(positions, starts, "right") - 1
    turn_idx = np.searchsorted(turn_starts, starts, "right") - 1
    sequence_id, offset = np.divmod(
        output_starts[turn_idx] + starts - turn_starts[turn_idx], window
    )
    bounds = np.append(starts, end) - positions[0]
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype("<u4")
    return pa.record_batch(
        {
            "key": docs["key"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": starts - positions[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": binary_array(bounds, ids),
        }
    )
