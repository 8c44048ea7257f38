"""Exact k-nearest-neighbour search using a block matrix join on int8-quantized vectors.

Queries and corpus rows are hash-partitioned into blocks, and each (query block, row block) pair is processed in one
task. For each tile, the product of the int8 codes approximates every distance with a known error bound: by the triangle
inequality, the error is at most the sum of the two vectors' quantization errors. A pair is pruned if its lower bound
exceeds the query's k-th smallest upper bound. The remaining candidates are rescored on the original vectors and pushed
onto a per-query heap, and a final step merges the heaps of all blocks. Since the bounds always hold, recall is 1.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from docloom.llm.batches import to_matrix
from docloom.llm.frames import column, is_valid_vector

BLOCK_ROWS = 32_768
TILE_QUERIES, TILE_ROWS = 256, 2048

_INT8_LIMIT = 127
_PAIRS_PER_STEP = 8192
_MAX_TASKS = 100_000
_COGROUP_KEYS = ("dimensions", "query_block", "row_block")

# Margin for floating-point error in the expanded squared distance formula, relative to the vector norms.
_ROUNDING_MARGIN = 1e-6

_BLOCK_TOP_K_SCHEMA = (
    "query_id long, query_hash long, scores array<double>, vec_ids array<long>"
)


class Quantized(NamedTuple):
    """Quantized vectors: int8 ``codes``, per-vector scale ``step``, dequantized squared ``norm``, ``error`` bound."""

    codes: np.ndarray
    step: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantized":
        max_abs = np.abs(vectors).max(axis=1)
        codes = np.rint(vectors / max_abs[:, None] * _INT8_LIMIT).astype(np.int8)
        step = max_abs / _INT8_LIMIT
        dequantized = codes * step[:, None]
        norm = np.square(dequantized).sum(axis=1)
        return cls(
            codes,
            step,
            norm,
            np.linalg.norm(vectors - dequantized, axis=1)
            + _ROUNDING_MARGIN * np.sqrt(norm),
        )

    def part(self, rows: slice) -> "Quantized":
        return Quantized(*(field[rows] for field in self))


def distance_bounds(
    queries: Quantized, rows: Quantized
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance between each query and each row."""
    # BLAS has no integer matmul, but floats represent these sums exactly as long as they stay below 2**24 or 2**53.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * _INT8_LIMIT**2 < 1 << 24 else np.float64
    )
    products = queries.codes.astype(exact_dtype) @ rows.codes.astype(exact_dtype).T
    squared_distance = (
        queries.norm[:, None]
        + rows.norm
        - products * np.outer(2 * queries.step, rows.step)
    )
    distance = np.sqrt(np.maximum(squared_distance, 0))
    error = queries.error[:, None] + rows.error
    return distance - error, distance + error


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest rows by Euclidean distance as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id, and ``exclude_own`` excludes rows with the same id as the query. A query with
    fewer than ``k`` candidates returns all of them. Only vectors of the same dimension are compared.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are filtered out.
    Queries are deduplicated, while each duplicate corpus row is a separate candidate. Other columns are ignored, and
    the result is empty if either input is empty. Each task holds about ``block_rows`` vectors from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select(
            column(key).cast("long").alias("id"), column(vector).alias("vector")
        )
        return vectors.filter(col("id").isNotNull() & is_valid_vector(col("vector")))

    query_blocks = max(1, math.ceil(queries.count() / block_rows))
    row_count = corpus.count()
    min_row_blocks = min(
        corpus.sparkSession.sparkContext.defaultParallelism // query_blocks,
        row_count // TILE_ROWS,
    )
    row_blocks = max(1, math.ceil(row_count / block_rows), min_row_blocks)

    def group_by_block(
        df: DataFrame, block_expr: str, replicate_expr: str
    ) -> GroupedData:
        replicated = df.selectExpr(
            "*", "size(vector) AS dimensions", block_expr, replicate_expr
        )
        return replicated.repartition(
            min(query_blocks * row_blocks, _MAX_TASKS), *_COGROUP_KEYS
        ).groupBy(*_COGROUP_KEYS)

    grouped_queries = group_by_block(
        select_valid_vectors(queries)
        .distinct()
        .withColumn("hash", xxhash64("id", "vector")),
        f"int(pmod(hash, {query_blocks})) AS query_block",
        f"explode(sequence(0, {row_blocks - 1})) AS row_block",
    )
    # Hash the input partition id too: it is stable across retries and spreads even identical rows over the blocks.
    grouped_corpus = group_by_block(
        select_valid_vectors(corpus).withColumn(
            "hash", xxhash64("id", "vector", spark_partition_id())
        ),
        f"int(pmod(hash, {row_blocks})) AS row_block",
        f"explode(sequence(0, {query_blocks - 1})) AS query_block",
    )
    block_top_k = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        partial(_search_block, k, exclude_own), _BLOCK_TOP_K_SCHEMA
    )
    by_query = block_top_k.repartition("query_hash").sortWithinPartitions(
        "query_hash", "query_id"
    )
    merged = by_query.mapInArrow(partial(_merge_blocks, k), _BLOCK_TOP_K_SCHEMA)
    ranked = merged.selectExpr(
        "query_id", "scores", "posexplode(vec_ids) AS (place, vec_id)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
    )


def _search_block(
    k: int, exclude_own: bool, queries: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return the top-k rows per query for one block pair. Each query's heap has its farthest neighbour at the root."""
    if not len(queries) or not len(rows):
        return pa.table(_build_top_k_batch([], [], []))
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    row_vectors = to_matrix(rows["vector"])
    query_codes = Quantized.of(query_vectors)
    row_codes = Quantized.of(row_vectors)
    heaps = [[] for _ in query_ids]
    kth_best = np.full(len(queries), np.inf)
    for query_start in range(0, len(queries), TILE_QUERIES):
        query_tile = slice(query_start, query_start + TILE_QUERIES)
        for row_start in range(0, len(rows), TILE_ROWS):
            row_tile = slice(row_start, row_start + TILE_ROWS)
            excluded = (query_ids[query_tile, None] == row_ids[row_tile]) & exclude_own
            query_idx, row_idx = _prune_candidates(
                query_codes.part(query_tile),
                row_codes.part(row_tile),
                excluded,
                kth_best[query_tile],
                k,
            )
            query_idx = query_idx + query_start
            row_idx = row_idx + row_start
            distances = _compute_distances(
                query_vectors, query_idx, row_vectors, row_idx
            )
            for pair in _select_top_k_per_query(
                query_idx, distances, row_ids[row_idx], k
            ):
                heap, entry = heaps[query_idx[pair]], (
                    -float(distances[pair]),
                    -int(row_ids[row_idx[pair]]),
                )
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
                if len(heap) == k:
                    kth_best[query_idx[pair]] = -heap[0][0]
    top_k = [sorted((-score, -vec_id) for score, vec_id in heap) for heap in heaps]
    return pa.table(_build_top_k_batch(query_ids, queries["hash"].to_numpy(), top_k))


def _prune_candidates(
    queries: Quantized,
    rows: Quantized,
    excluded: np.ndarray,
    kth_best: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices in a tile that the bounds can't prune. An overflowed bound prunes nothing."""
    lower, upper = distance_bounds(queries, rows)
    if upper.shape[1] >= k:
        upper[excluded] = np.inf
        kth_best = np.fmin(kth_best, np.partition(upper, k - 1, axis=1)[:, k - 1])
    return np.nonzero(~(excluded | (lower > kth_best[:, None])))


def _compute_distances(
    queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_STEP):
        pairs = slice(start, start + _PAIRS_PER_STEP)
        distances[pairs] = np.linalg.norm(
            queries[query_idx[pairs]] - rows[row_idx[pairs]], axis=1
        )
    return distances


def _select_top_k_per_query(
    query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs, to limit heap operations when many vectors are identical."""
    order = np.lexsort((ids, distances, query_idx))
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def _merge_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_by_query() -> Iterator[tuple]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for query_key, group in groupby(blocks, itemgetter("query_id", "query_hash")):
            yield *query_key, heapq.nsmallest(
                k,
                (pair for row in group for pair in zip(row["scores"], row["vec_ids"])),
            )

    for chunk in batched(merge_by_query(), TILE_QUERIES):
        yield _build_top_k_batch(*zip(*chunk))


def _build_top_k_batch(
    query_ids: Sequence[int], query_hashes: Sequence[int], top_k: Sequence[list[tuple]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "query_hash": pa.array(query_hashes, pa.int64()),
            "scores": pa.array(
                [[score for score, _ in pairs] for pairs in top_k],
                pa.list_(pa.float64()),
            ),
            "vec_ids": pa.array(
                [[vec_id for _, vec_id in pairs] for pairs in top_k],
                pa.list_(pa.int64()),
            ),
        }
    )
