"""Find near-duplicate embeddings using multi-probe lattice LSH and exact cosine similarity.

1. Identical vectors with the same label are deduplicated into one row with a count.
2. Each vector is hashed to a home cell and probes neighbouring cells in every hash table. Only cell IDs are shuffled
   at this stage, and cells without candidate pairs are dropped before the vectors are joined in.
3. A cell's home vectors are compared with all its members (home and probing). Large cells are split into tiles
   to spread the work across tasks.
4. Each tile emits per-vector link counts and a spanning forest instead of pairs. A pair is counted only in the first
   cell in which it collides, which the tile determines from the two vectors' cell IDs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from docloom.frames import aggregate
from docloom.llm.batches import list_array, to_matrix, iter_sorted_groups
from docloom.llm.components import connected_components, find_component_roots
from docloom.llm.frames import (
    column,
    is_valid_vector,
    salted_join,
    get_shuffle_partitions,
    materialize_to_scratch,
)
from docloom.llm.lattice import LatticeHash
from docloom.sources.storage import temporary_folder

TILE_SIDE = 256

_VECTORS_PER_STEP = 2048
_TILES_PER_BATCH = 256
_SMALLEST_RADIUS = 1e-3


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    hashing: LatticeHash | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same dimension and ``label`` (ignored if ``None``) are linked if their hashes collide and their
    double-precision cosine similarity is at least ``threshold``. The default hashing is tuned to the row count and
    misses fewer than one in a million pairs at the threshold. ``component_id`` is the smallest ID in the component.

    A row has no links if its ID or label is null, or its vector is null, zero or has a null or non-finite
    element; it is kept as a singleton component. Duplicate rows link to each other and get identical results. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0 and up to 1.")
    hashing = hashing or LatticeHash.for_size(embeddings_df.count())
    label_col = column(label) if label else lit(0)
    vectors_df = embeddings_df.select(
        column(key).alias("vec_id"),
        label_col.alias("label"),
        column(vector).alias("vector"),
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector(col("vector"))
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    vectors_df = vectors_df.withColumn("digest", digest)

    with temporary_folder(embeddings_df.sparkSession, "embeddings") as scratch_folder:
        agg_exprs = F.min("vec_id").alias("first_id"), count("*").alias("copies")
        distinct_df = (
            vectors_df.filter(is_valid)
            .groupBy("digest", "label", "vector")
            .agg(*agg_exprs)
        )
        cells_col = arrow_udf(_make_cell_hasher(hashing, threshold), "array<long>")(
            "vector"
        )
        nodes_df = materialize_to_scratch(
            distinct_df.withColumns(
                {"cells": cells_col, "node": monotonically_increasing_id()}
            ),
            scratch_folder,
        )
        compare_tiles = partial(_compare_tiles, hashing, threshold)
        tiles_df = _build_tiles(nodes_df, hashing, tile_side, scratch_folder)
        tile_links_df = materialize_to_scratch(
            tiles_df.mapInArrow(compare_tiles, "node long, links long, root long"),
            scratch_folder,
        )
        link_summary_df = materialize_to_scratch(
            _summarize_vector_links(nodes_df, tile_links_df, scratch_folder)
        )

    result_df = salted_join(
        vectors_df.filter(is_valid).select("vec_id", "digest"),
        link_summary_df,
        ["digest"],
        "left",
    )
    result_df = result_df.unionByName(
        vectors_df.filter(~is_valid), allowMissingColumns=True
    )
    return result_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).selectExpr("*", "vec_id <=> component_id AS kept")


def _summarize_vector_links(
    nodes_df: DataFrame, tile_links_df: DataFrame, scratch_folder: str
) -> DataFrame:
    """Return the link count and component ID of each distinct vector that has near or exact duplicates."""
    components_df = connected_components(
        tile_links_df.select("node", "root"), scratch_folder
    )
    link_counts_df = components_df.join(
        aggregate(tile_links_df, ["node"], "sum(links) AS links"), "node"
    )
    node_stats_df = nodes_df.join(link_counts_df, "node", "left").selectExpr(
        "digest",
        "first_id",
        "copies",
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    node_stats_df = materialize_to_scratch(
        node_stats_df.filter("n_links > 0"), scratch_folder
    )
    component_ids_df = materialize_to_scratch(
        aggregate(
            node_stats_df,
            ["component"],
            "min(first_id) AS component_id",
            "count(*) AS uses",
        ),
        scratch_folder,
    )
    joined_df = salted_join(node_stats_df, component_ids_df, ["component"])
    return joined_df.selectExpr("digest", "n_links", "component_id", "copies AS uses")


def _make_cell_hasher(
    hashing: LatticeHash, threshold: float
) -> Callable[[pa.Array], pa.Array]:
    radius = max(math.sqrt(2 - 2 * threshold), _SMALLEST_RADIUS)

    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), hashing.tables, 1 + hashing.probes), np.int64)
        dimensions = pc.list_value_length(vectors).to_numpy()
        for dimension in np.unique(dimensions):
            for batch_indices in map(
                np.array,
                batched(np.flatnonzero(dimensions == dimension), _VECTORS_PER_STEP),
            ):
                cells[batch_indices] = hashing.cells(
                    _normalize_vectors(vectors.take(batch_indices)), radius
                )
        return list_array(np.arange(len(vectors) + 1) * cells[0].size, cells.ravel())

    return compute_cell_ids


def _build_tiles(
    nodes_df: DataFrame, hashing: LatticeHash, tile_side: int, scratch_folder: str
) -> DataFrame:
    """Return each tile's vectors, sorted by tile. Tile ``(row, col)`` pairs a home-vector block with a member block."""
    probes_df = nodes_df.selectExpr(
        "node", "label", "posexplode(cells) AS (place, name)"
    ).selectExpr(
        "node",
        "xxhash64(label, name) AS cell",
        f"place DIV {1 + hashing.probes} AS table",
        f"place % {1 + hashing.probes} = 0 AS resides",
    )
    cell_sizes_df = probes_df.groupBy("cell").agg(
        count_if("resides").alias("residents"), count("*").alias("members")
    )
    candidate_cells_df = cell_sizes_df.filter(
        "residents > 0 AND members > 1"
    ).selectExpr(
        "cell",
        f"ceil(residents / {tile_side}) AS rows",
        f"ceil(members / {tile_side}) AS cols",
        "members AS uses",
    )
    blocks_df = salted_join(
        probes_df, materialize_to_scratch(candidate_cells_df, scratch_folder), ["cell"]
    ).selectExpr(
        "*",
        "if(resides, pmod(xxhash64(node), rows), -1) AS own_row",
        "pmod(xxhash64(node), cols) AS own_col",
    )
    member_tiles_expr = "transform(sequence(0, rows - 1), row -> row * cols + own_col)"
    home_tiles_expr = (
        "if(resides, sequence(own_row * cols, own_row * cols + cols - 1), array())"
    )
    tile_assignments_df = blocks_df.selectExpr(
        "*", f"explode(array_union({member_tiles_expr}, {home_tiles_expr})) AS tile"
    ).selectExpr(
        "node",
        "cell",
        "table",
        "tile",
        "tile DIV cols = own_row AS is_resident",
        "tile % cols = own_col AS is_member",
    )
    tile_vectors_df = tile_assignments_df.join(
        nodes_df.select("node", "vector", "cells", "copies"), "node"
    )
    return tile_vectors_df.repartition(
        get_shuffle_partitions(nodes_df), "cell", "tile"
    ).sortWithinPartitions("cell", "tile")


def _compare_tiles(
    hashing: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_results = (
        _compare_tile(hashing, threshold, tile)
        for tile in iter_sorted_groups(batches, ["cell", "tile"])
    )
    for result_batch in batched(filter(None, tile_results), _TILES_PER_BATCH):
        yield pa.record_batch(
            [np.concatenate(column_chunks) for column_chunks in zip(*result_batch)],
            ["node", "links", "root"],
        )


def _compare_tile(
    hashing: LatticeHash, threshold: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, ...] | None:
    """Return the node ID, linked row count and local root of each vector with links first found in this tile."""
    unit_vectors = _normalize_vectors(tile["vector"])
    home_rows = np.flatnonzero(tile["is_resident"])
    member_rows = np.flatnonzero(tile["is_member"])
    is_similar = (
        unit_vectors[home_rows] @ unit_vectors[member_rows].T >= threshold
    ) & (home_rows[:, None] != member_rows)
    if not is_similar.any():
        return None
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    cells = to_matrix(tile["cells"], np.int64).reshape(len(tile), hashing.tables, -1)
    left, right = (
        rows[indices]
        for rows, indices in zip((home_rows, member_rows), np.nonzero(is_similar))
    )
    left, right = _deduplicate_candidate_pairs(
        cells, tile["table"][0].as_py(), nodes, left, right
    )
    link_counts = np.bincount(
        np.append(left, right),
        np.append(copy_counts[right], copy_counts[left]),
        len(tile),
    ).astype(np.int64)
    roots = nodes[find_component_roots(len(tile), left, right)]
    return nodes[link_counts > 0], link_counts[link_counts > 0], roots[link_counts > 0]


def _deduplicate_candidate_pairs(
    cells: np.ndarray,
    current_table: int,
    nodes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier hash table. For mutual probes, keep the pair with the smaller left node."""

    def probes_home_cell(
        table: int, query_rows: np.ndarray, target_rows: np.ndarray
    ) -> np.ndarray:
        return (cells[query_rows, table] == cells[target_rows, table, :1]).any(axis=1)

    for earlier_table in range(current_table):
        is_new = ~(
            probes_home_cell(earlier_table, right, left)
            | probes_home_cell(earlier_table, left, right)
        )
        left, right = left[is_new], right[is_new]
    is_canonical = (nodes[left] < nodes[right]) | ~probes_home_cell(
        current_table, left, right
    )
    return left[is_canonical], right[is_canonical]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize the vectors, dividing by the largest absolute value first to avoid overflow and underflow."""
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
