"""Tests for the block matrix nearest-neighbour join against a brute-force search."""

import math

import numpy as np
import pytest

from docloom.frames import create_local_df
from docloom.llm import neighbours
from docloom.llm.neighbours import Quantized, distance_bounds, nearest_neighbours
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import INVALID_VECTORS, EMBEDDINGS_SCHEMA, add_colliding_columns


def brute_force_neighbours(rows, query_ids, k):
    vectors = {
        vec_id: np.array(vector, np.float32).astype(np.float64)
        for vec_id, vector, _ in rows
    }
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], candidate), vec_id)
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_distance_bounds_hold_at_any_scale(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.standard_t(2, (80, dimensions)) * 10.0 ** rng.choice(
        [-30, 0, 0, 30], (80, 1)
    )
    vectors[:9] = np.sign(vectors[9])
    quantized = Quantized.of(vectors)
    lower, upper = distance_bounds(quantized, quantized)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert quantized.codes.dtype == np.int8
    assert ((lower <= distances) & (distances <= upper)).all()


def test_distance_bounds_prune_nearly_all_pairs():
    quantized = Quantized.of(np.random.default_rng(2).normal(size=(2000, 64)))
    lower, upper = distance_bounds(quantized.part(slice(50)), quantized)
    assert (lower <= np.sort(upper, axis=1)[:, 9:10]).mean() < 0.02


@pytest.mark.parametrize("block_rows", [neighbours.BLOCK_ROWS, 70])
def test_matches_brute_force_on_clustered_and_duplicate_vectors(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 64)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 16)
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(300, 16)) * rng.uniform(0.1, 10, (300, 1))
    vectors = [
        *base_vectors,
        *base_vectors[0] + rng.normal(0, 1e-4, (100, 16)),
        *[base_vectors[1]] * 200,
    ]
    rows = [
        (int(vec_id), vector.tolist(), None)
        for vec_id, vector in zip(rng.permutation(600), vectors)
    ]
    embeddings_df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, block_rows=block_rows
    )
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "Broadcast" not in get_physical_plan(neighbours_df)
    assert_same_rows(neighbours_df, brute_force_neighbours(rows, range(0, 600, 4), 10))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(10 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)] + [
        (None, [1.0, 1.0], 1),
        (9, [1.0], 1),
    ]
    rows += [(1, [1.0, 1.0], None)] * 2 + [(3, [4.0, 5.0], 1), (2, [5.0, 4.0], 2)]
    embeddings_df = add_colliding_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA), "score", "rank"
    )
    assert_same_rows(
        nearest_neighbours(embeddings_df.filter("NOT vec_id <=> 3"), embeddings_df),
        [
            (1, 1, 2, 5.0),
            (1, 2, 3, 5.0),
            (2, 1, 3, 2**0.5),
            (2, 2, 1, 5.0),
            (2, 3, 1, 5.0),
        ],
    )
    assert_same_rows(
        nearest_neighbours(
            embeddings_df.filter("vec_id = 3"), embeddings_df, 1, exclude_own=False
        ),
        [(3, 1, 3, 0.0)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    embeddings_df = create_local_df(
        spark, [(1, [1.0], 1), (2, [2.0], 1)], EMBEDDINGS_SCHEMA
    )
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df).isEmpty()
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).isEmpty()
