"""Tests for lattice hashing and embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pytest

from docloom.frames import create_local_df
from docloom.llm.embedding_dedup import find_embedding_duplicates
from docloom.llm.lattice import ROOTS, LatticeHash, nearest_lattice_points
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    INVALID_VECTORS,
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    add_colliding_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Generate random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_bucket_collisions(hasher, left_vectors, right_vectors):
    """Return whether each vector pair collides in each hash table."""
    left, right = (
        hasher.cells(vectors, radius=0.2) for vectors in (left_vectors, right_vectors)
    )
    return ((left == right[:, :, :1]) | (right == left[:, :, :1])).any(axis=2)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, degree, component[n], component[n] == n)
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (5000, 8))
    lattice_points = nearest_lattice_points(points)
    assert len(ROOTS) == 240
    assert np.isin((lattice_points % 1).sum(axis=1), (0, 4)).all()
    assert not (lattice_points.sum(axis=1) % 2).any()
    assert ((points - lattice_points) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize(
    ("dimensions", "size"), [(64, 1), (384, 1), (64, 10**8), (64, 10**11)]
)
def test_pairs_at_threshold_collide_and_orthogonal_pairs_rarely_do(dimensions, size):
    rng = np.random.default_rng(2)
    hasher = LatticeHash.for_size(size)
    vectors = normalize_vectors(rng.normal(size=(2000, dimensions)))
    collisions = find_bucket_collisions(
        hasher, vectors, make_vectors_at_cosine(rng, vectors, 0.98)
    )
    assert collisions.any(axis=1).all()
    assert np.prod(1 - collisions.mean(axis=0)) < 1e-6
    assert (
        find_bucket_collisions(
            hasher, vectors, make_vectors_at_cosine(rng, vectors, 0)
        ).sum()
        <= 2
    )


@pytest.mark.parametrize("tile_side", [1024, 16])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, tile_side):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.normal(size=(200, 64)))
    chain = [centres[0]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    cluster = make_vectors_at_cosine(rng, np.tile(centres[1], (120, 1)), 0.99)
    above_threshold = make_vectors_at_cosine(rng, centres[2:40], 0.981)
    below_threshold = make_vectors_at_cosine(rng, centres[40:80], 0.979)
    vectors = [
        *centres,
        *chain,
        *cluster,
        *cluster[:5],
        *above_threshold * 1e20,
        *below_threshold,
        *[cluster[0]] * 200,
    ]
    rows = [
        (int(n), vector.tolist(), int(n % 9 == 0))
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    assert_same_rows(
        find_embedding_duplicates(
            create_local_df(spark, rows, EMBEDDINGS_SCHEMA), tile_side=tile_side
        ),
        brute_force_dedup(rows),
    )


def test_edge_case_rows_stay_unmatched_and_duplicate_rows_match(spark):
    unmatched = [(10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    unmatched += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [(2, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (1, [2.0, 4.01], 1)]
    result_df = find_embedding_duplicates(
        add_colliding_columns(
            create_local_df(spark, unmatched + duplicates, EMBEDDINGS_SCHEMA),
            "n_links",
            "kept",
        )
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched] + [
        (2, 2, 1, False),
        (2, 2, 1, False),
        (1, 2, 1, True),
    ]
    assert_same_rows(result_df, expected)


def test_compares_all_vectors_without_label_column(spark):
    df = create_local_df(
        spark, [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], None)], EMBEDDINGS_SCHEMA
    )
    assert_same_rows(
        find_embedding_duplicates(df, label=None), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(
        create_local_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
