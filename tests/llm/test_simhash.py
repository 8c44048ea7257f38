"""Tests for SimHash fingerprints and near-duplicate search against brute-force implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from docloom.frames import create_local_df
from docloom.llm.simhash import (
    drop_near_duplicates,
    find_near_fingerprint_pairs,
    simhash_groups,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    find_connected_components,
    make_documents,
    add_colliding_columns,
    words_of,
)


def reference_simhash(text, shingle_size=3):
    """Compute the unsigned SimHash fingerprint one bit at a time."""
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in words_of(text)
    ]
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_clusters(fingerprints, max_distance):
    """Link fingerprints by Hamming distance and map each ID to the smallest ID in its connected component."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 128), (1, 128), (2, 128), (2, 2), (3, 3), (4, 4)]
)
def test_pair_search_matches_brute_force_with_and_without_hot_buckets(
    spark, tmp_path, distance, crowd
):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints_df = create_local_df(
        spark, [(value - 2**63,) for value in set(fingerprints)], "fingerprint long"
    )
    pairs_df = find_near_fingerprint_pairs(
        fingerprints_df, distance, str(tmp_path), crowd
    )
    assert not re.search(
        r"BroadcastHashJoin \[(wildcard|midpoint)", get_physical_plan(pairs_df)
    )
    actual_pairs = {frozenset(pair) for pair in pairs_df.collect()}
    expected_pairs = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert actual_pairs == {
        frozenset((a - 2**63, b - 2**63)) for a, b in expected_pairs
    }


@pytest.mark.parametrize(("width", "distance"), [(3, 2), (1, 3)])
def test_near_duplicate_clusters_match_brute_force(spark, width, distance):
    rng = random.Random(6)
    texts = [make_random_text(rng, 400) for _ in range(10)] + [
        "A b",
        "a\n\tB",
        "a",
        "É b c",
        "é b c",
    ]
    for _ in range(150):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = make_random_text(rng, 1)
        texts.append(" ".join(words))
    rng.shuffle(texts := texts + [texts[0]] * 80)
    fingerprints = {
        doc_id: reference_simhash(text, width) for doc_id, text in enumerate(texts)
    }
    expected = [
        (doc_id, fingerprints[doc_id], component_id, doc_id == component_id)
        for doc_id, component_id in reference_clusters(fingerprints, distance).items()
    ]
    rows = simhash_groups(
        make_documents(spark, *texts), shingle_words=width, max_distance=distance
    ).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id, kept)
            for doc_id, fingerprint, component_id, kept, _ in rows
        ],
        expected,
    )
    assert 10 < sum(row.kept for row in rows) < len(set(fingerprints.values()))


def test_handles_edge_case_rows(spark):
    docs = add_colliding_columns(
        documents(spark, make_edge_case_rows()), "kept", "text_hash"
    )
    rows = simhash_groups(docs, max_distance=0).collect()
    component_ids = [1, 1, 3, 3, 3, 6, 7, 7, 7, -(2**63), None, 3]
    expected = [
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text, *_), component_id in zip(
            make_edge_case_rows(), component_ids, strict=True
        )
    ]
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows],
        expected,
    )
    deduped_rows = drop_near_duplicates(docs, max_distance=0).collect()
    assert_colliding_columns_preserved(deduped_rows)
    assert_same_rows(
        [row[:4] for row in deduped_rows],
        [make_edge_case_rows()[index] for index in (0, 2, 5, 6, 8, 9, 10)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark)).isEmpty()
