"""Tests for substring deduplication and its suffix automaton against brute-force implementations."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docloom.llm.automaton import Passages, SuffixAutomaton
from docloom.llm.passages import HOT_ANCHOR_THRESHOLD, route_passages
from docloom.llm.substring_dedup import (
    Sharding,
    deduplicate_substrings,
    remove_repeated_spans,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_documents,
    add_colliding_columns,
    words_of,
)

SMALL_TEXTS = st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=5)


def reference_substring_dedup(texts, window):
    """Yield each text's words, excluding those covered by a previously seen n-gram of `window` words."""
    seen = set()
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_indices.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        yield [word for index, word in enumerate(words) if index not in removed_indices]


def make_passages(texts):
    rows = [
        {"doc": doc_id, "twin": 0, "start": 0, "text": " ".join(text).encode()}
        for doc_id, text in enumerate(texts)
    ]
    return Passages.of(pa.RecordBatch.from_pylist(rows))


def make_overlapping_corpus(rng):
    """Generate exact and near duplicates, texts sharing a passage, near-threshold excerpts and repetitive texts."""
    base_texts = [make_random_text(rng, rng.randint(10, 700)) for _ in range(12)]
    passage = make_random_text(rng, 55)
    near_duplicates = [
        " ".join(
            word if rng.random() > 0.03 else "edit"
            for word in rng.choice(base_texts).split()
        )
        for _ in range(25)
    ]
    texts_with_passage = [
        f"{make_random_text(rng, rng.randrange(30))}\n{passage}\t {make_random_text(rng, rng.randrange(30))}"
        for _ in range(25)
    ]
    excerpts = [" ".join(base_texts[0].split()[n : 2 * n]) for n in range(17, 24)]
    repetitive_texts = [
        "la " * 600,
        "a b c " * 9,
        *(make_random_text(rng, 400, 2) for _ in range(8)),
    ]
    texts = [
        *base_texts,
        *base_texts[:3] * 6,
        *near_duplicates,
        *texts_with_passage,
        *excerpts,
        *repetitive_texts,
    ]
    return rng.sample(texts, len(texts))


@settings(max_examples=300, deadline=None)
@given(SMALL_TEXTS, SMALL_TEXTS)
def test_matching_statistics_return_longest_earlier_match(indexed_texts, query_texts):
    automaton = SuffixAutomaton.from_bytes(
        SuffixAutomaton.of(make_passages(indexed_texts)).to_bytes()
    )
    expected = []
    for doc_id, text in enumerate(indexed_texts + query_texts):
        for end in range(1, len(text) + 1):
            preceding_text = "|".join(
                [
                    *indexed_texts[:doc_id],
                    text[: end - 1] if doc_id < len(indexed_texts) else "",
                ]
            )
            expected.append(
                max(
                    size
                    for size in range(end + 1)
                    if text[end - size : end] in preceding_text
                )
            )
    assert (
        automaton.matching_statistics(
            make_passages(indexed_texts + query_texts)
        ).tolist()
        == expected
    )
    assert len(automaton.link) <= 2 * sum(map(len, indexed_texts))


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (20, Sharding()),
        (20, Sharding(shard_words=900, visitor_words=500, broadcast_bytes=0, crowd=3)),
        (7, Sharding(shard_words=900, broadcast_bytes=60_000, crowd=9)),
        (1, Sharding(shard_words=5000)),
    ],
    ids=["broadcast", "sent to visitors", "both", "single words"],
)
def test_overlapping_corpus_matches_brute_force_regardless_of_sharding(
    spark, window, sharding
):
    texts = make_overlapping_corpus(random.Random(window))
    rows = sorted(
        remove_repeated_spans(
            make_documents(spark, *texts), window, sharding=sharding
        ).collect()
    )
    assert [words_of(row.kept_text) for row in rows] == list(
        reference_substring_dedup(texts, window)
    )
    for row in rows:
        bounds = [bound for span in row.removed_spans for bound in span]
        assert bounds == sorted(set(bounds))
        assert row.n_removed == len(words_of(row.text)) - len(words_of(row.kept_text))


def test_hot_passage_does_not_skew_routing(spark, tmp_path):
    rng = random.Random(1)
    passage = make_random_text(rng, 30)
    docs = make_documents(
        spark,
        *(
            f"{make_random_text(rng, 30, 10**9)} {passage} {make_random_text(rng, 30, 10**9)}"
            for _ in range(500)
        ),
    )
    passages_df = docs.selectExpr(
        "doc_id AS doc", "0L AS twin", "0L AS start", "binary(text) AS text"
    )
    routed_rows = (
        route_passages(passages_df, 20, str(tmp_path))
        .selectExpr("route", "string(text)")
        .distinct()
        .collect()
    )
    assert passage in {text for _, text in routed_rows}
    assert (
        max(Counter(route for route, _ in routed_rows).values()) <= HOT_ANCHOR_THRESHOLD
    )


def test_preserves_whitespace_in_retained_text(spark):
    docs = make_documents(
        spark, "a b c d", " x\ta b\n\nc  y\nb c d", "b\nc\nd", "", None
    )
    assert_same_rows(
        deduplicate_substrings(docs, 3),
        [(0, "a b c d"), (1, " x\ty\n"), (3, ""), (4, None)],
    )


def test_handles_edge_case_rows(spark):
    docs = add_colliding_columns(
        documents(spark, make_edge_case_rows()), "kept_text", "removed_spans"
    )
    rows = remove_repeated_spans(docs).collect()
    assert_colliding_columns_preserved(rows)
    expected_changes = {2: (60, ""), None: (60, "tail")}
    expected = [
        (doc_id, *(text and expected_changes.get(doc_id) or (0, text)))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.n_removed, row.kept_text) for row in rows], expected
    )


def test_keeps_shared_passage_once_across_duplicate_doc_ids(spark):
    docs = documents(spark, [(1, "x a b c", None, None), (1, "a b c y z", None, None)])
    assert sorted(
        row.n_removed for row in remove_repeated_spans(docs, 3).collect()
    ) == [0, 3]


def test_handles_empty_and_duplicate_free_input(spark):
    assert remove_repeated_spans(make_documents(spark)).isEmpty()
    assert_same_rows(
        remove_repeated_spans(make_documents(spark, "a b c d"), 2),
        [(0, "a b c d", [], 0, "a b c d")],
    )
