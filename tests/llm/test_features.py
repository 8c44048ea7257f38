"""Tests for feature hashing against exact counts, and for bounded sampling of training data."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docloom.frames import create_local_df
from docloom.llm.features import ngram_counts, word_counts
from docloom.llm.samples import collect_features, sample_texts

TEXTS = [
    "Abc abc, ABCDEF abcdeg!",
    None,
    "",
    "a",
    "größe—ñandú 🚜 x_1 中文",
    "cba abc",
    "!!",
]


@pytest.fixture(
    params=[(24, 1000), (31, 1000), (24, 2)],
    ids=["narrow keys", "wide keys", "tiny blocks"],
)
def bits(request, monkeypatch):
    monkeypatch.setattr("docloom.llm.features._BLOCK", request.param[1])
    return request.param[0]


def assert_same_counts(rows, expected):
    """Assert that counts and pairwise dot products match. Hashing only relabels features, so it preserves both."""
    actual = [
        Counter(dict(zip(row.features, row.values)))
        for row in map(rows.take, np.arange(len(rows))[:, None])
    ]

    def compute_dot_products(counters):
        return [
            [sum(left[key] * right[key] for key in left) for right in counters]
            for left in counters
        ]

    assert [sorted(counter.values()) for counter in actual] == [
        sorted(counter.values()) for counter in expected
    ]
    assert compute_dot_products(actual) == compute_dot_products(expected)


def test_ngrams_do_not_cross_text_boundaries(bits):
    padded = [f" {(text or '').lower()} " for text in TEXTS]
    expected = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in padded
    ]
    assert_same_counts(ngram_counts(pa.array(TEXTS), 3, bits), expected)


def test_word_counts_include_words_and_prefixes(bits):
    tokenized = [re.findall(r"[^\W_]+", (text or "").lower()) for text in TEXTS]
    expected = [
        Counter(words)
        + Counter((word[:n],) for word in words for n in (3, 5) if len(word) >= n)
        for words in tokenized
    ]
    rows, doc_lengths = word_counts(pa.array(TEXTS), (3, 5), bits)
    assert doc_lengths.tolist() == list(map(len, tokenized))
    assert_same_counts(rows, expected)


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark, tmp_path):
    rows = [(f"text {n:05}", "common") for n in range(500)] + [
        ("rare text", "rare")
    ] * 9
    rows += [
        ("x" * 5000, "too long"),
        ("", "empty"),
        (None, "null"),
        ("unlabelled", None),
    ]
    examples_df = create_local_df(spark, rows, "text string, label string")

    def sample_features(df, max_texts):
        sampled = sample_texts(
            df, max_texts, max_bytes=300, seed=0, folder=str(tmp_path)
        )
        return collect_features(sampled, lambda texts: ngram_counts(texts, 2, 16))

    features, labels = sample_features(examples_df, 21)
    assert Counter(labels) == {"common": 19, "rare": 1}
    assert np.array_equal(
        sample_features(examples_df.repartition(3), 21)[0].features, features.features
    )
    assert Counter(sample_features(examples_df, 2000)[1]) == {"common": 29, "rare": 1}
