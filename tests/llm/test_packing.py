"""Tests for sequence packing against sequential deficit round-robin and direct tokenizer output."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from docloom.llm import packing, tokens
from docloom.llm.packing import assemble_sequences, pack_documents
from docloom.llm.queries import word_vocabulary
from docloom.llm.round_robin import CREDITS_PER_TOKEN, Turns, compute_quanta
from docloom.llm.tokens import Vocabulary, token_ids
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    make_random_text,
    make_documents,
    add_colliding_columns,
)


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def simulate_deficit_round_robin(lengths, weights, window):
    """Return the queue index of each output token, using one deficit counter per queue."""
    remaining = list(lengths)
    deficits = [0] * len(lengths)
    output = []
    while any(remaining):
        for queue, quantum in enumerate(
            compute_quanta(weights, [count > 0 for count in remaining], window)
        ):
            deficits[queue] += quantum
            num_tokens = min(remaining[queue], deficits[queue] // CREDITS_PER_TOKEN)
            deficits[queue] -= num_tokens * CREDITS_PER_TOKEN
            remaining[queue] -= num_tokens
            output += [queue] * num_tokens
    return output


def assert_contiguous(pieces, window):
    global_offset = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, window)
        assert 0 < piece.length <= window - piece.offset
        global_offset += piece.length


def count_tokens_by_sequence(pieces):
    counts = defaultdict(Counter)
    for piece in pieces:
        counts[piece.sequence_id][piece.source] += piece.length
    return [counts[sequence_id] for sequence_id in range(len(counts))]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    return [
        (
            doc_id,
            make_random_text(rng, rng.randrange(90)),
            "en",
            rng.choice(["a", "a", "a", "b", "b", None]),
        )
        for doc_id in range(300)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 90), st.sampled_from([0.01, 0.3, 1, 2, 7])),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 20),
    st.integers(1, 40),
)
def test_chunked_scheduling_matches_sequential_round_robin(queues, window, chunk_size):
    lengths, weights = zip(*queues)
    schedule = Turns.of(lengths, weights, window)
    output = [None] * sum(lengths)
    for queue, length in enumerate(lengths):
        for start in range(0, length, chunk_size):
            end = min(length, start + chunk_size)
            starts, output_offsets = schedule.runs(queue, start, end)
            for offset, size in zip(output_offsets, np.diff(starts, append=end)):
                assert 0 < size <= window
                output[offset : offset + size] = [queue] * size
    assert output == simulate_deficit_round_robin(lengths, weights, window)


@pytest.mark.parametrize("remembered", [10, tokens.REMEMBERED_WORDS])
def test_per_word_encoding_matches_tokenizer(spark, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 200)
    rng = random.Random(5)
    fragments = [
        *" \t\n\r\v\f\x1c\x85\xa0 \x00'.,7aÉΣİß中🚜́",
        "'s",
        "'ll",
        "The",
        "<|endoftext|>",
        "<|start",
    ]
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ] + [None, "a\x01b \x01"]
    vocabulary = word_vocabulary()
    rows = (
        make_documents(spark, *samples)
        .select(token_ids(spark, col("text"), vocabulary, np.dtype("<u2")))
        .collect()
    )
    encode = make_encoder(vocabulary)
    assert [np.frombuffer(ids, "<u2").tolist() for (ids,) in rows] == [
        encode(text) for text in samples
    ]


def test_windows_match_corpus_mixture_with_bounded_cumulative_error(spark, corpus):
    pieces = pack_documents(
        documents(spark, corpus), word_vocabulary(), window=50
    ).collect()
    assert_contiguous(pieces, 50)
    window_counts = count_tokens_by_sequence(pieces)
    totals = sum(window_counts, Counter())
    for source, total in totals.items():
        errors = np.array(
            [
                counts[source] - 50 * total / totals.total()
                for counts in window_counts[:-1]
            ]
        )
        assert np.abs(errors).max() < 2
        assert np.abs(errors.cumsum()).max() < 2


def test_explicit_weights_are_renormalized_when_source_is_exhausted(spark, corpus):
    packed_df = pack_documents(
        documents(spark, corpus),
        word_vocabulary(),
        window=64,
        weights={None: 4, "a": 3},
    )
    window_counts = count_tokens_by_sequence(packed_df.collect())
    mixtures = Counter(
        (counts[None], counts["a"], counts["b"]) for counts in window_counts
    )
    assert [mixture for mixture, frequency in mixtures.items() if frequency > 2] == [
        (32, 24, 8),
        (0, 48, 16),
        (0, 0, 64),
    ]


def test_packing_with_shared_queue_is_contiguous_and_independent_of_partitioning(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    docs = documents(spark, corpus)
    pieces = pack_documents(docs.coalesce(1), word_vocabulary(), window=32).collect()
    assert_contiguous(pieces, 32)
    assert_same_rows(
        pack_documents(docs.repartition(7), word_vocabulary(), window=32), pieces
    )


@pytest.mark.parametrize(
    "load",
    [word_vocabulary, lambda: Vocabulary.from_file("byte_bpe_50k.json", end_id=70_000)],
    ids=["words", "bytes"],
)
def test_edge_case_documents_round_trip_through_packing(spark, load):
    rows, vocabulary = make_edge_case_rows(), load()
    pieces = pack_documents(
        add_colliding_columns(documents(spark, rows)), vocabulary, window=128
    ).collect()
    assert_contiguous(pieces, 128)
    reconstructed, pending_by_source = [], {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = pending_by_source.setdefault(piece.source, [])
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        if len(ids) == piece.doc_tokens:
            reconstructed.append(
                (piece.doc_id, piece.source, pending_by_source.pop(piece.source))
            )
    encode = make_encoder(vocabulary)
    assert not pending_by_source
    assert_same_rows(
        reconstructed,
        [(doc_id, source, encode(text)) for doc_id, text, _, source in rows],
    )


def test_assembles_sequences_and_pads_only_the_last(spark):
    vocabulary = replace(word_vocabulary(), end_id=9)
    a, b, c, d, e, _ = make_encoder(vocabulary)("a b c d e")
    packed_df = pack_documents(
        documents(spark, [(1, "a b c d e", "en", "x")] * 2), vocabulary, window=5
    )
    assert_same_rows(
        assemble_sequences(packed_df, window=5, pad_id=-1),
        [
            (0, [a, b, c, d, e], 5, [0]),
            (1, [9, a, b, c, d], 5, [0, 1]),
            (2, [e, 9, -1, -1, -1], 2, [0]),
        ],
    )


def test_handles_empty_input_and_rejects_non_positive_weights(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), word_vocabulary())
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), word_vocabulary(), weights={"a": 0})
