"""Tests for the built-in corpus queries on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docloom.llm import queries, queries_sql
from docloom.llm.sharding import equal_shard_weights
from tests.helpers import assert_same_rows
from tests.llm.helpers import read_sample_table, words_of
from tests.llm.test_embedding_dedup import brute_force_dedup
from tests.llm.test_mixing import assert_mixture, assign_round_robin
from tests.llm.test_packing import assert_contiguous, make_encoder
from tests.llm.test_sharding import assert_slots_are_contiguous, pick_rendezvous_shard
from tests.llm.test_simhash import reference_clusters, reference_simhash
from tests.test_queries_match_sql import assert_matches_sql

# Licence notices in the sample documents, mapped to their licence identifiers.
LICENSE_NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def read_column_by_doc_id(data_dir, column, table="documents"):
    return {row["doc_id"]: row[column] for row in read_sample_table(data_dir, table)}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["repeated_passages", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_packed_pieces_cover_every_token_once(spark, data_dir):
    encode = make_encoder(queries.word_vocabulary())
    tokens_by_doc = {
        doc_id: np.array(encode(text), "<u4")
        for doc_id, text in read_column_by_doc_id(data_dir, "text").items()
    }
    pieces = sorted(queries.packed_pieces(spark, data_dir).collect())
    token_counts = Counter()
    assert_contiguous(pieces, 2048)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_embedding_duplicates(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_table(data_root / "sf0.01", "embeddings")
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, str(data_root / "sf0.01")),
        brute_force_dedup(rows),
    )


def test_held_out_language_accuracy(spark, data_dir):
    rows = queries.document_languages(spark, data_dir).collect()
    labels = read_column_by_doc_id(data_dir, "lang")
    texts = read_column_by_doc_id(data_dir, "text")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in labels
    }
    eval_rows = [
        row for row in rows if row.held_out and labels[row.doc_id] and texts[row.doc_id]
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    labels = read_column_by_doc_id(data_root / "sf0.1", "toxic", "labels")
    rows = (
        queries.document_toxicity(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


@pytest.mark.parametrize(
    "query", [queries.document_languages, queries.document_toxicity]
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query
):
    for table, wrong_labels in {
        "documents": {"lang": "xx", "source": "xx"},
        "labels": {"toxic": 1},
    }.items():
        rows = read_sample_table(data_root / "sf0.001", table)
        rows = [
            row | wrong_labels if is_held_out(row["doc_id"]) else row for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)), query(spark, str(data_root / "sf0.001")).collect()
    )


def test_detects_license_notices(spark, data_dir):
    notices_by_doc = {
        row.doc_id: set(row.notices)
        for row in queries.document_licenses(spark, data_dir).collect()
    }
    for doc_id, text in read_column_by_doc_id(data_dir, "text").items():
        assert {
            LICENSE_NOTICES[line]
            for line in (text or "").split("\n")
            if line in LICENSE_NOTICES
        } <= notices_by_doc[doc_id]
        assert (
            not notices_by_doc[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
    assert set().union(*notices_by_doc.values()) == set(LICENSE_NOTICES.values())


def test_document_shards(spark, data_dir):
    encoded_texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_column_by_doc_id(data_dir, "text").items()
    }
    expected = [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            pick_rendezvous_shard(doc_id, equal_shard_weights(8)),
            pick_rendezvous_shard(doc_id, equal_shard_weights(9)),
        )
        for doc_id, text in encoded_texts.items()
    ]
    shards_df = queries.document_shards(spark, data_dir)
    assert_same_rows(shards_df.drop("slot"), expected)
    assert_slots_are_contiguous(shards_df.collect())


def test_simhash_duplicates(spark, data_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_column_by_doc_id(data_dir, "text").items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in reference_clusters(fingerprints, 2).items()
    ]
    assert_same_rows(queries.simhash_duplicates(spark, data_dir), expected)


def test_source_mixture(spark, data_dir):
    rows = queries.source_mixture(spark, data_dir).collect()
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in read_column_by_doc_id(data_dir, "text").items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    mixture_stats = [
        (row.source, row.size, row.source_size, row.target, row.copies) for row in rows
    ]
    assert_mixture(mixture_stats, assign_round_robin(row.source for row in rows), 3)
