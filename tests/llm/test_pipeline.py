"""Tests for the output of each corpus pipeline stage. The injected insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from docloom.frames import create_local_df
from docloom.llm.frames import materialize_to_scratch
from docloom.llm.queries import word_vocabulary
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
    words_of,
)
from tests.llm.test_packing import assert_contiguous, make_encoder
from tests.llm.test_simhash import reference_clusters, reference_simhash
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_toxicity import mixture


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write 500 documents (every fifth toxic, half labelled), followed by duplicates and texts sharing a passage."""
    rng = random.Random(1)
    input_dir = tmp_path_factory.mktemp("tables")
    texts, passage = mixture(rng, 500), make_random_text(rng, 60)
    texts += [
        texts[1],
        texts[2].upper(),
        *(f"{make_random_text(rng, 80)}\n{passage}" for _ in range(9)),
        passage,
    ]
    rows = [
        (doc_id, text, "en", rng.choice("abbbcccccc"))
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(0, 500, 2)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def collect_stage_outputs(spark, docs, input_dir):
    """Run the stages in order and return each stage's output rows."""
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_scratch(stage(spark, docs, input_dir))
        results.append(docs.collect())
    return results


def assert_packed(pieces, docs):
    assert_contiguous(pieces, 2048)
    encode = make_encoder(word_vocabulary())
    actual = Counter()
    expected = Counter()
    for piece in pieces:
        actual.update(
            (piece.doc_id, token) for token in np.frombuffer(piece.ids, "<u4").tolist()
        )
    for doc in docs:
        expected.update((doc.doc_id, token) for token in encode(doc.text))
    assert actual == expected


def test_each_stage_transforms_previous_stage_output(spark, tables):
    non_toxic, deduped, trimmed, mixed, pieces = collect_stage_outputs(
        spark, spark.read.parquet(f"{tables}/documents.parquet"), tables
    )
    assert {row.doc_id for row in non_toxic} == set(range(512)) - set(range(0, 500, 5))

    canonical_ids = set(
        reference_clusters(
            {row.doc_id: reference_simhash(row.text) for row in non_toxic}, 2
        ).values()
    )
    assert sorted(row.doc_id for row in deduped) == sorted(canonical_ids)
    assert not canonical_ids & {500, 501}

    expected = zip(
        sorted(deduped),
        reference_substring_dedup([row.text for row in sorted(deduped)], 20),
    )
    assert {row.doc_id: words_of(row.text) for row in trimmed} == {
        row.doc_id: words for row, words in expected if words
    }
    assert len(trimmed) == len(deduped) - 1
    assert all(row.n_chars == len(row.text) for row in trimmed)

    copy_counts = Counter(mixed)
    assert set(copy_counts) < set(trimmed)
    assert {copy_counts[row] for row in trimmed if row.source == "a"} == {3}
    assert {copy_counts[row] for row in trimmed if row.source == "c"} == {0, 1}

    assert_packed(pieces, mixed)
    assert len({(piece.doc_id, piece.copy, piece.start) for piece in pieces}) == len(
        pieces
    )
    assert sorted(corpus_pipeline.run(spark, tables).collect()) == sorted(pieces)


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        (corpus_pipeline.remove_toxic, 12),
        (corpus_pipeline.remove_near_duplicates, 7),
        (corpus_pipeline.remove_repeated_passages, 11),
        (corpus_pipeline.mix_to_weights, 26),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tables, stage, rows_left
):
    docs = add_colliding_columns(
        documents(spark, make_edge_case_rows()),
        "score",
        "kept",
        "copies",
        "removed_spans",
    )
    result_df = stage(spark, docs, tables)
    rows = result_df.collect()
    assert (result_df.dtypes, len(rows)) == (docs.dtypes, rows_left)
    assert_colliding_columns_preserved(rows)


def test_pack_stage_handles_edge_case_rows(spark, tables):
    docs = add_colliding_columns(documents(spark, make_edge_case_rows()), "copy")
    assert_packed(corpus_pipeline.pack(spark, docs, tables).collect(), docs.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_task_retries_do_not_change_results(spark, tables, stage):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    docs = spark.read.parquet(f"{tables}/documents.parquet").coalesce(2)
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert sorted(stage(spark, flaky_docs, tables).collect()) == sorted(
        stage(spark, docs, tables).collect()
    )


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tables}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
