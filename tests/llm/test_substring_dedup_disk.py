"""Tests for substring dedup shuffle volume when tables are too large to broadcast. The corpus is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from docloom.llm.frames import materialize_to_scratch
from docloom.llm.substring_dedup import Sharding, remove_repeated_spans
from docloom.session import clone_session
from tests.llm.helpers import make_random_text, make_documents, words_of
from tests.llm.test_substring_dedup import reference_substring_dedup


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.fixture(scope="module")
def contents():
    """Return a corpus in which half the texts are unique and the rest are duplicate pairs."""
    rng = random.Random(1)
    distinct_texts = [make_random_text(rng, 500) for _ in range(300)]
    return distinct_texts + distinct_texts[:100]


@pytest.fixture(scope="module")
def run(spark, contents):
    """Return the result rows and each materialized step's shuffle size relative to one full corpus shuffle."""
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = materialize_to_scratch(make_documents(session, *contents))
    original_write = DataFrameWriter.parquet
    shuffle_bytes = []

    def write_and_measure_shuffle(writer, path, **options):
        existing_files = list_shuffle_files(session)
        original_write(writer, path, **options)
        shuffle_bytes.append(
            sum(
                file.stat().st_size
                for file in list_shuffle_files(session) - existing_files
            )
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_measure_shuffle)
        patch.setattr("docloom.llm.frames._STEP_SETTINGS", {})
        materialize_to_scratch(docs.repartition("doc_id"))
        result_df = materialize_to_scratch(
            remove_repeated_spans(
                docs, sharding=Sharding(shard_words=20_000, broadcast_bytes=0)
            )
        )
    baseline_bytes, *step_bytes = shuffle_bytes
    return sorted(result_df.collect()), [size / baseline_bytes for size in step_bytes]


def test_shuffle_joins_match_brute_force(run, contents):
    rows, _ = run
    assert [words_of(row.kept_text) for row in rows] == list(
        reference_substring_dedup(contents, 20)
    )


def test_no_step_shuffles_much_more_than_corpus_size(run):
    _, shuffle_ratios = run
    assert max(shuffle_ratios) < 1.2


def test_passages_are_shuffled_to_their_shard_once(run):
    _, (*_, matching_ratio, _) = run
    assert matching_ratio < 0.8


def test_span_removal_does_not_shuffle_unchanged_texts(run):
    _, (*_, removal_ratio) = run
    assert removal_ratio < 0.4
