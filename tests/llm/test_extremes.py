"""Tests for every text operator on synthetic texts that are very large, degenerate or invalid UTF-8."""

import pytest
from pyspark.sql.functions import lit

from docloom.llm.frames import materialize_to_scratch
from docloom.llm.language import identify_languages, train_language_model
from docloom.llm.licenses import build_license_catalog, scan_licenses
from docloom.llm.mixing import cycled_weights, mix_sources
from docloom.llm.packing import pack_documents
from docloom.llm.queries import word_vocabulary
from docloom.llm.simhash import simhash_groups
from docloom.llm.substring_dedup import remove_repeated_spans
from docloom.llm.toxicity import score_toxicity, train_toxicity

TEXT_EXPRESSIONS = [
    "array_join(transform(sequence(1, 400000), n -> conv(n, 10, 36)), ' ')",
    "repeat('la ', 300000)",
    "repeat('x', 1000000)",
    r"repeat('\n\n-- ', 100000)",
    "concat('not ', CAST(X'FFC3' AS STRING), ' UTF-8')",
]

OPERATORS = {
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "licenses": lambda docs: scan_licenses(
        docs, build_license_catalog(docs.sparkSession)
    ),
    "mixing": lambda docs: mix_sources(docs, cycled_weights([1])),
    "packing": lambda docs: pack_documents(docs, word_vocabulary()).filter(
        "start + length = doc_tokens"
    ),
    "simhash": simhash_groups,
    "toxicity": lambda docs: score_toxicity(docs, train_toxicity(docs, docs, 0.5)),
}


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.sql(
        f"SELECT posexplode(array({', '.join(TEXT_EXPRESSIONS)})) AS (doc_id, text)"
    )
    return materialize_to_scratch(
        df.withColumns({"lang": lit("en"), "source": lit("web")})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_document(docs, name):
    assert sorted(
        row.doc_id for row in OPERATORS[name](docs).drop("text").collect()
    ) == [0, 1, 2, 3, 4]


def test_repeated_word_is_deduplicated_to_one_occurrence(docs):
    assert [
        row.n_removed for row in remove_repeated_spans(docs).orderBy("doc_id").collect()
    ] == [0, 299_999, 0, 99_999, 0]
