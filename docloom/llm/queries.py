"""Queries that run each corpus operator with production settings on the full sample tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding, label). A quarter of the documents is held out from training so that model accuracy can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, trim

from docloom.llm.embedding_dedup import find_embedding_duplicates
from docloom.llm.frames import materialize_to_scratch, word_count
from docloom.llm.language import identify_languages, train_language_model
from docloom.llm.licenses import build_license_catalog, scan_licenses
from docloom.llm.mixing import cycled_weights, plan_mixture
from docloom.llm.neighbours import nearest_neighbours
from docloom.llm.packing import pack_documents
from docloom.llm.sharding import assign_shards, equal_shard_weights, select_shard
from docloom.llm.simhash import simhash_groups
from docloom.llm.substring_dedup import remove_repeated_spans
from docloom.llm.tokens import Vocabulary
from docloom.llm.toxicity import (
    ToxicityModel,
    sample_confirmed_examples,
    score_toxicity,
    train_toxicity,
)
from docloom.sources.tables import read_repartitioned, read_table, table_path

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training."""
    return expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")


def word_vocabulary() -> Vocabulary:
    """Load the packing tokenizer: a public BPE vocabulary with end-of-word markers and end-of-document token id 1."""
    return Vocabulary.from_file(
        "word_bpe_49k.json", end_id=1, wordwise=True, marks=".,;:!?"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model with documents labelled toxic as positives and all documents as unlabelled data.

    The remaining labels are only used to estimate the class prior.
    """
    docs = (
        _table(spark, data_dir, "documents")
        .filter(~held_out())
        .select("doc_id", "text")
    )
    labels = _table(spark, data_dir, "labels").filter(~held_out())
    prior = labels.selectExpr("coalesce(avg(int(toxic = 1)), 0)").first()[0]
    return train_toxicity(
        sample_confirmed_examples(docs, labels.filter("toxic = 1")), docs, prior
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2048-token sequences that all match the corpus's source mixture."""
    pieces = pack_documents(_read_documents(spark, data_dir), word_vocabulary())
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(
        _table(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language of each document, with its calibrated probability."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans; return per-document word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s\s++|[\x09-\x0D]", " ")
    )
    word_count_expr = (
        "if(kept = '', 0, octet_length(kept) - octet_length(replace(kept, ' ')) + 1)"
    )
    return deduplicated.select(
        "doc_id", "n_removed", normalized_text.alias("kept")
    ).selectExpr(
        "doc_id",
        f"{word_count_expr} + n_removed AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licence that each document matches and the licence notices it contains."""
    return scan_licenses(_read_documents(spark, data_dir), build_license_catalog(spark))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every vector whose id is divisible by 100, excluding self-matches."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among eight equal-weight shards, and its shard after adding a ninth."""
    text_bytes = "CAST(coalesce(text, '') AS BINARY)"
    doc_stats = _table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"length({text_bytes}) + 1L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'key' AS law",
    )
    scaled_out_shard = select_shard("doc_id", equal_shard_weights(SHARDS + 1))
    return assign_shards(doc_stats, equal_shard_weights(SHARDS)).withColumn(
        "grown_shard", scaled_out_shard
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the 0.3 threshold."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir), threshold=0.3
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with source weights 5, 2, 1, 5, ... and a three-epoch cap."""
    doc_sizes = materialize_to_scratch(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan = plan_mixture(
        doc_sizes,
        cycled_weights(SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
        size=col("size"),
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, table_path(data_dir, "documents"), "doc_id")
