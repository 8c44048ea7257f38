"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Stage output is
materialized as Parquet in shared scratch storage, so losing an executor only recomputes part of one stage. All stages
except the last preserve their input columns, regardless of column names or nulls. Every stage processes texts of any
length without truncation and returns an empty DataFrame for empty input.

Usage: ``spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import crc32, length, row_number, xxhash64

from docloom.llm.frames import materialize_to_scratch
from docloom.llm.mixing import cycled_weights, mix_sources
from docloom.llm.packing import assemble_sequences, pack_documents
from docloom.llm.queries import (
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    toxicity_model,
    word_vocabulary,
)
from docloom.llm.simhash import drop_near_duplicates
from docloom.llm.substring_dedup import deduplicate_substrings
from docloom.llm.toxicity import drop_toxic
from docloom.session import build_session
from docloom.sources.tables import read_repartitioned, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic, including their duplicates.

    Null and empty texts get the minimum score. If there are no toxic labels, all rows are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster, choosing the smallest id (nulls last), even if that row is duplicated.

    Null texts and texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 20-word span, and update ``n_chars``.

    Documents that lose all their words are dropped. Null, empty and short texts are unchanged, null ids sort last,
    and duplicate rows get identical edits.
    """
    deduped_df = deduplicate_substrings(docs, min_words=20)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source, including null, reaches its target share of words.

    Null and empty texts count as zero words. Within a source, rows with the same id, or a null id, are sampled together.
    """
    return mix_sources(docs, cycled_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments and pack them into sequences that each preserve the source mixture.

    A null or empty text yields only the end token. ``copy`` is a zero-based index over a document's duplicates, which
    distinguishes their segments and spreads them across sequences.
    """
    copy_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy("source")
    numbered_df = docs.select(
        "doc_id", "text", "source", (row_number().over(copy_window) - 1).alias("copy")
    )
    segments_df = pack_documents(
        numbered_df, word_vocabulary(), keys=["doc_id", "copy"]
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_repartitioned(spark, table_path(sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
