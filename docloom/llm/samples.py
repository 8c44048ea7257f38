"""Size-limited, deterministic text sampling and feature counting for classifier training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from docloom.frames import create_local_df
from docloom.llm.features import Featurizer, SparseRows, featurize_in_chunks
from docloom.llm.frames import materialize_to_scratch
from docloom.operators.joins import Lookup


def sample_texts(
    examples: DataFrame, max_texts: int, max_bytes: int, seed: int, folder: str
) -> DataFrame:
    """Sample distinct ``text`` and ``label`` rows with their seeded hash ``draw``, materialized in ``folder``.

    Labels are sampled round-robin, so a rare label is fully included before a common one fills the sample. The sample
    is limited to ``max_texts`` rows and ``max_bytes`` in total, and texts are never truncated. Rows with a null label
    or a null or empty text are filtered out.
    """
    valid_examples = examples.filter("label IS NOT NULL AND text != ''")
    hashed = valid_examples.withColumn("draw", xxhash64(lit(seed), "label", "text"))
    distinct = materialize_to_scratch(
        hashed.selectExpr("label", "draw", "octet_length(text) AS size").distinct(),
        folder,
    )
    # Hashes are uniform, so the hash and the label count approximate a text's rank within its label without a sort.
    approx_rank = col("count") * (0.5 + col("draw") / 2.0**64)
    with_counts = Lookup.of(distinct.groupBy("label").count()).join(distinct, ["label"])
    candidates = (
        with_counts.filter(approx_rank <= 2 * max_texts)
        .orderBy(approx_rank, "draw")
        .limit(max_texts)
    )
    selected, remaining_bytes = [], max_bytes
    for sample_hash, size in candidates.select("draw", "size").collect():
        if size <= remaining_bytes:
            selected.append((sample_hash,))
            remaining_bytes -= size
    selected_hashes = create_local_df(examples.sparkSession, selected, "draw long")
    return materialize_to_scratch(
        hashed.join(broadcast(selected_hashes), "draw").distinct(), folder
    )


def collect_features(
    sample: DataFrame, featurize: Featurizer
) -> tuple[SparseRows, np.ndarray]:
    """Collect a sample's features and labels to the driver, ordered by ``draw``. Raw text stays on the executors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [rows.to_arrow() for rows in featurize_in_chunks(texts, featurize)]
        )

    features_col = arrow_udf(
        extract_features, "features array<int>, values array<float>"
    )("text").alias("sparse")
    table = (
        sample.select("draw", "label", features_col)
        .select("draw", "label", "sparse.*")
        .toArrow()
        .sort_by("draw")
    )
    return (
        SparseRows.from_arrow(table["features"], table["values"]),
        table["label"].to_numpy(),
    )


def document_frequencies(
    texts: DataFrame, featurize: Featurizer, num_buckets: int
) -> DataFrame:
    """Count the ``documents`` in each non-empty feature ``bucket``. Each task emits at most one count per bucket."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for rows in featurize_in_chunks(batch["text"], featurize):
                np.add.at(counts, rows.features, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "bucket long, documents long"
    )
    return partial_counts.groupBy("bucket").agg(F.sum("documents").alias("documents"))
