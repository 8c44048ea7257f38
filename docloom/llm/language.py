"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The model is trained with FTRL on a bounded sample, and its
probabilities are calibrated by temperature scaling on a holdout split of that sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from docloom.llm.features import SparseRows, featurize_in_chunks, ngram_counts
from docloom.llm.frames import sanitize_utf8, column, make_unique_column_name
from docloom.llm.logistic import Ftrl, fit_temperature, compute_logits, softmax
from docloom.llm.samples import collect_features, document_frequencies, sample_texts
from docloom.sources.storage import temporary_folder

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 18

# Hold out every Nth sampled text of each language for calibration.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class LanguageTraining:
    """Training configuration. ``max_texts`` and ``max_bytes`` limit the size of the labelled sample."""

    max_texts: int = 6_000
    max_bytes: int = 24 << 20
    optimizer: Ftrl = Ftrl()
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with an ``idf`` value per n-gram bucket and a row of mostly zero ``weights`` per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_idx):
            chunks = featurize_in_chunks(
                texts.take(valid_idx), lambda chunk: tf_idf(chunk, self.idf)
            )
            probs = softmax(
                np.concatenate([compute_logits(rows, self.weights) for rows in chunks])
                / self.temperature
            )
            class_ids[valid_idx], scores[valid_idx] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    training: LanguageTraining = LanguageTraining(),
) -> LanguageModel:
    """Train a language classifier on the labels in the ``language`` column.

    Texts with a null label contribute only to document frequencies. The sample excludes null and empty texts and is
    deduplicated. If there are no training examples, the returned model has no languages.
    """
    examples_df = docs.select(
        sanitize_utf8(column(text)).alias("text"),
        column(language).cast("string").alias("label"),
    )
    idf = compute_idf(examples_df.select("text").dropna())
    with temporary_folder(docs.sparkSession, "languages") as scratch_dir:
        sample = sample_texts(
            examples_df,
            training.max_texts,
            training.max_bytes,
            training.seed,
            scratch_dir,
        )
        features, label_names = collect_features(
            sample, lambda texts: tf_idf(texts, idf)
        )
    languages, labels = np.unique(label_names, return_inverse=True)
    if not len(languages):
        return LanguageModel((), idf, np.empty((0, len(idf))), 1.0)
    holdout_mask = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        holdout_mask[
            np.flatnonzero(labels == label)[CALIBRATION_STEP - 1 :: CALIBRATION_STEP]
        ] = True
    train_idx = np.flatnonzero(~holdout_mask)
    holdout_idx = np.flatnonzero(holdout_mask)
    weights = training.optimizer.fit(
        features.take(train_idx),
        labels[train_idx],
        len(idf),
        len(languages),
        training.seed,
    )
    temperature = fit_temperature(
        compute_logits(features.take(holdout_idx), weights), labels[holdout_idx]
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred`` and its probability as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken by language name, and duplicate rows get the same prediction. Existing ``lang_pred`` and ``score``
    columns are replaced; all others are preserved. Empty input returns no rows. No shuffle is required.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    prediction_col = make_unique_column_name(docs, "guess")
    prediction = arrow_udf(predict, "lang_pred string, score double")(
        sanitize_utf8(column(text))
    )
    output_cols = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        docs.withColumn(prediction_col, prediction)
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each n-gram bucket over all rows of the ``text`` column."""
    freq_table = document_frequencies(texts, _ngram_counts, 1 << BUCKET_BITS).toArrow()
    doc_freqs = np.bincount(
        freq_table["bucket"].to_numpy(),
        freq_table["documents"].to_numpy(),
        1 << BUCKET_BITS,
    )
    return (1 + np.log((1 + texts.count()) / (1 + doc_freqs))).astype(np.float32)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized n-gram TF-IDF vectors with sublinear term frequency scaling."""
    counts = _ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    return counts.with_values(
        values
        / counts.per_entry(np.sqrt(counts.row_sums(values**2)).astype(np.float32))
    )


def _ngram_counts(texts: pa.Array) -> SparseRows:
    return ngram_counts(texts, LONGEST_NGRAM, BUCKET_BITS)
