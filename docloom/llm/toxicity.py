"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled clean text.

Unlabelled text is a mixture in which a fraction ``prior`` is toxic. The loss on clean text can thus be estimated as the
loss on unlabelled text minus ``prior`` times the loss on toxic text. Overfitting to the toxic examples makes this
estimate negative, so training clips it at zero and applies gradient ascent (non-negative PU learning, Kiryo et al., 2017).

The model is linear in the length-normalized frequencies of words and word stems over the full text. Its weights are
non-negative, so benign words cannot offset toxic ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, sqrt, xxhash64

from docloom.llm.features import SparseRows, featurize_in_chunks, word_counts
from docloom.llm.frames import sanitize_utf8, column
from docloom.llm.samples import collect_features, document_frequencies, sample_texts
from docloom.sources.storage import temporary_folder

THRESHOLD = 0.3
BUCKET_BITS = 22
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Up to this many words, one occurrence saturates a feature at 1. In longer texts, counts are normalized by the square
# root of the length, so an isolated word has little effect but a toxic passage isn't diluted away by clean text.
SHORT_TEXT_WORDS = 25


@dataclass(frozen=True)
class PuTraining:
    """Training settings. ``max_texts`` and ``max_bytes`` cap the sample of toxic and unlabelled texts.

    The prior is increased by the fraction ``prior_margin``. A sample may by chance contain more toxic text than the
    prior implies, and the model would learn to classify the excess as clean. A slightly high prior only triggers clipping.
    """

    max_texts: int = 40_000
    max_bytes: int = 160 << 20
    prior_margin: float = 0.07
    steps: int = 300
    learning_rate: float = 0.2
    l1: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: the hashed ``features`` that indicate toxicity, their ``weights`` and the intercept ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1. Null and empty texts get the model's minimum score."""

        def toxicity(texts: pa.Array) -> pa.Array:
            weights = np.zeros(1 << BUCKET_BITS, np.float32)
            weights[self.features] = self.weights
            logits = [
                feature_matrix.dot(weights)
                for feature_matrix in featurize_in_chunks(texts, densities)
            ]
            return pa.array(_sigmoid(np.concatenate(logits) + self.bias))

        # The UDF is deterministic. It is marked otherwise only to stop Catalyst from re-evaluating it in a filter.
        return arrow_udf(toxicity, "double").asNondeterministic()(sanitize_utf8(text))


def sample_confirmed_examples(
    docs: DataFrame,
    confirmed: DataFrame,
    key: str = "doc_id",
    training: PuTraining = PuTraining(),
) -> DataFrame:
    """Sample documents whose ``key`` appears in ``confirmed``, using at most ``training.max_texts`` keys.

    Keys are sampled before the join to bound the broadcast size and avoid shuffling the texts.
    """
    sample_order = xxhash64(lit(training.seed), column(key))
    sampled_keys = (
        confirmed.select(column(key))
        .distinct()
        .orderBy(sample_order)
        .limit(training.max_texts)
    )
    return docs.join(broadcast(sampled_keys), key, "semi")


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    text: str = "text",
    training: PuTraining = PuTraining(),
) -> ToxicityModel:
    """Fit a model to confirmed ``toxic`` texts and ``unlabelled`` texts, of which a fraction ``prior`` is toxic.

    Null and empty texts are dropped and the rest are deduplicated. If there are no toxic examples, no unlabelled
    examples or the prior is 0, the returned model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1.")
    sanitized_text = sanitize_utf8(column(text)).alias("text")
    examples = toxic.select(sanitized_text, lit(True).alias("label")).union(
        unlabelled.select(sanitized_text, lit(False))
    )
    with temporary_folder(toxic.sparkSession, "toxicity") as scratch_dir:
        sample = sample_texts(
            examples, training.max_texts, training.max_bytes, training.seed, scratch_dir
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        if not prior or len(label_counts) < 2:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
        features = _select_discriminative_features(
            sample, label_counts[True] / label_counts[False], prior
        )
        feature_matrix, is_positive = collect_features(
            sample, lambda texts: densities(texts).select(features)
        )
    return ToxicityModel(
        features,
        *_minimize_risk(feature_matrix, len(features), is_positive, prior, training),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) without a shuffle.

    Scores depend only on the untruncated text, so duplicate rows get identical results. Null and empty texts get the
    model's minimum score. Existing ``score`` and ``predicted`` columns are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    scored = docs.withColumn("score", model.score(column(text)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(column(text)) < threshold)


def densities(texts: pa.Array) -> SparseRows:
    """Compute the length-normalized frequency of each word and stem per text, capped at 1."""
    counts, num_words = word_counts(texts, STEM_LENGTHS, BUCKET_BITS)
    return counts.with_values(
        np.minimum(
            1, counts.values / counts.per_entry(np.sqrt(num_words / SHORT_TEXT_WORDS))
        )
    )


def compute_risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk with respect to each logit, using the sigmoid loss.

    If the estimated loss on clean text is negative, return its negated gradient instead, so a descent step raises it.
    """
    scores = _sigmoid(logits)
    toxic_weights = is_positive * (prior / is_positive.sum())
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    score_gradients = (
        clean_weights - toxic_weights if clean_weights @ scores >= 0 else -clean_weights
    )
    return score_gradients * scores * (1 - scores)


def _select_discriminative_features(
    sample: DataFrame, toxic_per_unlabelled: float, prior: float
) -> np.ndarray:
    """Return the sorted features that are clearly overrepresented in toxic texts relative to unlabelled ones.

    The frequency ratio is ``1 / prior`` for a perfect indicator of toxicity and 1 for a neutral word. A feature must
    exceed the geometric mean of the two by one standard error and occur in at least two toxic texts.
    """
    toxic_counts, unlabelled_counts = (
        document_frequencies(
            sample.filter(condition), densities, 1 << BUCKET_BITS
        ).toDF("bucket", name)
        for condition, name in (("label", "toxic"), ("NOT label", "unlabelled"))
    )
    counts = (
        toxic_counts.filter("toxic >= 2")
        .join(unlabelled_counts, "bucket", "left")
        .fillna(0)
    )
    baseline_rate = toxic_per_unlabelled / (toxic_per_unlabelled + math.sqrt(prior))
    expected = (col("toxic") + col("unlabelled")) * baseline_rate
    selected = counts.filter(
        col("toxic") > expected + sqrt(expected * (1 - baseline_rate))
    )
    return np.sort(selected.select("bucket").toArrow()["bucket"].to_numpy())


def _minimize_risk(
    feature_matrix: SparseRows,
    num_features: int,
    is_positive: np.ndarray,
    prior: float,
    training: PuTraining,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with projected Adam. The bias is stored as the last parameter."""
    prior = min(1, prior * (1 + training.prior_margin))
    parameters, first_moment, second_moment = np.zeros((3, num_features + 1))
    parameters[-1] = math.log(prior / max(1 - prior, 1e-6))
    l1_penalty = training.l1 * prior / is_positive.sum()
    for step in range(1, training.steps + 1):
        logit_gradients = compute_risk_gradients(
            feature_matrix.dot(parameters) + parameters[-1], is_positive, prior
        )
        gradient = np.append(
            feature_matrix.transposed_dot(logit_gradients, num_features) + l1_penalty,
            logit_gradients.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            training.learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
