"""Tests for toxicity classification with positive-unlabelled learning. The texts and insults are synthetic."""

import random

import numpy as np
import pytest

from docloom.llm.toxicity import (
    drop_toxic,
    compute_risk_gradients,
    score_toxicity,
    train_toxicity,
)
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_documents,
    add_colliding_columns,
)

INSULTS = ["grumbleton", "snarkwit", "dolthead", "Muckraker!"]


def make_toxic_text(rng):
    words = make_random_text(rng, rng.randint(5, 300), 300).split()
    for _ in range(1 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def mixture(rng, count):
    """Generate `count` texts, of which every fifth is toxic."""
    return [
        (
            make_random_text(rng, rng.randint(5, 300), 300)
            if i % 5
            else make_toxic_text(rng)
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_toxicity(
        make_documents(spark, *(make_toxic_text(rng) for _ in range(100))),
        make_documents(spark, *mixture(rng, 800)),
        0.2,
    )


def test_classifies_unseen_texts_and_drops_only_toxic_ones(spark, model):
    docs = make_documents(spark, *mixture(random.Random(2), 500))
    predictions = {
        row.doc_id: row.predicted for row in score_toxicity(docs, model).collect()
    }
    assert predictions == {doc_id: int(doc_id % 5 == 0) for doc_id in range(500)}
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == [
        doc_id for doc_id in range(500) if doc_id % 5
    ]


def test_predictions_use_full_text_density_and_generalize_to_shared_stems(spark, model):
    filler = make_random_text(random.Random(3), 5000, 300)
    docs = make_documents(
        spark,
        f"snarkwit {filler}",
        filler + " snarkwit dolthead" * 60,
        "w1 w2 GRUMBLETONS",
    )
    assert [
        row.predicted for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ] == [0, 1, 1]


@pytest.mark.parametrize(
    ("logits", "overfitted"),
    [([0.5, -1, 0.3, 1, -2], False), ([4, 3, -4, -3, -5], True)],
)
def test_non_negative_risk_gradients_match_finite_differences(logits, overfitted):
    is_positive = np.array([True, True, False, False, False])
    prior = 0.3

    def objective(logits):
        scores = 1 / (1 + np.exp(-logits))
        negative_class_risk = (
            scores[~is_positive].mean() - prior * scores[is_positive].mean()
        )
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else prior * (1 - scores[is_positive]).mean() + negative_class_risk
        )

    numerical_gradients = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert compute_risk_gradients(
        np.array(logits, float), is_positive, prior
    ) == pytest.approx(numerical_gradients, rel=1e-4)


def test_scores_every_edge_case_row(spark, model):
    docs = add_colliding_columns(
        documents(spark, make_edge_case_rows()), "score", "predicted", "label"
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_colliding_columns_preserved(rows)
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in rows)
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert drop_toxic(docs, model).collect() == docs.collect()
    assert score_toxicity(docs, train_toxicity(docs, docs, 1)).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(rows)


def test_scores_are_zero_with_empty_training_data_or_zero_prior(spark, model):
    docs = make_documents(spark, "snarkwit", None)
    empty_df = make_documents(spark)
    for toxic_df, unlabelled_df, prior in (
        (empty_df, docs, 0.1),
        (docs, empty_df, 0.1),
        (empty_df, empty_df, 0.1),
        (docs, docs, 0),
    ):
        assert {
            row.score
            for row in score_toxicity(
                docs, train_toxicity(toxic_df, unlabelled_df, prior)
            ).collect()
        } == {0}
    assert score_toxicity(empty_df, model).isEmpty()
