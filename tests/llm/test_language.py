"""Tests for language identification on synthetic languages generated from syllables."""

import random

import numpy as np
import pytest

from docloom.llm.features import SparseRows
from docloom.llm.language import identify_languages, compute_idf, train_language_model
from docloom.llm.logistic import Ftrl, fit_temperature, compute_logits, softmax
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    make_documents,
    add_colliding_columns,
)

SYLLABLES = {
    "aa": "ka mi to ra ne su",
    "bb": "ka mi sch ung ne ber",
    "cc": "да ни ко ра",
    "dd": "ka to eau ré ne oi",
}


def make_synthetic_documents(seed, count):
    rng = random.Random(seed)

    def make_text(language):
        syllables = SYLLABLES[language].split()
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(rng.randint(2, 30))
        )

    languages = rng.choices(list(SYLLABLES), weights=(10, 5, 1, 4), k=count)
    return [
        (doc_id, make_text(language), language, "web")
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, make_synthetic_documents(1, 1200)))


def test_identifies_unseen_texts_with_calibrated_confidence(spark, model):
    rows = identify_languages(
        documents(spark, make_synthetic_documents(2, 1000)), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy > 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_document_frequencies_count_every_text_once(spark):
    idf = compute_idf(make_documents(spark, "aaa", "aaa", "").repartition(2))
    assert np.unique(idf) == pytest.approx(1 + np.log(4 / np.array([4, 3, 2, 1])))


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(3)
    labels = rng.integers(3, size=600)
    features = np.column_stack([labels, rng.integers(3, 200, size=600)]).ravel()
    rows = SparseRows(np.arange(601) * 2, features, np.ones(1200))
    sparse_weights, dense_weights = (
        Ftrl(l1=l1).fit(rows, labels, 200, 3) for l1 in (2, 0)
    )
    assert (compute_logits(rows, sparse_weights).argmax(axis=1) == labels).all()
    assert not sparse_weights[:, 3:].any()
    assert np.count_nonzero(dense_weights) > 400
    assert (
        np.abs(Ftrl(l1=2, l2=500).fit(rows, labels, 200, 3)).max()
        < np.abs(sparse_weights).max() / 2
    )


@pytest.mark.parametrize("temperature", [0.4, 3])
def test_calibration_recovers_temperature(temperature):
    rng = np.random.default_rng(4)
    logits = rng.normal(0, 2, (5000, 4))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(logits * temperature, labels) == pytest.approx(
        temperature, rel=0.08
    )


def test_trains_and_predicts_on_edge_case_rows(spark):
    docs_df = add_colliding_columns(
        documents(spark, [*make_edge_case_rows(), (9, "12 + 3 🚜", "en", "web")]),
        "score",
        "label",
    )
    rows = identify_languages(docs_df, train_language_model(docs_df)).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert_colliding_columns_preserved(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert len({(row.text, row.lang_pred, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_handles_empty_training_set_single_language_and_empty_input(spark, model):
    single_doc_df = documents(spark, [(1, "ka mi", "aa", None)])
    empty_df = documents(spark, [])
    assert identify_languages(single_doc_df, train_language_model(empty_df)).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(
        single_doc_df, train_language_model(single_doc_df)
    ).first()[-2:] == ("aa", 1)
    assert identify_languages(empty_df, model).isEmpty()
