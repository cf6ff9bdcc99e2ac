"""Tests for the quality and language classifiers: numerical correctness, held-out accuracy and edge cases."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from turfcast.llm import jobs, language_id, quality_classifier, training
from turfcast.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_language,
)
from turfcast.llm.quality_classifier import (
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from turfcast.llm.training import SparseRows

LABEL_SCHEMA = "doc_id bigint, quality int"
QUALITY_SETTINGS = QualitySettings(
    metadata=("n_chars", "source"), hash_bits=10, epochs=2
)
LANGUAGES = list(corpus.SYLLABLES)
SPARSE_ROWS = SparseRows(
    np.array([3, 0, 2]), np.array([0, 2, 3, 1, 2]), np.array([0.5, -1, 2, 1, 0.25])
)


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents and labels. Even ids are high quality; some ids and labels are missing or duplicated."""
    rows = [
        corpus.make_document(
            i,
            corpus.generate_low_quality_text(i) if i % 2 else corpus.generate_prose(i),
        )
        for i in range(90)
    ]
    labels = [{"doc_id": i, "quality": 1 - i % 2} for i in [*range(60), 0, 500]] + [
        {"doc_id": 61},
        {"quality": 1},
    ]
    docs = corpus.create_df(
        spark, [*rows, rows[0], corpus.make_document(None, "no id")]
    )
    return corpus.with_conflicting_columns(
        docs, "label features quality"
    ), corpus.create_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def quality_model(graded):
    return fit_quality_model(*graded, QUALITY_SETTINGS)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        corpus.make_document(
            i, corpus.generate_prose(i, 30, LANGUAGES[i % 3]), LANGUAGES[i % 3]
        )
        for i in range(120)
    ]
    edge_case_rows = [
        rows[0],
        corpus.make_document(None, "x", "dd"),
        corpus.make_document(200, None, "dd"),
        corpus.make_document(201, "x", None),
    ]
    return fit_language_model(
        corpus.with_conflicting_columns(
            corpus.create_df(spark, rows + edge_case_rows), "label rank calibrates"
        )
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(4, 3))
    rows = [[(0, 0.5), (2, -1), (3, 2)], [], [(1, 1), (2, 0.25)]]
    expected = [
        sum(parameters[i, 0] * x for i, x in row)
        + sum(
            parameters[i, 1:] @ parameters[j, 1:] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        for row in rows
    ]
    np.testing.assert_allclose(
        quality_classifier.log_odds(parameters, SPARSE_ROWS)[0], expected
    )


def test_latent_factors_learn_nonlinear_feature_interaction():
    features = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    labels = np.array([1, 0, 0, 1])
    state = np.stack(
        [np.random.default_rng(0).normal(0, 0.01, (4, 9)), np.zeros((4, 9))]
    )
    for _ in range(200):
        quality_classifier.adagrad_step(state, features, labels, QUALITY_SETTINGS)
    assert (
        quality_classifier.log_odds(state[0], features)[0] * (2 * labels - 1) > 2
    ).all()


def test_predicts_quality_of_unlabelled_documents(graded, quality_model):
    scored_rows = (
        score_quality(graded[0], quality_model).filter("doc_id >= 60").collect()
    )
    assert sorted((row.doc_id, row.predicted) for row in scored_rows) == [
        (i, 1 - i % 2) for i in range(60, 90)
    ]


def test_quality_scoring_handles_edge_cases_and_does_not_truncate(spark, quality_model):
    text_with_noisy_tail = (
        corpus.generate_prose(0, 2000)
        + " "
        + " ".join(corpus.generate_low_quality_text(3 * i + 1) for i in range(1500))
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(
            spark, [*corpus.EDGE_CASE_TEXTS, text_with_noisy_tail]
        ),
        "score fields",
    )
    scored_rows = sorted(score_quality(docs, quality_model).collect())
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.fields == "mine"
        for row in scored_rows
    )
    assert scored_rows[0].score == scored_rows[1].score
    assert scored_rows[-1].predicted == 0


def test_sharded_training_is_independent_of_row_order_and_partitioning(
    graded, monkeypatch
):
    monkeypatch.setattr(training, "SHARD_ROWS", 20)
    docs, labels = graded
    first_model, second_model = (
        fit_quality_model(df, labels, QUALITY_SETTINGS)
        for df in (docs, docs.orderBy("text").coalesce(1))
    )
    np.testing.assert_array_equal(first_model.parameters, second_model.parameters)


def test_models_handle_empty_training_data_and_empty_input(
    spark, graded, quality_model, language_model
):
    empty_df = corpus.create_df(spark, [])
    single_doc_df = corpus.create_documents_df(spark, ["some text"])
    assert score_quality(single_doc_df, fit_quality_model(empty_df, graded[1])).first()[
        -2:
    ] == (0.5, 1)
    assert identify_language(single_doc_df, fit_language_model(empty_df)).first()[
        -2:
    ] == ("und", 0.0)
    assert (
        score_quality(empty_df, quality_model).collect()
        == identify_language(empty_df, language_model).collect()
        == []
    )


def test_ngrams_are_counted_within_each_text():
    texts = ["Abab É😀", "", "b"]
    (counts,) = language_id.count_ngrams(pa.array(texts), LanguageSettings())
    for text, actual in zip(texts, np.split(counts.values, np.cumsum(counts.lengths))):
        padded = f" {text.lower()}  "
        expected = Counter(
            padded[start : start + n]
            for start in range(len(text) + 1)
            for n in (1, 2, 3)
        )
        assert sorted(actual) == sorted(expected.values())


def test_ftrl_step_matches_manual_calculation():
    settings = LanguageSettings(learning_rate=0.5, l1=0.2, l2=1.0)
    state = np.zeros((2, 2, 2))
    language_id.ftrl_step(
        state,
        SparseRows(np.array([2]), np.array([0, 1]), np.array([1, 0.2])),
        [0],
        settings,
    )
    # The gradients are 0.5 and 0.1. The first gives (0.5 - 0.2) / (1.5 / 0.5 + 1);
    # the second is below the L1 threshold.
    np.testing.assert_allclose(
        language_id.ftrl_weights(state, settings), [[0.075, -0.075], [0, 0]]
    )


def test_calibration_recovers_sampling_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 5, (5000, 3))
    labels = (logits / 3 + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id.find_best_temperature(logits, labels) == pytest.approx(
        3, rel=0.1
    )


def test_identifies_language_of_unseen_edge_case_and_long_texts(spark, language_model):
    unseen_texts = [
        corpus.generate_prose(1000 + i, 12, LANGUAGES[i % 3]) for i in range(30)
    ]
    mostly_cc_text = (
        corpus.generate_prose(0, 100, "aa")
        + " "
        + corpus.generate_prose(0, 60_000, "cc")
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(
            spark, [*unseen_texts, mostly_cc_text, *corpus.EDGE_CASE_TEXTS]
        ),
        "lang_pred score",
    )
    predictions = sorted(identify_language(docs, language_model).collect())
    assert language_model.languages == tuple(LANGUAGES)
    assert [row.lang_pred for row in predictions[:31]] == LANGUAGES * 10 + ["cc"]
    for row in predictions[31:]:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in LANGUAGES and 0.33 < row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs, labels = (
        jobs.read_corpus_table(spark, sf_dir, table)
        for table in ("documents", "labels")
    )
    for job, ground_truth_df, is_correct in [
        (jobs.quality_scores, labels, "predicted = quality"),
        (jobs.language_predictions, docs, "lang_pred = lang"),
    ]:
        held_out_df = (
            job(spark, sf_dir).filter("held_out").join(ground_truth_df, "doc_id")
        )
        assert held_out_df.agg(F.avg(F.expr(is_correct).cast("int"))).first()[0] > 0.98
