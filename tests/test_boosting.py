"""Tests for gradient-boosted trees on synthetic data with known true probabilities."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from turfcast import session
from turfcast.functions.scoring import log_loss
from turfcast.models import boosting
from turfcast.models.boosting import (
    fit_trees,
    fit_with_early_stopping,
    find_stopping_point,
)
from turfcast.models.explanations import explain_predictions
from turfcast.models.trees import BoostedTrees, count_splits_by_feature
from turfcast.settings import ModelSettings

SETTINGS = ModelSettings(
    inputs=("market_implied_prob", "hint", "noise", "constant"), leaves=7, patience=10
)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate runners whose true win probability is the market probability, plus 0.4 if ``hint`` is missing."""
    rng, n = np.random.default_rng(0), 12_000
    market_prob = rng.uniform(0.02, 0.4, n)
    missing_mask = rng.random(n) < 0.15
    true_prob = market_prob + 0.4 * missing_mask
    hint = [
        (None if i % 2 else math.nan) if is_missing else rng.normal()
        for i, is_missing in enumerate(missing_mask)
    ]
    columns = {
        "race_id": np.arange(n) // 10,
        "horse_id": np.arange(n),
        "market_implied_prob": market_prob,
        "hint": pa.array(hint, pa.float64()),
        "noise": rng.choice([-math.inf, 0, 1, 2, math.inf], n),
        "constant": np.ones(n),
        "truth": true_prob,
        "win": (rng.random(n) < true_prob).astype("int32"),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def train(rows):
    return rows.where("race_id < 900")


@pytest.fixture(scope="module")
def held_out(rows):
    return rows.where("race_id >= 900")


@pytest.fixture(scope="module")
def fit(train, held_out):
    return fit_with_early_stopping(train, held_out, SETTINGS)


@pytest.mark.parametrize(
    ("losses", "patience", "expected"),
    [
        ([0.5, 0.4, 0.4, 0.45, 0.3], 2, (2, 4)),
        ([0.5, 0.4, 0.4, 0.45, 0.3], 3, (5, None)),
        ([0.1, 0.2], 1, (1, 2)),
        ([0.5], 30, (1, None)),
    ],
)
def test_early_stopping_patience_resets_only_on_strictly_lower_loss(
    losses, patience, expected
):
    assert find_stopping_point(losses, patience) == expected


def test_model_has_near_optimal_loss_and_is_truncated_to_best_round(fit, held_out):
    n_scored, loss, optimal_loss = (
        fit.model.score(held_out)
        .agg(F.count("predicted_prob"), log_loss("predicted_prob"), log_loss("truth"))
        .first()
    )
    assert n_scored == 3000
    assert loss < 1.01 * optimal_loss
    assert loss == pytest.approx(min(fit.losses))
    assert (
        fit.model.rounds
        == fit.losses.index(min(fit.losses)) + 1
        == len(fit.losses) - SETTINGS.patience
    )


@pytest.mark.parametrize(("learning_rate", "n_trees"), [(0.05, 23), (0.10, 3)])
def test_each_tree_applies_newton_step_scaled_by_learning_rate(
    train, learning_rate, n_trees
):
    binary_feature_df = train.withColumn("kind", (F.col("truth") > 0.3).cast("int"))
    settings = ModelSettings(
        ("kind",), unwatched_rounds=n_trees, learning_rate=learning_rate, row_fraction=1
    )
    scored_df = fit_trees(binary_feature_df, settings).score(binary_feature_df)
    base_rate = train.agg(F.avg("win")).first()[0]
    for _, win_rate, actual in (
        scored_df.groupBy("kind").agg(F.avg("win"), F.max("log_odds")).collect()
    ):
        log_odds = math.log(base_rate / (1 - base_rate))
        for _ in range(n_trees):
            prob = 1 / (1 + math.exp(-log_odds))
            log_odds += settings.learning_rate * (win_rate - prob) / (prob * (1 - prob))
        assert actual == pytest.approx(log_odds, abs=1e-3)


def test_fit_depends_on_seed_but_not_row_order(train, held_out):
    settings = replace(SETTINGS, max_rounds=4)
    losses = fit_with_early_stopping(train, held_out, settings).losses
    assert len(losses) == 4
    assert (
        fit_with_early_stopping(
            train.orderBy("noise").repartition(5), held_out, settings
        ).losses
        == losses
    )
    assert (
        fit_with_early_stopping(train, held_out, replace(settings, seed=1)).losses
        != losses
    )


def test_distributed_fit_is_independent_of_cluster_size(
    train, held_out, configure, monkeypatch
):
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 2_000)
    loss_curves = []
    for n_cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        configure("spark.sql.shuffle.partitions", n_cores)
        loss_curves.append(
            fit_with_early_stopping(
                train, held_out, replace(SETTINGS, max_rounds=3)
            ).losses
        )
    assert loss_curves[0] == pytest.approx(loss_curves[1], rel=1e-12)


def test_training_data_is_checkpointed_every_twenty_trees(train, monkeypatch):
    checkpoint_calls = []
    original_checkpointed = session.checkpointed
    monkeypatch.setattr(
        session,
        "checkpointed",
        lambda df: checkpoint_calls.append(df) or original_checkpointed(df),
    )
    assert (
        fit_trees(train, replace(SETTINGS, unwatched_rounds=21, leaves=2)).rounds == 21
    )
    assert len(checkpoint_calls) == 2


def test_fit_handles_single_class_and_rejects_empty_input(train):
    settings = replace(SETTINGS, unwatched_rounds=2)
    scored_df = fit_trees(train.where("win = 0"), settings).score(train)
    assert 0 < scored_df.agg(F.max("predicted_prob")).first()[0] < 0.001
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_trees(train.limit(0), settings)


def test_saved_model_preserves_predictions_and_split_counts(
    spark, tmp_path, fit, held_out
):
    path = str(tmp_path / "model")
    fit.model.save(path)
    assert_same_rows(
        BoostedTrees.load(path, SETTINGS.inputs).score(held_out),
        fit.model.score(held_out),
        tolerance=0,
    )

    debug_string = fit.model.ensemble.toDebugString
    expected = {
        name: debug_string.count(f"If (feature {i} ")
        for i, name in enumerate(SETTINGS.inputs)
    }
    importances = (
        count_splits_by_feature(spark, path, SETTINGS.inputs)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row[:2] for row in importances] == sorted(
        expected.items(), key=lambda item: (-item[1], item[0])
    )
    assert {row.total_splits for row in importances} == {sum(expected.values())}
    assert importances[-1][:2] == ("constant", 0)


def test_contributions_are_additive_and_attributed_to_correct_feature(fit, held_out):
    contributions = explain_predictions(held_out, fit.model).toPandas()
    by_runner = contributions.groupby("horse_id")
    probs = (by_runner.predicted_prob.first(), by_runner.market_implied_prob.first())
    model_log_odds, market_log_odds = (np.log(prob / (1 - prob)) for prob in probs)
    np.testing.assert_allclose(
        by_runner.base_log_odds.first() + by_runner.contribution.sum(),
        model_log_odds,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        by_runner.gap_contribution.sum(), model_log_odds - market_log_odds, atol=1e-9
    )
    assert (contributions[contributions.feature == "constant"].contribution == 0).all()
    missing_hint = contributions[
        (contributions.feature == "hint") & contributions.feature_value.isna()
    ]
    assert (missing_hint.contribution_rank == 1).mean() > 0.9
    assert missing_hint.gap_contribution.min() > 0.5
