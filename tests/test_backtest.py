"""Tests for the walk-forward backtest and the CLI, using edge-case data and a small number of trees."""

import json
from dataclasses import replace

import numpy as np
import pytest
from turfcast.models.logistic import logistic_backtest
from turfcast.operators.folds import get_non_empty_folds
from turfcast.plans.features.jobs import feature_table
from turfcast.settings import MODEL_INPUTS, ModelSettings, Settings

SMALL_MODEL_SETTINGS = Settings(model=ModelSettings(max_rounds=10))


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return feature_table(spark, odd_dir)


def test_logistic_losses_match_newtons_method(features):
    pdf = features.toPandas()
    inputs = pdf[list(MODEL_INPUTS)].astype(float).replace([np.inf, -np.inf], np.nan)
    labels = pdf.win.to_numpy()
    expected = []
    for fold in get_non_empty_folds(features):
        train_mask = (pdf.race_date < fold.train_cutoff).to_numpy()
        val_mask = (
            (pdf.race_date >= fold.val_start) & (pdf.race_date < fold.val_end)
        ).to_numpy()
        x = (
            ((inputs - inputs[train_mask].mean()) / inputs[train_mask].std(ddof=0))
            .fillna(0)
            .assign(intercept=1)
            .to_numpy()
        )
        weights = np.zeros(17)
        ridge = np.diag([0.01] * 16 + [0]) * train_mask.sum()
        for _ in range(25):
            prob = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (train_mask * (prob - labels)) + ridge @ weights
            weights -= np.linalg.solve(
                x.T * (train_mask * prob * (1 - prob)) @ x + ridge, gradient
            )
        loss = -np.log(np.where(labels, prob, 1 - prob))
        metrics = (
            train_mask.sum(),
            val_mask.sum(),
            loss[train_mask].mean(),
            loss[val_mask].mean(),
            ((prob - labels) ** 2)[val_mask].mean(),
        )
        expected.append(pytest.approx((fold.fold, *metrics), abs=1e-7))
    assert sorted(logistic_backtest(features).collect()) == expected
