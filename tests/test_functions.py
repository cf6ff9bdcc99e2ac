"""Tests for odds, rounding and scoring functions against hand-computed values."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from turfcast.functions.numeric import (
    clip,
    finite_or_null,
    round_metric,
    round_price,
    round_float_noise,
)
from turfcast.functions.odds import (
    clip_market_prob,
    fair_odds,
    inverse_odds,
    offered_odds,
)
from turfcast.functions.scoring import brier_score, log_loss


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (fair_odds, [0.25, 0.3, 0.0001, 0.0, 1.0], [4.0, 3.33, 1000.0, 1000.0, 1.0]),
        (fair_odds, [None, math.nan, -1.0, 35.0], [None] * 4),
        (
            offered_odds,
            [0.5, 0.1, 0.9, 0.0, None, math.nan],
            [1.74, 8.7, 1.1, None, None, None],
        ),
        (
            inverse_odds,
            [4.0, 0.5, 0.0, -1.0, math.nan, math.inf],
            [0.25, 2.0, None, None, None, None],
        ),
        (round_price, [1.015, 2.665, 0.125, 0.375], [1.01, 2.66, 0.12, 0.38]),
        (
            round_metric,
            [0.12345 - 1e-14, 0.12345 + 1e-14, 0.12345 - 1e-9],
            [0.1235, 0.1235, 0.1234],
        ),
        (
            round_float_noise,
            [0.1 + 0.2, -1 / 3, 1e300, None],
            [0.3, -0.333333333, 1e300, None],
        ),
        (
            finite_or_null,
            [-2.0, math.nan, math.inf, -math.inf, None],
            [-2.0, None, None, None, None],
        ),
        (lambda x: clip(x, 0.01, 0.99), [0.0, 0.5, 1.0, None], [0.01, 0.5, 0.99, None]),
    ],
)
def test_column_functions_return_expected_values(spark, function, values, expected):
    assert apply_column_function(spark, function, values) == expected


def test_only_market_probabilities_are_clipped_before_scoring(spark):
    df = spark.createDataFrame(
        [(1, 0.8), (0, 0.2), (0, 0.5), (1, 1.0), (1, None)], "win int, p double"
    )
    scores = df.agg(
        log_loss("p"),
        brier_score("p"),
        log_loss(clip_market_prob("p")),
        brier_score(clip_market_prob("p")),
    ).first()
    assert list(scores) == pytest.approx(
        [0.284859, 0.0825, 0.287371, 0.082525], abs=1e-6
    )


@pytest.mark.parametrize(("win", "prob"), [(1, 0.0), (0, 1.0)])
def test_log_loss_is_large_but_finite_for_zero_probability_outcome(spark, win, prob):
    df = spark.createDataFrame([(win, prob)], "win int, p double")
    assert df.agg(log_loss("p")).first()[0] == pytest.approx(36.043653)
