"""Row-level and aggregate proper scoring rules for probability forecasts of a binary outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turfcast.functions.numeric import as_column, clip
from turfcast.functions.odds import clip_market_prob

EPSILON = 2.0**-52
METRICS = ("model_log_loss", "market_log_loss", "model_brier", "market_brier")


def row_log_loss(prob: Column | str, label: Column | str = "win") -> Column:
    """Compute the per-row log loss.

    The probability is clipped to ``[EPSILON, 1 - EPSILON]`` because Spark's ``log(0)`` is null, so a mean
    would silently skip the worst forecasts.
    """
    prob = clip(prob, EPSILON, 1 - EPSILON)
    label = as_column(label)
    return -F.log(F.when(label == 1, prob).when(label == 0, 1 - prob))


def squared_error(prob: Column | str, label: Column | str = "win") -> Column:
    """Compute the per-row squared error (Brier score)."""
    error = as_column(prob) - as_column(label)
    return error * error


def log_loss(prob: Column | str, label: Column | str = "win") -> Column:
    """Return an aggregate expression for mean binary log loss, ignoring null probabilities."""
    return F.avg(row_log_loss(prob, label))


def brier_score(prob: Column | str, label: Column | str = "win") -> Column:
    """Return an aggregate expression for mean squared error, ignoring null probabilities."""
    return F.avg(squared_error(prob, label))


def model_and_market_errors(
    prob: Column | str, label: str = "win"
) -> dict[str, Column]:
    """Return per-row expressions for ``METRICS``. Market probabilities are clipped and always scored against ``win``."""
    market_prob = clip_market_prob("market_implied_prob")
    return {
        "model_log_loss": row_log_loss(prob, label),
        "market_log_loss": row_log_loss(market_prob),
        "model_brier": squared_error(prob, label),
        "market_brier": squared_error(market_prob),
    }
