"""Conversions between decimal odds and probabilities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from turfcast.functions.numeric import as_column, clip, round_price

# Pricing conventions: the probability floor for fair odds, the bookmaker's margin, the minimum
# offered odds, and the bounds that market probabilities are clipped to before scoring.
FAIR_ODDS_FLOOR = 0.001
OVERROUND = 1.15
MIN_ODDS = 1.10
MARKET_PROB_BOUNDS = (0.01, 0.99)


def valid_odds_or_null(odds: Column | str) -> Column:
    """Return the odds if they are finite and positive, otherwise null."""
    odds = as_column(odds)
    return F.when((odds > 0) & (odds < math.inf), odds)


def inverse_odds(odds: Column | str) -> Column:
    """Return the implied probability including the overround, or null for invalid odds."""
    return 1 / valid_odds_or_null(odds)


def is_probability(prob: Column | str) -> Column:
    """Return whether a value is in ``[0, 1]``, or null for null input."""
    return as_column(prob).between(0.0, 1.0)


def clip_market_prob(prob: Column | str) -> Column:
    """Clip a market probability for scoring, without renormalising within the race."""
    return clip(prob, *MARKET_PROB_BOUNDS)


def fair_odds(prob: Column | str, min_prob: float = FAIR_ODDS_FLOOR) -> Column:
    """Return the break-even odds, capped at ``1 / min_prob``, or null for an invalid probability."""
    return F.when(
        is_probability(prob), round_price(1 / F.greatest(prob, F.lit(min_prob)))
    )


def offered_odds(
    prob: Column | str, overround: float = OVERROUND, min_odds: float = MIN_ODDS
) -> Column:
    """Return bookmaker odds with the given overround if ``0 < prob <= 1``, otherwise null."""
    prob = as_column(prob)
    return F.when(
        is_probability(prob) & (prob > 0),
        F.greatest(round_price(1 / (prob * overround)), F.lit(min_odds)),
    )
