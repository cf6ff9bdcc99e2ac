"""Derive per-race probabilities and finishing orders from odds or scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import finite_or_null, null_to_zero
from turfcast.functions.odds import clip_market_prob, inverse_odds, valid_odds_or_null
from turfcast.operators.groups import (
    ChunkedWindow,
    group_aggregate,
    build_race_window,
    running_aggregate,
)
from turfcast.sources.schemas import RUNNER_KEY

PLACES = 3


def with_market_probability(
    runners: DataFrame, race_window: ChunkedWindow, odds_col: str = "sp_odds"
) -> DataFrame:
    """Add each race's ``overround`` and the margin-free ``market_implied_prob`` to deduplicated runners.

    Non-finite or non-positive odds are set to null and excluded from the overround.
    """
    return race_window.annotate(
        runners, overround=group_aggregate(F.sum, inverse_odds(odds_col))
    ).withColumns(
        {
            odds_col: valid_odds_or_null(odds_col),
            "market_implied_prob": inverse_odds(odds_col) / F.col("overround"),
        }
    )


def priced_runners(results: DataFrame) -> DataFrame:
    """Deduplicate a results or entries table by runner and add market-implied probabilities."""
    race_window = build_race_window(results)
    return with_market_probability(race_window.distinct(results), race_window)


def margin_removal(results: DataFrame) -> DataFrame:
    """Return each step of the conversion from starting price to the market probability used for scoring."""
    return priced_runners(results).select(
        *RUNNER_KEY,
        inverse_odds("sp_odds").alias("raw_prob"),
        "overround",
        "market_implied_prob",
        clip_market_prob("market_implied_prob").alias("clipped_prob"),
    )


def with_rank(
    df: DataFrame, score_col: str, rank_col: str, keys: Sequence[str] = ("race_id",)
) -> DataFrame:
    """Rank each group's horses from 1 by descending ``score_col``, breaking ties by ascending horse id.

    Non-finite scores get a null rank. ``df`` is scanned more than once, so pass a stored
    or checkpointed table.
    """
    df = df.withColumn("_behind", -finite_or_null(score_col))
    rank_window = ChunkedWindow.measure(df, keys, ["_behind", "horse_id"])
    has_score = F.col("_behind").isNotNull()
    return (
        rank_window.annotate(
            rank_window.distinct(df),
            _rank=running_aggregate(F.sum, has_score.cast("int")),
        )
        .withColumn(rank_col, F.when(has_score, F.col("_rank").cast("int")))
        .drop("_behind", "_rank")
    )


def outcomes_from_scores(
    scores: DataFrame, score_col: str = "score", n_places: int = PLACES
) -> DataFrame:
    """Derive predicted finish positions and win and place flags from per-runner scores."""
    position = F.col("finish_position")
    return with_rank(scores, score_col, "finish_position").select(
        *RUNNER_KEY,
        position,
        null_to_zero((position == 1).cast("int")).alias("win"),
        null_to_zero((position <= n_places).cast("int")).alias("place"),
    )


def with_softmax(
    runners: DataFrame, race_window: ChunkedWindow, score_col: str
) -> DataFrame:
    """Add ``win_prob``, the per-race softmax of ``score_col``, and ``n_scored``, the race's count of finite scores.

    The race's maximum score is subtracted first for numerical stability.
    """
    finite_score = finite_or_null(score_col)
    weight = F.exp(finite_score - F.col("_best"))
    has_score = finite_score.isNotNull().cast("int")
    annotated_df = race_window.annotate(
        runners,
        _best=group_aggregate(F.max, finite_score),
        n_scored=group_aggregate(F.sum, has_score),
    )
    return (
        race_window.annotate(annotated_df, _weights=group_aggregate(F.sum, weight))
        .withColumn("win_prob", weight / F.col("_weights"))
        .drop("_best", "_weights")
    )


def probabilities_from_scores(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Convert raw per-runner scores to win probabilities that sum to one in each race."""
    race_window = build_race_window(scores)
    return with_softmax(race_window.distinct(scores), race_window, score_col).select(
        *RUNNER_KEY, "n_scored", "win_prob"
    )
