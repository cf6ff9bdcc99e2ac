"""Join forecasts to race results and build the published prediction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.functions.odds import fair_odds, is_probability, offered_odds
from turfcast.operators.folds import Fold, select_validation_rows
from turfcast.operators.markets import priced_runners, with_rank
from turfcast.session import broadcast_if_small, checkpointed
from turfcast.sources.schemas import RUNNER_KEY

FORECAST_KEY = ["model_name", *RUNNER_KEY]

# Output columns for published predictions and race cards, in order.
PREDICTION_COLUMNS = (
    "race_id",
    "race_date",
    "horse_id",
    "finish_position",
    "win",
    "sp_odds",
    "market_implied_prob",
    "predicted_prob",
    "fair_odds",
    "fold",
)
CARD_COLUMNS = (
    "horse_id",
    "predicted_prob",
    "fair_odds",
    "market_implied_prob",
    "sp_odds",
    "finish_position",
    "win",
)


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return deduplicated forecasts whose ``prob`` is a valid probability. Supports batch and streaming input."""
    return forecasts.filter(is_probability("prob")).dropDuplicates(FORECAST_KEY)


def join_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Join each valid forecast to its runner's result. Supports batch and streaming input."""
    return filter_valid_forecasts(forecasts).join(
        results.dropDuplicates(RUNNER_KEY), RUNNER_KEY
    )


def join_results_with_market(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Like :func:`join_results`, but require a market probability so model and market are scored on the same rows."""
    priced_df = priced_runners(results).filter(F.col("market_implied_prob").isNotNull())
    return filter_valid_forecasts(forecasts).join(priced_df, RUNNER_KEY)


def price_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute fair and offered odds for deduplicated forecasts. Odds are null where ``prob`` is invalid."""
    return forecasts.dropDuplicates(FORECAST_KEY).select(
        *FORECAST_KEY,
        fair_odds("prob").alias("fair_odds"),
        offered_odds("prob").alias("offered_odds"),
    )


def format_predictions(scored_df: DataFrame, *leading_columns: str) -> DataFrame:
    """Add fair odds to scored runners and select ``leading_columns`` followed by ``PREDICTION_COLUMNS``."""
    return scored_df.withColumn("fair_odds", fair_odds("predicted_prob")).select(
        *leading_columns, *PREDICTION_COLUMNS
    )


def build_external_predictions(
    forecasts: DataFrame, results: DataFrame, folds: Sequence[Fold]
) -> DataFrame:
    """Build out-of-time predictions from the external forecasts that fall in a validation period."""
    runners = select_validation_rows(priced_runners(results), folds)
    scored_df = (
        filter_valid_forecasts(forecasts)
        .withColumnRenamed("prob", "predicted_prob")
        .join(runners, RUNNER_KEY)
    )
    return format_predictions(scored_df, "model_name")


def _earliest_races(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    earliest_race_id = F.min(F.struct("race_date", "race_id"))["race_id"].alias(
        "race_id"
    )
    return broadcast_if_small(df.groupBy(*keys).agg(earliest_race_id))


def _format_race_card(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    race_key = [*keys, "race_id"]
    ranked_df = with_rank(
        checkpointed(predictions), "predicted_prob", "card_rank", race_key
    )
    return ranked_df.select(*race_key, "card_rank", *CARD_COLUMNS)


def build_race_card(predictions: DataFrame, race_id: int | None = None) -> DataFrame:
    """Rank one model's predictions for a race by descending probability. Defaults to the earliest race."""
    if race_id is None:
        return _format_race_card(
            predictions.join(_earliest_races(predictions, []), "race_id", "left_semi"),
            [],
        )
    return _format_race_card(predictions.filter(F.col("race_id") == race_id), [])


def build_external_race_cards(
    forecasts: DataFrame,
    results: DataFrame,
    folds: Sequence[Fold],
    race_id: int | None = None,
) -> DataFrame:
    """Like :func:`build_race_card`, for each external model. Filters races first to avoid pricing the rest."""
    if race_id is None:
        selected_races = _earliest_races(
            join_results(forecasts, select_validation_rows(results, folds)),
            ["model_name"],
        )
        forecasts = forecasts.join(
            selected_races, ["model_name", "race_id"], "left_semi"
        )
        results = results.join(selected_races, "race_id", "left_semi")
    else:
        forecasts, results = (
            df.filter(F.col("race_id") == race_id) for df in (forecasts, results)
        )
    return _format_race_card(
        build_external_predictions(forecasts, results, folds), ["model_name"]
    )
