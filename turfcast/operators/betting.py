"""Backtesting of forecasts against market odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.functions.odds import valid_odds_or_null
from turfcast.operators.forecasts import (
    FORECAST_KEY,
    join_results,
    filter_valid_forecasts,
)
from turfcast.operators.groups import ChunkedWindow, group_aggregate, running_aggregate
from turfcast.sources.schemas import RUNNER_KEY

STAKE_CENTS = 100


def settle_value_bets(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Build each model's daily ledger for a flat stake on every runner whose starting price exceeds its fair odds.

    Amounts are in integer cents, so totals are exact. A dead heat pays in full.
    """
    odds = valid_odds_or_null("sp_odds")
    payout = F.when(
        F.col("win") == 1, F.round(odds * STAKE_CENTS).cast("bigint")
    ).otherwise(0)
    daily = (
        join_results(forecasts, results)
        .filter(F.col("prob") * odds > 1)
        .groupBy("model_name", "race_date")
        .agg(
            F.count("*").alias("n_bets"),
            F.sum("win").alias("n_won"),
            F.sum(payout - STAKE_CENTS).alias("profit_cents"),
        )
    )
    running_window = (
        Window.partitionBy("model_name")
        .orderBy("race_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = F.greatest(F.max("total_cents").over(running_window), F.lit(0))
    ledger = daily.withColumn("total_cents", F.sum("profit_cents").over(running_window))
    return ledger.withColumn("drawdown_cents", peak - F.col("total_cents"))


def time_ordered_quote() -> Column:
    """Return a quote struct that sorts by time and quote ID, so its maximum is the latest quote."""
    return F.struct("quoted_at", "quote_id", "odds")


def join_prices_asof(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each forecast of a quoted runner to its price at issue time and its final price.

    This is an as-of join: forecasts are unioned with their runner's quotes and the latest quote is
    carried forward. A suspended price stays null and does not fall back to an older one.
    """
    quote_events = quotes.select(
        *RUNNER_KEY,
        F.unix_micros("quoted_at").alias("moment"),
        F.lit(False).alias("is_forecast"),
        "quote_id",
        time_ordered_quote().alias("quote"),
    )
    forecast_events = filter_valid_forecasts(forecasts).select(
        *FORECAST_KEY,
        "prob",
        F.unix_micros("issued_at").alias("moment"),
        F.lit(True).alias("is_forecast"),
    )
    window = ChunkedWindow.measure(
        quote_events, RUNNER_KEY, ["moment", "is_forecast", "quote_id"]
    )
    # Duplicates cannot change a maximum, so only deduplicate when they might be causing an oversized group.
    timeline = forecast_events.unionByName(
        quote_events.distinct() if window.has_large else quote_events,
        allowMissingColumns=True,
    )
    timeline = window.annotate(
        timeline,
        current=running_aggregate(F.max, "quote"),
        last=group_aggregate(F.max, "quote"),
    )

    odds_at_issue = valid_odds_or_null("current.odds")
    last_odds = valid_odds_or_null("last.odds")
    return timeline.filter(F.col("is_forecast") & F.col("last").isNotNull()).select(
        *FORECAST_KEY,
        "current.quote_id",
        odds_at_issue.alias("odds_at_issue"),
        last_odds.alias("last_odds"),
        (F.col("prob") * odds_at_issue).alias("expected_return"),
        (odds_at_issue / last_odds).alias("price_ratio"),
    )
