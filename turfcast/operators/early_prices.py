"""Predictive accuracy of pre-race prices compared with starting prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.functions.odds import clip_market_prob, inverse_odds
from turfcast.functions.scoring import brier_score, log_loss
from turfcast.operators.betting import time_ordered_quote
from turfcast.operators.groups import ChunkedWindow, group_aggregate, build_race_window
from turfcast.operators.reshape import fill_missing_keys, explode_variants
from turfcast.sources.schemas import RUNNER_KEY

LEAD_MINUTES = (0, 10, 60, 360, 1440)


def accuracy_by_lead_time(
    quotes: DataFrame, results: DataFrame, lead_minutes: Sequence[int] = LEAD_MINUTES
) -> DataFrame:
    """Score early and starting prices, with one row per lead time (minutes before a race's last quote).

    Both are scored on the same races: those in which every runner has a valid early and starting price.
    A suspended price does not fall back to an older one.
    """
    race_window = build_race_window(results)
    sp_prob = inverse_odds("sp_odds")
    runners = race_window.distinct_with(
        results.select(*RUNNER_KEY, "win", "sp_odds"),
        _implied_probs_by_lead_time(quotes, lead_minutes),
    )
    runners = race_window.annotate(
        runners,
        first_horse=group_aggregate(F.min, "horse_id"),
        starting_book=group_aggregate(F.sum, sp_prob),
        **{
            f"book_{lead}": group_aggregate(F.sum, f"chance_{lead}")
            for lead in lead_minutes
        },
        **{
            f"whole_{lead}": group_aggregate(
                F.min, (F.col(f"chance_{lead}") + sp_prob).isNotNull()
            )
            for lead in lead_minutes
        },
    )
    lead_variants = (
        {
            "lead_minutes": F.lit(lead),
            "early": F.expr(f"if(whole_{lead}, chance_{lead} / book_{lead}, NULL)"),
        }
        for lead in lead_minutes
    )
    probs = {
        "early": clip_market_prob("early"),
        "sp": clip_market_prob(sp_prob / F.col("starting_book")),
    }
    report = (
        runners.select("*", explode_variants(lead_variants))
        .filter(F.col("early").isNotNull())
        .groupBy("lead_minutes")
        .agg(
            F.count_if(F.col("horse_id") == F.col("first_horse")).alias("n_races"),
            F.count("*").alias("n_runners"),
            *(log_loss(prob).alias(f"{name}_log_loss") for name, prob in probs.items()),
            *(brier_score(prob).alias(f"{name}_brier") for name, prob in probs.items()),
        )
    )
    return fill_missing_keys(
        report, [{"lead_minutes": lead} for lead in lead_minutes]
    ).fillna(0, ["n_races", "n_runners"])


def _implied_probs_by_lead_time(
    quotes: DataFrame, lead_minutes: Sequence[int]
) -> DataFrame:
    """Return the inverse of each quoted runner's latest odds as of each lead time."""
    race_window = ChunkedWindow.measure(quotes, ["race_id"], ["quote_id"])
    quote_micros = F.unix_micros("quoted_at")
    with_close = race_window.annotate(
        race_window.distinct(quotes), close=group_aggregate(F.max, quote_micros)
    )
    eligible_quotes = {
        lead: F.when(
            quote_micros <= F.col("close") - lead * 60_000_000, time_ordered_quote()
        )
        for lead in lead_minutes
    }
    return with_close.groupBy(RUNNER_KEY).agg(
        *(
            inverse_odds(F.max(quote)["odds"]).alias(f"chance_{lead}")
            for lead, quote in eligible_quotes.items()
        )
    )
