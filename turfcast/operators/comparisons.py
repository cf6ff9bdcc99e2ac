"""Comparisons of forecast accuracy between models and against the market."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.odds import clip_market_prob
from turfcast.functions.scoring import (
    brier_score,
    log_loss,
    model_and_market_errors,
    row_log_loss,
)
from turfcast.operators.folds import (
    build_fold_calendar,
    is_training_row,
    is_validation_row,
    sum_where,
    cross_join_folds,
)
from turfcast.operators.forecasts import join_results, join_results_with_market
from turfcast.session import repartition_fixed
from turfcast.settings import FoldSettings
from turfcast.sources.schemas import RUNNER_KEY

BLEND_WEIGHTS = tuple(tenths / 10 for tenths in range(11))
LOSS_TIE_TOLERANCE = 1e-12

# P(X <= k) for X ~ Poisson(1), truncated at about the resolution of a 32-bit uniform draw.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def compare_model_pairs(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each pair of models on only the runners that both forecast.

    A runner has one distinct forecast per model, so the self-join's fan-out depends on the number of
    models, not on the size of a race or of a model's output.
    """
    matched = join_results(forecasts, results).select(
        *RUNNER_KEY, "win", "model_name", "prob"
    )
    left, right = (
        matched.withColumnsRenamed(
            {"model_name": f"model_{side}", "prob": f"prob_{side}"}
        )
        for side in ("a", "b")
    )
    a_advantage = (F.col("prob_a") - F.col("prob_b")) * (2 * F.col("win") - 1)
    return (
        left.join(right.drop("win"), RUNNER_KEY)
        .filter(F.col("model_a") < F.col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("n_runners"),
            F.count_distinct("race_id").alias("n_races"),
            log_loss("prob_a").alias("log_loss_a"),
            log_loss("prob_b").alias("log_loss_b"),
            brier_score("prob_a").alias("brier_a"),
            brier_score("prob_b").alias("brier_b"),
            F.count_if(a_advantage > 0).alias("n_a_closer"),
            F.count_if(a_advantage < 0).alias("n_b_closer"),
        )
    )


def blend_with_market(
    forecasts: DataFrame, results: DataFrame, settings: FoldSettings = FoldSettings()
) -> DataFrame:
    """For each model and fold, pick the market blend with the lowest training loss and score it on validation data.

    Training sets overlap, so each weight's loss is pre-aggregated by day and then summed per fold.
    """
    blends = [
        clip_market_prob(w * F.col("prob") + (1 - w) * F.col("market_implied_prob"))
        for w in BLEND_WEIGHTS
    ]
    daily = (
        join_results_with_market(forecasts, results)
        .groupBy("model_name", "race_date")
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(row_log_loss(blend)) for blend in blends)).alias("losses"),
        )
    )

    def mean_losses(in_period: Column) -> Column:
        sums = (sum_where(in_period, F.col("losses")[i]) for i in range(len(blends)))
        return F.array(
            *(F.try_divide(loss, sum_where(in_period, "n")) for loss in sums)
        )

    per_fold = (
        cross_join_folds(daily, build_fold_calendar(results, settings))
        .groupBy("model_name", "fold")
        .agg(
            sum_where(is_training_row(), "n").alias("n_train"),
            sum_where(is_validation_row(), "n").alias("n_val"),
            mean_losses(is_training_row()).alias("training"),
            mean_losses(is_validation_row()).alias("validation"),
        )
        .filter((F.col("n_train") > 0) & (F.col("n_val") > 0))
    )
    is_min_loss = F.transform(
        "training", lambda loss: loss <= F.array_min("training") + LOSS_TIE_TOLERANCE
    )
    best_position = F.array_position(is_min_loss, True).cast("int")
    return per_fold.select(
        "model_name",
        "fold",
        "n_train",
        "n_val",
        F.element_at(F.lit(list(BLEND_WEIGHTS)), best_position).alias("weight"),
        F.element_at("validation", best_position).alias("blend_log_loss"),
        F.col("validation")[0].alias("market_log_loss"),
    )


def _poisson_weight(*key_cols: Column | str) -> Column:
    """Derive a Poisson(1) weight from a hash of ``key_cols``, so it is deterministic across reruns and retries."""
    draw = F.shiftrightunsigned(F.xxhash64(*key_cols), 32)
    weight = F.when(draw < POISSON_CDF[0] * 2**32, 0)
    for k, cumulative_prob in enumerate(POISSON_CDF[1:], start=1):
        weight = weight.when(draw < cumulative_prob * 2**32, k)
    return weight.otherwise(len(POISSON_CDF))


def bootstrap_brier_difference(
    forecasts: DataFrame,
    results: DataFrame,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each model's Brier score minus the market's, with a confidence interval from resampling whole races.

    Uses the Poisson bootstrap: each race gets an independent weight in each resample,
    so all resamples are aggregated in one pass over the per-race totals.
    """
    errors = model_and_market_errors("prob")
    race_key = ["model_name", "race_id"]
    per_race = (
        join_results_with_market(forecasts, results)
        .groupBy(race_key)
        .agg(
            F.count("*").alias("matches"),
            F.sum(errors["model_brier"] - errors["market_brier"]).alias("gap"),
        )
    )
    # Resample 0 is the original sample.
    is_observed = F.col("resample") == 0
    per_resample = (
        repartition_fixed(per_race, *race_key)
        .withColumn("race_seed", F.xxhash64(F.lit(seed), *race_key))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn(
            "draws",
            F.when(is_observed, 1).otherwise(_poisson_weight("race_seed", "resample")),
        )
        .groupBy("model_name", "resample")
        .agg(
            F.sum("draws").alias("races"),
            F.sum(F.col("draws") * F.col("matches")).alias("matches"),
            F.sum(F.col("draws") * F.col("gap")).alias("gap"),
        )
    )
    brier_diff = F.try_divide("gap", "matches")
    return per_resample.groupBy("model_name").agg(
        F.max(F.when(is_observed, F.col("races"))).alias("n_races"),
        F.max(F.when(is_observed, F.col("matches"))).alias("n"),
        F.max(F.when(is_observed, brier_diff)).alias("mean_gap"),
        F.percentile(F.when(~is_observed, brier_diff), (1 - confidence) / 2).alias(
            "gap_low"
        ),
        F.percentile(F.when(~is_observed, brier_diff), (1 + confidence) / 2).alias(
            "gap_high"
        ),
    )
