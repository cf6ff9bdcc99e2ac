"""Isotonic recalibration of forecasts, fitted on each fold's training period and applied out of time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.operators.folds import build_fold_calendar, select_validation_rows
from turfcast.operators.forecasts import FORECAST_KEY, join_results
from turfcast.operators.groups import CHUNK_COLUMN, ChunkedWindow, running_aggregate
from turfcast.session import checkpointed
from turfcast.settings import FoldSettings

CURVE_KEY = ["model_name", "fold"]


def _pool_adjacent_violators(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent blocks in each group until win rates increase with ``prob``, each block's lower bound."""

    def pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("prob")
        block_starts = np.arange(len(pdf))
        counts = pdf["n"].to_numpy()
        wins = pdf["wins"].to_numpy()
        while len(
            increasing_idx := np.flatnonzero(np.diff(wins / counts, prepend=-1) > 0)
        ) < len(block_starts):
            block_starts = block_starts[increasing_idx]
            counts = np.add.reduceat(counts, increasing_idx)
            wins = np.add.reduceat(wins, increasing_idx)
        return pdf.iloc[block_starts].assign(n=counts, wins=wins)

    return blocks.groupBy(*keys).applyInPandas(pool_blocks, blocks.schema)


def fit_isotonic_steps(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Fit an isotonic regression of ``win`` on ``prob`` per group. Return each step's lowest ``prob`` and ``fitted``.

    Each row is one run, or a pre-aggregate of ``count_col`` runs with ``win`` as their total wins.
    The fit does not depend on the order in which violators are pooled, so skewed groups are pooled
    per chunk first. The intermediate result is small: steps have distinct win rates, and ``n`` rows
    allow only about ``n ** (2 / 3)`` of those.
    """
    n_runs = F.sum(count_col) if count_col else F.count("*")
    blocks = checkpointed(
        df.groupBy(*keys, "prob").agg(n_runs.alias("n"), F.sum("win").alias("wins"))
    )
    curve_window = ChunkedWindow.measure(blocks, keys, ["prob"])
    if curve_window.has_large:
        blocks = _pool_adjacent_violators(
            curve_window.partitioned(blocks), [*keys, CHUNK_COLUMN]
        ).drop(CHUNK_COLUMN)
    return _pool_adjacent_violators(blocks, keys).select(
        *keys, "prob", (F.col("wins") / F.col("n")).alias("fitted")
    )


def recalibrate(
    forecasts: DataFrame, results: DataFrame, settings: FoldSettings = FoldSettings()
) -> DataFrame:
    """Calibrate each validation forecast with an isotonic curve fitted on its model's earlier forecasts.

    The calibrated value comes from the last step at or below ``prob``, falling back to the first step.
    A model with no labelled training forecasts in a fold produces no rows for that fold.
    """
    folds = build_fold_calendar(results, settings)
    labelled_df = checkpointed(
        join_results(forecasts, results).select(
            *FORECAST_KEY, "race_date", "prob", "win"
        )
    )
    # A row is training data for its first fold and all later ones, so aggregate before exploding by fold.
    first_fold = F.coalesce(
        *(F.when(fold.trains(), fold.fold) for fold in folds), F.lit(None).cast("int")
    )
    training_df = (
        labelled_df.groupBy("model_name", "prob", first_fold.alias("fold"))
        .agg(F.count("*").alias("runs"), F.sum("win").alias("win"))
        .withColumn("fold", F.explode(F.sequence("fold", F.lit(len(folds)))))
    )
    steps = checkpointed(fit_isotonic_steps(training_df, CURVE_KEY, "runs"))
    sentinel_steps = steps.groupBy(CURVE_KEY).agg(
        F.lit(-1.0).alias("prob"), F.min("fitted").alias("fitted")
    )

    # Steps have null runner keys and nulls sort first, so a step precedes forecasts with the same `prob`.
    validation_df = select_validation_rows(labelled_df, folds)
    curve_window = ChunkedWindow.measure(
        validation_df, CURVE_KEY, ["prob", "race_id", "horse_id"]
    )
    combined_df = validation_df.unionByName(
        steps.unionByName(sentinel_steps), allowMissingColumns=True
    )
    return (
        curve_window.annotate(
            combined_df, calibrated_prob=running_aggregate(F.max, "fitted")
        )
        .dropna(subset=["race_id", "calibrated_prob"])
        .select(*FORECAST_KEY, "fold", "prob", "calibrated_prob")
    )
