"""Features that compare a runner's recent form with the other runners in its race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turfcast.functions.numeric import null_to_zero
from turfcast.operators.groups import build_career_window, rolling_mean
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import RUNNER_KEY


def compute_relative_form(
    results: DataFrame, n_starts: int = FeatureSettings.recent_starts
) -> DataFrame:
    """Compute each runner's recent place rate and rank, plus its rivals' mean rate, best rate and debut count.

    A rate over a few starts has low cardinality, so grouping by it leaves only a few rows per race,
    regardless of field size.
    """
    career_window = build_career_window(results)
    form_df = career_window.annotate(
        career_window.distinct(results), form=rolling_mean("place", n_starts)
    )
    form, n = F.col("form"), F.col("n")
    runners = form_df.select(
        *RUNNER_KEY,
        form.isNull().cast("int").alias("debut"),
        null_to_zero(form).alias("form"),
    )

    rank_window = Window.partitionBy("race_id").orderBy(form.desc())
    race_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_better = F.sum(n).over(rank_window) - n
    is_unique_best = (n_better == 0) & (n == 1)
    form_stats = (
        runners.groupBy("race_id", form)
        .agg(F.count("*").alias("n"), F.sum("debut").alias("debuts"))
        .select(
            "race_id",
            form,
            (n_better + 1).cast("int").alias("form_rank"),
            F.try_divide(
                F.sum(form * n).over(race_window) - form, F.sum(n).over(race_window) - 1
            ).alias("rivals_mean_form"),
            F.when(is_unique_best, F.lead(form).over(rank_window))
            .otherwise(F.max(form).over(race_window))
            .alias("best"),
            F.sum("debuts").over(race_window).alias("debuts"),
        )
    )
    return runners.join(form_stats, ["race_id", "form"]).select(
        *RUNNER_KEY,
        form,
        "form_rank",
        "rivals_mean_form",
        F.col("best").alias("rivals_best_form"),
        (F.col("debuts") - F.col("debut")).alias("n_debut_rivals"),
    )
