"""Form features from each horse's previous starts. Missing history is left null; defaults are filled downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import null_to_zero
from turfcast.operators.groups import (
    WindowAggregate,
    ChunkedWindow,
    build_career_window,
    preceding_aggregate,
    rolling_mean,
    running_aggregate,
)
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import OUTCOME_COLUMNS, RUNNER_KEY

# Maps each recent-form feature to the outcome column it averages.
RECENT_MEANS = {
    "horse_win_rate_last10": "win",
    "horse_place_rate_last10": "place",
    "horse_avg_finish_last10": "finish_position",
}
FORM_COLUMNS = (*RECENT_MEANS, "horse_starts_count", "days_since_last_run")

# Maps a feature prefix to a column on which earlier starts must match the current one. Each entry
# produces the columns `<prefix>_starts` and `<prefix>_win_rate`.
Contexts = dict[str, str]
MODEL_CONTEXTS: Contexts = {"horse_distance": "distance_f", "horse_track": "track"}


def _recent_means(n_starts: int, inclusive: bool = False) -> dict[str, WindowAggregate]:
    return {
        name: rolling_mean(outcome, n_starts, inclusive)
        for name, outcome in RECENT_MEANS.items()
    }


def _with_career_stats(
    df: DataFrame,
    career_window: ChunkedWindow,
    contexts: Contexts,
    **extra_aggregates: WindowAggregate,
) -> DataFrame:
    """Add career starts, days since last run and per-context stats. Rows without an outcome are not counted."""
    has_outcome = F.col("win").isNotNull()
    aggregates = {
        "horse_starts_count": preceding_aggregate(F.sum, has_outcome.cast("int")),
        "_last_run": preceding_aggregate(
            F.max, F.when(has_outcome, F.col("race_date"))
        ),
    }
    features = {
        "horse_starts_count": null_to_zero("horse_starts_count"),
        "days_since_last_run": F.datediff("race_date", "_last_run"),
    }
    for prefix, column in contexts.items():
        starts_col = f"{prefix}_starts"
        wins_col = f"_{prefix}_wins"
        aggregates |= {
            starts_col: preceding_aggregate(F.sum, has_outcome.cast("int"), column),
            wins_col: preceding_aggregate(F.sum, "win", column),
        }
        features |= {
            starts_col: null_to_zero(starts_col),
            f"{prefix}_win_rate": F.try_divide(wins_col, starts_col),
        }
    return (
        career_window.annotate(df, **aggregates, **extra_aggregates)
        .withColumns(features)
        .drop(*aggregates.keys() - features)
    )


def with_form(
    starts: DataFrame, career_window: ChunkedWindow, n_starts: int, contexts: Contexts
) -> DataFrame:
    """Add ``FORM_COLUMNS`` and per-context stats to deduplicated starts. Earlier same-day races count as history."""
    return _with_career_stats(
        starts, career_window, contexts, **_recent_means(n_starts)
    )


def recent_form(
    results: DataFrame, n_starts: int = FeatureSettings.recent_starts
) -> DataFrame:
    """Compute each runner's recent win rate, place rate and mean finish, plus career starts and days since last run."""
    career_window = build_career_window(results)
    return with_form(
        career_window.distinct(results), career_window, n_starts, {}
    ).select(*RUNNER_KEY, *FORM_COLUMNS)


def morning_form(
    results: DataFrame, n_starts: int = FeatureSettings.recent_starts
) -> DataFrame:
    """Compute recent form as of the start of race day, and count the earlier same-day starts this excludes."""
    career_window = build_career_window(results)
    form_df = with_form(career_window.distinct(results), career_window, n_starts, {})
    start_of_day_form = F.when(
        ~F.col("days_since_last_run").eqNullSafe(0),
        F.struct("race_date", *FORM_COLUMNS),
    )
    return career_window.annotate(
        form_df, morning=running_aggregate(F.max, start_of_day_form)
    ).select(
        *RUNNER_KEY,
        *(f"morning.{name}" for name in FORM_COLUMNS),
        (F.col("horse_starts_count") - F.col("morning.horse_starts_count")).alias(
            "same_day_starts"
        ),
    )


def parse_going(going_col: str) -> Column:
    """Extract the ground condition from the going, dropping any trailing note. Returns null if empty."""
    return F.nullif(F.substring_index(going_col, " ", 1), F.lit(""))


def context_records(results: DataFrame) -> DataFrame:
    """Compute each runner's prior starts and win rate for the current race's distance, track and ground."""
    contexts = {"distance": "distance_f", "track": "track", "ground": "ground"}
    career_window = build_career_window(results)
    starts = career_window.distinct(results.withColumn("ground", parse_going("going")))
    return _with_career_stats(starts, career_window, contexts).select(
        *RUNNER_KEY,
        *(
            f"{prefix}_{metric}"
            for prefix in contexts
            for metric in ("starts", "win_rate")
        ),
    )


def with_form_from_history(
    entries: DataFrame, results: DataFrame, n_starts: int, contexts: Contexts
) -> DataFrame:
    """Add the :func:`with_form` features to entries, using only results from strictly earlier dates.

    This is an as-of join. Entries are unioned with each horse's history and sorted before same-day
    results, so each entry gets the horse's form as it stood after its most recent prior start.
    """
    sort_columns = ["horse_id", "race_date", "_is_result", "race_id"]
    entries = entries.drop(*OUTCOME_COLUMNS).withColumn("_is_result", F.lit(False))
    results = results.withColumn("_is_result", F.lit(True)).select(
        *sort_columns, *contexts.values(), *OUTCOME_COLUMNS
    )
    career_window = ChunkedWindow.measure(
        results.select(sort_columns).union(entries.select(sort_columns)),
        sort_columns[:1],
        sort_columns[1:],
    )

    starts = career_window.distinct(results.join(entries, "horse_id", "left_semi"))
    post_race_form = career_window.annotate(
        starts, **_recent_means(n_starts, inclusive=True)
    )
    timeline = entries.unionByName(post_race_form, allowMissingColumns=True)
    latest_form = preceding_aggregate(
        F.max,
        F.when(F.col("_is_result"), F.struct("race_date", "race_id", *RECENT_MEANS)),
    )
    return (
        _with_career_stats(timeline, career_window, contexts, _latest=latest_form)
        .filter(~F.col("_is_result"))
        .withColumns({name: F.col("_latest")[name] for name in RECENT_MEANS})
        .drop("_is_result", "_latest", *OUTCOME_COLUMNS)
    )
