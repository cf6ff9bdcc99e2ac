"""The ten point-in-time runner features, for historical results and upcoming races."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.operators.form import MODEL_CONTEXTS, with_form, with_form_from_history
from turfcast.operators.groups import (
    ChunkedWindow,
    build_career_window,
    build_race_window,
)
from turfcast.operators.markets import priced_runners, with_market_probability
from turfcast.operators.strike_rates import (
    PERSON_ID_COLUMNS,
    distinct_runs,
    build_runs_with_strike_rates,
    with_trailing_rates,
)
from turfcast.session import checkpointed
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import (
    RUNNER_KEY,
    RUNNERS_SCHEMA,
    TABLE_SCHEMAS,
    require_columns,
)

HORSE_FEATURES = (
    "horse_win_rate_last10",
    "horse_place_rate_last10",
    "horse_avg_finish_last10",
    "horse_starts_count",
    "horse_distance_win_rate",
    "horse_track_win_rate",
    "days_since_last_run",
)
PEOPLE_FEATURES = {
    f"{role}_strike_rate_90d": key for role, key in PERSON_ID_COLUMNS.items()
}
FEATURES = (*HORSE_FEATURES, *PEOPLE_FEATURES, "market_implied_prob")


def with_horse_features(
    starts: DataFrame, career_window: ChunkedWindow, settings: FeatureSettings
) -> DataFrame:
    """Add ``HORSE_FEATURES`` to ``starts``, which must be deduplicated and cover each horse's full career."""
    return with_form(starts, career_window, settings.recent_starts, MODEL_CONTEXTS)


def with_people_features(
    df: DataFrame, runs: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add ``PEOPLE_FEATURES``, computed from ``runs``."""
    for name, key in PEOPLE_FEATURES.items():
        df = with_trailing_rates(df, runs, [key], {name: settings.strike_rate_days})
    return df


def build_raw_features(
    results: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per runner with its original columns and ``FEATURES``, which are null where history is missing.

    Form and strike rates are computed separately, each on only the columns it needs. The full rows, with their
    long text columns, are shuffled once, by race, to deduplicate them, join both and add the market probability.
    """
    require_columns(results, RUNNERS_SCHEMA)
    results = results.drop(*FEATURES)
    race_window = build_race_window(results, n_rows)
    career_window = build_career_window(results, race_window.n_rows)
    form = with_horse_features(
        career_window.distinct(results), career_window, settings
    ).select(*RUNNER_KEY, *HORSE_FEATURES)
    lookbacks = {
        (key,): {name: settings.strike_rate_days}
        for name, key in PEOPLE_FEATURES.items()
    }
    rates = build_runs_with_strike_rates(results, lookbacks, race_window.n_rows).select(
        *RUNNER_KEY, *PEOPLE_FEATURES
    )
    runners = race_window.distinct_with(results, form, rates)
    return with_market_probability(runners, race_window).select(
        *results.columns, *FEATURES
    )


def filter_related_results(
    results: DataFrame, runners: DataFrame, also_include: Column | bool = False
) -> DataFrame:
    """Keep the results needed for the horse and market features of ``runners``, plus any matching ``also_include``."""
    horse_matches, race_matches = (
        F.col(name).isin(runners.select(name).distinct())
        for name in ("horse_id", "race_id")
    )
    return results.filter(horse_matches | race_matches | also_include)


def _default_finish_position(runners: DataFrame) -> DataFrame:
    """Return half the mean field size as a one-row DataFrame, averaging over distinct runners rather than races."""
    return runners.agg(F.avg("field_size") / 2)


def resolve_defaults(results: DataFrame, settings: FeatureSettings) -> FeatureSettings:
    """Compute ``debut_avg_finish`` from the data if it is unset, so it can be stored with a table or a model."""
    if settings.debut_avg_finish is not None:
        return settings
    return replace(
        settings,
        debut_avg_finish=_default_finish_position(
            build_race_window(results).distinct(results)
        ).first()[0],
    )


def cold_start_defaults(
    results: DataFrame, settings: FeatureSettings, n_rows: int | None = None
) -> dict[str, Column]:
    """Return the default feature values to use when there is no history."""
    configured = settings.debut_avg_finish
    finish = (
        _default_finish_position(distinct_runs(results, n_rows)).scalar()
        if configured is None
        else F.lit(float(configured))
    )
    return {
        "horse_win_rate_last10": F.lit(0.0),
        "horse_place_rate_last10": F.lit(0.0),
        "horse_avg_finish_last10": finish,
        "horse_distance_win_rate": F.lit(0.0),
        "horse_track_win_rate": F.lit(0.0),
        "days_since_last_run": F.lit(float(settings.debut_rest_days)),
        "jockey_strike_rate_90d": F.lit(0.0),
        "trainer_strike_rate_90d": F.lit(0.0),
    }


def fill_cold_start(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill null history features with their defaults, skipping columns that are not in ``df``."""
    return df.withColumns(
        {
            name: F.coalesce(name, value)
            for name, value in defaults.items()
            if name in df.columns
        }
    )


def build_features(
    results: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per runner with its original columns and the ten features, with cold-start defaults applied.

    No outcome leaks into the features of its own row or an earlier one. Horse features include
    earlier races on the same day; strike rates use earlier days only.

    Partitions are sized for ``n_rows``, which defaults to the number of results. Tables built with the
    same ``n_rows`` have the same partitioning.
    """
    return fill_cold_start(
        build_raw_features(results, settings, n_rows),
        cold_start_defaults(results, settings, n_rows),
    )


def with_history_features(
    entries: DataFrame, results: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add the nine history features to deduplicated entries, using results from before each entry's race date.

    Entries never count as history, so a stale race card cannot leak its own result.
    """
    require_columns(results, RUNNERS_SCHEMA)
    race_days = entries.select("race_date", *PERSON_ID_COLUMNS.values())
    first_date = entries.agg(F.min("race_date")).first()[0]
    in_lookback = F.col("race_date") >= F.date_sub(
        F.lit(first_date), settings.strike_rate_days
    )
    runs = distinct_runs(results.filter(in_lookback)).unionByName(
        race_days, allowMissingColumns=True
    )
    entries = with_form_from_history(
        entries, results, settings.recent_starts, MODEL_CONTEXTS
    )
    return fill_cold_start(
        with_people_features(entries, runs, settings),
        cold_start_defaults(results, settings),
    )


def build_entry_features(
    entries: DataFrame,
    results: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return one row per race card entry, with the entry columns and the ten features."""
    require_columns(entries, TABLE_SCHEMAS["race_entries"])
    priced_entries = checkpointed(
        priced_runners(entries.select(*TABLE_SCHEMAS["race_entries"]))
    )
    return with_history_features(priced_entries, results, settings).select(
        *TABLE_SCHEMAS["race_entries"], *FEATURES
    )
