"""Feature store with incremental refresh for new and corrected results."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.operators.features import (
    FEATURES,
    HORSE_FEATURES,
    PEOPLE_FEATURES,
    build_features,
    cold_start_defaults,
    fill_cold_start,
    resolve_defaults,
    filter_related_results,
    with_horse_features,
)
from turfcast.operators.form import MODEL_CONTEXTS
from turfcast.operators.groups import build_career_window, build_race_window
from turfcast.operators.key_filters import bloom_semi_join, bloom_anti_join
from turfcast.operators.markets import with_market_probability
from turfcast.operators.reshape import union_all
from turfcast.operators.strike_rates import (
    PERSON_ID_COLUMNS,
    daily_runs,
    trailing_sum,
    trailing_rate,
)
from turfcast.session import scratch_tables
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import (
    OUTCOME_COLUMNS,
    RUNNER_KEY,
    RUNNERS_SCHEMA,
    require_columns,
)
from turfcast.sources.stored_table import StoredTable
from turfcast.stores.results import (
    VERSION_COLUMNS,
    with_initial_version,
    get_pending_updates,
)

# Partition column: quarters since year 0. Folds and strike-rate windows each span roughly one quarter.
QUARTER_COLUMN = "quarter_no"

# Input columns for the horse and market features.
RELATED_COLUMNS = (
    *RUNNER_KEY,
    "race_date",
    *MODEL_CONTEXTS.values(),
    *OUTCOME_COLUMNS,
    "sp_odds",
)

# Columns that are computed together, so an update invalidates either the whole group or none of it.
FEATURE_GROUPS = {
    "horse": HORSE_FEATURES,
    "market": ("sp_odds", "market_implied_prob"),
    **{person_col: (feature,) for feature, person_col in PEOPLE_FEATURES.items()},
}


class FeatureStore:
    """Feature table with one row per runner, holding its 17 result columns and ten features.

    The settings and defaults from the initial build are stored with the table and reused by every
    refresh, so new results never change rows that do not depend on them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, RUNNER_KEY, partition_by=QUARTER_COLUMN)

    def replace(
        self, results: DataFrame, settings: FeatureSettings = FeatureSettings()
    ) -> None:
        """Build features from a full results table and overwrite the feature table."""
        require_columns(results, RUNNERS_SCHEMA)
        settings = resolve_defaults(results, settings)
        features = _with_quarter(
            with_initial_version(
                build_features(results.select(*RUNNERS_SCHEMA), settings)
            )
        )
        # Sorting each file by date lets a fold skip Parquet pages outside its range, with no extra shuffle.
        self._table.replace(
            features.sortWithinPartitions(QUARTER_COLUMN, "race_date"),
            settings=asdict(settings),
        )

    def settings(self) -> FeatureSettings:
        """Return the settings used to build the stored features."""
        return FeatureSettings(**self._table.notes()["settings"])

    def read(self) -> DataFrame:
        """Return the current feature table, excluding voided runners."""
        return (
            self._table.read()
            .filter(~F.col("voided"))
            .drop(*VERSION_COLUMNS, QUARTER_COLUMN)
        )

    def refresh(self, updates: DataFrame) -> None:
        """Apply a change feed, recomputing only affected features and upserting only changed rows.

        An update affects the horse's career, the race's market, and the trailing windows of the
        jockeys and trainers on both the old and new versions of the row. A career can span any
        quarter, so a few narrow columns are scanned across all partitions. All other reads are
        pruned to the affected quarters.
        """
        stored = self._table.read()
        settings = self.settings()
        with scratch_tables(self._table.spark) as stage:
            pending = stage(_with_quarter(get_pending_updates(updates, stored)))
            if pending.isEmpty():
                return
            current = stored.filter(~F.col("voided"))
            incoming = pending.filter(~F.col("voided"))
            key_cols = [*RUNNER_KEY, "race_date", *PERSON_ID_COLUMNS.values()]
            superseded = bloom_semi_join(current, pending, RUNNER_KEY)
            changed_keys = stage(
                superseded.select(key_cols).union(incoming.select(key_cols))
            )
            merged = bloom_anti_join(current, pending, RUNNER_KEY).unionByName(
                incoming, allowMissingColumns=True
            )

            related = stage(
                filter_related_results(merged, changed_keys).select(*RELATED_COLUMNS)
            )
            patches = stage(
                _merge_patches_by_runner(
                    _recompute_affected_features(
                        merged, related, changed_keys, settings
                    )
                )
            )
            patched = _apply_patches(
                merged.filter(_quarter_partition_filter(patches, 0)), patches
            )
            patched = fill_cold_start(patched, cold_start_defaults(merged, settings))
            changed_rows = patched.filter(
                ~F.struct(*FEATURES).eqNullSafe(F.col("_stored"))
            ).select(stored.columns)
            self._table.upsert(
                changed_rows.unionByName(
                    pending.filter("voided"), allowMissingColumns=True
                )
            )


def _with_quarter(df: DataFrame) -> DataFrame:
    return df.withColumn(QUARTER_COLUMN, _quarter_index(F.col("race_date")))


def _quarter_index(date_col: Column) -> Column:
    return 4 * F.year(date_col) + F.quarter(date_col) - 1


def _quarter_partition_filter(df: DataFrame, days: int) -> Column:
    """Build a partition filter for the quarters within ``days`` of any race date in ``df``."""
    quarters = F.sequence(
        _quarter_index(F.date_sub("race_date", days)),
        _quarter_index(F.date_add("race_date", days)),
    )
    return F.col(QUARTER_COLUMN).isin(
        sorted(
            quarter
            for (quarter,) in df.select(F.explode(quarters)).distinct().collect()
        )
    )


def _recompute_affected_features(
    results: DataFrame,
    related: DataFrame,
    changed_keys: DataFrame,
    settings: FeatureSettings,
) -> dict[str, DataFrame]:
    """For each feature group, recompute the rows of the updated ``results`` affected by ``changed_keys``."""
    race_window = build_race_window(related)
    days = settings.strike_rate_days
    first_changes = changed_keys.groupBy("horse_id").agg(
        F.min("race_date").alias("changed_on")
    )
    careers = with_horse_features(
        related.join(first_changes, "horse_id"),
        build_career_window(related, race_window.n_rows),
        settings,
    )
    pruned_results = results.filter(_quarter_partition_filter(changed_keys, days))
    return {
        "horse": careers.filter(F.col("race_date") >= F.col("changed_on")),
        "market": with_market_probability(
            related.join(changed_keys, "race_id", "left_semi"), race_window
        ),
        **{
            person_col: _recompute_affected_strike_rates(
                pruned_results.drop(feature), changed_keys, person_col, feature, days
            )
            for feature, person_col in PEOPLE_FEATURES.items()
        },
    }


def _recompute_affected_strike_rates(
    results: DataFrame,
    changed_keys: DataFrame,
    person_col: str,
    feature: str,
    days: int,
) -> DataFrame:
    """Recompute strike rates for a person's runs on or up to ``days`` after the date of one of their changed rows.

    Those runs and their trailing windows fall within one window length of the changed row, so dates are
    bucketed into periods of that length and only the changed and adjacent periods are re-aggregated.
    """
    daily_key = [person_col, "race_date"]
    period = F.floor(F.unix_date("race_date") / days)
    change_counts = (
        changed_keys.dropna(subset=[person_col])
        .groupBy(daily_key)
        .agg(F.count("*").alias("touches"))
    )
    periods = changed_keys.select(
        person_col, F.explode(F.sequence(period - 1, period + 1)).alias("period")
    )
    candidate_runs = results.withColumn("period", period).join(
        periods, [person_col, "period"], "left_semi"
    )
    is_affected = F.col("touches").isNotNull() | (
        trailing_sum("touches", [person_col], days) > 0
    )
    rates = (
        daily_runs(candidate_runs, [person_col])
        .join(change_counts, daily_key, "full")
        .select(
            *daily_key,
            trailing_rate([person_col], days).alias(feature),
            is_affected.alias("reached"),
        )
        .filter("reached")
    )
    return candidate_runs.join(rates, daily_key)


def _merge_patches_by_runner(patches: dict[str, DataFrame]) -> DataFrame:
    """Merge patches into one row per runner, with a struct of new values for each patched feature group."""
    key_cols = [*RUNNER_KEY, "race_date"]
    struct_dfs = (
        df.select(*key_cols, F.struct(*FEATURE_GROUPS[group]).alias(f"_{group}"))
        for group, df in patches.items()
    )
    agg_exprs = (
        F.first(f"_{group}", ignorenulls=True).alias(f"_{group}") for group in patches
    )
    return union_all(struct_dfs).groupBy(key_cols).agg(*agg_exprs)


def _apply_patches(df: DataFrame, patches: DataFrame) -> DataFrame:
    """Return only the rows that have a patch, with new values applied and previous features in ``_stored``."""
    patched_cols = {
        name: F.when(F.col(f"_{group}").isNull(), F.col(name)).otherwise(
            F.col(f"_{group}")[name]
        )
        for group, names in FEATURE_GROUPS.items()
        for name in names
    }
    matched = df.join(patches.drop("race_date"), RUNNER_KEY)
    return matched.withColumn("_stored", F.struct(*FEATURES)).withColumns(patched_cols)
