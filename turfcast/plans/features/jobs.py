"""Jobs that compute point-in-time features from data available before each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfcast.operators import form, head_to_head, relative_form, strike_rates
from turfcast.operators.features import FEATURES, build_entry_features
from turfcast.session import new_work_folder
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import RUNNER_KEY
from turfcast.sources.tables import read_table
from turfcast.stores.features import FeatureStore


def _build_feature_store(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> FeatureStore:
    store = FeatureStore(spark, new_work_folder(spark, "features"))
    store.replace(read_table(spark, data_dir, "runners"), settings)
    return store


def feature_table(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build and store every runner's ten form, strike-rate and market features, with cold-start defaults."""
    return _build_feature_store(spark, data_dir, settings).read()


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table, then incrementally refresh every row whose history the change feed affects."""
    store = _build_feature_store(spark, data_dir)
    store.refresh(read_table(spark, data_dir, "result_updates"))
    return store.read().select(*RUNNER_KEY, "race_date", *FEATURES)


def entry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten features for each race card entry, using only results from before its race date."""
    features = build_entry_features(
        read_table(spark, data_dir, "race_entries"),
        read_table(spark, data_dir, "runners"),
    )
    return features.select(*RUNNER_KEY, "race_date", *FEATURES)


def horse_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each horse's last ten starts, career length and time since its last start; null without history."""
    return form.recent_form(read_table(spark, data_dir, "runners"))


def strict_prior_day_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise form using only starts before the race date, and count the excluded same-day starts."""
    return form.morning_form(read_table(spark, data_dir, "runners"))


def horse_context_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's prior record for the current race's distance, track and going."""
    return form.context_records(read_table(spark, data_dir, "runners"))


def daily_strike_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every jockey's and trainer's runs, wins and strike rate over the 90 days before each race date."""
    return strike_rates.strike_rate_lookup(read_table(spark, data_dir, "runners"))


def runner_strike_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14, 90 and 365-day strike rates for each runner's jockey, trainer and jockey-trainer pair."""
    return strike_rates.strike_rates_by_span(read_table(spark, data_dir, "runners"))


def field_relative_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each runner's recent place rate with those of the other runners in its race."""
    return relative_form.compute_relative_form(read_table(spark, data_dir, "runners"))


def head_to_head_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's prior head-to-head record against the other runners in its race."""
    return head_to_head.compute_head_to_head(read_table(spark, data_dir, "runners"))
