"""Profiling and data quality checks to run on a results table before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfcast.operators import audits
from turfcast.sources.tables import read_table, table_path


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the results: rows, races, horses, people, dates, win rate and field size."""
    return audits.profile(read_table(spark, data_dir, "runners"))


def approx_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of races, horses and partnerships per month and year using sketches."""
    return audits.activity_by_period(read_table(spark, data_dir, "runners"))


def runner_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and distinct values in each column of the raw table."""
    return audits.audit_columns(spark.read.parquet(table_path(data_dir, "runners")))


def race_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every race for missing runners, a single winner, a full book and labels that match positions."""
    return audits.audit_races(read_table(spark, data_dir, "runners"))
