"""Jobs that build walk-forward folds, assign rows to them and evaluate the market baseline."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from turfcast.models.splits import build_model_matrix
from turfcast.operators import folds
from turfcast.operators.features import build_features
from turfcast.operators.market_studies import market_calibration
from turfcast.operators.markets import priced_runners
from turfcast.operators.scorecards import market_by_fold
from turfcast.settings import FoldSettings
from turfcast.sources.schemas import RUNNER_KEY
from turfcast.sources.tables import read_table

FOLD_SCHEME_GRID = tuple(
    FoldSettings(*params) for params in product((6, 12, 24), (1, 3, 6), (0, 7))
)


def fold_calendar(
    spark: SparkSession, data_dir: str, settings: FoldSettings = FoldSettings()
) -> DataFrame:
    """List the expanding walk-forward folds within the results' date range, with runner counts per split."""
    results = read_table(spark, data_dir, "runners")
    return folds.fold_sizes(results, folds.build_fold_calendar(results, settings))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign runners to the training and validation splits of every non-empty fold."""
    results = read_table(spark, data_dir, "runners")
    runners = results.select(*RUNNER_KEY, "race_date").distinct()
    return folds.assign_folds(runners, folds.get_non_empty_folds(results)).select(
        "fold", *runners.columns, "split_name"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of 16 numeric features and the label for the latest fold's training and validation rows."""
    results = read_table(spark, data_dir, "runners")
    return build_model_matrix(
        build_features(results), folds.get_non_empty_folds(results)
    )


def market_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the betting market in each fold as a baseline for the models."""
    return market_by_fold(read_table(spark, data_dir, "runners"))


def calibration_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of market-implied probabilities on validation rows, in ten quantile bins."""
    results = read_table(spark, data_dir, "runners")
    return market_calibration(
        folds.select_validation_rows(
            priced_runners(results), folds.build_fold_calendar(results)
        )
    )


def fold_scheme_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the folds from 18 combinations of training period, fold length and gap, without training a model."""
    return folds.compare_fold_schemes(
        read_table(spark, data_dir, "runners"), FOLD_SCHEME_GRID
    )
