"""Jobs that evaluate external models' win probabilities against results and the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfcast.operators import betting, comparisons, distributions, scorecards
from turfcast.operators.folds import build_fold_calendar, select_validation_rows
from turfcast.operators.forecasts import (
    build_external_race_cards,
    build_external_predictions,
    join_results,
)
from turfcast.operators.recalibration import recalibrate
from turfcast.session import new_work_folder
from turfcast.sources.csv_files import TIME_ORDER, Sheet, export_csv, read_export
from turfcast.sources.tables import read_table


def _read_forecasts_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecasts"), read_table(
        spark, data_dir, "runners"
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export validation-period forecasts as CSV with their results, market probabilities and fair odds."""
    forecasts, results = _read_forecasts_and_results(spark, data_dir)
    predictions = build_external_predictions(
        forecasts, results, build_fold_calendar(results)
    )
    folder = new_work_folder(spark, "predictions-export")
    export_csv(
        spark, folder, {"predictions": Sheet(predictions, ["model_name", *TIME_ORDER])}
    )
    return read_export(spark, folder, "predictions")


def race_card(
    spark: SparkSession, data_dir: str, race_id: int | None = None
) -> DataFrame:
    """Rank one race's runners by each model's win probability; defaults to the model's first validation race."""
    forecasts, results = _read_forecasts_and_results(spark, data_dir)
    return build_external_race_cards(
        forecasts, results, build_fold_calendar(results), race_id
    )


def fold_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's log loss and Brier score with the market's, per fold."""
    return scorecards.models_by_fold(*_read_forecasts_and_results(spark, data_dir))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fold scorecard to a mean and a standard deviation per model and metric."""
    return scorecards.summarise_folds(fold_scorecard(spark, data_dir), ["model_name"])


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all forecasts per model, and count those that are invalid or have no matching result."""
    return scorecards.models_overall(*_read_forecasts_and_results(spark, data_dir))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model and market metrics by track, distance, class, field size and trainer."""
    return scorecards.models_by_segment(*_read_forecasts_and_results(spark, data_dir))


def race_level_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at race level, using the winner's predicted rank and normalised probability."""
    return scorecards.models_by_race(*_read_forecasts_and_results(spark, data_dir))


def rolling_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's rolling 90-day Brier score relative to the market's, to detect model drift."""
    return scorecards.models_over_time(*_read_forecasts_and_results(spark, data_dir))


def calibration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration on validation rows, in ten exact quantile bins."""
    forecasts, results = _read_forecasts_and_results(spark, data_dir)
    return distributions.calibration(
        join_results(
            forecasts, select_validation_rows(results, build_fold_calendar(results))
        ),
        ["model_name"],
        "prob",
    )


def approx_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration over all dates with approximate quantile bins, which avoids sorting the forecasts."""
    return distributions.sketched_calibration(
        join_results(*_read_forecasts_and_results(spark, data_dir)),
        ["model_name"],
        "prob",
    )


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, which measures how well it ranks winners above losers."""
    return distributions.area_under_roc(
        join_results(*_read_forecasts_and_results(spark, data_dir)),
        ["model_name"],
        "prob",
    )


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate validation-period forecasts with isotonic regression fitted on each model's earlier forecasts."""
    return recalibrate(*_read_forecasts_and_results(spark, data_dir))


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on their common runners, since each model covers different races."""
    return comparisons.compare_model_pairs(
        *_read_forecasts_and_results(spark, data_dir)
    )


def market_blend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each model with the market using a weight tuned on earlier data, and evaluate it out of time."""
    return comparisons.blend_with_market(*_read_forecasts_and_results(spark, data_dir))


def bootstrap_skill_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's Brier score difference from the market."""
    return comparisons.bootstrap_brier_difference(
        *_read_forecasts_and_results(spark, data_dir)
    )


def value_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every value bet that each model identifies, reporting daily profit and drawdown."""
    return betting.settle_value_bets(*_read_forecasts_and_results(spark, data_dir))


def forecast_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each forecast to the price available when it was issued, and report the later price movement."""
    return betting.join_prices_asof(
        read_table(spark, data_dir, "forecasts"),
        read_table(spark, data_dir, "odds_quotes"),
    )
