"""Jobs that train, backtest, analyse and apply the win model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfcast.models import alternatives, experiments
from turfcast.models.backtest import Backtest, run_backtest
from turfcast.models.boosting import fit_trees, fit_with_early_stopping
from turfcast.models.explanations import explain_predictions
from turfcast.models.logistic import logistic_backtest
from turfcast.models.promotion import challenge_model
from turfcast.models.splits import HOLDOUT_DAYS, FoldSplit
from turfcast.models.tipster import CARDS_SHEET, Tipster, publish_cards
from turfcast.models.tree_table import node_table
from turfcast.plans.features.jobs import feature_table
from turfcast.plans.loading.jobs import merge_result_updates
from turfcast.report import run_report, summarise_report
from turfcast.session import new_work_folder
from turfcast.settings import ModelSettings, Settings
from turfcast.sources.csv_files import TIME_ORDER, Sheet, export_csv, read_export
from turfcast.sources.tables import read_table, table_path


def _build_and_run_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    holdout_days: int | None = None,
) -> Backtest:
    features = feature_table(spark, data_dir, settings.features)
    return run_backtest(
        features, new_work_folder(spark, "backtest"), settings, holdout_days
    )


def _build_latest_split(spark: SparkSession, data_dir: str) -> FoldSplit:
    return FoldSplit.latest(feature_table(spark, data_dir))


def full_run_report(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the full pipeline from results to features, backtest and CSV reports, and return summary metrics."""
    output_folder = new_work_folder(spark, "full-run")
    run_report(spark, table_path(data_dir, "runners"), output_folder, settings)
    return summarise_report(spark, output_folder)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit boosted trees on each fold's training set and compare them with the market on its validation set."""
    return _build_and_run_backtest(spark, data_dir, settings).scorecard()


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all of the backtest's out-of-sample probabilities as CSV, with fair odds and market prices."""
    folder = new_work_folder(spark, "predictions-export")
    export_csv(
        spark,
        folder,
        {
            "predictions": Sheet(
                _build_and_run_backtest(spark, data_dir).predictions(), TIME_ORDER
            )
        },
    )
    return read_export(spark, folder, "predictions")


def backtest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the calibration of backtest and market probabilities in ten quantile bins."""
    return _build_and_run_backtest(spark, data_dir).calibration()


def holdout_stopping_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with early stopping on the last 90 training days, to avoid leakage from the validation set."""
    metrics = _build_and_run_backtest(
        spark, data_dir, holdout_days=HOLDOUT_DAYS
    ).metrics()
    return metrics.select(
        "fold",
        "n_fit",
        "n_stop",
        "n_val",
        "best_round",
        "model_log_loss",
        "market_log_loss",
    )


def score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all results, save the model, and use the saved model to price and export upcoming races."""
    results = read_table(spark, data_dir, "runners")
    folder = new_work_folder(spark, "scored-cards")
    Tipster.train(results).save(spark, f"{folder}/model")
    publish_cards(
        f"{folder}/model",
        read_table(spark, data_dir, "race_entries"),
        results,
        f"{folder}/export",
    )
    return read_export(spark, f"{folder}/export", CARDS_SHEET)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fold's validation loss per boosting round, and the round chosen by early stopping."""
    return experiments.stopping_curve(
        _build_latest_split(spark, data_dir), new_work_folder(spark, "model")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by split count in the latest fold's model."""
    return experiments.split_importance(
        _build_latest_split(spark, data_dir), new_work_folder(spark, "model")
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in validation loss when each is permuted."""
    return experiments.shuffle_importance(_build_latest_split(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain without horse form, jockey and trainer, or market features to measure each group's contribution."""
    return experiments.ablate_input_families(_build_latest_split(spark, data_dir))


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune learning rate and tree size on the end of the training period, and report validation metrics for each."""
    return experiments.search_settings(_build_latest_split(spark, data_dir))


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each prediction in the latest fold and to its difference from the market."""
    split = _build_latest_split(spark, data_dir)
    return explain_predictions(
        split.validation, fit_trees(split.train, ModelSettings())
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a ridge logistic regression on the same folds as a baseline for the boosted trees."""
    return logistic_backtest(feature_table(spark, data_dir))


def place_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict top-three finishes instead of wins for the latest fold, with fair place odds."""
    return alternatives.place_probabilities(_build_latest_split(spark, data_dir))


def race_softmax_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest fold's races with a softmax choice model, so probabilities sum to one per race."""
    return alternatives.race_choice_probabilities(_build_latest_split(spark, data_dir))


def model_tree_export(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Export the latest fold's model as a CSV table of tree nodes for external scoring and auditing."""
    split = _build_latest_split(spark, data_dir)
    folder = new_work_folder(spark, "model-export")
    model = fit_with_early_stopping(split.train, split.validation, settings).model
    export_csv(
        spark,
        folder,
        {
            "nodes": Sheet(
                node_table(model, split.train, settings.label), ["round_no", "node_id"]
            )
        },
    )
    return read_export(spark, folder, "nodes")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Retrain on the updated results, and promote the new model only if it performs better on the latest races."""
    results = read_table(spark, data_dir, "runners")
    updated_results = merge_result_updates(spark, data_dir)
    return challenge_model(
        results, updated_results, new_work_folder(spark, "models"), settings
    )
