"""Ridge logistic regression on the walk-forward folds, used as the baseline for the tree models.

The folds' training rows overlap, so all folds are fitted together by Newton's method. In each pass, tasks
compute partial sums per fold and Spark aggregates them. The training rows are never copied per fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.functions.numeric import finite_or_null
from turfcast.functions.scoring import brier_score, log_loss
from turfcast.operators.folds import (
    Fold,
    is_training_row,
    get_non_empty_folds,
    cross_join_folds,
)
from turfcast.operators.reshape import create_literal_df
from turfcast.session import run_concurrently
from turfcast.settings import ModelSettings, Settings

# A fit has converged once a Newton step's predicted decrease in the objective falls below this.
TOLERANCE = 1e-10
MAX_PASSES = 500

REPORT_FIELDS = "fold int, n_train bigint, n_val bigint, train_log_loss double, val_log_loss double, val_brier double"

Scales = dict[tuple[int, str], tuple[float, float]]


def logistic_backtest(
    features: DataFrame, settings: Settings = Settings(), penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression per fold and return its training and validation metrics.

    The objective is log loss plus ``penalty`` times the sum of squared weights. Features are standardised
    using their finite training values; missing or non-finite values and constant features become 0.
    Folds whose training rows all have the same label are skipped.
    """
    feature_names = settings.model.inputs
    label = settings.model.label
    folds = get_non_empty_folds(features, settings.folds)
    cleaned_df = features.withColumns(
        {
            name: finite_or_null(F.col(name).cast("double"))
            for name in (*feature_names, label)
        }
    )
    scaling_stats = _compute_scaling_stats(cleaned_df, [*feature_names, label], folds)
    trainable_folds = [fold for fold in folds if (fold.fold, label) in scaling_stats]
    coefficients = _fit(
        cleaned_df, trainable_folds, scaling_stats, settings.model, penalty
    )

    def standardise(fold: Fold, name: str) -> Column:
        if (fold.fold, name) not in scaling_stats:
            return F.lit(0.0)
        mean, stddev = scaling_stats[fold.fold, name]
        return F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))

    def score_fold(fold: Fold) -> dict:
        intercept, *weights = coefficients[fold].tolist()
        log_odds = sum(
            (
                weight * standardise(fold, name)
                for name, weight in zip(feature_names, weights)
            ),
            F.lit(intercept),
        )
        scored_df = cleaned_df.filter(fold.trains() | fold.validates()).withColumn(
            "_prob", 1 / (1 + F.exp(-log_odds))
        )
        train_prob = F.when(fold.trains(), F.col("_prob"))
        val_prob = F.when(fold.validates(), F.col("_prob"))
        metrics = scored_df.agg(
            F.count(train_prob).alias("n_train"),
            F.count(val_prob).alias("n_val"),
            log_loss(train_prob, label).alias("train_log_loss"),
            log_loss(val_prob, label).alias("val_log_loss"),
            brier_score(val_prob, label).alias("val_brier"),
        )
        return {"fold": fold.fold, **metrics.first().asDict()}

    spark = features.sparkSession
    return create_literal_df(
        spark, run_concurrently(spark, score_fold, trainable_folds), REPORT_FIELDS
    )


def _fit(
    df: DataFrame,
    folds: Sequence[Fold],
    scaling_stats: Scales,
    settings: ModelSettings,
    penalty: float,
) -> dict[Fold, np.ndarray]:
    """Fit each fold's intercept and weights by Newton's method, halving any step that increases the objective."""
    ridge = np.array([0.0] + [2 * penalty] * len(settings.inputs))
    base_rates = {fold: scaling_stats[fold.fold, settings.label][0] for fold in folds}
    candidates = {
        fold: np.array([np.log(rate / (1 - rate))] + [0.0] * len(settings.inputs))
        for fold, rate in base_rates.items()
    }
    best_objective = dict.fromkeys(folds, np.inf)
    best_weights = {}
    for _ in range(MAX_PASSES):
        if not candidates:
            return best_weights
        for fold, (loss, gradient, hessian) in _compute_loss_and_derivatives(
            df, candidates, scaling_stats, settings
        ).items():
            weights = candidates.pop(fold)
            objective = loss + ridge @ weights**2 / 2
            gradient = gradient + ridge * weights
            if objective > best_objective[fold]:
                candidates[fold] = (weights + best_weights[fold]) / 2
                continue
            step = np.linalg.lstsq(hessian + np.diag(ridge), gradient)[0]
            if gradient @ step < TOLERANCE:
                best_weights[fold] = weights - step
            else:
                best_objective[fold], best_weights[fold], candidates[fold] = (
                    objective,
                    weights,
                    weights - step,
                )
    raise RuntimeError(f"the logistic model did not settle in {MAX_PASSES} passes")


def _compute_loss_and_derivatives(
    df: DataFrame,
    weights_by_fold: dict[Fold, np.ndarray],
    scaling_stats: Scales,
    settings: ModelSettings,
) -> dict[Fold, tuple[float, np.ndarray, np.ndarray]]:
    """Compute each fold's mean training loss, gradient and Hessian at the given weights in a single pass."""
    folds = list(weights_by_fold)
    weights = list(weights_by_fold.values())
    n_params = 1 + len(settings.inputs)
    scaling = np.array(
        [
            [
                scaling_stats.get((fold.fold, name), (np.nan, 1))
                for name in settings.inputs
            ]
            for fold in folds
        ]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(weights), 2 + n_params + n_params * n_params))
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            matrix = np.array(columns[:n_params])
            if np.isnan(matrix[0]).any():
                raise ValueError("a training row has no label")
            for i, train_mask in enumerate(columns[n_params:]):
                x = matrix.compress(train_mask, axis=1)
                labels, x[0] = x[0].copy(), 1
                x[1:] -= scaling[i, :, :1]
                x[1:] /= scaling[i, :, 1:]
                x[np.isnan(x)] = 0
                log_odds = weights[i] @ x
                softplus = np.logaddexp(0, log_odds)
                prob = np.exp(log_odds - softplus)
                gradient = x @ (prob - labels)
                hessian = (x * (prob * (1 - prob))) @ x.T
                sums[i] += np.hstack(
                    [
                        len(labels),
                        np.sum(softplus - labels * log_odds),
                        gradient,
                        hessian.ravel(),
                    ]
                )
        yield pa.record_batch({"term": np.arange(sums.size), "total": sums.ravel()})

    latest_fold = max(folds, key=lambda fold: fold.train_cutoff)
    train_flags = (fold.trains().alias(f"_trains_{fold.fold}") for fold in folds)
    train_df = df.filter(latest_fold.trains()).select(
        settings.label, *settings.inputs, *train_flags
    )
    terms = (
        train_df.mapInArrow(aggregate_partition, "term long, total double")
        .groupBy("term")
        .sum("total")
        .collect()
    )
    sums = np.array([total for _, total in sorted(terms)]).reshape(len(folds), -1)
    means = sums[:, 1:] / sums[:, :1]
    return {
        fold: (
            row[0],
            row[1 : 1 + n_params],
            row[1 + n_params :].reshape(n_params, n_params),
        )
        for fold, row in zip(folds, means)
    }


def _compute_scaling_stats(
    df: DataFrame, columns: Sequence[str], folds: Sequence[Fold]
) -> Scales:
    """Compute each column's mean and population standard deviation per training fold in a single pass.

    Columns that are constant in a fold's training rows are omitted for that fold.
    """
    n = F.col("n")
    mean = F.col("mean")
    value = F.col("value")
    daily_stats = (
        df.select("race_date", F.posexplode(F.array(*columns)).alias("column", "value"))
        .filter(value.isNotNull())
        .groupBy("race_date", "column")
        .agg(F.count("*"), F.avg(value), F.var_pop(value), F.min(value), F.max(value))
        .toDF("race_date", "column", "n", "mean", "variance", "lowest", "highest")
    )
    group_keys = ["fold", "column"]
    group_window = Window.partitionBy(group_keys)
    pooled_stats = (
        cross_join_folds(daily_stats, folds)
        .filter(is_training_row())
        .withColumn(
            "centre", F.sum(n * mean).over(group_window) / F.sum(n).over(group_window)
        )
        .groupBy(group_keys)
        .agg(
            F.max("centre").alias("centre"),
            F.sqrt(
                F.sum(n * (F.col("variance") + (mean - F.col("centre")) ** 2))
                / F.sum(n)
            ).alias("deviation"),
            (F.min("lowest") < F.max("highest")).alias("varies"),
        )
        .filter("varies")
    )
    return {
        (row.fold, columns[row.column]): (row.centre, row.deviation)
        for row in pooled_stats.collect()
    }
