"""Pairwise correlations between columns with missing values.

MLlib's correlation matrix needs complete rows, and one SQL aggregate per pair of columns is slow.
Instead, each partition is reduced to a few small matrices of partial sums using matrix products,
and Spark merges the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.operators.reshape import fill_missing_keys

FEATURE_PAIR_KEY = ["feature_a", "feature_b"]
MOMENTS_SCHEMA = "feature_a string, feature_b string, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"

# A sum of squared deviations this small, relative to the sum of squares, is treated as rounding error.
VARIANCE_TOLERANCE = 1e-12


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the ``n`` rows where both are finite.

    The correlation is null if either column is constant on those rows.
    """
    names = sorted(columns)
    n = F.col("n")
    window = Window.partitionBy(FEATURE_PAIR_KEY)
    mean_offsets = {
        f"off_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }

    def merge_comoments(x: str, y: str) -> Column:
        return F.sum(F.col(x + y) + n * F.col(f"off_{x}") * F.col(f"off_{y}"))

    def has_variance(x: str) -> Column:
        means = F.col(f"mean_{x}")
        return (F.max(x + x) > 0) | (
            F.max(means) - F.min(means) > VARIANCE_TOLERANCE * (1 + F.max(F.abs(means)))
        )

    correlation = (
        merge_comoments("a", "b")
        / F.sqrt(merge_comoments("a", "a"))
        / F.sqrt(merge_comoments("b", "b"))
    )
    report = (
        _compute_partition_moments(
            df.select(*(F.col(name).cast("double") for name in names))
        )
        .withColumns(mean_offsets)
        .groupBy(FEATURE_PAIR_KEY)
        .agg(
            F.sum(n).alias("n"),
            F.when(has_variance("a") & has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
    )
    return fill_missing_keys(
        report, [dict(zip(FEATURE_PAIR_KEY, pair)) for pair in combinations(names, 2)]
    ).fillna({"n": 0})


def _compute_partition_moments(df: DataFrame) -> DataFrame:
    """Compute the count, means and co-moments per partition and column pair, over rows where both are finite."""
    names = np.array(df.columns)
    tolerance = VARIANCE_TOLERANCE

    def compute_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Entry [i, j] sums over the rows in which columns i and j are both finite.
        count, total, sum_squares, sum_products = np.zeros((4, len(names), len(names)))
        shift = None
        for batch in batches:
            batch = batch.where(np.isfinite(batch))
            shift = batch.median().fillna(0).to_numpy() if shift is None else shift
            finite_mask = batch.notna().to_numpy(float)
            x = (batch - shift).fillna(0).to_numpy()
            count += finite_mask.T @ finite_mask
            total += x.T @ finite_mask
            sum_squares += (x * x).T @ finite_mask
            sum_products += x.T @ x
        a, b = np.nonzero(np.triu(count, 1))
        if len(a):
            mean = total / np.maximum(count, 1)
            sum_sq_deviations = sum_squares - total * mean
            sum_sq_deviations[sum_sq_deviations <= tolerance * sum_squares] = 0
            yield pd.DataFrame(
                {
                    "feature_a": names[a],
                    "feature_b": names[b],
                    "n": count[a, b].astype("int64"),
                    "mean_a": shift[a] + mean[a, b],
                    "mean_b": shift[b] + mean[b, a],
                    "aa": sum_sq_deviations[a, b],
                    "bb": sum_sq_deviations[b, a],
                    "ab": sum_products[a, b] - total[a, b] * mean[b, a],
                }
            )

    return df.mapInPandas(compute_moments, MOMENTS_SCHEMA)
