"""Minimum covariance determinant (MCD) estimation for many populations at once, using DataFrame operations.

The estimate is the mean and covariance of the subset of a population whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic
initial estimates, then reweighted. Each step is one pass: moments are pre-aggregated into narrow distance
bins before the shuffle and the nearest bins are summed, so no population is ever sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.llm.lookups import join_lookup
from turfcast.session import scratch_tables, staged

# Each distance bin spans 2% of (1 + squared distance). The bin at the support cutoff gets a fractional weight.
BAND_WIDTH = 0.02

# A fit has converged once a step reduces its log determinant by less than this per dimension.
TOLERANCE = 0.01

REWEIGHTING_LEVEL = 0.975
NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame, floors: Sequence[float], support: float, min_rows: int | Column
) -> DataFrame:
    """Fit an MCD estimate of ``vector`` for each ``population`` with at least ``min_rows`` rows.

    ``min_rows`` may be an expression over ``population`` to set a different minimum for each one.
    ``floors`` holds one standard deviation per dimension. Their squares are added to the covariance
    diagonal so that a mostly constant dimension does not make it singular. The result has
    ``population``, ``n_rows``, ``centre``, ``precision`` (the row-major inverse covariance) and ``log_det``.
    """
    n_dims = len(floors)
    with scratch_tables(points.sparkSession) as materialise:
        fits = materialise(
            _compute_initial_estimates(points, floors)
            .filter(F.col("n_rows") >= min_rows)
            .withColumn("settled", F.lit(False))
        )
        # The loop terminates: every step but the last reduces the determinant, which the floors bound from below.
        while not (unconverged := fits.filter(~F.col("settled"))).isEmpty():
            fits = materialise(
                _run_concentration_step(
                    points, unconverged, floors, support
                ).unionByName(fits.filter("settled"))
            )
        min_det_fit = F.min_by(
            F.struct("n_rows", "centre", "precision"),
            F.struct(F.round("log_det", 9), "start"),
        )
        best_fits = materialise(
            fits.groupBy("population")
            .agg(min_det_fit.alias("fit"))
            .select("population", "fit.*")
        )
        inliers = join_lookup(points, best_fits, "population", "n_rows").filter(
            squared_mahalanobis_distance(n_dims)
            <= chi_square_quantile(REWEIGHTING_LEVEL, n_dims)
        )
        moments = inliers.groupBy("population", "n_rows").agg(*_moment_sums(n_dims))
        return staged(
            _estimate_from_moments(
                moments, ["population", "n_rows"], floors, REWEIGHTING_LEVEL
            )
        )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    powers = (shape + n for n in range(100 + int(value)))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _compute_initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute the classical and median/IQR initial estimates, with ``log_det`` initialised to infinity."""
    moments = points.groupBy("population").agg(
        F.count("*").alias("n_rows"), *_moment_sums(len(floors))
    )
    classical_fits = _estimate_from_moments(
        moments, ["population", "n_rows"], floors, 1.0
    ).withColumn("start", F.lit("classical"))

    std_floor = F.lit(list(floors))[F.col("axis")]
    values = points.select("population", F.posexplode("vector").alias("axis", "value"))
    value_bins = values.groupBy(
        "population",
        "axis",
        (F.rint(F.col("value") / std_floor * 4) * std_floor / 4).alias("value"),
    )
    axis_window = Window.partitionBy("population", "axis")
    empirical_cdf = F.sum("count").over(axis_window.orderBy("value")) / F.sum(
        "count"
    ).over(axis_window)
    q1, median, q3 = (
        F.min(F.when(F.col("reached") >= probability, F.col("value")))
        for probability in (0.25, 0.5, 0.75)
    )
    variance = F.pow((q3 - q1) / NORMAL_IQR, 2) + std_floor * std_floor
    summary = F.struct("axis", median.alias("median"), variance.alias("variance"))
    index_pairs = product(range(len(floors)), repeat=2)
    diagonal_precision = F.array(
        *(
            1 / F.col("axes")[i]["variance"] if i == j else F.lit(0.0)
            for i, j in index_pairs
        )
    )
    median_fits = (
        value_bins.count()
        .withColumn("reached", empirical_cdf)
        .groupBy("population", "axis")
        .agg(F.sum("count").alias("n_rows"), summary.alias("summary"))
        .groupBy("population")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.sort_array(F.collect_list("summary")).alias("axes"),
        )
        .select(
            "population",
            "n_rows",
            F.col("axes.median").alias("centre"),
            diagonal_precision.alias("precision"),
        )
        .withColumn("start", F.lit("medians"))
    )
    return (
        classical_fits.drop("log_det")
        .unionByName(median_fits)
        .withColumn("log_det", F.lit(math.inf))
    )


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each population on the ``support`` fraction of its rows nearest to the current fit."""
    n_dims = len(floors)
    group_keys = ["population", "start", "n_rows", "previous"]
    points_with_fits = join_lookup(
        points, fits.withColumnRenamed("log_det", "previous"), "population", "n_rows"
    )
    distance_bin = F.floor(F.log1p(squared_mahalanobis_distance(n_dims)) / BAND_WIDTH)
    bin_moments = points_with_fits.groupBy(*group_keys, distance_bin.alias("band")).agg(
        *_moment_sums(n_dims)
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("population", "start").orderBy("band")
    ) - F.col("n")
    bin_weight = F.least(
        F.lit(1.0), (F.ceil(support * F.col("n_rows")) - n_preceding) / F.col("n")
    )
    support_bins = bin_moments.withColumn("share", bin_weight).filter(
        F.col("share") > 0
    )
    moments = support_bins.groupBy(group_keys).agg(
        *(
            F.expr(f"sum(share * {name}) AS {name}")
            for name in _moment_expressions(n_dims)
        )
    )
    has_converged = F.col("previous") - F.col("log_det") < TOLERANCE * n_dims
    return (
        _estimate_from_moments(moments, group_keys, floors, support)
        .withColumn("settled", has_converged)
        .drop("previous")
    )


def _moment_expressions(n_dims: int) -> dict[str, str]:
    """Return the SQL expressions to sum for a mean and covariance, keyed by output column name."""
    index_pairs = combinations_with_replacement(range(n_dims), 2)
    first_moments = {f"sum_{i}": f"vector[{i}]" for i in range(n_dims)}
    return (
        {"n": "1"}
        | first_moments
        | {f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in index_pairs}
    )


def _moment_sums(n_dims: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(n_dims).items()
    ]


def _estimate_from_moments(
    moments: DataFrame,
    group_keys: Sequence[str],
    floors: Sequence[float],
    fraction: float,
) -> DataFrame:
    """Compute estimates from the moments of a population's central ``fraction``, corrected for truncation."""
    n_dims = len(floors)
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_dims), n_dims + 2
    )
    covariance_exprs = (
        f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {(i == j) * floors[i] ** 2}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    centre = F.array(*(F.col(f"sum_{i}") / F.col("n") for i in range(n_dims)))
    inverse = _invert_covariance(
        F.expr(f"array({', '.join(covariance_exprs)})"), n_dims
    )
    return moments.select(
        *group_keys, centre.alias("centre"), F.inline(F.array(inverse))
    )


def _invert_covariance(covariance: Column, n_dims: int) -> Column:
    """Compute ``precision`` and ``log_det`` of a positive definite matrix by in-place Gauss-Jordan elimination."""

    def eliminate(acc: Column, k: Column) -> Column:
        matrix = acc["precision"]
        pivot = matrix[k * n_dims + k]

        def update_element(value: Column, index: Column) -> Column:
            i = F.floor(index / n_dims).cast("int")
            j = index % n_dims
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - matrix[i * n_dims + k] * matrix[k * n_dims + j] / pivot
                )
            )

        log_det = acc["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(matrix, update_element).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(covariance.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), initial_state, eliminate
    )
