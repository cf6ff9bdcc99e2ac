"""Remove a race's margin with the power method, which discounts long shots more than favourites.

The exponent ``k`` solves ``log(sum(odds ** -k)) = 0``. This function is convex and decreasing, so
after the first iteration Newton's method converges monotonically to the root from below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.odds import valid_odds_or_null
from turfcast.session import broadcast_if_small, checkpointed
from turfcast.sources.schemas import RUNNER_KEY

# Races with at most this many rows are collected into an array column.
MAX_COLLECTED_ROWS = 1_000

MAX_STEPS = 100

# Convergence is quadratic, so only rounding error remains after a step this small.
TOLERANCE = 1e-8


def remove_margin_by_power(
    results: DataFrame, max_collected_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Compute power and proportional probabilities for runners with odds above 1, in races with at least two of them.

    The job fails with an error naming the race if its exponent has not converged after ``MAX_STEPS`` iterations.
    """
    priced_df = results.filter(valid_odds_or_null("sp_odds") > 1).select(
        *RUNNER_KEY, "sp_odds"
    )
    large_races = broadcast_if_small(
        priced_df.groupBy("race_id").count().filter(F.col("count") > max_collected_rows)
    )
    if large_races.isEmpty():
        solved_df = _solve_small_races(priced_df)
    else:
        small_df, large_df = (
            priced_df.join(large_races, "race_id", join_type)
            for join_type in ("left_anti", "left_semi")
        )
        solved_df = _solve_small_races(small_df).unionByName(
            _solve_by_aggregation(large_df)
        )
    raw_prob = 1 / F.col("sp_odds")
    return solved_df.select(
        *RUNNER_KEY,
        "exponent",
        F.pow(raw_prob, "exponent").alias("power_prob"),
        (raw_prob / F.col("overround")).alias("proportional_prob"),
    )


def _newton_step(k: Column, total: Column, slope: Column) -> Column:
    """Compute the next Newton estimate from ``sum(odds ** -k)`` and ``sum(odds ** -k * log(odds))``."""
    step = F.log(total) * total / slope
    return F.struct(
        F.greatest(k + step, F.lit(0.0)).alias("k"),
        (F.abs(step) <= TOLERANCE * k).alias("settled"),
    )


def _initial_estimate() -> Column:
    return F.struct(F.lit(1.0).alias("k"), F.lit(False).alias("settled"))


def _exponent_or_raise(estimate: Column) -> Column:
    error_message = F.format_string(
        f"the exponent of race %s has not settled after {MAX_STEPS} steps", "race_id"
    )
    return F.when(estimate["settled"], estimate["k"]).otherwise(
        F.raise_error(error_message)
    )


def _solve_small_races(runners: DataFrame) -> DataFrame:
    """Solve for the exponent by collecting each race into a single row. Only suitable for small races."""

    def update_estimate(estimate: Column, _: Column) -> Column:
        def accumulate_sums(acc: Column, log_odds: Column) -> Column:
            term = F.exp(-estimate["k"] * log_odds)
            return F.array(acc[0] + term, acc[1] + term * log_odds)

        next_estimate = F.aggregate(
            "logs",
            F.lit([0.0, 0.0]),
            accumulate_sums,
            lambda acc: _newton_step(estimate["k"], acc[0], acc[1]),
        )
        return F.when(estimate["settled"], estimate).otherwise(next_estimate)

    exponent = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_STEPS)),
        _initial_estimate(),
        update_estimate,
        _exponent_or_raise,
    )
    overround = F.aggregate(
        "field.sp_odds", F.lit(0.0), lambda acc, odds: acc + 1 / odds
    )
    return (
        runners.groupBy("race_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("horse_id", "sp_odds"))).alias("field")
        )
        .filter(F.size("field") >= 2)
        .withColumn("logs", F.transform("field.sp_odds", lambda odds: F.log(odds)))
        .withColumns({"exponent": exponent, "overround": overround})
        .select("race_id", "overround", "exponent", F.inline("field"))
    )


def _solve_by_aggregation(runners: DataFrame) -> DataFrame:
    """Solve for the exponent in races of any size, using one distributed aggregation per iteration."""
    runners = checkpointed(runners.distinct())
    races = broadcast_if_small(
        runners.groupBy("race_id")
        .agg(F.count("*").alias("n"), F.sum(1 / F.col("sp_odds")).alias("overround"))
        .filter(F.col("n") >= 2)
        .select("race_id", "overround", _initial_estimate().alias("estimate"))
    )
    term = F.pow("sp_odds", -F.col("estimate.k"))
    next_estimate = _newton_step(
        F.max("estimate.k"), F.sum(term), F.sum(term * F.log("sp_odds"))
    )
    for _ in range(MAX_STEPS):
        if races.filter(~F.col("estimate.settled")).isEmpty():
            break
        joined_df = runners.join(races, "race_id")
        races = broadcast_if_small(
            joined_df.groupBy("race_id", "overround").agg(
                next_estimate.alias("estimate")
            )
        )
    return (
        runners.join(races, "race_id")
        .withColumn("exponent", _exponent_or_raise(F.col("estimate")))
        .drop("estimate")
    )
