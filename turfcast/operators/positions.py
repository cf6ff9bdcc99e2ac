"""Derive first-, second- and third-place probabilities from win probabilities (Harville, 1973).

Each position is drawn in turn from the remaining horses, in proportion to their win probabilities.
Third place is a sum over all pairs that could finish first and second. Pairs that include either of the
top two favourites are summed directly. Every other horse has odds ``o = p / (1 - p)`` of at most one half,
and a pair of them contributes a geometric series in the product of their odds, so their total can be
computed from per-race power sums of ``o``. The cost is therefore linear in field size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import null_to_zero
from turfcast.operators.forecasts import FORECAST_KEY
from turfcast.operators.groups import (
    ChunkedWindow,
    group_size,
    group_aggregate,
    running_aggregate,
)

MODEL_RACE_KEY = ["model_name", "race_id"]

# Each term is at most a quarter of the previous one, so further terms are below double precision.
N_TERMS = 27


def position_probabilities(forecasts: DataFrame) -> DataFrame:
    """Compute each horse's probability of finishing first, second or third, and of placing, per model and race.

    Input probabilities are normalized within each race. Forecasts outside (0, 1] are excluded.
    """
    df = forecasts.filter("prob > 0 AND prob <= 1").select(
        *FORECAST_KEY, "prob", (-F.col("prob")).alias("behind")
    )
    race_window = ChunkedWindow.measure(df, MODEL_RACE_KEY, ["behind", "horse_id"])
    df = race_window.annotate(
        race_window.distinct(df),
        rank=running_aggregate(F.sum, F.lit(1)),
        n_runners=group_size(),
        total=group_aggregate(F.sum, "prob"),
    ).withColumn("p", F.col("prob") / F.col("total"))

    # a and b are the top two favourites' probabilities, and r is the total for the rest. Complements are
    # summed from these, since 1 - p suffers catastrophic cancellation when a favourite's p is close to 1.
    p, rank, a, b, r, odds = map(F.col, ("p", "rank", "a", "b", "r", "odds"))
    rank_conditions = {"a": rank == 1, "b": rank == 2, "r": rank > 2}
    df = race_window.annotate(
        df,
        **{
            name: group_aggregate(F.sum, F.when(condition, p).otherwise(0))
            for name, condition in rank_conditions.items()
        },
    )
    df = df.withColumns(
        {
            "odds": F.when(rank > 2, p / (1 - p)),
            "with_a": F.when(rank > 2, _pair_weight(a, b + r, p, 1 - p, b + (r - p))),
            "with_b": F.when(rank > 2, _pair_weight(b, a + r, p, 1 - p, a + (r - p))),
            "with_self": F.when(rank > 2, _pair_weight(p, 1 - p, p, 1 - p, 1 - 2 * p)),
        }
    )
    sum_terms = {name: F.col(name) for name in ("with_a", "with_b", "with_self")}
    sum_terms |= {power: F.pow(odds, power) for power in range(1, N_TERMS + 2)}
    df = race_window.annotate(
        df,
        **{
            f"sum_{name}": group_aggregate(F.sum, null_to_zero(value))
            for name, value in sum_terms.items()
        },
    )

    def sum_series(term_template: str) -> Column:
        return F.expr(
            " + ".join(
                term_template.format(m=m, next=m + 1) for m in range(N_TERMS, 0, -1)
            )
        )

    rest_pairs_weight = (
        sum_series("(sum_{m} + sum_{next}) * sum_{m}") - F.col("sum_with_self") / 2
    )
    runner_rest_weight = sum_series(
        "pow(odds, {m}) * ((2 + odds) * sum_{m} + sum_{next})"
    ) - F.col("with_self")
    weight_excluding_runner = (
        F.expr("sum_with_a - with_a + (sum_with_b - with_b)")
        + rest_pairs_weight
        - runner_rest_weight
    )
    third_place_weight = (
        F.when(rank == 1, F.col("sum_with_b") + rest_pairs_weight)
        .when(rank == 2, F.col("sum_with_a") + rest_pairs_weight)
        .otherwise(_pair_weight(a, b + r, b, a + r, r) + weight_excluding_runner)
    )
    second_to_a = F.when(rank != 1, a * (p / (b + r)))
    second_to_b = F.when(rank != 2, b * (p / (a + r)))
    position_probs = {
        "first_prob": p,
        "second_prob": null_to_zero(second_to_a)
        + null_to_zero(second_to_b)
        + p * (F.col("sum_1") - null_to_zero(odds)),
        "third_prob": p * third_place_weight,
    }
    place_prob = F.expr(" + ".join(position_probs)).alias("place_prob")
    return df.withColumns(position_probs).select(
        *FORECAST_KEY, "n_runners", *position_probs, place_prob
    )


def _pair_weight(
    p_x: Column,
    complement_x: Column,
    p_y: Column,
    complement_y: Column,
    remaining_prob: Column,
) -> Column:
    """Return the probability that two horses are the top two in either order, divided by ``remaining_prob``."""
    return (p_x / complement_x + p_x / complement_y) * (p_y / remaining_prob)
