"""Each runner's prior head-to-head record against the other horses in its race.

Pairing runners is quadratic in field size. The self-join is tiled so that a very large race is
distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import null_to_zero
from turfcast.operators.groups import (
    ChunkedWindow,
    build_career_window,
    preceding_aggregate,
    group_size,
    group_aggregate,
    build_race_window,
)
from turfcast.operators.reshape import explode_variants, union_all
from turfcast.operators.tiles import BLOCK_RUNNERS, TILE_KEY, replicate_to_tiles
from turfcast.session import checkpointed, repartition_fixed
from turfcast.sources.schemas import RUNNER_KEY

HORSE_PAIR_KEY = ["first", "second"]
RECORD_COLUMNS = ("n_rivals_met", "n_meetings", "n_ahead", "n_behind")


def compute_head_to_head(
    results: DataFrame, block_size: int = BLOCK_RUNNERS
) -> DataFrame:
    """Count each runner's prior meetings with its current rivals, and how often it finished ahead or behind.

    A meeting is a race on an earlier date that both horses finished. A race's date is its minimum ``race_date``.
    """
    race_window = build_race_window(results)
    career_window = build_career_window(results, race_window.n_rows)
    annotated_df = race_window.annotate(
        race_window.distinct(results),
        day=group_aggregate(F.min, "race_date"),
        size=group_size(),
    )
    runners = checkpointed(
        annotated_df.select(*RUNNER_KEY, "day", "size", "finish_position")
    )

    # A pair key can only be skewed if both horses have many starts, so only those horses are sampled.
    pair_window = ChunkedWindow.measure(
        _build_runner_pairs(runners.filter(career_window.is_large()), block_size),
        HORSE_PAIR_KEY,
        ["day", "race_id"],
    )
    return (
        union_all(
            [
                runners.select(RUNNER_KEY),
                _compute_prior_records(
                    _build_runner_pairs(runners, block_size), pair_window
                ),
            ]
        )
        .groupBy(RUNNER_KEY)
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in RECORD_COLUMNS))
    )


def _build_runner_pairs(runners: DataFrame, block_size: int) -> DataFrame:
    """Return one row per pair of runners in a race, with the lower horse id as ``first`` and its ``lead`` in places."""
    tiles = repartition_fixed(replicate_to_tiles(runners, block_size), *TILE_KEY)
    runner_struct = F.struct("horse_id", "finish_position", "block", "day")
    left_df, right_df = (
        tiles.select(*TILE_KEY, runner_struct.alias(side)) for side in ("one", "other")
    )
    return (
        left_df.join(right_df.hint("merge"), TILE_KEY)
        .filter(
            "one.horse_id < other.horse_id AND one.block + other.block = low_block + high_block"
        )
        .selectExpr(
            "race_id",
            "one.day",
            "one.horse_id AS first",
            "other.horse_id AS second",
            "bigint(other.finish_position) - one.finish_position AS lead",
        )
    )


def _compute_prior_records(
    runner_pairs: DataFrame, pair_window: ChunkedWindow
) -> DataFrame:
    """Compute the head-to-head record of both horses in each pair, counting only earlier dates."""
    outcomes = {
        "met": F.col("lead").isNotNull(),
        "first": F.col("lead") > 0,
        "second": F.col("lead") < 0,
    }
    repeated_pairs = pair_window.annotate(runner_pairs, n=group_size()).filter(
        F.col("n") > 1
    )
    counts_df = pair_window.annotate(
        repeated_pairs,
        **{
            f"{name}_ever": preceding_aggregate(F.sum, condition.cast("int"))
            for name, condition in outcomes.items()
        },
        **{
            f"{name}_today": preceding_aggregate(F.sum, condition.cast("int"), "day")
            for name, condition in outcomes.items()
        },
    )

    def count_prior(outcome: str) -> Column:
        return null_to_zero(f"{outcome}_ever") - null_to_zero(f"{outcome}_today")

    horse_records = (
        dict(
            zip(
                ["horse_id", *RECORD_COLUMNS],
                [
                    F.col(horse),
                    F.lit(1),
                    count_prior("met"),
                    count_prior(horse),
                    count_prior(rival),
                ],
            )
        )
        for horse, rival in (HORSE_PAIR_KEY, HORSE_PAIR_KEY[::-1])
    )
    return counts_df.filter(count_prior("met") > 0).select(
        "race_id", explode_variants(horse_records)
    )
