"""Horse strength ratings, where a horse's win probability is its share of the field's total strength."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.functions.numeric import null_to_zero
from turfcast.operators.groups import build_race_window
from turfcast.operators.reshape import union_all
from turfcast.session import (
    MIN_REPARTITION_ROWS,
    broadcast_if_small,
    cached,
    checkpointed,
    repartition_by_row_limit,
    repartition_fixed,
)
from turfcast.sources.schemas import RUNNER_KEY

ITERATIONS_PER_CHECKPOINT = 4

# A task holds one block of races in memory, at 12 bytes per start. With larger blocks, each horse spans fewer of them.
MAX_BLOCK_STARTS = 12_000_000
BATCH_RACES = 200_000

# Blocks are hash-partitioned. Allocating several partitions per block keeps collisions rare.
PARTITIONS_PER_BLOCK = 4

# A horse has one state row for each block it runs in. ``wins`` is its career total.
BLOCK_HORSE_KEY = ["block", "horse_id", "wins"]

# Sentinel block ID for starts whose race is too large for a single task.
NO_BLOCK = -1


def horse_strengths(results: DataFrame, iterations: int = 20) -> DataFrame:
    """Return one row per horse with its starts, wins and strength. An average horse has a strength near 1.

    Fits Luce's choice model with minorise-maximise (MM) updates (Hunter, 2004), using one extra win
    per horse as a prior. Races are partitioned once into blocks by circuit and date range. Each
    iteration then shuffles one strength and one partial denominator per horse and block, regardless
    of how often the horse ran in that block. The partitioning does not affect the result.
    """
    race_window = build_race_window(results)
    runs = results.select(
        *RUNNER_KEY, "race_date", "win", F.hash("track").alias("track")
    ).dropna(subset=["race_id"])
    cores = results.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        min(cores, 1 + race_window.n_rows // MIN_REPARTITION_ROWS),
        math.ceil(race_window.n_rows / MAX_BLOCK_STARTS),
    )

    regular_runs = repartition_by_row_limit(
        runs.filter(~race_window.is_large()), "race_id", n_rows=race_window.n_rows
    )
    races = _assign_blocks(
        checkpointed(_group_by_race(_deduplicate_runs(regular_runs))), n_blocks
    )
    starts = races.select("block", F.inline("runners"))
    if race_window.has_large:
        large_race_runs = checkpointed(
            _deduplicate_runs(runs.filter(race_window.is_large()))
        )
        starts = starts.union(
            large_race_runs.select(F.lit(NO_BLOCK), "horse_id", "win")
        )

    horse_window = Window.partitionBy("horse_id")
    strength = (1 + F.col("wins")) / (1 + F.sum("load").over(horse_window))
    block_stats = starts.groupBy("horse_id", "block").agg(
        F.count("*").alias("starts"), F.sum("win").alias("wins")
    )
    career_stats = checkpointed(
        block_stats.withColumns(
            {name: F.sum(name).over(horse_window) for name in ("starts", "wins")}
        )
    )
    state = career_stats.withColumn("strength", F.lit(1.0))
    n_state_rows = career_stats.count()
    blocks = (
        races.select("block", "winners", F.col("runners.horse_id").alias("horses"))
        .repartition(n_blocks * PARTITIONS_PER_BLOCK, "block")
        .sortWithinPartitions("block")
    )
    with cached(blocks):
        for remaining in reversed(range(iterations)):
            denominators = _loads_in_blocks(
                blocks, state.filter(F.col("block") != NO_BLOCK)
            )
            if race_window.has_large:
                denominators = denominators.unionByName(
                    _compute_denominators_by_join(
                        large_race_runs, state.filter(F.col("block") == NO_BLOCK)
                    )
                )
            state = repartition_fixed(
                denominators, "horse_id", n_rows=n_state_rows
            ).select(*BLOCK_HORSE_KEY, strength.alias("strength"))
            if race_window.has_large or remaining % ITERATIONS_PER_CHECKPOINT == 0:
                state = checkpointed(state)
    agg_exprs = (F.max(name).alias(name) for name in ("starts", "wins", "strength"))
    return union_all([career_stats, state]).groupBy("horse_id").agg(*agg_exprs)


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*RUNNER_KEY, "race_date", "win").agg(
        F.min("track").alias("track")
    )


def _if_horse_id_present(column: str) -> Column:
    """Return ``column``, or 0 if it or ``horse_id`` is null, so unidentified runners add no wins or strength."""
    return null_to_zero(F.when(F.col("horse_id").isNotNull(), F.col(column)))


def _group_by_race(starts: DataFrame) -> DataFrame:
    """Aggregate to one row per race, with a ``runners`` array and a ``winners`` count."""
    races = starts.groupBy("race_id").agg(
        *(F.min(name).alias(name) for name in ("track", "race_date")),
        F.count("horse_id").alias("n_named"),
        F.sum(_if_horse_id_present("win")).alias("winners"),
        F.collect_list(F.struct("horse_id", "win")).alias("runners"),
    )
    return races.filter("n_named > 0").drop("n_named")


def _assign_blocks(races: DataFrame, n_blocks: int) -> DataFrame:
    """Range-partition races by circuit and date into numbered blocks of roughly equal size.

    A horse's hub is the busiest track it has run at. A track's circuit is the most common hub among its horses.
    """
    track_counts = broadcast_if_small(
        races.groupBy("track").agg(F.count("*").alias("n_races"))
    )
    horse_tracks = (
        races.select("track", F.explode("runners.horse_id").alias("horse_id"))
        .distinct()
        .join(track_counts, "track")
    )
    hub = F.max(F.struct("n_races", "track")).over(Window.partitionBy("horse_id"))[
        "track"
    ]
    hub_counts = (
        horse_tracks.select("track", hub.alias("hub")).groupBy("track", "hub").count()
    )
    circuits = hub_counts.groupBy("track").agg(
        F.max(F.struct("count", "hub"))["hub"].alias("circuit")
    )
    return checkpointed(
        races.join(broadcast_if_small(circuits), "track")
        .repartitionByRange(n_blocks, "circuit", "race_date", "race_id")
        .select(F.spark_partition_id().alias("block"), "winners", "runners")
    )


def _loads_in_blocks(blocks: DataFrame, state: DataFrame) -> DataFrame:
    """Compute the partial MM denominator (``load``) for each horse and block.

    This is the sum of winners / total field strength over the horse's races in the block.
    """

    def compute_block_denominators(
        race_table: pa.Table, state_table: pa.Table
    ) -> pa.Table:
        strengths = state_table["strength"].to_numpy()
        denominators = np.zeros(state_table.num_rows)
        horse_indices = pc.index_in(
            pc.list_flatten(race_table["horses"]), state_table["horse_id"]
        ).to_numpy()
        offset = 0
        for batch in race_table.to_batches(BATCH_RACES):
            race_indices = np.repeat(
                np.arange(batch.num_rows), pc.list_value_length(batch["horses"])
            )
            batch_horse_indices = horse_indices[offset : offset + len(race_indices)]
            field_strengths = np.bincount(race_indices, strengths[batch_horse_indices])
            race_terms = batch["winners"].to_numpy() / np.where(
                field_strengths == 0, np.inf, field_strengths
            )
            denominators += np.bincount(
                batch_horse_indices, race_terms[race_indices], len(denominators)
            )
            offset += len(race_indices)
        return state_table.select(BLOCK_HORSE_KEY).append_column(
            "load", pa.array(denominators)
        )

    state = state.select(
        *(F.col(name).alias(name) for name in BLOCK_HORSE_KEY),
        _if_horse_id_present("strength").alias("strength"),
    )
    output_schema = state.withColumnRenamed("strength", "load").schema.toNullable()
    return (
        blocks.groupBy("block")
        .cogroup(state.groupBy("block"))
        .applyInArrow(compute_block_denominators, output_schema)
    )


def _compute_denominators_by_join(starts: DataFrame, state: DataFrame) -> DataFrame:
    """Compute partial MM denominators using joins, for the few races whose starts span multiple tasks."""
    joined = starts.withColumnRenamed("horse_id", "runner").join(
        state, F.col("runner").eqNullSafe(F.col("horse_id"))
    )
    race_term = null_to_zero(F.sum("win") / F.sum("strength")).alias("load")
    race_terms = joined.dropna(subset=["horse_id"]).groupBy("race_id").agg(race_term)
    return (
        joined.join(F.broadcast(race_terms), "race_id")
        .groupBy(BLOCK_HORSE_KEY)
        .agg(F.sum("load").alias("load"))
    )
