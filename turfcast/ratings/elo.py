"""Elo ratings updated monthly, so a month's opening ratings never depend on its own results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turfcast.operators.groups import group_size, group_aggregate, build_race_window
from turfcast.operators.reshape import create_literal_df
from turfcast.operators.tiles import BLOCK_RUNNERS, TILE_KEY, replicate_to_tiles
from turfcast.session import new_work_folder, scratch_tables, repartition_fixed
from turfcast.sources.schemas import RUNNER_KEY

# Standard Elo constants: initial rating, rating difference for 10:1 odds, and maximum change per race.
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
K_FACTOR = 32.0

HORSE_MONTH_KEY = ["horse_id", "month_start"]
HISTORY_SCHEMA = "horse_id bigint, month_start date, next_month date, n_races bigint, rating_before double, rating_after double"


def monthly_elo(results: DataFrame, block_size: int = BLOCK_RUNNERS) -> DataFrame:
    """Compute opening and closing Elo ratings per horse and active month, from races with two or more finishers.

    Each race changes a horse's rating by ``K_FACTOR`` times the difference between the fraction of
    rivals it beat and the fraction expected from the opening ratings.

    History is append-only: each row stores the horse's next active month and is looked up only for
    that month. Inactive horses are neither read nor written.
    """
    spark = results.sparkSession
    folder = new_work_folder(spark, "elo")
    history = create_literal_df(spark, [], HISTORY_SCHEMA)
    with scratch_tables(spark) as stage:
        finishers = stage(
            _with_next_month(stage(_select_finishers(results))), "month_start"
        )
        for month, n_pairs in sorted(
            finishers.groupBy("month_start").sum("size").collect()
        ):
            opening_ratings = history.filter(F.col("next_month") == month).selectExpr(
                "horse_id", "rating_after AS rating"
            )
            rated_finishers = finishers.filter(F.col("month_start") == month).join(
                opening_ratings, "horse_id", "left"
            )
            tiles = repartition_fixed(
                replicate_to_tiles(
                    rated_finishers.fillna({"rating": INITIAL_RATING}), block_size
                ),
                *TILE_KEY,
                n_rows=n_pairs,
            )
            _compute_updated_ratings(tiles).sortWithinPartitions(
                "next_month"
            ).write.parquet(folder, mode="append")
            history = spark.read.schema(HISTORY_SCHEMA).parquet(folder)
    return history.drop("next_month")


def _select_finishers(results: DataFrame) -> DataFrame:
    """Select finishers of races with at least two, adding their count (``size``) and the race's earliest month."""
    race_window = build_race_window(results)
    finishers = race_window.distinct(results.dropna(subset=["finish_position"]))
    return (
        race_window.annotate(
            finishers, first_date=group_aggregate(F.min, "race_date"), size=group_size()
        )
        .filter(F.col("size") >= 2)
        .select(
            *RUNNER_KEY,
            "size",
            "finish_position",
            F.trunc("first_date", "month").alias("month_start"),
        )
    )


def _with_next_month(finishers: DataFrame) -> DataFrame:
    next_month = F.lead("month_start").over(
        Window.partitionBy("horse_id").orderBy("month_start")
    )
    active_months = (
        finishers.select(HORSE_MONTH_KEY)
        .distinct()
        .withColumn("next_month", next_month)
    )
    return finishers.join(active_months, HORSE_MONTH_KEY).hint(
        "rebalance", "month_start"
    )


def _compute_updated_ratings(tiles: DataFrame) -> DataFrame:
    """Update each horse's rating from its actual minus expected score against each rival. Self-pairs contribute 0."""
    field_expr = f"collect_list(struct(block, finish_position, rating)) OVER (PARTITION BY {', '.join(TILE_KEY)})"
    actual_score = "(1 + sign(bigint(rival.finish_position) - finish_position)) / 2"
    expected_score = f"1 / (1 + pow(10, (rival.rating - rating) / {RATING_SCALE}))"
    rivals = "filter(field, rival -> rival.block + block = low_block + high_block)"
    rating_delta = f"{K_FACTOR} * aggregate({rivals}, 0D, (total, rival) -> total + {actual_score} - {expected_score}) / (size - 1)"
    return (
        tiles.withColumn("field", F.expr(field_expr))
        .groupBy(*HORSE_MONTH_KEY, "next_month")
        .agg(
            F.expr("count_if(low_block = high_block) AS n_races"),
            F.expr("max(rating) AS rating_before"),
            F.expr(f"max(rating) + sum({rating_delta}) AS rating_after"),
        )
    )
