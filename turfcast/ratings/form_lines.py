"""Connected components of horses linked by shared races. Ratings are only comparable within a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.operators.components import connected_components
from turfcast.operators.groups import (
    ChunkedWindow,
    group_size,
    group_aggregate,
    build_race_window,
)
from turfcast.session import checkpointed


def find_connected_horses(results: DataFrame) -> DataFrame:
    """Return each horse with its connected component's minimum horse ID, horse count and race count.

    Linking every runner to the minimum horse ID in its race gives the same components as linking
    all pairs, with only one edge per row.
    """
    race_window = build_race_window(results)
    runners = race_window.annotate(
        race_window.distinct(results), anchor=group_aggregate(F.min, "horse_id")
    )
    edges = checkpointed(
        runners.select(
            F.col("horse_id").alias("node"), F.col("anchor").alias("neighbour")
        )
    )
    horses = checkpointed(
        edges.groupBy("node")
        .agg(F.count_if(F.col("node") == F.col("neighbour")).alias("races_anchored"))
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("horse_id"),
            F.coalesce("label", "node").alias("label"),
            "races_anchored",
        )
    )
    horses_with_stats = ChunkedWindow.measure(horses, ["label"], ["horse_id"]).annotate(
        horses,
        group_id=group_aggregate(F.min, "horse_id"),
        group_horses=group_size(),
        group_races=group_aggregate(F.sum, "races_anchored"),
    )
    return horses_with_stats.drop("label", "races_anchored")
