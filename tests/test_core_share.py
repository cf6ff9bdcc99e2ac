"""Tests that a single model fit uses all cores and concurrent fits share them."""

from pyspark import SparkContext

from turfcast.models import boosting
from turfcast.session import run_concurrently
from turfcast.settings import ModelSettings


def test_cores_are_divided_among_active_fits(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id DIV 9 AS race_id", "id AS horse_id", "id % 5 AS x", "int(id % 9 = 0) AS win"
    )
    settings = ModelSettings(("x",), leaves=2, unwatched_rounds=1)
    partition_counts = []
    original_fit_tree = boosting.fit_tree

    def fit_tree_spy(blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return original_fit_tree(blocks, *args)

    monkeypatch.setattr(boosting, "fit_tree", fit_tree_spy)
    monkeypatch.setattr(boosting, "MIN_IDLE_CORE_ROWS", 100)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    models = run_concurrently(
        spark, lambda _: boosting.fit_trees(df, settings), range(2)
    )
    models.append(boosting.fit_trees(df, settings))
    assert partition_counts == [2, 2, 4]
    assert len({model.ensemble.toDebugString for model in models}) == 1
