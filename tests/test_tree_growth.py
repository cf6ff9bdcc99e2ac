"""Tests for histogram-based tree growth: execution cost and parity with MLlib."""

import math
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from turfcast.models import boosting, growth
from turfcast.models.binning import df_to_blocks, compute_bin_edges, build_binned_blocks
from turfcast.models.boosting import fit_trees
from turfcast.models.trees import MISSING_SENTINEL, input_array
from turfcast.settings import ModelSettings

N_ROWS = 4_000
SETTINGS = ModelSettings(("a", "b", "c"), leaves=8, unwatched_rounds=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic runners, skewed so that a quarter of them are in one race."""
    runners_df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "if(id < 1000, 0, id DIV 8) AS race_id",
        "id AS horse_id",
        "pmod(hash(id), 9) AS a",
        "nullif(pmod(hash(id, 1), 30), 3) AS b",
        "pmod(hash(id, 2), 4) AS c",
    )
    return runners_df.selectExpr(
        "*", "int(pmod(hash(horse_id, 3), 100) < a * c + coalesce(b, 50)) AS win"
    )


def test_trees_match_mllib_without_subsampling(rows):
    settings = replace(SETTINGS, row_fraction=1, input_fraction=1)
    n_wins = rows.filter("win = 1").count()
    regressor = DecisionTreeRegressor(
        maxDepth=3, maxBins=255, minInstancesPerNode=20, weightCol="weight"
    )
    prior = F.lit(math.log((n_wins + 0.5) / (N_ROWS - n_wins + 0.5)))
    expected_df = rows.withColumns(
        {"features": array_to_vector(input_array(settings.inputs)), "log_odds": prior}
    )
    prob = 1 / (1 + F.exp(-F.col("log_odds")))
    for _ in range(settings.unwatched_rounds):
        train_df = expected_df.withColumns(
            {
                "weight": prob * (1 - prob),
                "label": (F.col("win") - prob) / prob / (1 - prob),
            }
        )
        updated_log_odds = F.col("log_odds") + settings.learning_rate * F.col(
            "prediction"
        )
        expected_df = (
            regressor.fit(train_df)
            .transform(expected_df)
            .withColumn("log_odds", updated_log_odds)
            .drop("prediction")
        )
    actual_df = fit_trees(rows, settings).score(rows)
    np.testing.assert_allclose(
        *(df.select("log_odds").collect() for df in (actual_df, expected_df)), atol=1e-5
    )


def test_each_additional_tree_adds_one_stage_per_level_and_no_shuffle(spark, rows):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_stages(n_trees):
        sc.setLocalProperty("spark.jobGroup.id", f"{n_trees} trees")
        try:
            fit_trees(rows, replace(SETTINGS, unwatched_rounds=n_trees))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sum(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(f"{n_trees} trees")
        )

    assert count_stages(4) - count_stages(2) == 2 * math.log2(SETTINGS.leaves)


def test_model_is_independent_of_partitioning(rows, monkeypatch):
    expected = fit_trees(rows, SETTINGS).ensemble.toDebugString
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 800)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 300)
    monkeypatch.setattr(growth, "MAX_DIRECT_SUMS", 1)
    assert fit_trees(rows.repartition(3), SETTINGS).ensemble.toDebugString == expected


@pytest.mark.parametrize("max_bins", [11, 301])
def test_quantile_binning_covers_all_rows_with_separate_bin_for_nulls(rows, max_bins):
    settings = ModelSettings(("x",), max_bins=max_bins)
    rows = rows.withColumn("x", F.expr("nullif(horse_id * horse_id, 0)"))
    edges = compute_bin_edges(rows, N_ROWS, settings)
    blocks = df_to_blocks(build_binned_blocks(rows, edges, settings, 3, None)).collect()
    n_missing, *bin_counts = np.bincount(
        np.concatenate([block["bins"][0] for block in blocks])
    )
    assert MISSING_SENTINEL < edges[0][0] < 1
    assert (n_missing, len(bin_counts), sum(bin_counts)) == (
        1,
        max_bins - 1,
        N_ROWS - 1,
    )
    assert max(bin_counts) - min(bin_counts) <= 1


def test_each_round_subsamples_rows_independently(rows):
    blocks = df_to_blocks(
        build_binned_blocks(
            rows, compute_bin_edges(rows, N_ROWS, SETTINGS), SETTINGS, 1, None
        )
    )
    blocks = blocks.map(
        lambda block: block | {"residual": block["label"], "curvature": block["label"]}
    )
    rng = np.random.default_rng(0)
    first_mask, second_mask = (
        growth.with_gradient_terms(blocks, 0.8, rng).first()["term"] != 0
        for _ in range(2)
    )
    assert [
        first_mask.mean(),
        second_mask.mean(),
        (first_mask & second_mask).mean(),
    ] == pytest.approx([0.8, 0.8, 0.64], abs=0.025)


@pytest.mark.parametrize("top_curvature", [0.25, 900])
@pytest.mark.parametrize(
    "n_bins", [[1], [255, 3, 1, 200, 40], [256, 1], [301, 7, 20_000]]
)
def test_histogram_sums_are_exact_for_any_bin_size(n_bins, top_curvature):
    rng, n_rows = np.random.default_rng(0), 200_000
    bins = np.stack([rng.integers(n, size=n_rows) for n in n_bins]).astype(
        np.min_scalar_type(max(n_bins) - 1)
    )
    hessians = np.minimum(rng.integers(2**9, 2**15, n_rows) / 2**12, 1) * top_curvature
    terms = (
        rng.integers(-(2**20), 2**20, n_rows) * growth.QUANTISATION_STEP
        + 1j * (hessians - growth.QUANTISATION_STEP)
    ).astype(np.complex64)
    terms[150_000::3] = 0
    components = (terms.real, terms.imag, terms.imag > 0)
    expected = [
        np.concatenate(
            [
                np.bincount(feature_bins, weights, n)
                for feature_bins, n in zip(bins, n_bins)
            ]
        )
        for weights in components
    ]
    np.testing.assert_array_equal(growth.build_histogram(bins, terms, n_bins), expected)
    assert not growth.build_histogram(bins[:, :0], terms[:0], n_bins).any()


def test_histogram_uses_one_scatter_add_per_feature_pair(monkeypatch):
    scatter_sizes = []
    monkeypatch.setattr(
        np,
        "add",
        SimpleNamespace(
            at=lambda histogram, indices, terms: scatter_sizes.append(len(indices))
        ),
    )
    growth.build_histogram(
        np.zeros((4, 100), np.uint8), np.full(100, 0.25j), [255, 255, 10, 30]
    )
    assert scatter_sizes == [100, 100]
