"""Per-feature contributions to a prediction and to the gap between the model and the market.

Along a row's decision path, the node value changes from the root's mean to a leaf's. Each change is
attributed to the split feature, so the contributions and the base value sum exactly to the prediction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.functions.numeric import nan_to_null
from turfcast.functions.odds import clip_market_prob
from turfcast.models.trees import BoostedTrees
from turfcast.operators.reshape import explode_variants
from turfcast.sources.schemas import RUNNER_KEY

MARKET_PROB_COLUMN = "market_implied_prob"


def _compute_leaf_contributions(
    spark: SparkSession, model: BoostedTrees
) -> tuple[float, list[np.ndarray]]:
    """Return the base log odds and one (n_leaves, n_features) contribution matrix per tree."""
    trees = model.nodes(spark)
    weights = model.weights
    matrices = []
    for tree_idx, nodes in enumerate(trees):
        contributions = np.zeros((len(nodes), len(model.inputs)))
        for parent in nodes:
            for child in (parent.left, parent.right) if parent.left >= 0 else ():
                contributions[child] = contributions[parent.node]
                contributions[child, parent.input] += weights[tree_idx] * (
                    nodes[child].value - parent.value
                )
        matrices.append(contributions[[node.left < 0 for node in nodes]])
    return (
        sum(weights[tree_idx] * nodes[0].value for tree_idx, nodes in enumerate(trees)),
        matrices,
    )


def explain_predictions(df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return feature contributions in log odds, with one row per runner and feature.

    A runner's prediction is ``base_log_odds`` plus its ``contribution`` values, and
    ``contribution_rank`` 1 marks the largest in magnitude. Its ``gap_contribution`` values sum to the
    model's log odds minus the market's: the market feature accounts for the model's deviation from the
    price based on the price alone, and the other features account for the rest. They are null
    for a runner without a price.
    """
    base_log_odds, matrices = _compute_leaf_contributions(df.sparkSession, model)

    @F.pandas_udf("array<double>")
    def sum_contributions(leaves: pd.Series) -> pd.Series:
        leaf_indices = np.stack(leaves.to_numpy()).astype(int)
        return pd.Series(
            list(
                sum(
                    matrix[leaf_indices[:, tree_idx]]
                    for tree_idx, matrix in enumerate(matrices)
                )
            )
        )

    scored_df = model.score(df, leaves="_leaves").withColumn(
        "_credits", sum_contributions(vector_to_array("_leaves"))
    )
    by_magnitude = F.array_sort(
        F.transform("_credits", lambda x, i: F.struct(-F.abs(x), i.alias("input")))
    )
    market_log_odds = F.log(
        clip_market_prob(MARKET_PROB_COLUMN)
        / (1 - clip_market_prob(MARKET_PROB_COLUMN))
    )

    def explain_feature(feature_idx: int, name: str) -> dict:
        contribution = F.col("_credits")[feature_idx]
        gap_contribution = (
            base_log_odds + contribution - market_log_odds
            if name == MARKET_PROB_COLUMN
            else contribution
        )
        return {
            "feature": F.lit(name),
            "feature_value": nan_to_null(F.col(name).cast("double")),
            "contribution": contribution,
            "contribution_rank": F.array_position("_by_size", feature_idx).cast("int"),
            "gap_contribution": F.when(
                F.col(MARKET_PROB_COLUMN).isNotNull(), gap_contribution
            ),
        }

    return scored_df.withColumn("_by_size", by_magnitude["input"]).select(
        *RUNNER_KEY,
        "predicted_prob",
        MARKET_PROB_COLUMN,
        F.lit(base_log_odds).alias("base_log_odds"),
        explode_variants(
            explain_feature(feature_idx, name)
            for feature_idx, name in enumerate(model.inputs)
        ),
    )
