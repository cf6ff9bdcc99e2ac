"""Scoring, persistence and inspection of a fitted gradient-boosted tree model."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from turfcast.files import HadoopFileSystem
from turfcast.functions.numeric import clip
from turfcast.functions.scoring import EPSILON
from turfcast.operators.reshape import create_literal_df
from turfcast.session import new_work_folder
from turfcast.settings import ModelSettings
from turfcast.sources.schemas import require_columns

SPARK_ML_PACKAGE = "org.apache.spark.ml"
FEATURES_COLUMN = "features"
N_TOP_FEATURES = 10
ROOT_NODE_ID = 1

# Schema of the tree nodes in MLlib's saved model format.
SAVED_MODEL_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# MLlib trees do not accept nulls. Missing inputs are encoded as a sentinel below every real value,
# which a split can isolate, so no rows are dropped and no values are imputed.
INPUT_LIMIT = 1e30
MISSING_SENTINEL = -2 * INPUT_LIMIT


def input_array(inputs: Sequence[str]) -> Column:
    """Assemble the model inputs into an array of finite doubles. Relies on Spark ordering NaN above infinity."""
    values = (F.col(name).cast("double") for name in inputs)
    clipped = (
        F.when(
            x <= math.inf,
            F.greatest(F.least(x, F.lit(INPUT_LIMIT)), F.lit(-INPUT_LIMIT)),
        )
        for x in values
    )
    return F.array(*(value.otherwise(MISSING_SENTINEL) for value in clipped))


def input_struct(inputs: Sequence[str]) -> Column:
    """Pack the model inputs into a struct of doubles, for columnar transfer to :func:`to_input_matrix`."""
    return F.struct(
        *(
            F.col(name).cast("double").alias(str(input_idx))
            for input_idx, name in enumerate(inputs)
        )
    )


def to_input_matrix(batch: pa.StructArray) -> np.ndarray:
    """Convert an :func:`input_struct` batch to an ``(n_inputs, n_rows)`` matrix, encoded as in :func:`input_array`."""
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.flatten()]
    )
    return np.where(
        np.isnan(values), MISSING_SENTINEL, values.clip(-INPUT_LIMIT, INPUT_LIMIT)
    )


class Tree(NamedTuple):
    """A decision tree over binned inputs, in which the children of node ``n`` are ``2n`` and ``2n + 1``.

    ``splits`` maps each internal node, parents first, to its input index and the last bin that goes left.
    ``totals`` maps each node to the residual sum, Hessian sum and count of its training rows.
    """

    splits: dict[int, tuple[int, int]]
    totals: dict[int, list[float]]

    def value(self, node: int) -> float:
        """Return the Newton step for a node's rows."""
        residual, hessian, n_rows = self.totals[node]
        return residual / hessian if n_rows else 0.0

    @staticmethod
    def gain(left: Sequence, right: Sequence) -> np.ndarray | float:
        """Return the reduction in weighted squared error from a split with the given child totals."""
        return (
            left[1]
            * right[1]
            / (left[1] + right[1])
            * (left[0] / left[1] - right[0] / right[1]) ** 2
        )

    def depth_first(self, node: int = ROOT_NODE_ID) -> list[int]:
        """Return the node IDs of the subtree rooted at ``node``, in preorder."""
        return (
            [node, *self.depth_first(2 * node), *self.depth_first(2 * node + 1)]
            if node in self.splits
            else [node]
        )


class FlattenedTree(NamedTuple):
    """A saved tree for traversal on executors: (ID, left, right, input index, threshold) tuples, parents first."""

    nodes: list[tuple]

    @classmethod
    def of(cls, nodes: Sequence[Row]) -> FlattenedTree:
        """Build from one tree's :func:`read_tree_nodes` rows, which must be sorted by node ID."""
        return cls(
            [
                (node.node, node.left, node.right, node.input, node.threshold)
                for node in nodes
            ]
        )

    @property
    def inputs(self) -> set[int]:
        """The indices of the inputs that the tree splits on."""
        return {input_idx for _, left, _, input_idx, _ in self.nodes if left >= 0}

    def leaves(self, input_matrix: Sequence[np.ndarray]) -> np.ndarray:
        """Return the leaf index of each sample from :func:`to_input_matrix`. Leaves are numbered from 0 in node order."""
        masks = {0: np.ones(len(input_matrix[0]), bool)}
        leaf_idx = np.min_scalar_type(len(self.nodes)).type(0)
        leaf_indices = np.full(len(input_matrix[0]), leaf_idx)
        for node, left, right, input_idx, threshold in self.nodes:
            node_mask = masks.pop(node)
            if left < 0:
                leaf_indices += node_mask.view(np.uint8) * leaf_idx
                leaf_idx += 1
            else:
                masks[left] = node_mask & (input_matrix[input_idx] <= threshold)
                masks[right] = node_mask ^ masks[left]
        return leaf_indices.astype(np.intp)


def _node_data(tree: Tree, bin_edges: Sequence[np.ndarray]) -> Iterator[dict]:
    """Yield each node as a ``nodeData`` record of ``SAVED_MODEL_SCHEMA``. Within-node variance is not recorded."""
    mllib_ids = {node: mllib_id for mllib_id, node in enumerate(tree.depth_first())}
    for node, mllib_id in mllib_ids.items():
        (residual, hessian, n_rows), input_idx, thresholds, gain = (
            tree.totals[node],
            -1,
            [],
            -1.0,
        )
        if node in tree.splits:
            input_idx, last_bin = tree.splits[node]
            thresholds = [float(bin_edges[input_idx][last_bin])]
            gain = tree.gain(tree.totals[2 * node], tree.totals[2 * node + 1]) / hessian
        yield {
            "id": mllib_id,
            "prediction": tree.value(node),
            "impurity": 0.0,
            "impurityStats": [hessian, residual, residual * tree.value(node)],
            "rawCount": int(n_rows),
            "gain": gain,
            "leftChild": mllib_ids.get(2 * node, -1),
            "rightChild": mllib_ids.get(2 * node + 1, -1),
            "split": {
                "featureIndex": input_idx,
                "leftCategoriesOrThreshold": thresholds,
                "numCategories": -1,
            },
        }


def _build_metadata_json(spark: SparkSession, kind: str, **extra_fields: int) -> str:
    metadata = {
        "class": f"{SPARK_ML_PACKAGE}.{kind}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "boosted_trees",
    }
    return json.dumps(
        metadata
        | {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        | extra_fields
    )


@dataclass(frozen=True)
class BoostedTrees:
    """An MLlib ensemble and its input columns. The first tree is a constant: the training log odds."""

    ensemble: GBTClassificationModel
    inputs: tuple[str, ...]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        prior: float,
        trees: Sequence[Tree],
        bin_edges: list[np.ndarray],
        settings: ModelSettings,
    ) -> BoostedTrees:
        """Build a model from the training log odds and fitted trees by writing and reloading MLlib's saved format.

        MLlib doubles the sum before it applies the logistic function, so the weights are halved.
        """
        weights = [0.5] + [settings.learning_rate / 2] * len(trees)
        trees = [Tree({}, {ROOT_NODE_ID: [prior, 1.0, 1]}), *trees]
        nodes = [
            {"treeID": i, "nodeData": node}
            for i, tree in enumerate(trees)
            for node in _node_data(tree, bin_edges)
        ]
        tree_metadata = _build_metadata_json(
            spark, "regression.DecisionTreeRegressionModel"
        )
        tree_rows = (
            {"treeID": i, "metadata": tree_metadata, "weights": weight}
            for i, weight in enumerate(weights)
        )
        sizes = {"numFeatures": len(settings.inputs), "numTrees": len(trees)}
        tables = {
            "data": spark.createDataFrame(
                spark.sparkContext.parallelize(nodes, 1), SAVED_MODEL_SCHEMA
            ),
            "treesMetadata": create_literal_df(
                spark, tree_rows, "treeID int, metadata string, weights double"
            ),
        }
        fs = HadoopFileSystem(spark)
        path = new_work_folder(spark, "model")
        try:
            fs.write_text(
                f"{path}/metadata",
                _build_metadata_json(
                    spark, "classification.GBTClassificationModel", **sizes
                ),
            )
            for name, table in tables.items():
                table.write.parquet(f"{path}/{name}")
            return cls.load(path, settings.inputs)
        finally:
            fs.remove(path)

    @classmethod
    def load(cls, path: str, inputs: Sequence[str]) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        return cls(GBTClassificationModel.load(path), tuple(inputs))

    @property
    def rounds(self) -> int:
        """The number of boosting rounds in the model."""
        return self.ensemble.getNumTrees - 1

    @property
    def weights(self) -> list[float]:
        """The weight of each tree on the log-odds scale."""
        return [2 * weight for weight in self.ensemble.treeWeights]

    def save(self, path: str) -> None:
        """Write the trees to a new directory in MLlib's format."""
        self.ensemble.write().save(path)

    def nodes(self, spark: SparkSession) -> list[list[Row]]:
        """Return the :func:`read_tree_nodes` rows grouped by tree and sorted by node ID."""
        path = new_work_folder(spark, "model")
        try:
            self.save(path)
            sorted_nodes = sorted(read_tree_nodes(spark, path).collect())
        finally:
            HadoopFileSystem(spark).remove(path)
        return [
            list(nodes)
            for _, nodes in groupby(sorted_nodes, key=lambda node: node.tree)
        ]

    def score(self, df: DataFrame, leaves: str = "") -> DataFrame:
        """Add ``log_odds`` and ``predicted_prob``, clipping the probability to lie strictly between 0 and 1.

        If ``leaves`` is set, also add a column of that name with a vector of the row's leaf index in each tree.
        """
        require_columns(df, self.inputs)
        ensemble = self.ensemble.copy().setLeafCol(leaves) if leaves else self.ensemble
        scored = ensemble.transform(
            df.withColumn(FEATURES_COLUMN, array_to_vector(input_array(self.inputs)))
        )
        return (
            scored.withColumn("log_odds", 2 * vector_to_array("rawPrediction")[1])
            .withColumn(
                "predicted_prob",
                clip(1 / (1 + F.exp(-F.col("log_odds"))), EPSILON, 1 - EPSILON),
            )
            .drop(FEATURES_COLUMN, "rawPrediction", "probability", "prediction")
        )


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model as one row per node. Nodes are numbered depth first; leaves have -1 for children and input."""
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("input"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )


def count_splits_by_feature(
    spark: SparkSession, path: str, inputs: Sequence[str]
) -> DataFrame:
    """Rank every feature of a saved model by the number of nodes that split on it."""
    counts_by_index = dict(
        read_tree_nodes(spark, path).groupBy("input").count().collect()
    )
    split_counts = {
        name: counts_by_index.get(input_idx, 0) for input_idx, name in enumerate(inputs)
    }
    total_splits = sum(split_counts.values())
    ranking = (
        {
            "feature": name,
            "importance": split_counts[name],
            "total_splits": total_splits,
            "importance_rank": rank,
        }
        for rank, name in rank_features(split_counts)
    )
    df = create_literal_df(
        spark,
        ranking,
        "feature string, importance bigint, total_splits bigint, importance_rank int",
    )
    return df.withColumn("in_top_10", F.col("importance_rank") <= N_TOP_FEATURES)


def rank_features(importance: Mapping[str, float]) -> Iterator[tuple[int, str]]:
    """Return ``(rank, name)`` pairs by descending importance, starting at 1 and breaking ties by name."""
    return enumerate(
        sorted(importance, key=lambda name: (-importance[name], name)), start=1
    )
