"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.operators.reshape import explode_variants
from turfcast.session import checkpointed, staged

MAX_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Assign each ``node`` with a ``neighbour`` other than itself a ``label``: its component's representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the
    node with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor each
    time, so even a long chain needs only a logarithmic number of iterations.

    An iteration costs several shuffles regardless of graph size, so once one leaves at most
    ``max_task_edges`` edges, a single task labels the rest. The threshold does not affect the components.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not mappings or edges.count() > max_task_edges:
        endpoints = ("node", "neighbour")
        candidates = edges.select(
            explode_variants(
                {"node": F.col(a), "label": F.col(b)}
                for a in endpoints
                for b in endpoints
            )
        )
        min_hash_label = F.min_by("label", F.xxhash64(F.lit(len(mappings)), "label"))
        # A staged table has a known size. A checkpoint inherits a size estimate, which these joins would cube each iteration.
        mappings.append(
            staged(candidates.groupBy("node").agg(min_hash_label.alias("label")))
        )
        for endpoint in endpoints:
            edges = (
                edges.join(mappings[-1].toDF(endpoint, "label"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = _normalize_edges(edges)

    labels = staged(
        edges.coalesce(1).mapInPandas(_label_local_components, mappings[-1].schema)
    )
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = checkpointed(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = [
        F.least("node", "neighbour").alias("node"),
        F.greatest("node", "neighbour").alias("neighbour"),
    ]
    return checkpointed(
        edges.where(F.col("node") != F.col("neighbour")).select(ordered).distinct()
    )


def _label_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each edge endpoint with the smallest node in its component, using union-find."""
    parents = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["node"], batch["neighbour"]):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pd.DataFrame(
            {"node": list(parents), "label": [find_root(node) for node in parents]}
        )
