"""Tests for connected components on graphs whose components are known by construction."""

from collections import defaultdict
from itertools import pairwise

import pytest

from turfcast.operators.components import MAX_TASK_EDGES, connected_components
from turfcast.operators.reshape import create_literal_df


def create_edges_df(spark, edges):
    return create_literal_df(
        spark,
        [{"node": a, "neighbour": b} for a, b in edges],
        "node bigint, neighbour bigint",
    )


@pytest.mark.parametrize("max_task_edges", [4, MAX_TASK_EDGES])
def test_components_are_independent_of_contraction_threshold(spark, max_task_edges):
    chain = range((1 << 62) + 1, (1 << 62) + 41)
    star = range(-10, 0)
    edges = [
        *pairwise(chain),
        *((-1, node) for node in star),
        (5, 6),
        (6, 5),
        (7, 7),
        (8, None),
    ]
    nodes_by_label = defaultdict(list)
    for row in connected_components(
        create_edges_df(spark, edges), max_task_edges
    ).collect():
        nodes_by_label[row.label].append(row.node)
    assert sorted(map(sorted, nodes_by_label.values())) == [
        list(star),
        [5, 6],
        list(chain),
    ]
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(create_edges_df(spark, [(1, 1)])).collect() == []
