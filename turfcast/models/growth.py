"""Histogram-based tree growth: choose splits from residuals aggregated per node, feature and bin."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark import RDD

from turfcast.models.binning import Block
from turfcast.models.trees import ROOT_NODE_ID, Tree
from turfcast.settings import ModelSettings

# A Newton step divides by p(1 - p). This floor keeps a single long-shot winner from dominating a leaf value.
MIN_HESSIAN = 0.02

# Multiples of this sum without rounding error, so a tree does not depend on partitioning or row order.
QUANTISATION_STEP = 2.0**-20

# Sums of quantised values are exact in a double while they stay below 2**EXACT_BITS.
EXACT_BITS = 32

# Two features share a joint histogram if it has at most this many cells, so that it fits in the CPU cache.
MAX_JOINT_BINS = 2**14

# Above this many partitions, use treeReduce to merge the histograms on the executors first.
MAX_DIRECT_SUMS = 32


def with_gradient_terms(
    blocks: RDD[Block], row_fraction: float, rng: np.random.Generator
) -> RDD[Block]:
    """Replace ``residual`` and ``curvature`` with ``term``, which is zero for rows not sampled in this round.

    ``term`` packs them as the real and imaginary parts of a complex number, so that one pass sums both.
    """
    odd_multiplier = rng.integers(2**32, dtype=np.uint32) | np.uint32(1)
    sample_threshold = np.uint32(math.ceil(row_fraction * 2**32) - 1)

    def sample_and_pack(block: Block) -> Block:
        block = dict(block)
        is_sampled = (
            block["ticket"].view(np.uint32) * odd_multiplier <= sample_threshold
        )
        parts = np.empty((len(is_sampled), 2), np.float32)
        for part, values in zip(
            parts.T,
            (block.pop("residual"), np.maximum(block.pop("curvature"), MIN_HESSIAN)),
        ):
            part[:] = (
                np.rint(values.astype(np.float32) * (1 / QUANTISATION_STEP))
                * QUANTISATION_STEP
                * is_sampled
            )
        return block | {"term": parts.view(np.complex64).ravel()}

    return blocks.map(sample_and_pack)


def fit_tree(
    blocks: RDD[Block],
    n_bins: Sequence[int],
    settings: ModelSettings,
    rng: np.random.Generator,
) -> Tree:
    """Fit a tree to the gradient terms in ``blocks``, with one pass over the data per level.

    Trees grow level-wise, so ``leaves`` is rounded to the nearest power of two. Only the smaller child's
    histogram is built from the data; its sibling's is obtained by subtraction from the parent's.
    """
    offsets = np.cumsum([0, *n_bins])
    bin_to_feature = np.repeat(np.arange(len(n_bins)), n_bins)
    tree, histograms, pending_nodes = Tree({}, {}), {}, [ROOT_NODE_ID]
    for _ in range(round(math.log2(settings.leaves))):
        computed = dict(
            zip(
                pending_nodes,
                _build_node_histograms(blocks, tree.splits, pending_nodes, n_bins),
            )
        )
        histograms, pending_nodes = (
            computed
            | {
                node ^ 1: histograms[node // 2] - computed[node]
                for node in computed
                if node != ROOT_NODE_ID
            },
            [],
        )
        for node in sorted(histograms):
            total = histograms[node][:, : n_bins[0]].sum(axis=1, keepdims=True)
            left = histograms[node].cumsum(axis=1) - total * bin_to_feature
            right = total - left
            tree.totals[node] = total[:, 0].tolist()
            is_sampled = rng.permutation(len(n_bins)) < math.ceil(
                settings.input_fraction * len(n_bins)
            )
            is_candidate = is_sampled[bin_to_feature] & (
                np.minimum(left[2], right[2]) >= settings.min_leaf_rows
            )
            gains = np.zeros(len(is_candidate))
            gains[is_candidate] = Tree.gain(
                left[:, is_candidate], right[:, is_candidate]
            )
            if gains[best_bin := gains.argmax()] > 0:
                tree.splits[node] = int(bin_to_feature[best_bin]), int(
                    best_bin - offsets[bin_to_feature[best_bin]]
                )
                tree.totals.update(
                    {
                        2 * node: left[:, best_bin].tolist(),
                        2 * node + 1: right[:, best_bin].tolist(),
                    }
                )
                pending_nodes.append(
                    2 * node + int(right[2, best_bin] < left[2, best_bin])
                )
        if not pending_nodes:
            break
    return tree


def with_tree_added(block: Block, tree: Tree, learning_rate: float) -> Block:
    """Add the tree's prediction, scaled by ``learning_rate``, to the log odds and drop the gradient terms."""
    leaf_masks = _assign_rows_to_leaves(
        block["bins"], tree.splits, np.ones(len(block["label"]), bool)
    )
    leaf_indices = np.arange(len(leaf_masks), dtype=np.min_scalar_type(len(leaf_masks)))
    row_to_leaf = sum(
        mask.view(np.uint8) * leaf_idx
        for mask, leaf_idx in zip(leaf_masks.values(), leaf_indices)
    )
    leaf_updates = learning_rate * np.array([tree.value(leaf) for leaf in leaf_masks])
    without_term = {name: values for name, values in block.items() if name != "term"}
    return without_term | {
        "log_odds": block["log_odds"] + leaf_updates.take(row_to_leaf)
    }


def _assign_rows_to_leaves(
    bins: np.ndarray, splits: dict[int, tuple[int, int]], row_mask: np.ndarray
) -> dict[int, np.ndarray]:
    """Return a boolean mask per leaf, marking the rows in ``row_mask`` that reach it."""
    node_masks = {ROOT_NODE_ID: row_mask}
    for node, (feature_idx, split_bin) in splits.items():
        parent_mask = node_masks.pop(node)
        left_mask = parent_mask & (bins[feature_idx] <= split_bin)
        node_masks |= {2 * node: left_mask, 2 * node + 1: parent_mask ^ left_mask}
    return node_masks


def pair_features(n_bins: Sequence[int]) -> list[tuple[int, ...]]:
    """Pair the features that have the most bins with those that have the fewest.

    A feature stays unpaired if no remaining feature keeps the joint histogram within ``MAX_JOINT_BINS``.
    """
    remaining = sorted(range(len(n_bins)), key=n_bins.__getitem__)
    pairs = []
    while remaining:
        largest = remaining.pop()
        can_pair = (
            remaining and n_bins[largest] * n_bins[remaining[0]] <= MAX_JOINT_BINS
        )
        pairs.append((remaining.pop(0), largest) if can_pair else (largest,))
    return pairs


def build_histogram(
    bins: np.ndarray, term: np.ndarray, n_bins: Sequence[int]
) -> np.ndarray:
    """Return the residual sum, Hessian sum and count of sampled rows per bin, concatenated across features.

    The scatter-add dominates the cost, so each one covers two features and all three sums. The per-feature
    histograms are the marginals of the joint histogram, and row counts are packed into the bits above the Hessian sums.
    """
    offsets = np.cumsum([0, *n_bins])
    pairs = pair_features(n_bins)
    hessian_bits = math.frexp(term.imag.max(initial=MIN_HESSIAN))[1]
    chunk_size = 2 ** ((EXACT_BITS - hessian_bits) // 2)
    count_scale = chunk_size * 2.0**hessian_bits
    histogram = np.zeros((3, offsets[-1]))
    packed = np.empty(offsets[-1], complex)
    for start in range(0, len(term), chunk_size):
        chunk_bins = bins[:, start : start + chunk_size]
        chunk_terms = term[start : start + chunk_size].astype(complex)
        chunk_terms.imag += count_scale * (chunk_terms.imag > 0)
        for pair in pairs:
            cell_indices = chunk_bins[pair[0]]
            joint_hist = np.zeros(
                [n_bins[feature_idx] for feature_idx in pair], complex
            )
            if len(pair) == 2:
                cell_indices = (
                    cell_indices * np.uint16(n_bins[pair[1]]) + chunk_bins[pair[1]]
                )
            np.add.at(joint_hist.reshape(-1), cell_indices.astype(np.intp), chunk_terms)
            for feature_idx, marginal in zip(
                pair,
                (
                    (joint_hist.sum(1), joint_hist.sum(0))
                    if len(pair) == 2
                    else (joint_hist,)
                ),
            ):
                packed[offsets[feature_idx] : offsets[feature_idx + 1]] = marginal
        counts = np.floor(packed.imag / count_scale)
        histogram += packed.real, packed.imag - counts * count_scale, counts
    return histogram


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run the collector after every task, and traversing all imports is too costly for tasks this short.
    """
    gc.freeze()


def _build_node_histograms(
    blocks: RDD[Block],
    splits: dict[int, tuple[int, int]],
    nodes: Sequence[int],
    n_bins: Sequence[int],
) -> np.ndarray:
    """Aggregate :func:`build_histogram` over the rows of each node."""

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        _freeze_gc()
        histograms = np.zeros((len(nodes), 3, sum(n_bins)))
        for block in partition:
            bins, term = block["bins"], block["term"]
            if not splits:
                histograms += build_histogram(bins, term, n_bins)
                continue
            leaf_masks = _assign_rows_to_leaves(bins, splits, term.imag > 0)
            for histogram, node in zip(histograms, nodes):
                row_indices = np.flatnonzero(leaf_masks[node])
                histogram += build_histogram(
                    bins.take(row_indices, axis=1), term.take(row_indices), n_bins
                )
        yield histograms

    partial_sums = blocks.mapPartitions(aggregate_partition)
    return (
        partial_sums.treeReduce(np.add)
        if partial_sums.getNumPartitions() > MAX_DIRECT_SUMS
        else partial_sums.reduce(np.add)
    )
