"""Gradient boosting with early stopping, on rows that are binned once and cached on the executors.

``GBTClassifier`` supports neither warm starts nor early-stopping patience, and adds its first tree at full
weight. Fitting one tree at a time makes MLlib convert, count and bin all rows again for each tree. Here each
boosting round fits one tree to the Newton residuals of the current ensemble, aggregated by Spark, and training
stops as soon as the patience is exhausted. The result is an MLlib model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count, islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import finite_or_null
from turfcast.models.binning import (
    Block,
    df_to_blocks,
    blocks_to_df,
    compute_bin_edges,
    build_binned_blocks,
)
from turfcast.models.growth import fit_tree, with_gradient_terms, with_tree_added
from turfcast.models.trees import BoostedTrees, Tree
from turfcast.operators.groups import ChunkedWindow
from turfcast.session import cores_per_job, rolling_checkpoint
from turfcast.settings import ModelSettings
from turfcast.sources.schemas import RUNNER_KEY, require_columns

# Below the minimum task size, scheduling overhead dominates, which matters less on an otherwise idle core. Above
# the maximum, cached partitions get too large. A task processes one block at a time. These sizes do not affect the model.
MIN_TASK_ROWS = 900_000
MIN_IDLE_CORE_ROWS = 250_000
MAX_TASK_ROWS = 4_000_000
BLOCK_ROWS = 125_000

# Checkpoint interval for the training rows and their log odds. They are cached in memory between checkpoints.
TREES_PER_CHECKPOINT = 20

# Takes blocks with `label` and `log_odds`, and adds `residual` (negative gradient) and `curvature` (Hessian).
Objective = Callable[[RDD[Block]], RDD[Block]]


def binary_log_loss(blocks: RDD[Block]) -> RDD[Block]:
    """Add log-loss derivatives, treating each runner as an independent binary classification example."""

    def add_derivatives(block: Block) -> Block:
        prob = 1 / (1 + np.exp(-block["log_odds"]))
        return block | {
            "residual": block["label"] - prob,
            "curvature": prob * (1 - prob),
        }

    return blocks.map(add_derivatives)


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A model truncated to its best boosting round, and the validation loss after every round trained."""

    model: BoostedTrees
    losses: tuple[float, ...]


def find_stopping_point(
    losses: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round (1-based) and the round that triggers early stopping, or ``None`` if none does."""
    best_round = 1
    for round_number, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_number
        if round_number - best_round >= patience:
            return best_round, round_number
    return best_round, None


def fit_trees(
    train_df: DataFrame,
    settings: ModelSettings,
    objective: Objective = binary_log_loss,
    groups: ChunkedWindow | None = None,
) -> BoostedTrees:
    """Fit ``settings.unwatched_rounds`` trees on all of ``train_df``. The objective may compare rows within ``groups``."""
    return TrainingData.on(train_df, settings).fit(objective, groups)


def fit_with_early_stopping(
    train_df: DataFrame, val_df: DataFrame, settings: ModelSettings
) -> EarlyStoppingResult:
    """Add trees until the log loss on ``val_df`` has not improved for ``settings.patience`` rounds.

    Validation log odds are updated incrementally. Evaluation is deferred until the earliest round that
    could trigger early stopping, and then covers all new trees in one pass.
    """
    val_df, n_val = get_validation_rows(val_df, settings)
    return TrainingData.on(train_df, settings).fit_watching(val_df, n_val)


def get_validation_rows(
    df: DataFrame, settings: ModelSettings
) -> tuple[DataFrame, int]:
    """Return the labelled rows and their count. Raises ``ValueError`` if there are none."""
    require_columns(df, [*RUNNER_KEY, *settings.inputs, settings.label])
    df = df.dropna(subset=[settings.label])
    if not (n_rows := df.count()):
        raise ValueError("there are no rows to watch for early stopping")
    return df, n_rows


def _evaluate_trees(
    blocks: RDD[Block], trees: Sequence[Tree], learning_rate: float
) -> tuple[RDD[Block], list[float]]:
    """Return the blocks with all ``trees`` added to their log odds, and the total log loss after each tree."""
    add_tree = partial(with_tree_added, learning_rate=learning_rate)

    def sum_losses(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        totals = np.zeros(len(trees))
        for block in partition:
            for tree_idx, tree in enumerate(trees):
                block = add_tree(block, tree)
                totals[tree_idx] += (
                    np.logaddexp(0, block["log_odds"])
                    - block["label"] * block["log_odds"]
                ).sum()
        yield totals

    return (
        blocks.map(partial(reduce, add_tree, trees)),
        blocks.mapPartitions(sum_losses).reduce(np.add).tolist(),
    )


@dataclass(frozen=True)
class TrainingData:
    """Training rows with their row count, prior log odds and bin edges, computed once for all trees.

    When several fits share the binned rows, ``stored`` holds them, with features in ``stored_inputs`` order.
    """

    rows: DataFrame
    n_rows: int
    prior: float
    edges: list[np.ndarray]
    settings: ModelSettings
    stored: DataFrame | None = None
    stored_inputs: tuple[str, ...] = ()

    @classmethod
    def on(cls, df: DataFrame, settings: ModelSettings) -> TrainingData:
        require_columns(df, [*RUNNER_KEY, *settings.inputs, settings.label])
        label = finite_or_null(F.col(settings.label).cast("double"))
        n_rows, n_labelled, n_positive = df.agg(
            F.count("*"), F.count(label), F.count_if(label == 1)
        ).first()
        if not n_rows:
            raise ValueError("there are no rows to train on")
        if n_labelled < n_rows:
            raise ValueError(
                f"{settings.label} is missing in {n_rows - n_labelled} training rows"
            )
        prior = math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5))
        return cls(df, n_rows, prior, compute_bin_edges(df, n_rows, settings), settings)

    @contextmanager
    def shared(self) -> Iterator[TrainingData]:
        """Bin and checkpoint the rows once for reuse by all fits inside the ``with`` block."""
        with rolling_checkpoint(self.rows.sparkSession) as checkpoint:
            binned_df = checkpoint(
                build_binned_blocks(
                    self.rows,
                    self.edges,
                    self.settings,
                    math.ceil(self.n_rows / BLOCK_ROWS),
                    None,
                )
            )
            yield replace(self, stored=binned_df, stored_inputs=self.settings.inputs)

    def with_inputs(self, inputs: Sequence[str]) -> TrainingData:
        """Return a copy restricted to a subset of the features, reusing the rows and bins."""
        edges = [self.edges[self.settings.inputs.index(name)] for name in inputs]
        return replace(
            self, edges=edges, settings=replace(self.settings, inputs=inputs)
        )

    def with_trees(self, leaves: int, learning_rate: float) -> TrainingData:
        """Return a copy with a different leaf count and learning rate, reusing the rows and bins."""
        return replace(
            self,
            settings=replace(self.settings, leaves=leaves, learning_rate=learning_rate),
        )

    def fit(
        self,
        objective: Objective = binary_log_loss,
        groups: ChunkedWindow | None = None,
    ) -> BoostedTrees:
        """See :func:`fit_trees`."""
        with closing(self.grow(objective, groups)) as tree_iter:
            trees = list(
                islice(
                    tree_iter,
                    min(self.settings.unwatched_rounds, self.settings.max_rounds),
                )
            )
        return self.model(trees)

    def fit_watching(self, val_df: DataFrame, n_val: int) -> EarlyStoppingResult:
        """See :func:`fit_with_early_stopping`. Takes the values returned by :func:`get_validation_rows`."""
        spark = self.rows.sparkSession
        settings = self.settings
        with rolling_checkpoint(spark) as checkpoint, closing(
            self.grow(binary_log_loss)
        ) as tree_iter:
            blocks, trees, losses, best_round = self.blocks(val_df, n_val), [], [], 1
            while n_new_trees := min(
                best_round + settings.patience, settings.max_rounds
            ) - len(losses):
                trees += islice(tree_iter, n_new_trees)
                blocks = df_to_blocks(checkpoint(blocks_to_df(spark, blocks)))
                blocks, totals = _evaluate_trees(
                    blocks, trees[-n_new_trees:], settings.learning_rate
                )
                losses += [total / n_val for total in totals]
                best_round, _ = find_stopping_point(losses, settings.patience)
        return EarlyStoppingResult(self.model(trees[:best_round]), tuple(losses))

    def blocks(
        self, df: DataFrame, n_rows: int, groups: ChunkedWindow | None = None
    ) -> RDD[Block]:
        """Bin labelled rows into blocks using the training bin edges, initialising their log odds to the prior."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        prior = self.prior
        n_tasks = max(
            1,
            min(
                n_rows // MIN_TASK_ROWS,
                n_cores * math.ceil(n_rows / MAX_TASK_ROWS / n_cores),
            ),
        )
        n_tasks = max(
            n_tasks, min(n_rows // MIN_IDLE_CORE_ROWS, cores_per_job(df.sparkSession))
        )
        if self.stored is not None and df is self.rows and not groups:
            feature_indices = [
                self.stored_inputs.index(name) for name in self.settings.inputs
            ]
            blocks = df_to_blocks(self.stored.coalesce(n_tasks)).map(
                lambda block: block | {"bins": block["bins"][feature_indices]}
            )
        else:
            n_blocks = n_tasks * math.ceil(n_rows / n_tasks / BLOCK_ROWS)
            blocks = df_to_blocks(
                build_binned_blocks(
                    df, self.edges, self.settings, n_blocks, groups
                ).coalesce(n_tasks)
            )
        return blocks.map(
            lambda block: block | {"log_odds": np.full(len(block["label"]), prior)}
        )

    def grow(
        self, objective: Objective, groups: ChunkedWindow | None = None
    ) -> Iterator[Tree]:
        """Yield one tree per boosting round until the generator is closed."""
        spark = self.rows.sparkSession
        settings = self.settings
        n_bins = [len(feature_edges) + 1 for feature_edges in self.edges]
        blocks = self.blocks(self.rows, self.n_rows, groups)
        cached_rdds = []
        rng = np.random.default_rng(settings.seed % 2**64)
        with rolling_checkpoint(spark) as checkpoint:
            try:
                for tree_idx in count():
                    if tree_idx % TREES_PER_CHECKPOINT == 0:
                        blocks = df_to_blocks(checkpoint(blocks_to_df(spark, blocks)))
                    blocks = with_gradient_terms(
                        objective(blocks), settings.row_fraction, rng
                    )
                    cached_rdds.append(
                        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    tree = fit_tree(blocks, n_bins, settings, rng)
                    if len(cached_rdds) > 1:
                        cached_rdds.pop(0).unpersist()
                    yield tree
                    blocks = blocks.map(
                        partial(
                            with_tree_added,
                            tree=tree,
                            learning_rate=settings.learning_rate,
                        )
                    )
            finally:
                for blocks in cached_rdds:
                    blocks.unpersist()

    def model(self, trees: Sequence[Tree]) -> BoostedTrees:
        return BoostedTrees.of(
            self.rows.sparkSession, self.prior, trees, self.edges, self.settings
        )
