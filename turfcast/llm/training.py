"""Train sparse models on the executors using iterative parameter mixing (McDonald, Hall and Mann, 2010)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.batches import to_list_array, segment_sums
from turfcast.session import cached

SPARSE_ROW_SCHEMA = "struct<indices: array<int>, values: array<float>>"

SHARD_ROWS = 2_500
MAX_STEP_ROWS = 32
MIN_STEPS_PER_EPOCH = 100

# Maximum total size of the per-shard parameter copies that are averaged after each epoch.
MAX_MIXED_BYTES = 256 << 20


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix rows, stored as per-row entry counts and flat column indices and values in row order."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        indices, values = rows.flatten()
        return cls(
            indices.value_lengths().to_numpy(),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        flat_arrays = (self.indices.astype(np.int32), self.values.astype(np.float32))
        return pa.StructArray.from_arrays(
            [to_list_array(self.lengths, array) for array in flat_arrays],
            ["indices", "values"],
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply these rows by a dense matrix."""
        return segment_sums(
            matrix.take(self.indices, axis=0) * self.values[:, None], self.lengths
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for all its entries."""
        return np.repeat(row_values, self.lengths, axis=0)

    def compact(self) -> tuple[np.ndarray, SparseRows]:
        """Return the column indices in use and the rows reindexed to those columns."""
        used_columns, remapped_indices = np.unique(self.indices, return_inverse=True)
        return used_columns, SparseRows(self.lengths, remapped_indices, self.values)

    def column_sums(self, entry_vectors: np.ndarray) -> np.ndarray:
        """Sum per-entry vectors by column index, returning one vector per column."""
        return np.column_stack(
            [np.bincount(self.indices, component) for component in entry_vectors.T]
        )


# Updates the parameters in place from a mini-batch of rows and their labels.
StepFunction = Callable[[np.ndarray, SparseRows, np.ndarray], None]


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Hash ``doc_id`` to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(salt), F.lit(seed), "doc_id"), 11
    ) / float(1 << 53)


def train(
    examples: DataFrame,
    parameters: np.ndarray,
    step: StepFunction,
    epochs: int,
    seed: int,
) -> np.ndarray:
    """Train ``parameters`` on materialised rows of ``doc_id`` (unique), ``features`` and ``label``.

    In each epoch, every shard streams its rows through ``step`` from the same initial parameters, and the
    results are averaged. Shard assignment and row order are derived from the ids, so cluster size and
    task retries do not affect the model. If ``examples`` is empty, ``parameters`` is returned unchanged.
    """
    if parameters.nbytes > MAX_MIXED_BYTES:
        raise ValueError(
            f"the model would take {parameters.nbytes >> 20} MB; use fewer hash bits"
        )
    n_rows = examples.count()
    if not n_rows:
        return parameters
    n_shards = min(math.ceil(n_rows / SHARD_ROWS), MAX_MIXED_BYTES // parameters.nbytes)
    minibatch_size = min(
        MAX_STEP_ROWS, math.ceil(n_rows / n_shards / MIN_STEPS_PER_EPOCH)
    )
    partitioned = examples.repartitionById(
        n_shards, (deterministic_uniform("shard", seed) * n_shards).cast("int")
    )
    with cached(
        partitioned.sortWithinPartitions(
            deterministic_uniform("order", seed), "doc_id"
        ).select("features", "label")
    ) as shards:
        for _ in range(epochs):
            shard_parameters = shards.mapInArrow(
                _make_epoch_runner(parameters, step, minibatch_size),
                "shard long, parameters binary",
            )
            sorted_parameters = shard_parameters.repartition(1).sortWithinPartitions(
                "shard"
            )
            [(mean_bytes,)] = sorted_parameters.mapInArrow(
                partial(_average_parameters, dtype=parameters.dtype),
                "parameters binary",
            ).collect()
            parameters = np.frombuffer(mean_bytes, parameters.dtype).reshape(
                parameters.shape
            )
    return parameters


def _make_epoch_runner(
    start: np.ndarray, step: StepFunction, minibatch_size: int
) -> Callable:
    def run_epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = start.copy()
        for batch in batches:
            for offset in range(0, batch.num_rows, minibatch_size):
                minibatch = batch.slice(offset, minibatch_size)
                step(
                    parameters,
                    SparseRows.from_arrow(minibatch["features"]),
                    minibatch["label"].to_numpy(),
                )
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "parameters": [parameters.tobytes()],
            }
        )

    return run_epoch


def _average_parameters(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    total, n_shards = 0, 0
    for batch in batches:
        total += sum(
            np.frombuffer(serialised.as_buffer(), dtype)
            for serialised in batch["parameters"]
        )
        n_shards += batch.num_rows
    yield pa.record_batch({"parameters": [(total / n_shards).tobytes()]})
