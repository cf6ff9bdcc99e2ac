"""Feature binning: convert model inputs to bin indices and pack the rows into NumPy blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turfcast.models.trees import MISSING_SENTINEL, input_array
from turfcast.operators.groups import ChunkedWindow
from turfcast.settings import ModelSettings
from turfcast.sources.schemas import RUNNER_KEY

# Arrays with one entry per row: `label`, `log_odds`, `ticket` (a seeded hash used for row subsampling), and
# `bins`, of shape (n_features, n_rows). Blocks of grouped rows also have `group` and `is_spread`.
Block = dict[str, np.ndarray]

# In a DataFrame, each block is serialised as one row of named arrays.
NDARRAY_STRUCT = pa.struct(
    {
        "name": pa.string(),
        "kind": pa.string(),
        "shape": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)
BLOCK_SCHEMA = pa.schema({"arrays": pa.list_(NDARRAY_STRUCT)})

MIN_EDGE_ROWS = 10_000


def compute_bin_edges(
    df: DataFrame, n_rows: int, settings: ModelSettings
) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds in ascending order.

    Low-cardinality features get one bin per value. Others get quantile bins, with a separate bin for missing
    values. As in MLlib, edges come from a sample of about ``max_bins`` squared rows, selected here by key hash.
    """
    sample_size = max(settings.max_bins**2, MIN_EDGE_ROWS)
    feature_window = Window.partitionBy("input")
    ordered_window = feature_window.orderBy("value")
    n_cumulative = F.sum("count").over(ordered_window)
    n_total = F.sum("count").over(feature_window)
    start_bin, end_bin = (
        F.floor(n * (settings.max_bins - 1) / n_total)
        for n in (n_cumulative - F.col("count"), n_cumulative)
    )
    is_boundary = (
        (F.count("*").over(feature_window) <= settings.max_bins)
        | (F.col("value") == MISSING_SENTINEL)
        | (start_bin < end_bin)
    )
    edges = (
        df.where(F.pmod(F.xxhash64(*RUNNER_KEY), F.lit(n_rows)) < sample_size)
        .select(F.posexplode(input_array(settings.inputs)).alias("input", "value"))
        .groupBy("input", "value")
        .count()
        .select(
            "input",
            F.when(
                is_boundary, (F.col("value") + F.lead("value").over(ordered_window)) / 2
            ).alias("edge"),
        )
    )
    edges_by_feature = dict(
        edges.groupBy("input").agg(F.collect_list("edge")).collect()
    )
    return [
        np.unique(edges_by_feature.get(feature_idx, []))
        for feature_idx in range(len(settings.inputs))
    ]


def build_binned_blocks(
    df: DataFrame,
    edges: Sequence[np.ndarray],
    settings: ModelSettings,
    n_blocks: int,
    groups: ChunkedWindow | None,
) -> DataFrame:
    """Bin all rows and pack them into ``n_blocks`` blocks, without log odds.

    Binning happens first, so bin indices are shuffled instead of feature values. The rows of each group in
    ``groups`` are contiguous within one block, except for large groups, which are salted across all blocks.
    """
    columns = {
        "ticket": F.hash(F.xxhash64(F.lit(settings.seed), *RUNNER_KEY)),
        "label": F.col(settings.label).cast("float"),
    }
    partition_keys = ["ticket"]
    if groups:
        columns = {
            "group": F.xxhash64(*groups.keys),
            "is_spread": groups.is_large(),
            **columns,
        }
        partition_keys = ["group", F.when(F.col("is_spread"), F.col("ticket"))]
    column_names = list(columns)
    bin_dtype = np.min_scalar_type(settings.max_bins)
    packed_type = pa.binary(len(edges) * bin_dtype.itemsize)

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["inputs"].flatten().to_numpy().reshape(-1, len(edges))
            bins = np.column_stack(
                [
                    feature_edges.searchsorted(column).astype(bin_dtype)
                    for feature_edges, column in zip(edges, values.T)
                ]
            )
            packed = pa.Array.from_buffers(
                packed_type, len(bins), [None, pa.py_buffer(bins)]
            )
            yield batch.select(column_names).append_column(
                "bins", packed.cast(pa.binary())
            )

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            packed = table["bins"].combine_chunks().cast(packed_type).buffers()[1]
            bins = np.frombuffer(packed, bin_dtype, len(table) * len(edges)).reshape(
                -1, len(edges)
            )
            block = {name: table[name].to_numpy() for name in column_names} | {
                "bins": bins.T
            }
            yield pa.RecordBatch.from_pylist([_block_to_row(block)], BLOCK_SCHEMA)

    columns["inputs"] = input_array(settings.inputs)
    projected_df = df.select(*(column.alias(name) for name, column in columns.items()))
    return (
        projected_df.mapInArrow(
            bin_features,
            f"{projected_df.select(column_names).schema.toNullable().toDDL()}, bins binary",
        )
        .repartition(n_blocks, *partition_keys)
        .sortWithinPartitions(*column_names, "bins")
        .mapInArrow(build_block, from_arrow_schema(BLOCK_SCHEMA))
    )


def df_to_blocks(df: DataFrame) -> RDD[Block]:
    """Deserialise a DataFrame with ``BLOCK_SCHEMA`` into an RDD of blocks."""
    return df.rdd.map(
        lambda row: {
            name: np.frombuffer(data, dtype).reshape(shape)
            for name, dtype, shape, data in row.arrays
        }
    )


def blocks_to_df(spark: SparkSession, blocks: RDD[Block]) -> DataFrame:
    """Serialise an RDD of blocks into a DataFrame. Inverse of :func:`df_to_blocks`."""
    return spark.createDataFrame(
        blocks.map(_block_to_row), from_arrow_schema(BLOCK_SCHEMA)
    )


def _block_to_row(block: Block) -> dict:
    arrays = [
        {
            "name": name,
            "kind": values.dtype.str,
            "shape": list(values.shape),
            "data": values.tobytes(),
        }
        for name, values in block.items()
    ]
    return {"arrays": arrays}
