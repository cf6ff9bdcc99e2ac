"""Window aggregations that stay parallel when partition keys are skewed.

Spark assigns each window partition to one task, and adaptive query execution cannot split it. A
placeholder horse id, or a low-cardinality key such as a model name, would stall a job.

:meth:`ChunkedWindow.measure` samples the keys first. If no group is skewed, aggregates use plain
windows. Otherwise skewed groups are split into contiguous chunks at sampled sort-key boundaries.
Windows then run per chunk and are merged with partial aggregates from the other chunks. Sampling
only affects partitioning: results are exact for any choice of boundaries.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turfcast.functions.numeric import as_column
from turfcast.operators.reshape import (
    struct_array_literal,
    create_literal_df,
    union_all,
)
from turfcast.session import (
    broadcast_if_small,
    checkpointed,
    repartition_by_row_limit,
    repartition_fixed,
)

CHUNK_ROWS_SETTING = "spark.turfcast.pieceRows"
DEFAULT_CHUNK_ROWS = 50_000

# These cap the rows collected to the driver (twice their product) and broadcast (a few per chunk).
MAX_CHUNKS = 20_000
SAMPLES_PER_CHUNK = 10

CHUNK_COLUMN = "_piece"
UNSPLIT_CHUNK_ID = -1

Aggregate = Callable[[Column], Column]

# Aggregates that can be computed per chunk, mapped to the function that merges two partial results.
MERGE_FUNCTIONS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


class WindowAggregate(NamedTuple):
    """An aggregate of ``value`` over the row frame from ``first`` to ``last``, relative to the current row."""

    aggregate: Aggregate
    value: Column
    first: int
    last: int
    within: tuple[str, ...] = ()

    @property
    def slides(self) -> bool:
        """Whether this is a sliding frame, i.e. its start is bounded."""
        return self.first != Window.unboundedPreceding

    @property
    def spans_group(self) -> bool:
        """Whether the frame extends to the end of the group."""
        return self.last == Window.unboundedFollowing


def group_aggregate(agg_func: Aggregate, value: Column | str) -> WindowAggregate:
    """Define a sum, maximum or minimum over the whole group."""
    return WindowAggregate(
        agg_func, as_column(value), Window.unboundedPreceding, Window.unboundedFollowing
    )


def group_size() -> WindowAggregate:
    """Define a row count over the whole group."""
    return group_aggregate(F.sum, F.lit(1))


def running_aggregate(agg_func: Aggregate, value: Column | str) -> WindowAggregate:
    """Define an aggregate up to and including the current row. The max of a time-first struct is the latest record."""
    return WindowAggregate(
        agg_func, as_column(value), Window.unboundedPreceding, Window.currentRow
    )


def preceding_aggregate(
    agg_func: Aggregate, value: Column | str, within: str | None = None
) -> WindowAggregate:
    """Define an aggregate over all preceding rows, or only those with the same non-null ``within`` value."""
    if within is None:
        return WindowAggregate(
            agg_func, as_column(value), Window.unboundedPreceding, -1
        )
    return preceding_aggregate(
        agg_func, F.when(F.col(within).isNotNull(), as_column(value))
    )._replace(within=(within,))


def rolling_mean(
    value: Column | str, window_size: int, inclusive: bool = False
) -> WindowAggregate:
    """Define a mean over ``window_size`` rows ending at the previous row, or at the current row if ``inclusive``."""
    frame_end = Window.currentRow if inclusive else -1
    return WindowAggregate(
        F.avg, as_column(value), frame_end - window_size + 1, frame_end
    )


class _ChunkBoundaries(NamedTuple):
    """Chunk boundary points in ascending order, with their key hashes and DDL schema."""

    points: list[dict]
    key_hashes: list[int]
    fields: str


@dataclass(frozen=True)
class ChunkedWindow:
    """A skew-aware window partitioned by the non-null columns ``keys`` and sorted ascending by ``order``.

    Call :meth:`measure` on the cheapest DataFrame with the same keys, usually the source table, and
    reuse the result on any DataFrame derived from it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    cuts: _ChunkBoundaries | None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> ChunkedWindow:
        """Sample ``df`` to detect groups too large for one task. Runs a count first unless ``n_rows`` is given."""
        n_rows = df.count() if n_rows is None else n_rows
        return cls(
            tuple(keys),
            tuple(order),
            n_rows,
            _find_chunk_boundaries(df.select(*keys, *order), len(keys), n_rows),
        )

    @property
    def has_large(self) -> bool:
        """Whether any group is large enough to be split into chunks."""
        return self.cuts is not None

    def is_large(self) -> Column:
        """Return a predicate matching rows whose group is split into chunks."""
        return (
            F.xxhash64(*self.keys).isin(sorted(set(self.cuts.key_hashes)))
            if self.has_large
            else F.lit(False)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into bounded partitions, co-locating duplicates and, if there is no skew, whole groups."""
        partition_columns = (*self.keys, *self.order) if self.has_large else self.keys
        return repartition_by_row_limit(df, *partition_columns, n_rows=self.n_rows)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns. Rows that match on these are assumed to be identical.

        In small groups, duplicates are adjacent in the sort that the next window needs anyway. In
        skewed groups they are dropped before the shuffle, since they may be the cause of the skew.
        """
        if self.has_large:
            unskewed_df = replace(self, cuts=None).distinct(df.filter(~self.is_large()))
            return unskewed_df.union(
                df.filter(self.is_large()).dropDuplicates([*self.keys, *self.order])
            )
        sort_key = F.struct(*self.order)
        flagged_df = self.gathered(df).withColumn(
            "_is_copy", F.lag(sort_key).over(self._window()).eqNullSafe(sort_key)
        )
        return flagged_df.filter(~F.col("_is_copy")).drop("_is_copy")

    def distinct_with(self, df: DataFrame, *right_dfs: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and left-join each of ``right_dfs``, which must be unique on the key and order columns.

        Without skew, right-side rows are unioned in and sorted just before their matching row, so the joins
        reuse the shuffle of ``df`` that the next window needs. Each DataFrame is shuffled before it is padded
        with the others' columns, and ``right_dfs`` are sorted by value first to improve shuffle compression.
        """
        join_key = [*self.keys, *self.order]
        if self.has_large:
            df = df.dropDuplicates(join_key)
            for right_df in right_dfs:
                df = df.join(right_df.dropDuplicates(join_key), join_key, "left")
            return df
        sorted_right_dfs = [
            right_df.sortWithinPartitions(right_df.drop(*join_key).columns)
            for right_df in right_dfs
        ]
        input_dfs = [df.withColumn("_is_own", F.lit(True)), *sorted_right_dfs]
        fill_window = (
            Window.partitionBy(join_key)
            .orderBy("_is_own")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        right_columns = [
            name for right_df in right_dfs for name in right_df.drop(*join_key).columns
        ]
        return (
            union_all(
                repartition_by_row_limit(
                    input_df, *self.keys, n_rows=self.n_rows * len(input_dfs)
                )
                for input_df in input_dfs
            )
            .select(
                *df.columns,
                *(
                    F.last(name, ignorenulls=True).over(fill_window).alias(name)
                    for name in right_columns
                ),
                F.count("_is_own").over(fill_window).alias("_copy"),
            )
            .filter(F.col("_copy") == 1)
            .drop("_copy")
        )

    def annotate(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column for each window aggregate. Each call shuffles ``df`` at most once."""
        if self.has_large:
            return self._annotate_in_pieces(df, aggregates)
        return df.withColumns(
            {name: self._in_piece(agg) for name, agg in aggregates.items()}
        )

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for repeated :meth:`join` calls, spreading skewed groups across partitions."""
        return repartition_fixed(
            self._with_piece(df), *self._partition, n_rows=self.n_rows
        )

    def join(self, partitioned_df: DataFrame, per_group_df: DataFrame) -> DataFrame:
        """Inner-join one row per group onto the output of :meth:`partitioned`, which is not reshuffled or sorted."""
        if self.has_large:
            key_chunk_pairs = {
                (key_hash, index + offset)
                for index, key_hash in enumerate(self.cuts.key_hashes)
                for offset in (0, 1)
            }
            chunk_records = (
                {"_key": key_hash, CHUNK_COLUMN: chunk_id}
                for key_hash, chunk_id in sorted(key_chunk_pairs)
            )
            chunks_df = create_literal_df(
                per_group_df.sparkSession,
                chunk_records,
                f"_key bigint, {CHUNK_COLUMN} int",
            )
            replicated_df = per_group_df.join(
                F.broadcast(chunks_df), F.xxhash64(*self.keys) == F.col("_key"), "left"
            )
            per_group_df = replicated_df.fillna({CHUNK_COLUMN: UNSPLIT_CHUNK_ID}).drop(
                "_key"
            )
        return partitioned_df.join(
            per_group_df.hint("shuffle_hash"), list(self._partition)
        ).drop(CHUNK_COLUMN)

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, CHUNK_COLUMN) if self.has_large else self.keys

    def _window(self, within: tuple[str, ...] = ()) -> WindowSpec:
        return Window.partitionBy(*self._partition, *within).orderBy(*self.order)

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Add a chunk id: the number of boundaries at or before the row, or ``UNSPLIT_CHUNK_ID`` in unsplit groups.

        The binary search uses one projection per step, which Spark compiles; a lambda would be interpreted.
        """
        if not self.has_large:
            return df
        chunk_id = F.col(CHUNK_COLUMN)
        search_key = F.when(self.is_large(), F.struct(*self.keys, *self.order))
        df = df.withColumns({"_point": search_key, CHUNK_COLUMN: F.lit(0)})
        for bit in reversed(range(len(self.cuts.points).bit_length())):
            stride = 1 << bit
            midpoints = struct_array_literal(
                self.cuts.points[stride - 1 :: 2 * stride], self.cuts.fields
            )
            in_upper_half = F.get(midpoints, F.shiftright(chunk_id, bit + 1)) <= F.col(
                "_point"
            )
            df = df.withColumn(
                CHUNK_COLUMN,
                F.when(in_upper_half, chunk_id + stride).otherwise(chunk_id),
            )
        return df.withColumn(
            CHUNK_COLUMN,
            F.when(F.col("_point").isNull(), UNSPLIT_CHUNK_ID).otherwise(chunk_id),
        ).drop("_point")

    def _in_piece(self, agg: WindowAggregate) -> Column:
        return agg.aggregate(agg.value).over(
            self._window(agg.within).rowsBetween(agg.first, agg.last)
        )

    def _annotate_in_pieces(
        self, df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Aggregate per chunk. Cumulative frames merge in other chunks' results; sliding frames use overlap rows."""
        output_columns = list(dict.fromkeys([*df.columns, *aggregates]))
        df = self._with_piece(df).withColumns(
            {f"_value_{name}": agg.value for name, agg in aggregates.items()}
        )
        aggregates = {
            name: agg._replace(value=F.col(f"_value_{name}"))
            for name, agg in aggregates.items()
        }
        result_exprs = {name: self._in_piece(agg) for name, agg in aggregates.items()}
        sliding_aggs = [agg for agg in aggregates.values() if agg.slides]
        cumulative_aggs: dict[tuple[str, ...], dict[str, WindowAggregate]] = (
            defaultdict(dict)
        )
        for name, agg in aggregates.items():
            if not agg.slides:
                cumulative_aggs[agg.within][name] = agg
                merge = (
                    F.coalesce if agg.spans_group else MERGE_FUNCTIONS[agg.aggregate]
                )
                result_exprs[name] = merge(F.col(f"_carry_{name}"), result_exprs[name])

        window_columns = dict.fromkeys(
            [*self._partition, *self.order, *chain.from_iterable(cumulative_aggs)]
        )
        skewed_df = df.filter(self.is_large()).select(
            *window_columns, *(agg.value for agg in aggregates.values())
        )
        if len(cumulative_aggs) + bool(sliding_aggs) > 1:
            skewed_df = checkpointed(skewed_df)
        for within, carry_aggs in cumulative_aggs.items():
            df = df.join(
                self._carry(skewed_df, within, carry_aggs),
                [*self._partition, *within],
                "left",
            )
        df = df.withColumn("_is_own", F.lit(True))
        if sliding_aggs:
            df = df.unionByName(
                self._lead_in(skewed_df, sliding_aggs), allowMissingColumns=True
            )
        return df.withColumns(result_exprs).filter("_is_own").select(output_columns)

    def _carry(
        self,
        skewed_df: DataFrame,
        within: tuple[str, ...],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        """For each chunk, aggregate over the preceding chunks, or over all chunks for whole-group aggregates."""
        cross_chunk_window = Window.partitionBy(*self.keys, *within).orderBy(
            CHUNK_COLUMN
        )

        def aggregate_across_chunks(agg: WindowAggregate) -> Column:
            frame_end = agg.last if agg.spans_group else -1
            return agg.aggregate(agg.aggregate(agg.value)).over(
                cross_chunk_window.rowsBetween(agg.first, frame_end)
            )

        carry_df = skewed_df.groupBy(*self._partition, *within).agg(
            *(
                aggregate_across_chunks(agg).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            )
        )
        return broadcast_if_small(carry_df) if within else F.broadcast(carry_df)

    def _lead_in(
        self, skewed_df: DataFrame, sliding_aggs: list[WindowAggregate]
    ) -> DataFrame:
        """Build overlap rows by copying enough preceding rows into each chunk to fill its sliding frames."""
        lookback = max(1, *(-agg.first for agg in sliding_aggs))
        descending_window = Window.partitionBy(*self._partition).orderBy(
            *(F.desc(column) for column in self.order)
        )
        row_struct = F.struct(*self.order, *(agg.value for agg in sliding_aggs))
        chunk_tails = (
            skewed_df.withColumn("_age", F.row_number().over(descending_window))
            .filter(F.col("_age") <= lookback)
            .groupBy(*self._partition)
            .agg(F.collect_list(row_struct).alias("_tail"))
        )
        # A chunk may contain only one row, so the required rows can be up to `lookback` chunks back.
        lookback_window = (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK_COLUMN)
            .rowsBetween(-lookback, -1)
        )
        overlap_df = chunk_tails.withColumn(
            "_tail", F.flatten(F.collect_list("_tail").over(lookback_window))
        )
        return overlap_df.select(*self._partition, F.inline("_tail"))


def build_race_window(df: DataFrame, n_rows: int | None = None) -> ChunkedWindow:
    """Build a window over the runners in each race, ordered by horse id."""
    return ChunkedWindow.measure(df, ["race_id"], ["horse_id"], n_rows)


def build_career_window(df: DataFrame, n_rows: int | None = None) -> ChunkedWindow:
    """Build a window over each horse's starts in date order, breaking same-day ties by ascending race id."""
    return ChunkedWindow.measure(df, ["horse_id"], ["race_date", "race_id"], n_rows)


def _find_chunk_boundaries(
    df: DataFrame, n_keys: int, n_rows: int
) -> _ChunkBoundaries | None:
    """Find chunk boundaries for skewed groups. The first ``n_keys`` columns are keys; the rest are the sort order."""
    rows_per_chunk = int(
        df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    n_chunks = min(n_rows // rows_per_chunk, MAX_CHUNKS)
    if n_chunks < 2:
        return None

    key_hash = F.xxhash64(*df.columns[:n_keys])
    # Identical boundaries let plans reuse a shuffle. PySpark ignores `seed=` unless `fraction=` is also a keyword.
    sample = (
        df.sample(fraction=min(1.0, n_chunks * SAMPLES_PER_CHUNK / n_rows), seed=0)
        .orderBy(df.columns)
        .select(
            key_hash.alias("key_hash"), F.to_json(F.struct(df.columns)).alias("point")
        )
        .take(2 * n_chunks * SAMPLES_PER_CHUNK)
    )
    # Candidates are about one chunk apart, so consecutive candidates with the same key indicate a skewed group.
    candidates = sample[:: min(SAMPLES_PER_CHUNK, rows_per_chunk)]
    boundaries = [
        current
        for previous, current in pairwise(candidates)
        if current.key_hash == previous.key_hash
    ]
    if not boundaries:
        return None
    schema_ddl = df.schema.toNullable().toDDL()
    return _ChunkBoundaries(
        [json.loads(row.point) for row in boundaries],
        [row.key_hash for row in boundaries],
        schema_ddl,
    )
