"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turfcast.operators.key_filters import bloom_semi_join, bloom_anti_join
from turfcast.operators.reshape import create_literal_df
from turfcast.sources.versions import Version, VersionedFolder

MAX_DELTA_LAYERS = 8

# Compaction rewrites the snapshot only once the delta layers reach this fraction of its size.
REWRITE_FRACTION = 0.25

BUCKET_BYTES_SETTING = "spark.turfcast.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16

# Partition column that names each bucket's folder, e.g. `bucket=3of16`.
BUCKET_COLUMN = "bucket"


class StoredTable:
    """A table with one row per ``key``, stored as a full snapshot plus delta layers.

    An upsert writes only the changed rows, and layers are compacted once there are
    ``MAX_DELTA_LAYERS`` of them. Every write is atomic.

    A table can be either partitioned or bucketed. ``partition_by`` must be the last column and enables
    partition pruning on the snapshot. ``bucket_by`` must be part of the key: each large snapshot or delta
    is hash-bucketed on it for :meth:`read_matching`, with a bucket count that scales with its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        partition_by: str | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._partition_by = partition_by
        self._bucket_by = bucket_by
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self._versions.latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded when the table was last replaced."""
        return self._versions.current().notes

    def read(self) -> DataFrame:
        """Read the current version. Later writes are not visible in the returned DataFrame."""
        return self._merged(*self._parts(self._versions.current()))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose ``bucket_by`` value appears in ``lookup_df``, scanning only the matching buckets."""
        version = self._versions.current()
        reader, parts = self._reader(version), []
        for path in version.paths:
            buckets = {
                name
                for name in self._versions.files.names(path)
                if name.startswith(f"{BUCKET_COLUMN}=")
            }
            if not buckets:
                parts.append(reader.parquet(path))
                continue
            lookup_buckets = (
                lookup_df.select(self._bucket(int(min(buckets).rpartition("of")[2])))
                .distinct()
                .collect()
            )
            bucket_paths = [
                f"{path}/{name}"
                for name in buckets
                & {f"{BUCKET_COLUMN}={bucket}" for (bucket,) in lookup_buckets}
            ]
            parts.append(
                reader.parquet(*bucket_paths)
                if bucket_paths
                else create_literal_df(
                    self.spark, [], _get_version_schema(version).toDDL()
                )
            )
        return bloom_semi_join(
            self._merged(*parts), lookup_df, [self._bucket_by]
        ).select(parts[0].columns)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``."""
        with self._versions.publish(notes | {"schema": df.schema.jsonValue()}) as path:
            self._write(df, path, self._partition_by)
        self._versions.prune()

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key. Keys in ``df`` must be unique."""
        version = self._versions.latest()
        if version is None:
            self.replace(df)
            return
        with self._versions.publish(version.notes, on_top_of=version.paths) as path:
            self._write(df.to(_get_version_schema(version)), path)
        if len(version.paths) >= MAX_DELTA_LAYERS:
            self._compact()

    def _write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write a snapshot or delta layer. Its size is unknown until written, so bucketing requires a second write."""
        # Buckets are sized in bytes, so a higher compression ratio would make each lookup read more rows.
        df.write.parquet(
            path,
            partitionBy=partition_by,
            compression=None if self._bucket_by else "zstd",
        )
        if not self._bucket_by:
            return
        fs = self._versions.files
        bucketed_path = f"{path}-divided"
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        if (n_buckets := min(fs.size(path) // bucket_bytes, MAX_BUCKETS)) > 1:
            bucketed_df = (
                self.spark.read.schema(df.schema)
                .parquet(path)
                .withColumn(BUCKET_COLUMN, self._bucket(n_buckets))
            )
            bucketed_df.hint("rebalance", BUCKET_COLUMN).write.parquet(
                bucketed_path, partitionBy=BUCKET_COLUMN
            )
            fs.remove(path)
            if not fs.rename(bucketed_path, path):
                raise OSError(f"could not move {bucketed_path} to {path}")

    def _bucket(self, n_buckets: int) -> Column:
        return F.concat(
            F.pmod(F.xxhash64(F.col(self._bucket_by).cast("string")), n_buckets),
            F.lit(f"of{n_buckets}"),
        )

    def _compact(self) -> None:
        version = self._versions.current()
        snapshot_size, *layer_sizes = map(self._versions.files.size, version.paths)
        if sum(layer_sizes) >= REWRITE_FRACTION * snapshot_size:
            self.replace(self.read(), **version.notes)
            return
        with self._versions.publish(version.notes, on_top_of=version.paths[:1]) as path:
            self._write(self._newest(self._parts(version)[1:]), path)
        self._versions.prune()

    def _reader(self, version: Version) -> DataFrameReader:
        """Build a reader for ``version``. Recursive lookup stops Spark inferring a partition column from bucket folders."""
        return self.spark.read.schema(_get_version_schema(version)).option(
            "recursiveFileLookup", bool(self._bucket_by)
        )

    def _parts(self, version: Version) -> list[DataFrame]:
        return [self._reader(version).parquet(path) for path in version.paths]

    def _merged(self, snapshot: DataFrame, *layers: DataFrame) -> DataFrame:
        if not layers:
            return snapshot
        changed_keys = reduce(DataFrame.union, layers).select(self.key)
        return self._newest(layers).unionByName(
            bloom_anti_join(snapshot, changed_keys, self.key)
        )

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key across the delta layers."""
        if len(layers) == 1:
            return layers[0]
        changes = reduce(
            DataFrame.union,
            (layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)),
        )
        latest_row = F.max_by(F.struct(layers[0].columns), "_layer").alias("newest")
        return changes.groupBy(self.key).agg(latest_row).select("newest.*")


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"]).toNullable()
