"""Shared support for live tables: file stream sources, output storage and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turfcast.files import HadoopFileSystem
from turfcast.session import new_work_folder
from turfcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from turfcast.sources.stored_table import StoredTable
from turfcast.sources.tables import table_path

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table from ``data_dir`` as a Parquet file stream."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob because a table may be a single file, and a file stream otherwise requires a directory.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


class LiveTable(ABC):
    """Base class for a stored table maintained by a streaming query.

    The table and the query's checkpoint share a directory, so restarting with the same path
    resumes from the previous run. Spark may replay the last micro-batch on restart, so
    :meth:`apply` must be idempotent.
    """

    key: ClassVar[Sequence[str]]
    output_mode: ClassVar[str] = "append"

    # Bucketing column that micro-batches use to look up stored rows, if any.
    looked_up_by: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = str(path)
        self.table = StoredTable(
            spark, f"{path}/table", self.key, bucket_by=self.looked_up_by
        )

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query in the background, with a trigger such as ``processingTime="1 minute"``.

        Arbitrarily late rows are accepted, so state is kept on disk in RocksDB unless the session sets a provider.
        """
        self.spark.conf.set(
            STATE_STORE_SETTING,
            self.spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER),
        )
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take_in)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()

    def with_stored_totals(
        self, increments: DataFrame, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        """Union a micro-batch's ``increments`` (one row per key) with the stored totals for the same keys.

        To prevent double counting on replay, each stored row records the ``batch_id`` that last
        updated it, and increments are dropped for keys that already include this batch.
        """
        increments = increments.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if not self.table.exists():
            return increments
        key_cols = list(self.key)
        stored = self.table.read_matching(batch).join(
            batch.select(key_cols).distinct(), key_cols, "left_semi"
        )
        return stored.unionByName(
            increments.join(
                stored.filter(F.col("batch_id") >= batch_id), key_cols, "left_anti"
            )
        )

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch as Parquet and apply the staged copy.

        This evaluates the batch exactly once, as Spark's stateful operators require. The copy also has a known
        size and belongs to the main session, where adaptive query execution is not disabled.
        """
        staging_dir = new_work_folder(self.spark, "batch")
        try:
            batch.write.parquet(staging_dir)
            staged_batch = self.spark.read.schema(batch.schema).parquet(staging_dir)
            if not (staged_batch.isEmpty() and self.table.exists()):
                self.apply(staged_batch, batch_id)
        finally:
            HadoopFileSystem(self.spark).remove(staging_dir)
