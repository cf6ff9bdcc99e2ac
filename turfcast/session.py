"""Spark session setup and helpers for checkpointing, staging, repartitioning and running concurrent jobs."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from turfcast.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8
MIN_REPARTITION_ROWS = 50_000
MAX_TASK_ROWS = 1_000_000

# Neither group of settings affects results, so jobs can also run in an externally configured session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs create many checkpoints and execute the same plans repeatedly.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
}

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

_concurrent_jobs = ContextVar("side_by_side", default=1)


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("turfcast").config(
        map=STARTUP_SETTINGS | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="turfcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def rolling_checkpoint(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`checkpointed` for loops.

    Each call deletes the previous checkpoint's files. The last checkpoint is deleted on exit.
    """
    fs, checkpoint_paths = HadoopFileSystem(spark), []

    def checkpoint(df: DataFrame) -> DataFrame:
        df = checkpointed(df)
        checkpoint_paths.append(
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        if len(checkpoint_paths) > 1:
            fs.remove(checkpoint_paths.pop(0))
        return df

    try:
        yield checkpoint
    finally:
        for path in checkpoint_paths:
            fs.remove(path)


def staged(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` like :func:`checkpointed`, but as Parquet to allow column and partition pruning.

    The files are kept because the result may be read at any time. Use :func:`scratch_tables` for automatic cleanup.
    """
    return _write_and_reload(
        df, new_work_folder(df.sparkSession, "staged"), partition_by
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of :func:`staged` whose files are deleted on exit."""
    folders = []

    def stage(df: DataFrame, *partition_by: str) -> DataFrame:
        folder = new_work_folder(spark, "staged")
        folders.append(folder)
        return _write_and_reload(df, folder, partition_by)

    try:
        yield stage
    finally:
        for folder in folders:
            HadoopFileSystem(spark).remove(folder)


def _write_and_reload(
    df: DataFrame, folder: str, partition_by: Iterable[str]
) -> DataFrame:
    df.write.parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(
    df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    df.persist(storage_level)
    try:
        yield df
    finally:
        df.unpersist()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    df = checkpointed(df)
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, sized for ``n_rows``, that AQE will not coalesce."""
    n_partitions = shuffle_partitions(df.sparkSession)
    if n_rows is not None:
        n_partitions = max(
            min(n_partitions, 1 + n_rows // MIN_REPARTITION_ROWS),
            math.ceil(n_rows / MAX_TASK_ROWS),
        )
    return df.repartition(n_partitions, *keys)


def repartition_by_row_limit(df: DataFrame, *keys: str, n_rows: int) -> DataFrame:
    """Repartition by ``keys`` into the fewest full task waves that average at most ``MAX_TASK_ROWS`` rows per task.

    Scans and AQE size tasks by compressed bytes, which can put many millions of narrow rows in one
    task. Sizing by row count limits how many rows a downstream aggregation or sort holds per task.
    """
    if n_rows <= MAX_TASK_ROWS:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(n_rows / MAX_TASK_ROWS / cores), *keys)


def cores_per_job(spark: SparkSession) -> int:
    """Return the number of cores available to the calling job: all, or its share under :func:`run_concurrently`."""
    return max(1, spark.sparkContext.defaultParallelism // _concurrent_jobs.get())


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run one Spark job per item concurrently, so that short stages do not leave the cluster idle."""
    get_shared_folder(spark)
    items = list(items)
    n_jobs = _concurrent_jobs.get() * min(len(items), MAX_CONCURRENT_JOBS)

    def run_job(item: Item) -> Outcome:
        _concurrent_jobs.set(n_jobs)
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
        return [future.result() for future in futures]
