"""Results table maintained from a change feed of inserts, corrections and soft deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.operators.groups import build_race_window
from turfcast.sources.schemas import (
    RUNNER_KEY,
    RUNNERS_SCHEMA,
    require_columns,
    replace_nan_with_null,
)
from turfcast.sources.stored_table import StoredTable

# A deleted runner is kept as a tombstone with `voided` set, so an older update cannot reinsert it.
VERSION_COLUMNS = ("update_id", "voided")


def with_initial_version(df: DataFrame) -> DataFrame:
    """Add ``VERSION_COLUMNS`` with the defaults for rows that have never been updated."""
    return df.withColumns(
        {"update_id": F.lit(None).cast("bigint"), "voided": F.lit(False)}
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each runner. Supports batch and streaming input."""
    require_columns(updates, [*RUNNERS_SCHEMA, *VERSION_COLUMNS])
    value_cols = [
        name for name in (*RUNNERS_SCHEMA, *VERSION_COLUMNS) if name not in RUNNER_KEY
    ]
    latest = updates.groupBy(RUNNER_KEY).agg(
        F.max_by(F.struct(*value_cols), "update_id").alias("newest")
    )
    return replace_nan_with_null(latest.select(*RUNNER_KEY, "newest.*")).select(
        *RUNNERS_SCHEMA, *VERSION_COLUMNS
    )


def get_pending_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each runner's latest update, unless ``stored`` already contains it or a newer one."""
    applied = stored.select(*RUNNER_KEY, F.col("update_id").alias("applied")).dropna(
        subset=["applied"]
    )
    is_newer = F.col("applied").isNull() | (F.col("update_id") > F.col("applied"))
    return (
        get_latest_updates(updates)
        .join(applied, RUNNER_KEY, "left")
        .filter(is_newer)
        .select(*RUNNERS_SCHEMA, *VERSION_COLUMNS)
    )


class ResultStore:
    """Results table with one row per runner. Merging change feeds is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, RUNNER_KEY)

    def replace(self, results: DataFrame) -> None:
        """Overwrite the table with the deduplicated results."""
        require_columns(results, RUNNERS_SCHEMA)
        runners = build_race_window(results).distinct(results.select(*RUNNERS_SCHEMA))
        self._table.replace(with_initial_version(replace_nan_with_null(runners)))

    def merge(self, updates: DataFrame) -> None:
        """Apply inserts, updates and soft deletes from a change feed. Only changed rows are written."""
        table = self._table
        table.upsert(
            get_pending_updates(updates, table.read())
            if table.exists()
            else get_latest_updates(updates)
        )

    def read(self) -> DataFrame:
        """Return the current results with each row's last applied ``update_id`` (null if never updated)."""
        return self._table.read().filter(~F.col("voided")).drop("voided")
