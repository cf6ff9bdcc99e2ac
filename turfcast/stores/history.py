"""Version history of results with validity intervals (SCD Type 2), for point-in-time backtests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.operators.groups import (
    ChunkedWindow,
    preceding_aggregate,
    build_race_window,
    running_aggregate,
)
from turfcast.session import scratch_tables
from turfcast.sources.schemas import (
    RUNNER_KEY,
    RUNNERS_SCHEMA,
    TABLE_SCHEMAS,
    require_columns,
    replace_nan_with_null,
)
from turfcast.sources.stored_table import StoredTable
from turfcast.stores.results import with_initial_version

_INPUT_COLUMNS = (*RUNNERS_SCHEMA, "update_id", "voided", "known_from")
_STORED_COLUMNS = (
    *RUNNERS_SCHEMA,
    "version_no",
    "update_id",
    "change_type",
    "known_from",
    "known_until",
)


class ResultHistory:
    """History table with one row per runner and version, numbered in ``update_id`` order after the original row.

    A version is valid from ``known_from`` (inclusive, null if always known) to ``known_until`` (exclusive, null
    if current), the earliest publication time of any later version. A version superseded before its own
    publication is never valid. Applying change feeds is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, [*RUNNER_KEY, "version_no"], bucket_by="race_id"
        )

    def replace(self, results: DataFrame) -> None:
        """Overwrite the history, using the deduplicated results as the original versions."""
        require_columns(results, RUNNERS_SCHEMA)
        originals = with_initial_version(
            replace_nan_with_null(
                build_race_window(results).distinct(results.select(*RUNNERS_SCHEMA))
            )
        )
        originals = originals.withColumns(
            {"version_no": F.lit(1), "change_type": F.lit("original")}
        )
        unbounded_validity = dict.fromkeys(
            ("known_from", "known_until"), F.lit(None).cast("timestamp")
        )
        self._table.replace(
            originals.withColumns(unbounded_validity).select(*_STORED_COLUMNS)
        )

    def apply(self, updates: DataFrame) -> None:
        """Add the versions from a change feed, rebuilding history only for the runners it contains."""
        require_columns(updates, TABLE_SCHEMAS["result_updates"])
        stored = self._table.read_matching(updates).join(
            updates, RUNNER_KEY, "left_semi"
        )
        stored = stored.withColumn("voided", F.col("change_type") == "void").select(
            *_INPUT_COLUMNS
        )
        with scratch_tables(self._table.spark) as stage:
            versions = stage(
                stored.union(
                    updates.withColumnRenamed("published_at", "known_from").select(
                        *_INPUT_COLUMNS
                    )
                )
            )
            self._table.upsert(_build_version_history(versions))

    def read(self) -> DataFrame:
        """Return all versions."""
        return self._table.read()

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the results table at ``as_of``."""
        is_published = F.col("known_from").isNull() | (F.col("known_from") <= as_of)
        is_unexpired = F.col("known_until").isNull() | (F.col("known_until") > as_of)
        return (
            self.read()
            .filter(is_published & is_unexpired & (F.col("change_type") != "void"))
            .select(*RUNNERS_SCHEMA)
        )


def _build_version_history(versions: DataFrame) -> DataFrame:
    """Assign version numbers, change types and validity intervals, given all versions of each input runner."""
    is_update = F.col("update_id").isNotNull()
    values = F.struct(*RUNNERS_SCHEMA)
    versions = replace_nan_with_null(versions).withColumns(
        {
            "is_update": is_update,
            "is_original": ~is_update,
            "countdown": F.bitwise_not("update_id"),
        }
    )
    oldest_first = ChunkedWindow.measure(
        versions, RUNNER_KEY, ["is_update", "update_id"]
    )
    newest_first = ChunkedWindow.measure(
        versions, RUNNER_KEY, ["is_original", "countdown"], oldest_first.n_rows
    )
    numbered = oldest_first.annotate(
        oldest_first.distinct(versions),
        version_no=running_aggregate(F.sum, F.lit(1)),
        previous=preceding_aggregate(
            F.max, F.struct(*oldest_first.order, "voided", values.alias("values"))
        ),
    )
    change_type = (
        F.when(~is_update, "original")
        .when(F.col("voided"), "void")
        .when(F.col("previous").isNull() | F.col("previous.voided"), "insert")
        .when(values == F.col("previous.values"), "unchanged")
        .otherwise("correction")
    )
    history = newest_first.annotate(
        numbered, known_until=preceding_aggregate(F.min, "known_from")
    )
    metadata_cols = {
        "version_no": F.col("version_no").cast("int"),
        "change_type": change_type,
    }
    return history.withColumns(metadata_cols).select(*_STORED_COLUMNS)
