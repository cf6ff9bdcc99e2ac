"""Ingest a supplier's raw CSV result files, quarantining each invalid line with a rejection reason.

Spark's CSV reader pads short records, parses numbers leniently and does not report which field
failed. Lines are therefore split and validated with regular expressions, entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.functions.numeric import finite_or_null
from turfcast.operators.groups import ChunkedWindow, group_aggregate, running_aggregate
from turfcast.session import broadcast_if_small, scratch_tables, staged
from turfcast.sources.schemas import (
    FLAG_COLUMNS,
    REQUIRED_COLUMNS,
    RUNNER_KEY,
    RUNNERS_SCHEMA,
    TABLE_SCHEMAS,
    require_columns,
)
from turfcast.sources.stored_table import StoredTable

LINE_KEY = ["file_name", "file_id", "line_no"]
QUARANTINE_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "reason",
    "column_name",
    "kept_line_id",
    "line_text",
    "file_id",
)

# File format: header prefix, field syntax and accepted value formats.
HEADER_PREFIX = "race_id,"
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
NULL_VALUES = ("", "NaN")
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?"


def read_lines(
    spark: SparkSession, folder: str, stage: Callable[[DataFrame], DataFrame] = staged
) -> DataFrame:
    """Read a folder of text files as one row per line, with ``line_id`` ordered by file name and line number.

    The result is backed by a copy of the lines materialised by ``stage``.
    """
    lines = stage(
        spark.read.text(folder).select(
            F.lit(0).alias("delivery"),
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place_in_block"),
            F.col("value").alias("line_text"),
        )
    )
    order_cols = ["block", "place_in_block"]
    row_number = running_aggregate(F.sum, F.lit(1))
    numbered = ChunkedWindow.measure(lines, ["file_name"], order_cols).annotate(
        lines, line_no=row_number
    )
    numbered = ChunkedWindow.measure(
        lines, ["delivery"], ["file_name", *order_cols]
    ).annotate(numbered, line_id=row_number)
    return numbered.select(
        "line_id", "file_name", F.col("line_no").cast("int"), "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the 17 typed columns, plus the ``reason`` and ``column_name`` of its first validation error.

    Null lines, empty lines and headers are dropped.
    """
    require_columns(lines, TABLE_SCHEMAS["result_lines"])
    text = F.col("line_text")
    terminated = F.concat(text, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({FIELD_PATTERN}),")), _unquote_field
    )
    records = (
        lines.filter((text != "") & ~text.startswith(HEADER_PREFIX))
        .select(*TABLE_SCHEMAS["result_lines"])
        .withColumn(
            "fields",
            F.when(
                _matches(
                    terminated, f"(?:(?:{FIELD_PATTERN}),){{{len(RUNNERS_SCHEMA)}}}"
                ),
                fields,
            ),
        )
    )
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(RUNNERS_SCHEMA)
    }
    typed_records = records.withColumns(
        {name: _cast_field(name, field) for name, field in raw_fields.items()}
    )

    checks = [
        ("field_count", None, F.col("fields").isNull()),
        *(
            ("bad_value", name, field.isNotNull() & F.col(name).isNull())
            for name, field in raw_fields.items()
        ),
        *(("missing_value", name, F.col(name).isNull()) for name in REQUIRED_COLUMNS),
        ("bad_odds", "sp_odds", F.col("sp_odds") <= 0),
    ]
    errors = (
        F.when(
            is_invalid,
            F.struct(
                F.lit(reason).alias("reason"),
                F.lit(name).cast("string").alias("column_name"),
            ),
        )
        for reason, name, is_invalid in checks
    )
    return typed_records.withColumn("fault", F.coalesce(*errors)).select(
        *TABLE_SCHEMAS["result_lines"], *RUNNERS_SCHEMA, "fault.*"
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_missing = field.isin(
        *NULL_VALUES, *(f'"{null_value}"' for null_value in NULL_VALUES)
    )
    return (
        F.when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)
    )


def _cast_field(name: str, field: Column) -> Column:
    """Cast a field to its column's type, returning null if it is missing, malformed or out of range."""
    dtype = RUNNERS_SCHEMA[name]
    if dtype == "string":
        return field
    if dtype == "date":
        return F.when(
            _matches(field, DATE_PATTERN), F.substring(field, 1, 10).try_cast(dtype)
        )
    if dtype == "double":
        return F.when(
            _matches(field, DECIMAL_PATTERN), finite_or_null(field.try_cast(dtype))
        )
    number = F.when(_matches(field, INTEGER_PATTERN), field.try_cast(dtype))
    return F.when(number.isin(0, 1), number) if name in FLAG_COLUMNS else number


class ResultFileLoader:
    """Loads batches of result files into ``runners`` and ``quarantine`` tables under one folder.

    Deduplication keeps the first valid line per runner, and stored runners take precedence over later
    batches. A file is identified by its name and ``file_id``, a checksum of its lines. Reloading a file is
    therefore idempotent and completes an interrupted load, while a different file with the same name
    is treated as new input.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._runners = StoredTable(spark, f"{folder}/runners", RUNNER_KEY)
        self._quarantine = StoredTable(spark, f"{folder}/quarantine", LINE_KEY)

    def load(
        self, source: DataFrame | str, corrections: Mapping[str, int] | None = None
    ) -> None:
        """Load a folder of CSV files, or a DataFrame of their lines.

        ``corrections`` maps the name of each corrected file to the ``file_id`` of the file it supersedes.
        Its lines replace those of the original, and any that are now valid are removed from quarantine.
        """
        with scratch_tables(self._spark) as stage:
            lines = (
                source
                if isinstance(source, DataFrame)
                else read_lines(self._spark, str(source), stage)
            )
            self._store(_with_file_id(stage(parse_lines(lines)), corrections or {}))

    def runners(self) -> DataFrame:
        """Return the rows accepted so far, one per runner."""
        return self._runners.read().select(*RUNNERS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines that have not been corrected, with their source location and rejection reason."""
        return self._quarantine.read().filter(F.col("reason").isNotNull())

    def _store(self, records: DataFrame) -> None:
        line_ref = F.struct(*LINE_KEY, F.xxhash64("line_text").alias("text_hash"))
        valid_records = self._with_keeper(
            records.filter(F.col("reason").isNull()).withColumn("line", line_ref)
        )
        is_retained = F.col("keeper.line") == F.col("line")

        duplicates = valid_records.filter(~is_retained).withColumns(
            {"reason": F.lit("duplicate"), "kept_line_id": F.col("keeper.line_id")}
        )
        rejected = records.filter(F.col("reason").isNotNull()).unionByName(
            duplicates, allowMissingColumns=True
        )
        quarantine_updates = rejected.select(*QUARANTINE_COLUMNS)
        if self._quarantine.exists():
            corrected_keys = (
                valid_records.filter(is_retained)
                .join(self.quarantine(), LINE_KEY, "left_semi")
                .select(LINE_KEY)
            )
            quarantine_updates = quarantine_updates.unionByName(
                corrected_keys, allowMissingColumns=True
            )
        self._quarantine.upsert(quarantine_updates)
        self._runners.upsert(
            valid_records.filter(is_retained & ~F.col("is_stored")).select(
                *RUNNERS_SCHEMA, "line_id", "line"
            )
        )

    def _with_keeper(self, valid_records: DataFrame) -> DataFrame:
        """Add ``keeper``, the line that deduplication retains for each runner, and an ``is_stored`` flag."""
        line = F.struct("line_id", "line")
        valid_records = ChunkedWindow.measure(
            valid_records, RUNNER_KEY, ["line_id"]
        ).annotate(valid_records, keeper=group_aggregate(F.min, line))
        if not self._runners.exists():
            return valid_records.withColumn("is_stored", F.lit(False))
        stored = self._runners.read().select(*RUNNER_KEY, line.alias("stored"))
        return valid_records.join(stored, RUNNER_KEY, "left").withColumns(
            {
                "keeper": F.coalesce("stored", "keeper"),
                "is_stored": F.col("stored").isNotNull(),
            }
        )


def _with_file_id(records: DataFrame, corrections: Mapping[str, int]) -> DataFrame:
    id_overrides = (
        F.when(F.col("file_name") == name, file_id)
        for name, file_id in corrections.items()
    )
    file_id = F.coalesce(*id_overrides, F.bit_xor(F.xxhash64("line_no", "line_text")))
    return records.join(
        broadcast_if_small(records.groupBy("file_name").agg(file_id.alias("file_id"))),
        "file_name",
    )
