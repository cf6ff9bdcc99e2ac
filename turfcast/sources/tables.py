"""Read input tables and conform them to their schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.sources.csv_files import read_csv
from turfcast.sources.schemas import (
    FLAG_COLUMNS,
    REQUIRED_COLUMNS,
    RUNNER_KEY,
    RUNNERS_SCHEMA,
    TABLE_SCHEMAS,
    ColumnTypes,
    require_columns,
    replace_nan_with_null,
)

FILE_FORMATS = ("parquet", "csv")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` without deduplicating it."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)), TABLE_SCHEMAS[table]
    )


def load_results(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Load a results table from Parquet or from CSV with a header, and validate it eagerly.

    Raises ``ValueError`` if a column is missing, a required value is null, a label is neither
    0 nor 1, or a runner has conflicting rows. To quarantine invalid lines instead, see
    ``result_files``.
    """
    return _load_and_validate(spark, path, file_format, RUNNERS_SCHEMA)


def load_entries(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Load race cards (results without the outcome columns) and validate them like :func:`load_results`."""
    return _load_and_validate(spark, path, file_format, TABLE_SCHEMAS["race_entries"])


def _load_and_validate(
    spark: SparkSession, path: str, file_format: str, schema: ColumnTypes
) -> DataFrame:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, got {file_format!r}"
        )
    df = conform_to_schema(
        read_csv(spark, path) if file_format == "csv" else spark.read.parquet(path),
        schema,
    )
    checks = {
        f"{name} is null": F.col(name).isNull()
        for name in REQUIRED_COLUMNS
        if name in schema
    }
    checks |= {
        f"{name} is neither 0 nor 1": ~F.col(name).isin(0, 1)
        for name in FLAG_COLUMNS
        if name in schema
    }
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*schema, *(F.col(name).isNull() for name in schema))
    runner_checks = (
        replace_nan_with_null(df)
        .groupBy(RUNNER_KEY)
        .agg(
            (F.min(row_hash) != F.max(row_hash)).alias("differs"),
            *(
                F.count_if(is_invalid).alias(message)
                for message, is_invalid in checks.items()
            ),
        )
    )
    min_conflict_key = F.min(F.when(F.col("differs"), F.struct(RUNNER_KEY)))
    n_conflicts, first_conflict, *error_counts = runner_checks.agg(
        F.count_if("differs"), min_conflict_key, *map(F.sum, checks)
    ).first()
    errors = [
        f"{message} in {count} rows"
        for message, count in zip(checks, error_counts)
        if count
    ]
    if n_conflicts:
        errors.append(
            f"{n_conflicts} runners have rows that differ, such as horse {first_conflict[1]} in race {first_conflict[0]}"
        )
    if errors:
        raise ValueError(f"invalid input in {path}: {'; '.join(errors)}")
    return df


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select the schema's columns and cast any with a different type. Casting to date drops the time of day.

    A value that cannot be cast fails the job and is reported in the error, rather than becoming null.
    """
    require_columns(df, schema)
    actual_types = dict(df.dtypes)
    return df.select(
        *(
            name if actual_types[name] == dtype else _cast_or_raise(name, dtype)
            for name, dtype in schema.items()
        )
    )


def _cast_or_raise(name: str, dtype: str) -> Column:
    value = F.col(name).try_cast(dtype)
    text = F.col(name).cast("string")
    if dtype in ("int", "bigint"):
        # Tools without nullable integers write 3 as 3.0.
        decimal_value = F.col(name).try_cast("decimal(38,18)")
        value = F.when(
            decimal_value == decimal_value.try_cast(dtype),
            decimal_value.try_cast(dtype),
        )
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} holds a value that is no {dtype}: "), text)
    )
    return (
        F.when(value.isNull() & ~text.isin("", "NaN"), cast_error)
        .otherwise(value)
        .alias(name)
    )
