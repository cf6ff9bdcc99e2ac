"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import nan_to_null

ColumnTypes = dict[str, str]

# Identifies one horse in one race. Rows that share this key are duplicates.
RUNNER_KEY = ["race_id", "horse_id"]

# The 17 columns of a results table, in file order.
RUNNERS_SCHEMA: ColumnTypes = {
    "race_id": "bigint",
    "race_date": "date",
    "track": "string",
    "distance_f": "int",
    "going": "string",
    "race_class": "int",
    "field_size": "int",
    "horse_id": "bigint",
    "jockey_id": "bigint",
    "trainer_id": "bigint",
    "age": "int",
    "weight_carried": "double",
    "barrier": "int",
    "finish_position": "int",
    "win": "int",
    "place": "int",
    "sp_odds": "double",
}
REQUIRED_COLUMNS = ("race_id", "race_date", "field_size", "horse_id", "win", "place")
FLAG_COLUMNS = ("win", "place")
OUTCOME_COLUMNS = ("finish_position", *FLAG_COLUMNS)

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "runners": RUNNERS_SCHEMA,
    "race_entries": {
        name: dtype
        for name, dtype in RUNNERS_SCHEMA.items()
        if name not in OUTCOME_COLUMNS
    },
    "result_updates": {
        "update_id": "bigint",
        "published_at": "timestamp",
        "voided": "boolean",
        **RUNNERS_SCHEMA,
    },
    "result_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "forecasts": {
        "race_id": "bigint",
        "horse_id": "bigint",
        "model_name": "string",
        "issued_at": "timestamp",
        "prob": "double",
    },
    "ratings": {"race_id": "bigint", "horse_id": "bigint", "score": "double"},
    "odds_quotes": {
        "quote_id": "bigint",
        "race_id": "bigint",
        "horse_id": "bigint",
        "quoted_at": "timestamp",
        "odds": "double",
    },
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: ColumnTypes) -> None:
    """Raise ``ValueError`` listing any missing columns or type mismatches. Extra columns are allowed."""
    require_columns(df, schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise ValueError(f"wrong column types: {'; '.join(mismatches)}")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so that missing values have a single representation."""
    return df.select(
        *(
            nan_to_null(name).alias(name) if dtype == "double" else F.col(name)
            for name, dtype in df.dtypes
        )
    )
