"""Helpers for unpivoting columns, unioning DataFrames and building DataFrames from literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per variant. All variants must have the same columns."""
    structs = (
        F.struct(*(column.alias(name) for name, column in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def struct_array_literal(rows: Iterable[dict], schema_ddl: str) -> Column:
    """Build an array of structs from a single literal, keeping the query plan small for any array length."""
    return F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema_ddl}>>"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python dicts without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(struct_array_literal(rows, schema_ddl))
    )


def fill_missing_keys(report: DataFrame, keys: Sequence[dict]) -> DataFrame:
    """Left join the given keys to the report, so keys missing from it get a row with null values."""
    key_columns = list(keys[0])
    keys_df = create_literal_df(
        report.sparkSession,
        keys,
        report.select(key_columns).schema.toNullable().toDDL(),
    )
    return keys_df.join(report, key_columns, "left")
