"""Semi and anti joins that use a Bloom filter to avoid shuffling most non-matching rows.

A Bloom filter of bounded size is broadcast, and only candidate matches go through the exact join.
False positives increase the shuffle size but never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` is in ``keys_df``, equivalent to a left semi join."""
    candidates_df = df.join(*_build_bloom_filter(df, keys_df, join_key), "left_semi")
    return candidates_df.join(keys_df, list(join_key), "left_semi").select(df.columns)


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Return the left anti join of ``df`` with ``keys_df``. ``df`` is scanned twice, so it should be materialized."""
    bloom_df, might_contain = _build_bloom_filter(df, keys_df, join_key)
    false_positives_df = df.join(bloom_df, might_contain, "left_semi").join(
        keys_df, list(join_key), "left_anti"
    )
    return df.join(bloom_df, might_contain, "left_anti").unionByName(false_positives_df)


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter table of 64-bit words (three bits per key) and the condition for joining ``df`` to it."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in join_key)
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
    word_index = F.pmod(key_hash, BLOOM_FILTER_WORDS)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return F.broadcast(bloom_df), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
