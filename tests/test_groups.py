"""Tests that chunked windows match a plain Python reference and split skewed groups."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from turfcast.operators.groups import (
    CHUNK_COLUMN,
    CHUNK_ROWS_SETTING,
    ChunkedWindow,
    preceding_aggregate,
    group_aggregate,
    rolling_mean,
    running_aggregate,
)

SCHEMA = "key string, step int, context int, value int"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    keys = rng.choices(["hot", "hot", "hot", 'wärm "b"', *"cdefgh"], k=400) + ["lonely"]
    return [
        (key, step, rng.choice([1, 2, None]), rng.choice([None, *range(9)]))
        for step, key in enumerate(keys)
    ]


@pytest.fixture(params=[2, 30, 10_000], ids=lambda size: f"pieces of {size}")
def piece_rows(request, configure):
    configure(CHUNK_ROWS_SETTING, request.param)
    return request.param


def aggregate_values(agg_func, rows):
    values = [value for *_, value in rows if value is not None]
    return agg_func(values) if values else None


def test_window_aggregates_match_python_reference(spark, records, piece_rows):
    input_df = spark.createDataFrame(records + [records[5]] * 200, SCHEMA).repartition(
        5
    )
    window = ChunkedWindow.measure(input_df, ["key"], ["step"])
    assert window.has_large == (piece_rows < 1000)
    result_df = window.annotate(
        window.distinct(input_df),
        previous_3=rolling_mean("value", 3),
        previous_7=rolling_mean("value", 7),
        latest_4=rolling_mean("value", 4, inclusive=True),
        total=group_aggregate(F.sum, "value"),
        lowest=group_aggregate(F.min, "value"),
        n_before=preceding_aggregate(F.sum, F.lit(1)),
        best_before=preceding_aggregate(F.max, "value"),
        in_context=preceding_aggregate(F.sum, "value", within="context"),
        running=running_aggregate(F.sum, "value"),
    )

    actual = sorted(result_df.collect(), key=lambda row: row.step)
    assert len(actual) == len(records)
    for row, (key, step, context, value) in zip(actual, records):
        group = [record for record in records if record[0] == key]
        preceding = [record for record in group if record[1] < step]
        preceding_and_current = [record for record in group if record[1] <= step]
        assert row.asDict() == {
            "key": key,
            "step": step,
            "context": context,
            "value": value,
            "previous_3": aggregate_values(fmean, preceding[-3:]),
            "previous_7": aggregate_values(fmean, preceding[-7:]),
            "latest_4": aggregate_values(fmean, preceding_and_current[-4:]),
            "total": aggregate_values(sum, group),
            "lowest": aggregate_values(min, group),
            "n_before": len(preceding) or None,
            "best_before": aggregate_values(max, preceding),
            "in_context": aggregate_values(
                sum,
                [record for record in preceding if context and record[2] == context],
            ),
            "running": aggregate_values(sum, preceding_and_current),
        }


def test_join_matches_each_row_to_its_group_exactly_once(spark, records, piece_rows):
    df = spark.createDataFrame(records, SCHEMA)
    window = ChunkedWindow.measure(df, ["key"], ["step"])
    joined_df = window.join(window.partitioned(df), df.groupBy("key").count())
    group_sizes = Counter(key for key, *_ in records)
    assert sorted(joined_df.select("step", "count").collect()) == [
        (step, group_sizes[key]) for key, step, *_ in records
    ]


def test_skewed_key_is_split_by_default(spark):
    df = spark.range(900_000).select(
        F.when(F.col("id") < 300_000, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    window = ChunkedWindow.measure(df, ["key"], ["id"])
    assert (
        window.partitioned(df)
        .groupBy("key", CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 160_000
    )
    assert df.filter(window.is_large()).select("key").distinct().collect() == [(0,)]


def test_chunking_preserves_sort_order_of_special_doubles(spark, tiny_pieces):
    scores = [None, -math.inf, -1e300, -0.0, 0.0, 5e-324, 0.1 + 0.2, math.inf, math.nan]
    sorted_rows = [
        (1, score, 40 * i + offset)
        for i, score in enumerate(scores)
        for offset in range(40)
    ]
    df = spark.createDataFrame(
        sorted_rows, "key int, score double, place int"
    ).repartition(3)
    window = ChunkedWindow.measure(df, ["key"], ["score", "place"])
    assert window.has_large
    assert all(
        row.rank == row.place + 1
        for row in window.annotate(
            df, rank=running_aggregate(F.sum, F.lit(1))
        ).collect()
    )
