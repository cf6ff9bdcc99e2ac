"""Tests for applying a change feed to the result and feature stores: ordering, idempotency and failure recovery."""

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.racing import create_df, make_runner, update
from turfcast.operators.features import build_features
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import RUNNER_KEY
from turfcast.sources.stored_table import BUCKET_BYTES_SETTING, StoredTable
from turfcast.sources.versions import VersionedFolder
from turfcast.stores.features import FeatureStore
from turfcast.stores.history import ResultHistory
from turfcast.stores.results import ResultStore


def create_updates_df(spark, updates):
    return create_df(spark, updates, "result_updates")


def make_out_of_order_batches(spark, tables):
    """Return three batches: the newer half of the feed, the older half, and a full replay."""
    updates = sorted(tables["result_updates"], key=lambda row: -row["update_id"])
    return [
        create_updates_df(spark, batch)
        for batch in (updates[:60], updates[60:], updates)
    ]


def test_failed_merge_leaves_table_readable_and_retry_succeeds(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    store.replace(
        create_df(
            spark, [make_runner(1, "2024-01-01", horse_id) for horse_id in (1, 2)]
        )
    )
    updates_df = create_updates_df(
        spark,
        [
            update(1, make_runner(1, "2024-01-01", 1), voided=True),
            update(2, make_runner(1, "2024-01-01", 3)),
        ],
    )
    failing_df = updates_df.withColumn(
        "going", F.when(F.col("horse_id") == 3, F.raise_error("lost")).otherwise("good")
    )
    with pytest.raises(Exception, match="lost"):
        store.merge(failing_df)
    assert sorted(row.horse_id for row in store.read().collect()) == [1, 2]
    store.merge(updates_df)
    assert sorted(row.horse_id for row in store.read().collect()) == [2, 3]


def test_correction_rewrites_only_affected_rows(
    spark, tmp_path, leaves_no_staged_tables
):
    def make_result(race_id, race_date, horse_id, jockey_id, position=2, **overrides):
        return make_runner(
            race_id,
            race_date,
            horse_id,
            position,
            jockey_id=jockey_id,
            trainer_id=horse_id,
            **overrides,
        )

    results = [
        make_result(1, "2024-01-01", 1, 1),
        make_result(2, "2024-02-01", 1, 1, position=1),
        make_result(2, "2024-02-01", 2, 9),
        make_result(3, "2024-02-11", 3, 1),
        make_result(4, "2024-02-12", 4, 1),
        make_result(5, "2024-02-05", 5, 2),
        make_result(6, "2024-12-01", 1, 8),
        make_result(7, "2024-02-05", 7, 7),
    ]
    corrected = make_result(
        2, "2024-02-01", 1, 2, position=1, sp_odds=2.0, field_size=40, track="Brook"
    )
    store = FeatureStore(spark, tmp_path)
    store.replace(create_df(spark, results), FeatureSettings(strike_rate_days=10))
    store.refresh(create_updates_df(spark, [update(1, corrected)]))

    written_df = spark.read.parquet(VersionedFolder(spark, tmp_path).current().path)
    assert sorted(written_df.select(RUNNER_KEY).collect()) == [
        (2, 1),
        (2, 2),
        (3, 3),
        (5, 5),
        (6, 1),
    ]
    assert store.settings() == FeatureSettings(
        strike_rate_days=10, debut_avg_finish=4.0
    )
    results[1] = corrected
    assert_same_rows(
        store.read(), build_features(create_df(spark, results), store.settings())
    )


def test_refresh_prunes_expensive_scans_to_nearby_quarter_partitions(
    spark, tmp_path, configure, monkeypatch
):
    results = [make_runner(year, f"{year}-05-15", 1) for year in range(2020, 2025)]
    store = FeatureStore(spark, tmp_path)
    plans = []
    original_write = DataFrameWriter.parquet
    store.replace(create_df(spark, results))

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    configure("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    store.refresh(create_updates_df(spark, [update(1, results[-1] | {"win": 1})]))
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*v000001.*PartitionFilters: \[(.*?)\]",
        "\n".join(plans),
    )
    expensive_scan_filters = [
        filters
        for columns, filters in scans
        if "going" in columns or re.search("(jockey|trainer)_id.*win", columns)
    ]
    assert len(expensive_scan_filters) >= 3
    assert {
        tuple(re.findall(r"(?<!#)\b8\d{3}", filters))
        for filters in expensive_scan_filters
    } == {("8097",), ("8096", "8097", "8098")}


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path, configure):
    configure(BUCKET_BYTES_SETTING, 2000)
    table = StoredTable(spark, tmp_path, ["id"], bucket_by="id")
    table.replace(spark.range(5000).withColumn("value", F.lit("old")))
    table.upsert(spark.range(4000, 8000).withColumn("value", F.lit("new")))
    matched_df = table.read_matching(spark.range(7, 10_000, 4500))
    assert sorted(matched_df.collect()) == [(7, "old"), (4507, "new")]
    assert len(matched_df.inputFiles()) <= 6 < len(table.read().inputFiles()) / 3
    assert (table.read().columns, table.read().count()) == (["id", "value"], 8000)


def test_history_returns_point_in_time_results(spark, tmp_path):
    """Update 2 is published after update 3 has voided the runner, so it never takes effect."""

    def make_timestamp(day):
        return datetime(2025, 1, day, tzinfo=timezone.utc)

    original = make_runner(1, "2024-01-01", 1, age=0)
    history = ResultHistory(spark, tmp_path)
    history.replace(create_df(spark, [original]))
    publish_days = {1: 2, 2: 4, 3: 3, 4: 5}
    updates = [
        update(i, original | {"age": i}, i == 3) | {"published_at": make_timestamp(day)}
        for i, day in publish_days.items()
    ]
    history.apply(create_updates_df(spark, updates))
    ages_by_day = [
        [row.age for row in history.as_known_at(make_timestamp(day)).collect()]
        for day in range(1, 6)
    ]
    assert ages_by_day == [[0], [1], [], [], [4]]
    change_types = [
        row.change_type for row in history.read().orderBy("version_no").collect()
    ]
    assert change_types == ["original", "correction", "correction", "void", "insert"]
