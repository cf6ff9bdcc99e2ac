"""Tests that live tables match batch results across multiple micro-batches, a failure and a replay."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.racing import to_arrow_table, create_df, make_runner
from turfcast.sources.stored_table import BUCKET_BYTES_SETTING, StoredTable
from turfcast.streaming.live_table import STATE_STORE_SETTING, stream_table
from turfcast.streaming.results import LiveHorseForm, LiveStrikeRates


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(autouse=True)
def small_buckets(configure):
    configure(BUCKET_BYTES_SETTING, 3000)


def write_batch_file(data_dir, table, rows):
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_with_injected_failure(spark, data_dir, tables, make_live_table):
    """Stream the rows in three micro-batches, failing after the second is applied but before Spark commits it."""

    def read_streams():
        return [
            stream_table(spark, data_dir, table, files_per_batch=1) for table in tables
        ]

    for table, rows in tables.items():
        write_batch_file(data_dir, table, rows[0::3])
        write_batch_file(data_dir, table, rows[1::3])
    failing_table = make_live_table()
    original_apply = failing_table.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    failing_table.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_table.catch_up(*read_streams())
    for table, rows in tables.items():
        write_batch_file(data_dir, table, rows[2::3] + rows[:50])
    return make_live_table().catch_up(*read_streams())


def test_strike_rates_expire_and_accept_late_data_within_window(spark, tmp_path):
    def ingest_and_get_jockey_runs(*rows):
        write_batch_file(tmp_path, "runners", list(rows))
        rates_df = LiveStrikeRates(spark, tmp_path / "live").catch_up(
            stream_table(spark, tmp_path, "runners")
        )
        return {
            row.entity_id: (str(row.as_of), row.runs_90d)
            for row in rates_df.filter("entity = 'jockey'").collect()
        }

    assert ingest_and_get_jockey_runs(make_runner(1, "1924-01-01", 1, jockey_id=1)) == {
        1: ("1924-01-02", 1)
    }
    assert (
        ingest_and_get_jockey_runs(
            make_runner(2, "1924-03-31", 1, jockey_id=None, trainer_id=None)
        )
        == {}
    )
    late_rows = [
        make_runner(3, "1924-01-02", 1, jockey_id=3),
        make_runner(4, "1924-01-01", 1, jockey_id=4),
    ]
    assert ingest_and_get_jockey_runs(*late_rows) == {3: ("1924-04-01", 1)}
    assert ingest_and_get_jockey_runs(
        *late_rows, make_runner(5, "1924-01-02", 1, jockey_id=3)
    ) == {3: ("1924-04-01", 2)}
    stored_dates_df = (
        StoredTable(spark, tmp_path / "live" / "daily", [])
        .read()
        .select("race_date")
        .distinct()
    )
    assert sorted(str(race_date) for (race_date,) in stored_dates_df.collect()) == [
        "1924-01-02",
        "1924-03-31",
    ]


def test_small_batch_reads_one_bucket_and_state_store_defaults_to_disk(
    spark, tmp_path, monkeypatch
):
    spark.conf.unset(STATE_STORE_SETTING)
    live_form = LiveHorseForm(spark, tmp_path / "live")
    files_read = set()
    write_batch_file(
        tmp_path,
        "runners",
        [make_runner(horse_id, "2024-01-01", horse_id) for horse_id in range(3000)],
    )
    stored_files = set(
        live_form.catch_up(stream_table(spark, tmp_path, "runners")).inputFiles()
    )

    original_upsert = live_form.table.upsert
    monkeypatch.setattr(
        live_form.table,
        "upsert",
        lambda df: files_read.update(df.inputFiles()) or original_upsert(df),
    )
    write_batch_file(tmp_path, "runners", [make_runner(5000, "2024-02-01", 7)])
    assert (
        live_form.catch_up(stream_table(spark, tmp_path, "runners"))
        .filter("horse_id = 7")
        .first()
        .starts
        == 2
    )
    assert len(files_read & stored_files) == 1 and len(stored_files) > 5
    assert list((tmp_path / "live" / "checkpoint" / "state").rglob("*.zip"))
