"""Tests for loading results, CSV export and atomic writes."""

import csv
import math
import random
import struct
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from tests.racing import to_csv_line, create_df, make_runner
from turfcast.sources.schemas import RUNNERS_SCHEMA
from turfcast.sources.stored_table import MAX_DELTA_LAYERS, StoredTable
from turfcast.sources.tables import load_results
from turfcast.sources.versions import VersionedFolder


def load_single_row(spark, tmp_path, **overrides):
    (tmp_path / "in.csv").write_text(
        ",".join(RUNNERS_SCHEMA)
        + "\r\n"
        + to_csv_line(make_runner(1, "2024-01-01", 1) | overrides)
    )
    return load_results(spark, str(tmp_path / "in.csv"), "csv")


def test_load_truncates_timestamps_and_accepts_integral_floats(spark, tmp_path):
    row = load_single_row(
        spark,
        tmp_path,
        race_date="2024-03-01 15:30:00",
        barrier=3.0,
        age="NaN",
        race_id=2**63 - 1,
    ).first()
    assert (row.race_date, row.barrier, row.age, row.race_id) == (
        date(2024, 3, 1),
        3,
        None,
        2**63 - 1,
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"horse_id": None}, "horse_id is null in 1 rows"),
        ({"win": 2}, "win is neither"),
    ],
)
def test_load_rejects_null_keys_and_invalid_labels(spark, tmp_path, changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_single_row(spark, tmp_path, **changes)


def test_malformed_value_raises_instead_of_casting_to_null(spark, tmp_path):
    with pytest.raises(
        PySparkException, match=r"barrier holds a value that is no int: 3\.5"
    ):
        load_single_row(spark, tmp_path, barrier=3.5).collect()


def test_interrupted_write_leaves_current_version_unchanged(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish({"run": "first"}) as first_path:
        spark.range(3).write.parquet(first_path)
    with pytest.raises(KeyboardInterrupt), folder.publish(
        {"run": "second"}
    ) as second_path:
        spark.range(5).write.parquet(second_path)
        raise KeyboardInterrupt
    current = VersionedFolder(spark, tmp_path).current()
    assert (current.path, current.notes) == (first_path, {"run": "first"})


def test_concurrent_write_conflict_fails_the_later_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), VersionedFolder(
        spark, tmp_path
    ).publish():
        with VersionedFolder(spark, tmp_path).publish({"run": "faster"}):
            pass
    assert VersionedFolder(spark, tmp_path).current().notes == {"run": "faster"}


def test_upserts_compact_and_delete_only_files_from_current_run(spark, tmp_path):
    rng = random.Random(4)
    expected = dict.fromkeys(range(20), -1)
    StoredTable(spark, tmp_path, ["id"]).replace(
        spark.createDataFrame(expected.items(), "id int, value int"), by="me"
    )
    (previous_run_dir,) = tmp_path.glob("v*")
    table = StoredTable(spark, tmp_path, ["id"])
    for step in range(2 * MAX_DELTA_LAYERS + 2):
        changes = {key: rng.choice([step, None]) for key in rng.sample(range(30), 5)}
        table.upsert(spark.createDataFrame(changes.items(), "id int, value int"))
        expected |= changes
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.notes()["by"] == "me"
    assert previous_run_dir.exists()
    assert len(list(tmp_path.glob("v*"))) < 2 * MAX_DELTA_LAYERS


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["id"])
    table.replace(spark.range(100_000).selectExpr("id", "id AS value"))
    snapshot_path = VersionedFolder(spark, tmp_path).current().path
    for step in range(MAX_DELTA_LAYERS):
        table.upsert(
            spark.range(step, MAX_DELTA_LAYERS, numPartitions=1).selectExpr(
                "id", f"-{step}L AS value"
            )
        )
    assert VersionedFolder(spark, tmp_path).current().paths[:-1] == (snapshot_path,)
    assert sorted(table.read().filter("value <= 0").collect()) == [
        (key, -key) for key in range(MAX_DELTA_LAYERS)
    ]
    assert table.read().count() == 100_000


def test_load_allows_exact_duplicates_and_rejects_conflicting_rows(spark, tmp_path):
    row = make_runner(5, "2024-01-01", 9, age=None, barrier=4, weight_carried=None)
    duplicate_cases = {
        "copy": {"weight_carried": float("nan")},
        "win": {"win": 1},
        "moved": {"age": 4, "barrier": None},
    }
    for name, overrides in duplicate_cases.items():
        create_df(spark, [row, row | overrides]).write.parquet(f"{tmp_path}/{name}")
    assert load_results(spark, f"{tmp_path}/copy").count() == 2
    for name in ("win", "moved"):
        with pytest.raises(
            ValueError, match="rows that differ, such as horse 9 in race 5"
        ):
            load_results(spark, f"{tmp_path}/{name}")
