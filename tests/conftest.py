"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import racing
from turfcast.operators.groups import CHUNK_ROWS_SETTING
from turfcast.session import SHARED_FOLDER_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "6g",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return racing.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return racing.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_values = {}

    def set_config(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def leaves_no_staged_tables(spark):
    """Fail the test if it leaks staged tables in the shared folder."""
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    staged_before = set(shared_dir.glob("staged-*"))
    yield
    assert set(shared_dir.glob("staged-*")) == staged_before


@pytest.fixture
def tiny_pieces(configure):
    configure(CHUNK_ROWS_SETTING, racing.SMALL_CHUNK_ROWS)


@pytest.fixture(params=["whole groups", "cut groups"])
def either_grouping(request):
    """Run a test once with plain windows and once with large groups split into chunks."""
    if request.param == "cut groups":
        request.getfixturevalue("tiny_pieces")
