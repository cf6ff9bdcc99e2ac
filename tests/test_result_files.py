"""Tests for parsing and loading raw result files and quarantining rejected lines. Malformed lines are synthetic."""

import csv
from datetime import date

import pytest

from tests.racing import to_line_records, to_csv_line, create_df, make_runner
from turfcast.sources.result_files import ResultFileLoader, parse_lines, read_lines
from turfcast.sources.schemas import RUNNERS_SCHEMA
from turfcast.sources.stored_table import StoredTable

HEADER = ",".join(RUNNERS_SCHEMA)


def make_csv_line(quoting=csv.QUOTE_MINIMAL, **overrides):
    return to_csv_line(make_runner(1, "2024-01-01", 1) | overrides, quoting)


def parse_texts(spark, lines):
    return (
        parse_lines(create_df(spark, to_line_records(lines), "result_lines"))
        .orderBy("line_id")
        .collect()
    )


def test_reports_first_validation_error_per_line(spark):
    cases = {
        make_csv_line() + ",extra": ("field_count", None),
        make_csv_line().rpartition(",")[0]: ("field_count", None),
        make_csv_line().replace("Ashby", '"Ashby'): ("field_count", None),
        make_csv_line(race_date="2023-02-29"): ("bad_value", "race_date"),
        make_csv_line(race_date="01/02/2023"): ("bad_value", "race_date"),
        make_csv_line(horse_id=2**63): ("bad_value", "horse_id"),
        make_csv_line(age=2**31): ("bad_value", "age"),
        make_csv_line(age="4.0"): ("bad_value", "age"),
        make_csv_line(age=" 4"): ("bad_value", "age"),
        make_csv_line(age="٤"): ("bad_value", "age"),
        make_csv_line(win=2): ("bad_value", "win"),
        make_csv_line(sp_odds="7/2"): ("bad_value", "sp_odds"),
        make_csv_line(sp_odds="4.0d"): ("bad_value", "sp_odds"),
        make_csv_line(sp_odds="1e999"): ("bad_value", "sp_odds"),
        make_csv_line(race_id="", barrier="x", sp_odds="evens"): (
            "bad_value",
            "barrier",
        ),
        make_csv_line(horse_id="NaN", place="", sp_odds=0): (
            "missing_value",
            "horse_id",
        ),
        make_csv_line(sp_odds=0): ("bad_odds", "sp_odds"),
        make_csv_line(sp_odds=""): (None, None),
    }
    assert {
        row.line_text: (row.reason, row.column_name)
        for row in parse_texts(spark, list(cases))
    } == cases


def test_parsing_preserves_strings_and_casts_typed_fields(spark):
    long_text = 'soft, "very" \\ ' * 4000
    overrides = {
        "track": " Ashby, Old ",
        "going": long_text,
        "race_date": "2024-02-29 13:05:00",
        "age": "NaN",
    }
    rows = parse_texts(
        spark,
        [
            HEADER,
            None,
            "",
            make_csv_line(**overrides),
            make_csv_line(csv.QUOTE_ALL, **overrides),
        ],
    )
    assert [
        (row.track, row.going, row.race_date, row.age, row.reason) for row in rows
    ] == 2 * [(" Ashby, Old ", long_text, date(2024, 2, 29), None, None)]


def test_line_numbering_follows_file_order_across_input_splits(
    spark, tmp_path, configure, either_grouping
):
    lines_by_file = {
        "a+b c.csv": [f"first {i}" for i in range(300)],
        "b.csv": ["x", "", "y"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    configure("spark.sql.files.maxPartitionBytes", 500)
    actual = sorted(read_lines(spark, str(tmp_path)).collect())
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert actual == [(line_id, *record) for line_id, record in enumerate(expected, 1)]


def test_reload_after_interrupt_or_with_new_files_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "files"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        "\n".join(
            [
                HEADER,
                make_csv_line(sp_odds=-1),
                make_csv_line(sp_odds=2.0),
                make_csv_line(sp_odds=3.0),
            ]
        )
    )

    original_upsert = StoredTable.upsert

    def upsert_then_interrupt(table, df):
        original_upsert(table, df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", upsert_then_interrupt)
        ResultFileLoader(spark, store_dir).load(input_dir)
    ResultFileLoader(spark, store_dir).load(input_dir)
    (input_dir / "a.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(sp_odds=5.0), make_csv_line(horse_id=2, sp_odds=6.0)]
        )
    )
    loader = ResultFileLoader(spark, store_dir)
    loader.load(input_dir)

    assert sorted(loader.runners().select("horse_id", "sp_odds").collect()) == [
        (1, 2.0),
        (2, 6.0),
    ]
    assert sorted(
        loader.quarantine().select("file_name", "line_no", "reason").collect()
    ) == [
        ("a.csv", 2, "duplicate"),
        ("b.csv", 2, "bad_odds"),
        ("b.csv", 4, "duplicate"),
    ]


def test_corrected_line_is_loaded_and_removed_from_quarantine(spark, tmp_path):
    loader = ResultFileLoader(spark, tmp_path)
    valid_line = make_csv_line(horse_id=2)
    loader.load(
        create_df(
            spark,
            to_line_records([make_csv_line(sp_odds="evens"), "junk", valid_line]),
            "result_lines",
        )
    )
    corrections = {"results.csv": loader.quarantine().first().file_id}
    loader.load(
        create_df(
            spark,
            to_line_records([make_csv_line(sp_odds=2.0), "junk", valid_line]),
            "result_lines",
        ),
        corrections,
    )
    assert sorted(row.sp_odds for row in loader.runners().collect()) == [2.0, 4.0]
    assert [row.line_text for row in loader.quarantine().collect()] == ["junk"]


def test_batches_with_same_file_name_retain_all_rejected_lines(
    spark, tmp_path, leaves_no_staged_tables
):
    loader = ResultFileLoader(spark, tmp_path / "store")
    for day, lines in {
        "mon": [make_csv_line(), "junk"],
        "tue": [make_csv_line(sp_odds=9.0), make_csv_line(horse_id=2)],
    }.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "results.csv").write_text("\n".join(lines))
        loader.load(tmp_path / day)
    assert sorted(loader.runners().select("horse_id", "sp_odds").collect()) == [
        (1, 4.0),
        (2, 4.0),
    ]
    rejected = sorted(loader.quarantine().select("reason", "line_text").collect())
    assert rejected == [
        ("duplicate", make_csv_line(sp_odds=9.0)),
        ("field_count", "junk"),
    ]
