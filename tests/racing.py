"""Small synthetic racing tables for tests. All names, odds and results are fictional."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from turfcast.sources.schemas import RUNNERS_SCHEMA, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
INVALID_ODDS = [None, math.nan, math.inf, 0.0, -1.0]
TRACKS = ["Ashby", "ASHBY", " Ashby ", 'Brook, "Old"', "Żółć", "ŻÓŁĆ", "霧野", "", None]
GOINGS = [
    "good",
    "good (watered)",
    "soft",
    'soft "very"\\\nrail out',
    " firm",
    "",
    None,
]

# A chunk size small enough that the hot horse key and the large races are split across tasks.
SMALL_CHUNK_ROWS = 25

HOT_HORSE_ID = 7
LARGE_RACE_IDS = (9_000_000_001, 9_000_000_002)
START_DATE = date(2021, 11, 23)


def make_runner(
    race_id: int,
    race_date: date | str,
    horse_id: int,
    finish_position: int | None = 2,
    **overrides,
) -> dict:
    """Build a results row with labels derived from the finish position and defaults for unspecified columns."""
    row = {
        "race_id": race_id,
        "race_date": (
            date.fromisoformat(race_date) if isinstance(race_date, str) else race_date
        ),
        "track": "Ashby",
        "distance_f": 8,
        "going": "good",
        "race_class": 3,
        "field_size": 8,
        "horse_id": horse_id,
        "jockey_id": 1,
        "trainer_id": 1,
        "age": 4,
        "weight_carried": 9.0,
        "barrier": 1,
        "finish_position": finish_position,
        "win": int(finish_position == 1),
        "place": int(finish_position is not None and finish_position <= 3),
        "sp_odds": 4.0,
    }
    return row | overrides


def update(update_id: int, row: dict, voided: bool = False) -> dict:
    """Build a change feed record."""
    return {
        "update_id": update_id,
        "published_at": datetime(2025, 1, 1, tzinfo=timezone.utc),
        "voided": voided,
        **row,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (name, ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ),
    )


def create_df(
    spark: SparkSession, rows: list[dict], table_name: str = "runners"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def distinct(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small versions of all seven tables with edge cases: hot keys, duplicates, nulls, NaN, ties and gaps."""
    rng = random.Random(seed)
    results = _generate_results(rng)
    entries = [
        row
        for race_id in range(5000, 5012)
        for row in _generate_race(
            rng,
            race_id,
            date(2024, 2, 1 + race_id % 3),
            [HOT_HORSE_ID, *rng.sample(range(8, 230), 6)],
        )
    ]
    entries += _generate_race(rng, 5050, date(2024, 2, 2), range(1, 120)) + rng.sample(
        results, 60
    )
    tables = {
        "runners": results + [results[300]] * 150,
        "race_entries": entries,
        "result_updates": _generate_updates(rng, results),
        "forecasts": _generate_forecasts(
            rng, distinct(results + entries, "race_id", "horse_id")
        ),
        "ratings": [
            row
            | {
                "score": rng.choice(
                    [
                        *INVALID_ODDS,
                        -math.inf,
                        1500.0,
                        1499.0,
                        rng.gauss(1500, 2),
                        rng.gauss(0, 1),
                    ]
                )
            }
            for row in results
        ],
        "odds_quotes": _generate_quotes(rng, results),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
    return tables | {"result_lines": _generate_result_lines(rng, results)}


def _generate_race(
    rng: random.Random, race_id: int, race_date: date, horse_ids
) -> list[dict]:
    horse_ids = sorted(horse_ids, key=lambda horse_id: rng.gauss(horse_id % 5, 2))
    race_attrs = {
        "track": rng.choice(TRACKS),
        "going": rng.choice(GOINGS),
        "distance_f": rng.choice([6, 8, 8, 12, None]),
        "race_class": rng.choice([1, 3, 6, None]),
        "field_size": len(horse_ids) + (rng.random() < 0.1),
    }
    is_priced = rng.random() > 0.03
    rows = []
    for position, horse_id in enumerate(horse_ids, start=1):
        runner_attrs = {
            "jockey_id": rng.choice([*range(1, 9), None]),
            "trainer_id": rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            "age": rng.choice([2, 3, 4, 5, None]),
            "weight_carried": (
                rng.choice(INVALID_ODDS)
                if rng.random() < 0.05
                else rng.randrange(80, 100) / 10
            ),
            "barrier": (
                rng.choice([1, None])
                if rng.random() < 0.05
                else 1 + (position + race_id) % len(horse_ids)
            ),
            "sp_odds": round(rng.uniform(1.0, 3.0) * (1 + horse_id % 5), 1),
        }
        if not is_priced or rng.random() < 0.03:
            runner_attrs["sp_odds"] = rng.choice(
                [*INVALID_ODDS, *([0.5, 1.0, 1.0001, 1e6] if is_priced else [])]
            )
        finish_position = (
            rng.choice([None, max(position - 1, 1)])
            if rng.random() < 0.08
            else position
        )
        rows.append(
            make_runner(
                race_id,
                race_date + timedelta(40 * (rng.random() < 0.01)),
                horse_id,
                finish_position,
                **race_attrs,
                **runner_attrs,
            )
        )
    return rows


def _generate_results(rng: random.Random) -> list[dict]:
    """Generate two years of results with one hot horse key, two very large races and an empty second fold."""
    race_dates = [START_DATE + timedelta(offset) for offset in range(0, 790, 3)]
    race_dates = [
        race_date
        for race_date in race_dates
        if not date(2023, 1, 20) <= race_date < date(2023, 6, 7)
    ]
    rows = _generate_race(rng, 1, START_DATE, [1, 2, 3])
    for race_id in range(2, 330):
        horse_ids = {
            HOT_HORSE_ID,
            *rng.sample(range(1, 200), rng.choice([0, 1, 3, 5, 6, 8])),
        }
        rows += _generate_race(rng, race_id, rng.choice(race_dates), horse_ids)
    for chain_index in range(40):
        rows += _generate_race(
            rng,
            1000 + chain_index,
            rng.choice(race_dates),
            [-chain_index - 1, -chain_index - 2],
        )
    rows += _generate_race(rng, 2000, race_dates[9], [2**62])
    rows += _generate_race(rng, LARGE_RACE_IDS[0], date(2022, 11, 30), range(1, 160))
    return rows + _generate_race(
        rng, LARGE_RACE_IDS[1], date(2023, 7, 1), range(90, 200)
    )


def _generate_updates(rng: random.Random, results: list[dict]) -> list[dict]:
    new_rows = [
        row
        for race_id in range(3000, 3006)
        for row in _generate_race(rng, race_id, date(2024, 1, 28), range(5, 10))
    ]
    changes = [
        {},
        {"sp_odds": math.nan},
        {"sp_odds": 7.5},
        {"jockey_id": 99},
        {"trainer_id": None},
        {"race_date": date(2022, 3, 3)},
        {"finish_position": 1, "win": 1, "place": 1},
    ]
    target_rows = new_rows + rng.sample(results, 30)
    update_ids = rng.sample(range(1, 1000), 130)
    return [
        update(
            i, rng.choice(target_rows) | rng.choice(changes), voided=rng.random() < 0.2
        )
        for i in update_ids
    ]


def _timestamp_before_race(row: dict, hours: int) -> datetime:
    return datetime.combine(row["race_date"], time(12), timezone.utc) - timedelta(
        hours=hours
    )


def _generate_forecasts(rng: random.Random, runners: list[dict]) -> list[dict]:
    rows = []
    for row in runners:
        win_prob = rng.random() / (1 + row["horse_id"] % 5)
        probs = {"smooth": win_prob, "Smooth": round(win_prob, 1)}
        if row["race_date"].year > 2022:
            probs["éclair"] = rng.choice(
                [*INVALID_ODDS, 1.0, 35.0, *[rng.random()] * 20]
            )
        issued_at = _timestamp_before_race(row, rng.randrange(6))
        rows += [
            row | {"model_name": name, "issued_at": issued_at, "prob": prob}
            for name, prob in probs.items()
        ]
    return [row for row in rows if row["model_name"] == "smooth" or rng.random() > 0.02]


def _generate_quotes(rng: random.Random, results: list[dict]) -> list[dict]:
    quoted_runners = rng.choices(results[-400:], k=700) + [results[-1]] * 300
    prices = [*INVALID_ODDS, *range(2, 40)]
    return [
        row
        | {
            "quote_id": quote_id,
            "quoted_at": _timestamp_before_race(row, rng.randrange(6)),
            "odds": rng.choice(prices),
        }
        for quote_id, row in zip(
            rng.sample(range(5000), len(quoted_runners)), quoted_runners
        )
    ]


def to_csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        row[name] for name in RUNNERS_SCHEMA
    )
    return buffer.getvalue().replace("\n", " ")


def to_line_records(
    lines: list[str | None], file_name: str = "results.csv"
) -> list[dict]:
    return [
        {"line_id": i, "file_name": file_name, "line_no": i, "line_text": line}
        for i, line in enumerate(lines, 1)
    ]


def _generate_result_lines(rng: random.Random, results: list[dict]) -> list[dict]:
    # These values are corrupted on purpose for the test.
    corrupt_values = [
        "",
        "NaN",
        " 7",
        "7.0",
        "1e999",
        "2",
        "-3",
        "9" * 25,
        "2023-02-30",
        "2023-01-05 14:30:00",
        "x",
        'a"b',
    ]
    lines = [
        ",".join(RUNNERS_SCHEMA),
        None,
        "",
        "junk",
        '1,"never closed',
        *[to_csv_line(make_runner(1, START_DATE, 1))] * 120,
    ]
    for row in rng.choices(results[:400], k=500):
        corrupt_fields = {
            rng.choice(list(RUNNERS_SCHEMA)): rng.choice(corrupt_values)
            for _ in range(rng.choice([0, 0, 1, 2]))
        }
        line = to_csv_line(
            row | corrupt_fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        lines.append(rng.choice([line[:-9], line + ",", *[line] * 15]))
    rng.shuffle(lines)
    return to_line_records(lines)
