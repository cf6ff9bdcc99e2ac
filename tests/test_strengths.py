"""Tests that strengths match a Python reference regardless of partitioning, with little shuffling per iteration."""

import random
from collections import Counter

import pytest

from tests.racing import create_df, make_runner
from turfcast.ratings import strength

CIRCUITS, HORSES = 3, 20


@pytest.fixture(scope="module")
def fields():
    """Return each race's track and horses, winner first. Circuits cannot be inferred from IDs or dates."""
    rng = random.Random(1)
    horses = rng.sample(range(10_000), CIRCUITS * HORSES)
    return [
        (f"{rng.choice('AAAABC')}{circuit}", rng.sample(horses[circuit::CIRCUITS], 6))
        for circuit in rng.choices(range(CIRCUITS), k=300)
    ]


def create_results_df(spark, fields):
    rows = [
        make_runner(race_id, "2024-01-01", horse or 0, position, track=track)
        | {"horse_id": horse}
        for race_id, (track, horses) in enumerate(fields)
        for position, horse in enumerate(horses, start=1)
    ]
    return create_df(spark, rows + rows[:50])


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(strength, "MAX_BLOCK_STARTS", 650)


def test_strengths_match_python_reference(spark, fields, either_grouping, monkeypatch):
    monkeypatch.setattr(strength, "BATCH_RACES", 7)
    fields = [
        *fields,
        (None, [*fields[0][1], None, *range(20_000, 20_400)]),
        ("A0", [*fields[1][1], None]),
    ]
    wins = Counter(horses[0] for _, horses in fields)
    starts = Counter(horse for _, horses in fields for horse in horses)
    expected = dict.fromkeys(starts, 1.0)
    for _ in range(3):
        denominators = Counter()
        for _, horses in fields:
            denominators.update(
                dict.fromkeys(
                    horses,
                    1 / sum(expected[horse] for horse in horses if horse is not None),
                )
            )
        expected = {
            horse: (1 + wins[horse]) / (1 + denominators[horse]) for horse in starts
        }

    actual = strength.horse_strengths(
        create_results_df(spark, fields), iterations=3
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (horse, starts[horse], wins[horse]) for horse in starts
    )
    assert {row.horse_id: row.strength for row in actual} == pytest.approx(
        expected, rel=1e-12
    )


def test_shuffle_size_per_iteration_scales_with_horses_not_starts(
    spark, fields, monkeypatch
):
    shuffled_rows = []
    original_loads_in_blocks = strength._loads_in_blocks

    def capture_shuffled_rows(blocks, block_assignments_df):
        shuffled_rows.extend(block_assignments_df.collect())
        return original_loads_in_blocks(blocks, block_assignments_df)

    monkeypatch.setattr(strength, "_loads_in_blocks", capture_shuffled_rows)
    strength.horse_strengths(create_results_df(spark, fields), iterations=1)
    assert len({row.block for row in shuffled_rows}) == CIRCUITS
    assert len(shuffled_rows) < 2 * CIRCUITS * HORSES
