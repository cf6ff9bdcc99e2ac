"""Tests for operators against values computed by hand or in plain Python, independent of their SQL definitions."""

import math
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from tests.racing import distinct, create_df, make_runner
from turfcast.operators.betting import join_prices_asof, settle_value_bets
from turfcast.operators.comparisons import blend_with_market
from turfcast.operators.early_prices import accuracy_by_lead_time
from turfcast.operators.positions import position_probabilities
from turfcast.operators.relative_form import compute_relative_form
from turfcast.ratings.strength import horse_strengths

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def create_forecasts_df(spark, probs_by_race):
    """Create forecasts issued at noon from each race's probabilities, numbering horses from 1."""
    rows = [
        {
            "race_id": race_id,
            "horse_id": horse_id,
            "model_name": "m",
            "issued_at": NOON,
            "prob": prob,
        }
        for race_id, probs in probs_by_race.items()
        for horse_id, prob in enumerate(probs, 1)
    ]
    return create_df(spark, rows + rows[:1], "forecasts")


def create_quotes_df(spark, quotes):
    """Create quotes for race 1 from (horse_id, minutes after noon, odds) tuples."""
    rows = [
        {
            "quote_id": i,
            "race_id": 1,
            "horse_id": horse_id,
            "quoted_at": NOON + timedelta(minutes=minutes),
            "odds": odds,
        }
        for i, (horse_id, minutes, odds) in enumerate(quotes)
    ]
    return create_df(spark, rows, "odds_quotes")


def make_race(race_id, race_date, positions, **overrides):
    return [
        make_runner(race_id, race_date, horse_id, position, **overrides)
        for horse_id, position in enumerate(positions, 1)
    ]


def test_strengths_match_numpy_reference_after_twenty_iterations(spark, odd_tables):
    starts = distinct(odd_tables["runners"], "race_id", "horse_id")
    race_idx, horse_idx = (
        np.unique([row[key] for row in starts], return_inverse=True)[1]
        for key in ("race_id", "horse_id")
    )
    wins = [row["win"] for row in starts]
    expected = np.ones(horse_idx.max() + 1)
    for _ in range(20):
        race_weights = np.bincount(race_idx, wins) / np.bincount(
            race_idx, expected[horse_idx]
        )
        expected = (1 + np.bincount(horse_idx, wins)) / (
            1 + np.bincount(horse_idx, race_weights[race_idx])
        )
    actual = sorted(horse_strengths(create_df(spark, odd_tables["runners"])).collect())
    np.testing.assert_allclose([row.strength for row in actual], expected)


def test_settle_value_bets(spark):
    """At odds of 4, a probability of 0.3 triggers a bet and 0.25 does not."""
    results = (
        make_race(1, "2024-01-01", [2, 1])
        + make_race(2, "2024-01-02", [1, 2])
        + make_race(3, "2024-01-03", [3, 2])
    )
    ledger_df = settle_value_bets(
        create_forecasts_df(spark, {1: [0.3, 0.25], 2: [0.3, 0.1], 3: [0.3, 0.9]}),
        create_df(spark, results),
    )
    expected = [(1, 0, -100, -100, 100), (1, 1, 300, 200, 0), (2, 0, -200, 0, 200)]
    assert [row[2:] for row in sorted(ledger_df.collect())] == expected


def test_asof_join_returns_prices_at_issue_time(spark):
    quotes_df = create_quotes_df(
        spark,
        [
            (1, -5, 9.0),
            (1, 0, 6.0),
            (1, 5, 3.0),
            (2, -9, 5.0),
            (2, -1, 0.0),
            (3, 1, 2.0),
        ],
    )
    assert [
        row[2:]
        for row in sorted(
            join_prices_asof(
                create_forecasts_df(spark, {1: [0.5] * 4}), quotes_df
            ).collect()
        )
    ] == [
        (1, 1, 6.0, 3.0, 3.0, 2.0),
        (2, 4, None, None, None, None),
        (3, None, None, 2.0, None, None),
    ]


def test_accuracy_by_lead_time(spark):
    """The winner's implied probability is 3/4 an hour before close. The loser is suspended ten minutes before close."""
    quotes_df = create_quotes_df(
        spark, [(1, -60, 2.0), (2, -60, 6.0), (2, -10, None), (2, 0, 2.0)]
    )
    report = sorted(
        accuracy_by_lead_time(
            quotes_df, create_df(spark, make_race(1, "2024-01-01", [1, 2]))
        ).collect()
    )
    assert [row[:3] for row in report] == [
        (0, 1, 2),
        (10, 0, 0),
        (60, 1, 2),
        (360, 0, 0),
        (1440, 0, 0),
    ]
    assert report[2][3:] == pytest.approx((math.log(4 / 3), math.log(2), 1 / 16, 1 / 4))
    assert report[1][3:] == (None,) * 4


def test_blend_uses_best_historical_weight(spark):
    """The model predicts 1 and the market 0.5 for a horse that won 7 of 10 races, so the optimal weight is 0.4."""
    history = [
        row
        for i in range(10)
        for row in make_race(i, "2022-01-01", [1, 2] if i < 7 else [2, 1])
    ]
    results_df = create_df(
        spark,
        history
        + make_race(10, "2023-02-01", [2, 1])
        + make_race(11, "2023-05-01", [1, 2]),
    )
    (row,) = blend_with_market(
        create_forecasts_df(spark, dict.fromkeys(range(11), [1.0, 0.0])), results_df
    ).collect()
    assert row[1:] == pytest.approx((1, 20, 2, 0.4, -math.log(0.3), math.log(2)))


def test_compute_relative_form(spark):
    results = (
        make_race(1, "2024-01-01", [1, 2])
        + make_race(2, "2024-01-02", [3, 4])
        + make_race(3, "2024-01-03", [3, 2, 1])
    )
    actual = sorted(
        compute_relative_form(create_df(spark, results)).filter("race_id = 3").collect()
    )
    assert [row[2:] for row in actual] == [
        (1, 1, 0.25, 0.5, 1),
        (0.5, 2, 0.5, 1, 1),
        (0, 3, 0.75, 1, 0),
    ]


def test_position_probabilities_match_brute_force_enumeration(spark, either_grouping):
    rng = random.Random(0)
    fields = [[0.4], [0.2, 0.1], [0.5, 0.3, 0.2], [1.0] * 3, [1.0] * 4]
    fields += [[1.0, 1.0, 1.0, 1e-9], [1.0, 1e-20, 1e-200, 3e-200]]
    fields += [[rng.random() ** 3 for _ in range(size)] for size in (5, 12)]
    probs_by_race = dict(
        enumerate([*field, 0.0, None, math.nan, 2.0] for field in fields)
    )
    actual = sorted(
        position_probabilities(
            create_forecasts_df(spark, probs_by_race | {99: [0.9, 0.1, 0.01] * 700})
        ).collect()
    )
    for race_id, field in enumerate(fields):
        weights, expected = list(map(Fraction, field)), np.zeros((len(field), 3))
        for order in permutations(range(len(field)), min(3, len(field))):
            remaining_weights = (
                sum(weights) - sum(weights[horse] for horse in order[:position])
                for position in range(3)
            )
            expected[order, range(len(order))] += float(
                math.prod(weights[horse] / next(remaining_weights) for horse in order)
            )
        race_values = np.array([row[3:] for row in actual if row.race_id == race_id])
        np.testing.assert_allclose(
            race_values,
            np.c_[[len(field)] * len(field), expected, expected.sum(axis=1)],
            1e-12,
            1e-14,
        )
    np.testing.assert_allclose(
        np.sum([row[4:] for row in actual if row.race_id == 99], axis=0),
        [1, 1, 1, 3],
        1e-11,
    )
