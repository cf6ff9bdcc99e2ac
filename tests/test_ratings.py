"""Tests for Elo ratings, head-to-head records and connected components, including very large races."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from tests.racing import create_df, make_runner
from turfcast.operators.components import connected_components
from turfcast.operators.head_to_head import compute_head_to_head
from turfcast.ratings.elo import monthly_elo
from turfcast.ratings.form_lines import find_connected_horses
from turfcast.sources.tables import read_table


def test_elo_matches_hand_computed_ratings(spark):
    """Horse 1 wins in January, with horses 2 and 3 tied, then loses to horse 2 in March. February has no races."""
    january = [
        make_runner(1, "2024-01-05", horse_id, position)
        for horse_id, position in [(1, 1), (2, 2), (3, 2), (4, None)]
    ]
    march = [make_runner(2, "2024-03-09", 1, 2), make_runner(2, "2024-03-09", 2, 1)]
    history = monthly_elo(create_df(spark, january + march)).collect()
    rating_delta = 32 / (1 + 10 ** (-24 / 400))
    assert {
        (row.horse_id, row.month_start.month): row.rating_after for row in history
    } == pytest.approx(
        {
            (1, 1): 1516,
            (2, 1): 1492,
            (3, 1): 1492,
            (1, 3): 1516 - rating_delta,
            (2, 3): 1492 + rating_delta,
        }
    )


@pytest.fixture(scope="module")
def huge_races():
    """Return (month, horse_ids, positions) for four 550-runner races sampled from 700 horses, two on the same day."""
    rng = np.random.default_rng(0)
    return [
        (month, rng.permutation(700)[:550], rng.integers(1, 300, 550))
        for month in (1, 2, 2, 4)
    ]


@pytest.fixture(scope="module")
def huge_results(spark, huge_races):
    rows = [
        make_runner(race_id, f"2024-0{month}-01", int(horse_id), int(position))
        for race_id, (month, horse_ids, positions) in enumerate(huge_races)
        for horse_id, position in zip(horse_ids, positions)
    ]
    return create_df(spark, rows)


def test_elo_matches_brute_force_for_large_overlapping_races(huge_races, huge_results):
    ratings, expected = np.full(700, 1500.0), {}
    for month, races in groupby(huge_races, key=lambda race: race[0]):
        prior_ratings = ratings.copy()
        for _, horse_ids, positions in races:
            scores = (1 + np.sign(positions - positions[:, None])) / 2
            expected_scores = 1 / (
                1
                + 10
                ** ((prior_ratings[horse_ids] - prior_ratings[horse_ids, None]) / 400)
            )
            ratings[horse_ids] += (
                32 * (scores - expected_scores).sum(axis=1) / (len(horse_ids) - 1)
            )
            expected |= {(horse_id, month): ratings[horse_id] for horse_id in horse_ids}
    actual = {
        (row.horse_id, row.month_start.month): row.rating_after
        for row in monthly_elo(huge_results).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_head_to_head_matches_brute_force_for_large_overlapping_races(
    huge_races, huge_results
):
    expected = []
    for race_id, (month, runner_ids, _) in enumerate(huge_races):
        meetings, wins = np.zeros((2, 700, 700), int)
        for _, horse_ids, positions in (race for race in huge_races if race[0] < month):
            meetings[np.ix_(horse_ids, horse_ids)] += horse_ids != horse_ids[:, None]
            wins[np.ix_(horse_ids, horse_ids)] += positions[:, None] < positions
        counts = (
            matrix[np.ix_(runner_ids, runner_ids)].sum(axis=1)
            for matrix in (meetings > 0, meetings, wins, wins.T)
        )
        expected += [(race_id, *record) for record in zip(runner_ids, *counts)]
    assert sorted(compute_head_to_head(huge_results).collect()) == sorted(expected)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(10**6), 1500)
    labels = connected_components(
        spark.createDataFrame(pairwise(nodes), "node bigint, neighbour bigint")
    ).collect()
    assert sorted(row.node for row in labels) == sorted(nodes)
    assert len({row.label for row in labels}) == 1


def test_horses_without_opponents_form_singleton_components(spark):
    walkovers = [
        make_runner(1, "2024-01-01", 5),
        make_runner(2, "2024-01-02", 5),
        make_runner(3, "2024-01-02", 6),
    ]
    assert sorted(find_connected_horses(create_df(spark, walkovers)).collect()) == [
        (5, 5, 1, 2),
        (6, 6, 1, 1),
    ]
