"""Tests for rankings, calibration, sketches and resampling against hand-computed and brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from tests.racing import create_df, make_runner
from turfcast.operators.correlations import pairwise_correlations
from turfcast.operators.markets import outcomes_from_scores, probabilities_from_scores
from turfcast.operators.power_margin import remove_margin_by_power
from turfcast.plans.quality.jobs import approx_activity_profile
from turfcast.sources.tables import read_table


def create_ratings_df(spark, scores):
    return create_df(
        spark,
        [{"race_id": 1, "horse_id": i, "score": s} for i, s in enumerate(scores)],
        "ratings",
    )


def test_ranking_breaks_ties_by_lowest_horse_id(spark):
    ranked_df = outcomes_from_scores(
        create_ratings_df(spark, [2, 5, 5, 1, math.inf])
    ).orderBy("horse_id")
    assert [row[2:] for row in ranked_df.collect()] == [
        (3, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
        (4, 0, 0),
        (None, 0, 0),
    ]


def test_softmax_is_numerically_stable_for_large_scores(spark):
    probs_df = probabilities_from_scores(
        create_ratings_df(spark, [1000, 1000, 999])
    ).orderBy("horse_id")
    assert [row.win_prob for row in probs_df.collect()] == pytest.approx(
        [0.422319, 0.422319, 0.155362], abs=1e-6
    )


def test_power_margin_converges_for_extreme_odds(spark):
    odds_by_race = [
        [2.0, 2.0],
        [1.01, 1.01, 1.01],
        [1 + 1e-7, 5.0],
        [1e300, 1e200],
        [1.0001, 1.0002, 1e9],
    ]
    rows = [
        make_runner(r, "2024-01-01", h, sp_odds=odds)
        for r, race_odds in enumerate(odds_by_race)
        for h, odds in enumerate(race_odds)
    ]
    totals_df = (
        remove_margin_by_power(create_df(spark, rows))
        .groupBy("race_id")
        .sum("power_prob")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(odds_by_race), abs=1e-11
    )


def test_correlations_handle_large_offsets_and_zero_variance_in_overlap(spark):
    rng = np.random.default_rng(1)
    x, noise = rng.normal(size=(2, 300))
    overlap_mask = np.arange(300) < 90
    columns = {
        "a": 1e9 + x,
        "b": x + noise,
        "c": np.where(overlap_mask, 0.1, x),
        "d": pa.array(noise, mask=~overlap_mask),
    }
    df = spark.createDataFrame(pa.table(columns))
    actual = {
        row[:2]: row[2:]
        for row in pairwise_correlations(df.repartition(7), df.columns).collect()
    }
    assert actual["a", "b"] == (
        300,
        pytest.approx(np.corrcoef(x, x + noise)[0, 1], abs=1e-6),
    )
    assert actual["c", "d"] == (90, None)


def reference_isotonic_fit(train_pdf):
    """Fit isotonic regression by the max-min formula: fitted[i] = max over s <= i of min over e >= i of mean(s..e)."""
    stats_by_prob = train_pdf.groupby("prob").win.agg(["sum", "count"])
    cum_wins, cum_counts = (
        np.concatenate([[0], stats_by_prob[column].cumsum()])
        for column in ("sum", "count")
    )
    fitted = np.zeros(len(stats_by_prob))
    for start in range(len(stats_by_prob)):
        means = (cum_wins[start + 1 :] - cum_wins[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return stats_by_prob.index.to_numpy(), fitted


def assert_rank_is_close(values, estimate, quantile):
    rank_tolerance = 0.001 * len(values) + 1
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate + 1e-9).sum() >= quantile * len(values) - rank_tolerance


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


@pytest.mark.parametrize("listed_rows", [1, 1000])
def test_power_margin_raises_when_exponent_does_not_converge(
    spark, monkeypatch, listed_rows
):
    monkeypatch.setattr("turfcast.operators.power_margin.MAX_STEPS", 1)
    rows = [
        make_runner(77, "2024-01-01", horse_id, sp_odds=odds)
        for horse_id, odds in enumerate([1.1, 2.0, 50.0])
    ]
    with pytest.raises(Exception, match="race 77 has not settled"):
        remove_margin_by_power(create_df(spark, rows), listed_rows).collect()
