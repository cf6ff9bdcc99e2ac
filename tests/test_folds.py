"""Tests for walk-forward fold generation and its boundary conditions."""

from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.racing import create_df, make_runner
from turfcast.models.splits import build_model_matrix
from turfcast.operators.folds import (
    assign_folds,
    fold_sizes,
    build_fold_calendar,
    generate_folds,
    get_non_empty_folds,
    select_validation_rows,
)
from turfcast.settings import FoldSettings, ModelSettings


def get_fold_periods(first_date, last_date):
    folds = generate_folds(
        date.fromisoformat(first_date), date.fromisoformat(last_date)
    )
    return [
        (str(fold.train_cutoff), str(fold.val_start), str(fold.val_end))
        for fold in folds
    ]


def test_three_years_produce_seven_folds_offset_by_gap():
    assert get_fold_periods("2021-01-01", "2023-12-31") == [
        ("2022-01-01", "2022-01-08", "2022-04-08"),
        ("2022-04-08", "2022-04-15", "2022-07-15"),
        ("2022-07-15", "2022-07-22", "2022-10-22"),
        ("2022-10-22", "2022-10-29", "2023-01-29"),
        ("2023-01-29", "2023-02-05", "2023-05-05"),
        ("2023-05-05", "2023-05-12", "2023-08-12"),
        ("2023-08-12", "2023-08-19", "2023-11-19"),
    ]


def test_clamps_month_ends_and_drops_incomplete_last_fold():
    expected = [
        ("2022-11-23", "2022-11-30", "2023-02-28"),
        ("2023-02-28", "2023-03-07", "2023-06-07"),
    ]
    assert get_fold_periods("2021-11-23", "2023-06-06") == expected
    assert get_fold_periods("2021-11-23", "2023-06-05") == expected[:1]
    assert get_fold_periods("2021-01-01", "2021-12-31") == []


@given(
    first=st.dates(date(1990, 1, 1), date(2030, 1, 1)),
    days=st.integers(0, 3000),
    settings=st.builds(
        FoldSettings, st.integers(1, 24), st.integers(1, 12), st.integers(0, 40)
    ),
)
def test_validation_periods_are_disjoint_and_start_after_gap(first, days, settings):
    folds = generate_folds(first, first + timedelta(days), settings)
    assert [fold.fold for fold in folds] == list(range(1, len(folds) + 1))
    assert all(
        prev_fold.val_end == next_fold.train_cutoff
        for prev_fold, next_fold in pairwise(folds)
    )
    for fold in folds:
        assert (fold.val_start - fold.train_cutoff).days == settings.gap_days
        assert (
            first
            < fold.train_cutoff
            <= fold.val_start
            < fold.val_end
            <= first + timedelta(days + 1)
        )


def test_fold_assignment_handles_boundary_dates_and_empty_fold(spark):
    race_dates = [
        "2021-01-01",
        "2021-12-31",
        "2022-01-01",
        "2022-01-08",
        "2022-04-07",
        "2022-04-08",
        "2022-10-21",
    ]
    results_df = create_df(
        spark,
        [
            make_runner(race_id, race_date, 1)
            for race_id, race_date in enumerate(race_dates)
        ]
        * 2,
    )
    folds = build_fold_calendar(results_df)

    sizes_df = fold_sizes(results_df, folds).select("fold", "n_train", "n_gap", "n_val")
    assert sorted(sizes_df.collect()) == [(1, 2, 1, 2), (2, 5, 1, 0), (3, 6, 0, 1)]
    assert [fold.fold for fold in get_non_empty_folds(results_df)] == [1, 3]
    assert set(
        select_validation_rows(results_df, folds).select("race_id", "fold").collect()
    ) == {(3, 1), (4, 1), (6, 3)}
    splits_df = assign_folds(results_df, folds[:1]).select("race_id", "split_name")
    assert dict(splits_df.collect()) == {
        0: "train",
        1: "train",
        3: "validation",
        4: "validation",
    }


def test_model_matrix_raises_on_missing_input_column(spark):
    with pytest.raises(ValueError, match="missing columns: speed"):
        build_model_matrix(
            create_df(spark, []), [], ModelSettings(inputs=("age", "speed"))
        )
