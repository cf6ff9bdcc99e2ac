"""Expanding-window folds for walk-forward validation.

A fold calendar depends only on the table's first and last dates and has at most one fold per month.
It is computed on the driver and embedded in query plans as a literal, so no join is needed.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.functions.numeric import as_column, null_to_zero
from turfcast.functions.odds import clip_market_prob
from turfcast.functions.scoring import row_log_loss
from turfcast.operators.markets import priced_runners
from turfcast.operators.reshape import struct_array_literal
from turfcast.settings import FoldSettings
from turfcast.sources.schemas import RUNNER_KEY

FOLD_DATE_COLUMNS = ("train_cutoff", "val_start", "val_end")
FOLD_SCHEMA = "fold int, train_cutoff date, val_start date, val_end date"
SCHEME_COLUMNS = ("train_months", "fold_months", "gap_days")


@dataclass(frozen=True)
class Fold:
    """A fold that trains on all rows before ``train_cutoff`` and validates on ``[val_start, val_end)``."""

    fold: int
    train_cutoff: date
    val_start: date
    val_end: date

    def trains(self) -> Column:
        """Return a predicate for this fold's training rows."""
        return F.col("race_date") < self.train_cutoff

    def validates(self) -> Column:
        """Return a predicate for this fold's validation rows."""
        return (F.col("race_date") >= self.val_start) & (
            F.col("race_date") < self.val_end
        )


def add_months(start: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(start.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def generate_folds(
    first_date: date | None,
    last_date: date | None,
    settings: FoldSettings = FoldSettings(),
) -> list[Fold]:
    """Generate every fold whose validation period lies entirely within ``[first_date, last_date]``.

    Each fold's training cutoff is the previous fold's validation end, so each step is a fold
    length plus the gap and the boundaries drift through the year.
    """
    if first_date is None:
        return []

    def build_fold(number: int, cutoff: date) -> Fold:
        val_start = cutoff + timedelta(settings.gap_days)
        return Fold(
            number, cutoff, val_start, add_months(val_start, settings.fold_months)
        )

    folds = [build_fold(1, add_months(first_date, settings.train_months))]
    while (folds[-1].val_end - last_date).days <= 1:
        folds.append(build_fold(len(folds) + 1, folds[-1].val_end))
    return folds[:-1]


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the minimum and maximum ``race_date``, or ``(None, None)`` for an empty table."""
    return tuple(df.agg(F.min("race_date"), F.max("race_date")).first())


def build_fold_calendar(
    df: DataFrame, settings: FoldSettings = FoldSettings()
) -> list[Fold]:
    """Generate the folds for a table's date range."""
    return generate_folds(*get_date_range(df), settings)


def validation_fold_number(folds: Iterable[Fold]) -> Column:
    """Return each row's validation fold number, or null in gaps and outside the calendar."""
    return F.coalesce(
        *(F.when(fold.validates(), fold.fold) for fold in folds),
        F.lit(None).cast("int"),
    )


def select_validation_rows(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Keep the rows in any validation period and add the fold number as ``fold``."""
    in_calendar = (
        F.col("race_date").between(folds[0].val_start, folds[-1].val_end)
        if folds
        else F.lit(False)
    )
    return (
        df.filter(in_calendar)
        .withColumn("fold", validation_fold_number(folds))
        .filter(F.col("fold").isNotNull())
    )


def get_non_empty_folds(
    df: DataFrame, settings: FoldSettings = FoldSettings()
) -> list[Fold]:
    """Return the folds that have validation rows, preserving their numbers from the full calendar."""
    folds = build_fold_calendar(df, settings)
    non_empty_numbers = {
        row.fold
        for row in select_validation_rows(df, folds).select("fold").distinct().collect()
    }
    return [fold for fold in folds if fold.fold in non_empty_numbers]


def with_fold_dates(df: DataFrame, folds: Iterable[Fold]) -> DataFrame:
    """Add the fold date columns, looked up by each row's ``fold`` number."""
    matching = F.filter(
        struct_array_literal(map(asdict, folds), FOLD_SCHEMA),
        lambda fold: fold["fold"] == F.col("fold"),
    )
    return df.withColumns(
        {name: F.get(matching, 0)[name] for name in FOLD_DATE_COLUMNS}
    )


def cross_join_folds(df: DataFrame, folds: Iterable[Fold]) -> DataFrame:
    """Repeat each row for every fold, adding the fold's number and dates. Best used on daily aggregates."""
    return df.select(
        "*", F.inline(struct_array_literal(map(asdict, folds), FOLD_SCHEMA))
    )


def is_training_row() -> Column:
    """Return a predicate for :func:`cross_join_folds` rows in their fold's training period."""
    return F.col("race_date") < F.col("train_cutoff")


def is_validation_row() -> Column:
    """Return a predicate for :func:`cross_join_folds` rows in their fold's validation period."""
    return (F.col("race_date") >= F.col("val_start")) & (
        F.col("race_date") < F.col("val_end")
    )


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, as_column(value))))


def fold_sizes(results: DataFrame, folds: Iterable[Fold]) -> DataFrame:
    """Return each fold's dates and its training, gap and validation runner counts."""
    daily = results.dropDuplicates(RUNNER_KEY).groupBy("race_date").count()
    in_gap = ~is_training_row() & (F.col("race_date") < F.col("val_start"))
    return (
        cross_join_folds(daily, folds)
        .groupBy("fold", *FOLD_DATE_COLUMNS)
        .agg(
            sum_where(is_training_row(), "count").alias("n_train"),
            sum_where(in_gap, "count").alias("n_gap"),
            sum_where(is_validation_row(), "count").alias("n_val"),
        )
    )


def assign_folds(df: DataFrame, folds: Iterable[Fold]) -> DataFrame:
    """Pair each row with every fold that uses it, setting ``split_name`` to 'train' or 'validation'."""
    split_name = F.when(is_training_row(), "train").when(
        is_validation_row(), "validation"
    )
    paired = cross_join_folds(df, folds).withColumn("split_name", split_name)
    return paired.filter(F.col("split_name").isNotNull()).drop(*FOLD_DATE_COLUMNS)


def compare_fold_schemes(
    results: DataFrame, schemes: Iterable[FoldSettings]
) -> DataFrame:
    """Return each scheme's non-empty folds, with their sizes and the market's log loss.

    Results are aggregated by day only once, regardless of the number of schemes.
    """
    first_date, last_date = get_date_range(results)
    folds = [
        asdict(scheme) | asdict(fold)
        for scheme in schemes
        for fold in generate_folds(first_date, last_date, scheme)
    ]
    schema = ", ".join([*(f"{name} int" for name in SCHEME_COLUMNS), FOLD_SCHEMA])
    loss = row_log_loss(clip_market_prob("market_implied_prob"))
    return (
        priced_runners(results)
        .groupBy("race_date")
        .agg(
            F.count("*").alias("n"),
            F.count(loss).alias("n_priced"),
            F.sum(loss).alias("loss"),
        )
        .select("*", F.inline(struct_array_literal(folds, schema)))
        .groupBy(*SCHEME_COLUMNS, "fold", "val_start", "val_end")
        .agg(
            sum_where(is_training_row(), "n").alias("n_train"),
            sum_where(is_validation_row(), "n").alias("n_val"),
            F.try_divide(
                sum_where(is_validation_row(), "loss"),
                sum_where(is_validation_row(), "n_priced"),
            ).alias("market_log_loss"),
        )
        .filter(F.col("n_val") > 0)
    )
