"""Trailing strike rates of jockeys and trainers.

Runs are shuffled once per role, and rates are computed with a window partitioned by person. A single
trainer can account for a large share of all runners, causing data skew. Runs for skewed keys are split
across many tasks, and their rates are computed with a window over daily aggregates instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.functions.numeric import null_to_zero
from turfcast.operators.groups import CHUNK_COLUMN, ChunkedWindow
from turfcast.session import broadcast_if_small, repartition_by_row_limit
from turfcast.settings import FeatureSettings
from turfcast.sources.schemas import RUNNER_KEY

PERSON_ID_COLUMNS = {"jockey": "jockey_id", "trainer": "trainer_id"}
PERSON_KEY = ("entity", "entity_id")

# Maps each grouping key to {rate column name: window length in days}.
# A key must start with one of the ``PERSON_ID_COLUMNS`` columns.
Spans = dict[tuple[str, ...], dict[str, int]]


def unpivot_people(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each row into a jockey row and a trainer row, with ``entity`` and a nullable ``entity_id``."""
    role_structs = [
        F.struct(F.lit(role).alias("entity"), F.col(key).alias("entity_id"))
        for role, key in PERSON_ID_COLUMNS.items()
    ]
    return df.select(F.inline(F.array(*role_structs)), *columns)


def _outcome(keys: Sequence[str]) -> Column:
    return F.when(reduce(and_, (F.col(key).isNotNull() for key in keys)), F.col("win"))


def daily_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``runs`` and ``wins`` per key and date. Rows with a null outcome or key keep their date but count as 0."""
    outcome = _outcome(keys)
    return runs.groupBy(*keys, "race_date").agg(
        F.count(outcome).alias("runs"), null_to_zero(F.sum(outcome)).alias("wins")
    )


def trailing_sum(column: str, keys: Sequence[str], days: int) -> Column:
    """Sum a daily count per key over the previous ``days`` days, excluding the current date.

    Spark recomputes a sliding window frame for every row. Subtracting two cumulative sums is exact
    for integers, and its cost does not depend on the window length.
    """
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("race_date"))
    prior_total = F.sum(column).over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    expired_total = F.sum(column).over(
        date_window.rangeBetween(Window.unboundedPreceding, -days - 1)
    )
    return null_to_zero(prior_total) - null_to_zero(expired_total)


def trailing_rate(keys: Sequence[str], days: int) -> Column:
    """Divide wins by runs over a trailing window of :func:`daily_runs` rows; null if there are no runs."""
    return F.try_divide(
        trailing_sum("wins", keys, days), trailing_sum("runs", keys, days)
    )


def with_trailing_rates(
    df: DataFrame, runs: DataFrame, keys: Sequence[str], spans: dict[str, int]
) -> DataFrame:
    """Add a strike rate column for each ``name: days`` entry, using the key's ``runs`` before the row's date.

    ``runs`` must contain a row for every key and date that is looked up, even if its outcome is null.
    """
    return with_rates_from_daily(df, daily_runs(runs, keys), keys, spans)


def with_rates_from_daily(
    df: DataFrame, daily_counts: DataFrame, keys: Sequence[str], spans: dict[str, int]
) -> DataFrame:
    """Add the same rates as :func:`with_trailing_rates` from pre-aggregated :func:`daily_runs` counts."""
    key_aliases = {name: f"_rated_{name}" for name in (*keys, "race_date")}
    rates = daily_counts.select(
        *(F.col(name).alias(alias) for name, alias in key_aliases.items()),
        *(trailing_rate(keys, days).alias(name) for name, days in spans.items()),
    )
    # Use a null-safe join; null keys match rows with null rates. A plain join would push a different
    # null filter down into `runs` for each key, preventing Spark from reusing a single shuffle.
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(rates, join_condition, "left").drop(*key_aliases.values())


def _build_person_window(
    results: DataFrame, id_column: str, n_rows: int | None
) -> ChunkedWindow:
    return ChunkedWindow.measure(
        results, [id_column], ["race_date", *RUNNER_KEY], n_rows
    )


def _deduplicate_runs_by_person(
    person_window: ChunkedWindow, results: DataFrame
) -> DataFrame:
    runs = results.select(
        "race_id",
        "race_date",
        "field_size",
        "win",
        "horse_id",
        *PERSON_ID_COLUMNS.values(),
    )
    return person_window.partitioned(runs).distinct()


def distinct_runs(results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return one narrow row per runner. Deduplicating on all columns lets downstream steps reuse one shuffle."""
    return _deduplicate_runs_by_person(
        _build_person_window(results, PERSON_ID_COLUMNS["jockey"], n_rows), results
    ).drop(CHUNK_COLUMN)


def build_runs_with_strike_rates(
    results: DataFrame, spans: Spans, n_rows: int | None = None
) -> DataFrame:
    """Return :func:`distinct_runs` with the strike rates defined in ``spans``; rates are null without history."""
    jockey_window = _build_person_window(results, PERSON_ID_COLUMNS["jockey"], n_rows)
    trainer_window = _build_person_window(
        results, PERSON_ID_COLUMNS["trainer"], jockey_window.n_rows
    )
    runs = _with_person_rates(
        jockey_window,
        _deduplicate_runs_by_person(jockey_window, results),
        results,
        spans,
    )
    return _with_person_rates(
        trainer_window, trainer_window.partitioned(runs), results, spans
    )


def _with_person_rates(
    person_window: ChunkedWindow, runs: DataFrame, results: DataFrame, spans: Spans
) -> DataFrame:
    """Add the rates whose grouping key starts with the person ID column that ``runs`` is partitioned by."""
    spans = {
        keys: days_by_name
        for keys, days_by_name in spans.items()
        if keys[:1] == person_window.keys
    }
    for keys, days_by_name in spans.items():
        partition_keys = [*keys, CHUNK_COLUMN] if person_window.has_large else keys
        runs = runs.withColumns(
            {"runs": _outcome(keys).isNotNull().cast("int"), "wins": _outcome(keys)}
        )
        runs = runs.withColumns(
            {
                name: trailing_rate(partition_keys, days)
                for name, days in days_by_name.items()
            }
        )
    for keys, days_by_name in spans.items() if person_window.has_large else ():
        skewed_runs = _deduplicate_runs_by_person(
            person_window, results.filter(person_window.is_large()).dropna(subset=keys)
        )
        rates_struct = F.struct(
            *(
                trailing_rate(keys, days).alias(name)
                for name, days in days_by_name.items()
            )
        )
        skewed_rates = broadcast_if_small(
            daily_runs(skewed_runs, keys).select(
                *keys, "race_date", rates_struct.alias("_whole")
            )
        )
        corrected_rates = {
            name: F.when(person_window.is_large(), F.col("_whole")[name]).otherwise(
                F.col(name)
            )
            for name in days_by_name
        }
        runs = (
            runs.join(skewed_rates, [*keys, "race_date"], "left")
            .withColumns(corrected_rates)
            .drop("_whole")
        )
    return runs.drop(CHUNK_COLUMN, "runs", "wins")


def daily_runs_by_person(results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Compute :func:`daily_runs` per non-null jockey and trainer, partitioned for windows over ``PERSON_KEY``."""
    n_rows = results.count() if n_rows is None else n_rows
    runs = unpivot_people(distinct_runs(results, n_rows), "race_date", "win").dropna(
        subset=["entity_id"]
    )
    n_runs = len(PERSON_ID_COLUMNS) * n_rows
    daily_counts = daily_runs(
        repartition_by_row_limit(runs, *PERSON_KEY, "race_date", n_rows=n_runs),
        PERSON_KEY,
    )
    return repartition_by_row_limit(daily_counts, *PERSON_KEY, n_rows=n_runs)


def strike_rate_lookup(
    results: DataFrame, days: int = FeatureSettings.strike_rate_days
) -> DataFrame:
    """Compute trailing runs, wins and strike rate per jockey and trainer for each date they have a runner."""
    return daily_runs_by_person(results).select(
        *PERSON_KEY,
        "race_date",
        trailing_sum("runs", PERSON_KEY, days).alias("runs_90d"),
        trailing_sum("wins", PERSON_KEY, days).alias("wins_90d"),
        trailing_rate(PERSON_KEY, days).alias("strike_rate"),
    )


def strike_rates_by_span(
    results: DataFrame, window_days: Sequence[int] = (14, 90, 365)
) -> DataFrame:
    """Compute each runner's jockey, trainer and jockey-trainer strike rates per window length; 0 without history."""
    prefixes = {
        ("jockey_id",): "jockey",
        ("trainer_id",): "trainer",
        tuple(PERSON_ID_COLUMNS.values()): "pair",
    }
    spans = {
        keys: {f"{prefix}_rate_{days}d": days for days in window_days}
        for keys, prefix in prefixes.items()
    }
    rate_columns = (
        null_to_zero(name).alias(name)
        for days_by_name in spans.values()
        for name in days_by_name
    )
    return build_runs_with_strike_rates(results, spans).select(
        *RUNNER_KEY, *rate_columns
    )
