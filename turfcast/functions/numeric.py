"""Null-preserving cleaning, clipping and rounding of doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_DECIMALS = 4
MIDPOINT_TOLERANCE = 1e-12

# Computed values that match to this many decimal places are treated as equal.
SIGNIFICANT_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None))


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def round_price(price: Column | str) -> Column:
    """Round half to even to two decimal places using double arithmetic, so 1.015 becomes 1.01."""
    return F.rint(as_column(price) * 100) / 100


def round_metric(metric: Column | str) -> Column:
    """Round a reported metric to four decimal places.

    A mean whose exact value is a rounding midpoint can be computed slightly above or below it depending on
    summation order, so values within ``MIDPOINT_TOLERANCE`` of a midpoint round up.
    """
    return F.round(as_column(metric) + MIDPOINT_TOLERANCE, METRIC_DECIMALS)


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point error so that mathematically equal values compare equal."""
    value = as_column(value)
    scale = 10.0**SIGNIFICANT_DECIMALS
    # Avoid Spark's `round`, which converts through a decimal string and is many times slower.
    scaled = F.abs(value) * scale
    return F.when(
        scaled < 2.0**52, F.signum(value) * F.floor(scaled + 0.5) / scale
    ).otherwise(value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))
