"""Numeric cleaning, safe division, and aggregates that are exact for constant input."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an `array<double>` literal from a single string to avoid one JVM call per element."""
    text = ",".join(repr(float(value)) for value in values)
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<double>")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-inf with null. Spark orders NaN above inf, so one comparison suffices."""
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.when(~F.isnan(value), value)


def non_negative(value: Column) -> Column:
    """Replace negative values with null."""
    return F.when(value >= 0, value)


def truncate(value: Column) -> Column:
    """Truncate toward zero, preserving the double type."""
    return value - value % 1


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def all_equal(value: Column) -> Column:
    """Check whether all non-null values in a group are equal; null if there are none."""
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Compute the group mean, avoiding floating-point error when all values are equal."""
    return F.when(all_equal(value), F.min(value).cast("double")).otherwise(F.avg(value))


def stable_dispersion(agg_func: Callable[[Column], Column], value: Column) -> Column:
    """Apply a variance or deviation aggregate; where defined, constant input gives exactly 0."""
    estimate = agg_func(value)
    return F.when(estimate.isNotNull() & all_equal(value), 0.0).otherwise(estimate)
