"""Numeric helpers that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null input. NaN gives false, as Spark sorts it above infinity."""
    return F.abs(_as_double(value)) < math.inf


def finite(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(value), _as_double(value))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to three decimals, or null if ``total`` is 0."""
    return F.round(F.try_divide(part * 100.0, total), 3)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format the number to ``decimals`` places, rounded half up, without thousands separators."""
    return F.when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", F.round(value, decimals))
    )


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
