"""Rounding, ranks and other arithmetic shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away_from_zero(value: Column, decimal_places: int) -> Column:
    """Scale a double, round half away from zero and scale back.

    This rounds the binary value, as most SQL engines do, so 23/40 gives 0.57. Spark's built-in
    ``round(x, 2)`` rounds the shortest decimal representation instead and gives 0.58.
    """
    scale = 10**decimal_places
    return F.round(value * scale) / scale


def nearest_rank(count: Column, percentile: int) -> Column:
    """Return a percentile's 1-based rank among ``count`` values, using exact integer arithmetic."""
    return F.call_function("div", count * percentile + 99, F.lit(100))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))
