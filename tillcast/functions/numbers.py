"""Null-safe arithmetic that returns null instead of failing on missing or degenerate values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), value)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null in a floating-point column."""
    return F.when(F.abs(value) < math.inf, value)


def equals_flag(value: Column, expected: object) -> Column:
    """Return 1 if the value equals ``expected``, else 0, using null-safe equality."""
    return value.eqNullSafe(expected).cast("int")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def interpolate(lower: Column, upper: Column, fraction: Column | float) -> Column:
    """Linearly interpolate from ``lower`` to ``upper`` by ``fraction``."""
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array of non-null doubles, or null if it is empty."""
    size = F.size(values)
    lower, upper = (F.get(values, F.shiftright(end, 1)) for end in (size - 1, size))
    return lower * 0.5 + upper * 0.5


def pearson(a: Column, b: Column) -> Column:
    """Aggregate the Pearson correlation over non-null pairs; null if either side is constant."""
    both_present = a.isNotNull() & b.isNotNull()
    a = F.when(both_present, a)
    b = F.when(both_present, b)
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def poisson_probability(k: int, mean: float) -> float:
    """Return the Poisson probability of exactly ``k`` events for the given ``mean``."""
    return math.exp(-mean) * mean**k / math.factorial(k)
