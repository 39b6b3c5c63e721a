"""Numeric expressions that safely handle NaN, infinity and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    get,
    lit,
    nanvl,
    rint,
    shiftright,
    stddev_samp,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (value > 0) & is_finite(value)


def is_whole(value: Column) -> Column:
    return value == rint(value)


def is_probability(value: Column) -> Column:
    return value.between(0.0, 1.0)


def violates_rule(rule: Column) -> Column:
    """Return true if the rule evaluates to false or null."""
    return ~rule.eqNullSafe(True)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def has_variation(value: Column) -> Column:
    """Check whether a group's values differ. Variance merged across partitions can be nonzero for equal values."""
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Return a group's sample standard deviation: exactly 0 for equal values, null for fewer than two."""
    return when(has_variation(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def quantize(value: Column, decimals: int) -> Column:
    """Round so that values differing only by floating-point error compare equal; much cheaper than `round`."""
    scale = 10.0**decimals
    return when(
        F.abs(value) < 2.0**53 / scale, rint(value * scale) / scale
    ).otherwise(value)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty. Even lengths average the two middle values."""
    size = F.size(values)
    return (
        get(values, shiftright(size - 1, 1)) / 2 + get(values, shiftright(size, 1)) / 2
    )
