"""Rounding and exact arithmetic.

A rounded value can be represented as a fixed-point integer. Sums of these integers are exact in a
double, so they do not depend on the order in which tasks aggregate them.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    nullifzero,
    rint,
    try_divide,
    when,
)

# Fits any bigint, and Spark widens the precision of its sum enough to prevent overflow.
WIDE_INTEGER_TYPE = "decimal(20,0)"


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would treat NaN as greater than every number."""
    return when(F.abs(value) < math.inf, value)


def to_fixed_point(value: Column, scale: int) -> Column:
    """Convert to fixed point with `scale` decimal places, rounding half to even."""
    return rint(value * 10.0**scale)


def from_fixed_point(fixed_point: Column, scale: int) -> Column:
    """Invert `to_fixed_point`. Adding zero normalizes -0.0 to 0.0."""
    return fixed_point / 10.0**scale + 0.0


def round_half_even(value: Column, scale: int) -> Column:
    """Round as NumPy and pandas do. Spark's `round` and `bround` use the decimal representation and can differ."""
    return from_fixed_point(to_fixed_point(value, scale), scale)


def percent_change(value: Column, base: Column) -> Column:
    """Return the unrounded percent change from `base`, or null if `base` is zero."""
    return (try_divide(value, base) - 1) * 100


def exact_sum(values: Column) -> Column:
    """Aggregate bigints to their exact sum, returning null on overflow instead of failing the job."""
    return F.sum(values.cast(WIDE_INTEGER_TYPE)).try_cast("bigint")


def truncated_mean(values: Column) -> Column:
    """Aggregate bigints to their exact mean, truncated toward zero."""
    return call_function(
        "div", F.sum(values.cast(WIDE_INTEGER_TYPE)), nullifzero(count(values))
    )


def in_millions(whole: Column) -> Column:
    """Convert a bigint to millions with two decimals, rounding half away from zero."""
    return F.round(whole.cast(WIDE_INTEGER_TYPE), -4).cast("double") / 1e6
