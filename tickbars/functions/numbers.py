"""Numeric expressions that handle edge cases such as NaN, infinity and division by zero."""

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, rint, signum, when
from pyspark.sql.types import DecimalType

from tickbars.functions import as_column


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def is_positive(value: Column | str) -> Column:
    """Return true for finite numbers greater than zero."""
    return (as_column(value) > 0) & (as_column(value) <= sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def change_pct(start: Column | str, end: Column | str) -> Column:
    """Return the percentage change from ``start`` to ``end``, or 0 if ``start`` is zero or null."""
    start, end = as_column(start), as_column(end)
    return when(start != 0, (end - start) / start * 100).otherwise(0.0)


def direction(start: Column | str, end: Column | str) -> Column:
    """Return ``up`` if ``end >= start``, otherwise ``down``."""
    return when(as_column(end) >= as_column(start), "up").otherwise("down")


def round_exact(value: Column | str, target_type: DecimalType) -> Column:
    """Round a double's exact binary value half to even; return null if it overflows the type.

    This matches Python and C: 2.675 is stored as 2.67499... and rounds to 2.67. Spark's ``round``
    and ``bround`` use the shortest decimal representation instead and return 2.68.

    Scaling the fraction in one step would cause double rounding. When it is split into a float and
    a remainder, both parts scale exactly (up to 10 decimal places), so the sign of ``offset``
    determines which side of the midpoint the value is on.
    """
    if (
        not 1 <= target_type.scale <= 10
        or target_type.precision - target_type.scale > 18
    ):
        raise ValueError(
            f"{target_type} must have 1 to 10 places and at most 18 digits before them"
        )
    value = as_column(value)
    scale_factor = 10.0**target_type.scale
    integer_part = value.try_cast("long")
    fraction = value - integer_part
    high_part = fraction.cast("float").cast("double")
    midpoint = floor(fraction * scale_factor) + 0.5
    offset = (high_part * scale_factor - midpoint) + (
        fraction - high_part
    ) * scale_factor
    scaled_fraction = rint(midpoint + signum(offset) * 0.25).cast("long")
    return (
        integer_part + scaled_fraction * lit(Decimal(1).scaleb(-target_type.scale))
    ).try_cast(target_type)
