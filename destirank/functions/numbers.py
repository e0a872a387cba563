"""Fixed-point sums of doubles that are independent of row order.

Each value is rounded to six decimal places and split into an integer part and millionths. Both are summed as
64-bit integers, which is exact, faster than a decimal accumulator, and safe to persist and update incrementally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 1_000_000


def zero_if_missing(value: Column | str) -> Column:
    """Replace null and NaN with 0 in a double column."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fractional part of a double."""
    return value - value % 1


def split_fixed_point(value: Column | str) -> tuple[Column, Column]:
    """Split a double into its integer part and millionths. Both are 0 for null and NaN."""
    number = zero_if_missing(value)
    integer_part = number.cast("bigint")
    millionths = (number.cast("decimal(25,6)") - integer_part) * _MILLION
    return integer_part, F.when(number == integer_part, 0).otherwise(
        millionths.cast("bigint")
    )


def combine_and_truncate(integer_part: Column, millionths: Column) -> Column:
    """Recombine the summed fixed-point parts and truncate toward zero."""
    total = integer_part + millionths.cast("decimal(19,0)") / _MILLION
    return F.when(millionths == 0, integer_part).otherwise(total.cast("bigint"))


def truncated_sum(value: Column | str) -> Column:
    """Return an aggregate that sums exactly at six decimal places, then truncates the total."""
    integer_part, millionths = split_fixed_point(value)
    return combine_and_truncate(F.sum(integer_part), F.sum(millionths))
