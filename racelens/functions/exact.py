"""Exact sums and means.

Speeds and accuracies are summed as exact integers, so a mean does not depend on
partitioning or row order and equal means compare equal. Values count in integer
millionths; whole multiples of 10^9 and digits below a millionth, which nearly no
value has, are summed on their own. The total is turned into a double at the end.

A value that is not a finite number, or is 10^24 or more, counts as not measured,
like null: see :func:`measured`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

UNITS = 1_000_000
UNIT = DecimalType(20, 0)
TOTAL = DecimalType(38, 0)
#: From here on, a value has a part counted in whole multiples of this number.
LARGE = 1e9
#: Totals of larger values would not fit.
LIMIT = 1e24


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measured(c: str | Column) -> Column:
    """The value, or null where it is NaN, infinite or beyond :data:`LIMIT`."""
    return F.when(F.abs(col_(c)) < LIMIT, col_(c))


def _below_large(x: Column) -> Column:
    return F.when(F.abs(x) < LARGE, x).otherwise(measured(x) % LARGE)


def units_long(c: str | Column) -> Column:
    """The value in integer millionths, ``rint(x * 10^6)``, without its whole multiples of
    10^9 (:func:`large_long`). Null where it is not measured."""
    return F.rint(_below_large(col_(c)) * float(UNITS)).cast("long")


def large_long(c: str | Column) -> Column:
    """The whole multiples of 10^9 in the value: 0 for all but huge ones."""
    x = col_(c)
    return F.when(F.abs(x) < LARGE, F.lit(0).cast("long")).otherwise(F.rint((measured(x) - measured(x) % LARGE) / LARGE).cast("long"))


def joined_units(units_total: Column, large_total: Column) -> Column:
    """One total in millionths from the totals of :func:`units_long` and :func:`large_long`."""
    return units_total.cast(TOTAL) + large_total.cast(TOTAL) * F.lit(int(LARGE) * UNITS).cast(DecimalType(16, 0))


def units(c: str | Column) -> Column:
    """The whole value in integer millionths, as a decimal that totals cannot overflow."""
    return F.when(F.abs(col_(c)) < LARGE, units_long(c).cast(TOTAL)).otherwise(joined_units(units_long(c), large_long(c)).cast(TOTAL))


def exact_mean(c: str | Column, times: str | Column | None = None) -> Column:
    """Aggregate: mean of the measured values, null when there are none.

    ``times`` may say how often each value counts.
    """
    x = col_(c)
    often = (lambda v: v.cast(UNIT)) if times is None else (lambda v: v.cast(UNIT) * col_(times).cast(UNIT))
    count = F.count(measured(x)) if times is None else F.sum(F.when(measured(x).isNotNull(), col_(times)))
    n = count.cast("double")
    # What the millionths leave out: nothing for nearly all values.
    left = measured(x) - units_long(x) / float(UNITS)
    rest = F.sum(F.when(left != 0, left if times is None else left * col_(times)))
    total = F.sum(often(units_long(x))).cast("double")
    return F.when(rest.isNull(), F.try_divide(total, n * float(UNITS))).otherwise(F.try_divide(total / float(UNITS) + rest, n))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double half to even on the scaled binary value.

    ``rint(x * 10^p) / 10^p``: 0.125 gives 0.12 and 1.015 gives 1.01.
    """
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, null on a zero or null denominator."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
