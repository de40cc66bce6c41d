"""Exact rounding of integer ratios.

Means over a group are ratios ``num / den`` of exact integer sums.  Rounding
them in floating point can land on the wrong side of a ``.xx5`` tie; these
helpers round the ratio itself, in 64-bit integer arithmetic, so batch,
streaming and SQL checks agree to the last digit.  ``den`` must be positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    # a >= 0, b > 0: exact integral quotient.
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer, halves away from zero."""
    mag = F.abs(num)
    q = _floor_div(mag * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def ratio_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer, halves to the even neighbour."""
    mag = F.abs(num)
    q = _floor_div(mag, den)
    twice_rem = F.pmod(mag, den) * 2
    bump = (twice_rem > den) | ((twice_rem == den) & (F.pmod(q, F.lit(2)) == 1))
    r = q + F.when(bump, 1).otherwise(0)
    return F.when(num < 0, -r).otherwise(r)


def hundredths_to_decimal(hundredths: Column, precision: int) -> Column:
    """An integer count of hundredths as ``decimal(precision, 2)``; null when it does not fit."""
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).try_cast(f"decimal({precision},2)")
