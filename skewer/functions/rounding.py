"""Exact rounding of means.

Rounding a floating-point mean can land on the wrong side of a tie
(1.015 is stored as 1.01499...). For integer sums the mean is rounded from
the exact quotient and remainder instead, so the result does not depend on
summation order or on binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_even(total: Column, count: Column, decimals: int = 2) -> Column:
    """``total / count`` rounded half to even to ``decimals`` places, as a double.

    ``total`` must be an integral sum and ``count`` a positive count. The
    arithmetic runs in decimal(38, 0), which cannot overflow for sums of
    64-bit coordinates.
    """
    scale = 10 ** decimals
    num = total.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    den = count.cast("decimal(38,0)")
    # The decimal quotient is rounded to a few places, so its floor can be one
    # too high just below an integer; the remainder check corrects that.
    q = F.floor(num / den)
    q = F.when(num - q * den < 0, q - 1).otherwise(q)
    r = num - q * den
    twice = r * 2
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return rounded.cast("double") / F.lit(float(scale))
