"""Exact rounding.

Rounding a double that only approximates a decimal value gives wrong answers at
ties (1.015 is stored just below 1.015). This helper rounds the exact ratio of two
integers with long arithmetic, half to even, and only then turns the result into a
double, so each value is the double nearest to the correctly rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_ratio(numerator: Column, denominator: Column, places: int, numerator_scale: int = 0) -> Column:
    """Round ``numerator / 10**numerator_scale / denominator`` half to even to ``places``
    decimals and return a double. ``numerator`` and ``denominator`` are integral
    (for money, pass the sum in cents with ``numerator_scale=2``); the result is null
    when the denominator is null or 0."""
    shift = places - numerator_scale
    num = numerator.cast("long")
    den = denominator.cast("long")
    if shift >= 0:
        num = num * F.lit(10 ** shift)
    else:
        den = den * F.lit(10 ** (-shift))
    rem = F.pmod(num, den)
    quo = ((num - rem).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    twice = rem * F.lit(2)
    up = (twice > den) | ((twice == den) & (F.pmod(quo, F.lit(2)) == 1))
    units = F.when(up, quo + F.lit(1)).otherwise(quo)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        units.cast("double") / F.lit(float(10 ** places))
    )
