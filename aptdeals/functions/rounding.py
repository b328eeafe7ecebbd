"""Rounding rules of the marts.

Mart values round half away from zero after scaling in double precision:
x * 10**n is rounded to an integer and divided by 10**n. Rounding the double
directly would round its decimal text instead and disagrees on prices such as
100750 (10.07, not 10.08).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, n: int) -> Column:
    """Round a double to n decimals, half away from zero, scaling first."""
    if n == 0:
        return F.round(x, 0)
    scale = float(10**n)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def round_half_even_ratio(total: str, count: str) -> Column:
    """total / count rounded half to even to an integer, exact on longs so
    the result does not depend on summation order. `total` and `count` name
    non-negative long columns; count > 0."""
    q = F.expr(f"{total} div {count}")
    r = F.expr(f"{total} % {count}")
    twice = r * 2
    up = (twice > F.col(count)) | ((twice == F.col(count)) & (q % 2 == 1))
    return F.when(up, q + 1).otherwise(q)
