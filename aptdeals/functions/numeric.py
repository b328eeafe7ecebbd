"""Strict number parsing with sentinel fallbacks.

Only plain decimal or exponent text is a number: an optional sign, digits with
an optional point, and an optional exponent, after outer white space is
removed. 'NaN', 'inf', hex, suffixed text such as '12d', '' and values that
overflow are unparseable. Spark's own cast would accept several of those, and
'NaN' > 0 is true in Spark, so the text is checked first.

Each helper references its input as few times as possible: these expressions
get inlined into pushed-down filters, and every extra reference repeats the
whole parse in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aptdeals.functions.text import strip_ws

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double(c: Column | str) -> Column:
    """The double of plain number text (outer white space ignored), else
    null; may be infinite when the text overflows."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_double(c: Column | str) -> Column:
    """The parsed double, or null when the text is not a finite plain number.
    NaN compares above every number in Spark, so one comparison drops NaN
    and both infinities."""
    d = plain_double(c)
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def to_int_or_zero(c: Column | str) -> Column:
    """Parsed value truncated toward zero (12.7 -> 12, -1.5 -> -1); 0 when
    unparseable or outside the int range. A double-to-int try_cast truncates
    toward zero and is null on overflow, NaN or infinity."""
    return F.coalesce(plain_double(c).try_cast("int"), F.lit(0))


def to_double_or_zero(c: Column | str) -> Column:
    """Parsed double, 0.0 when unparseable."""
    return F.coalesce(parse_double(c), F.lit(0.0))
