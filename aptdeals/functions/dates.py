"""Calendar helpers: deal dates from text parts and month arithmetic.

Months are handled as a single integer index, year * 12 + month - 1, so
ranges and offsets are integer sequences and formatting happens once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(year: Column, month2: Column, day2: Column) -> Column:
    """The date year-month-day when it exists on the calendar with year 1 to
    9999, else null. month2 and day2 are padded text; anything but two
    digits naming a real month and day gives null (00, 32, 31 June,
    29 February of a common year). Strict pattern parsing, so it never
    throws under ANSI mode and references each part only once or twice."""
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month2, day2)
    return F.when(year.between(1, 9999), F.try_to_date(text, "yyyy-MM-dd"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """year * 12 + month - 1 for an int year and a numeric month."""
    return _col(year).cast("int") * 12 + _col(month).cast("int") - 1


def ymd_to_month_index(ymd: Column | str) -> Column:
    """Month index of 'YYYYMM' text; null unless six digits with month 01-12."""
    t = _col(ymd)
    ok = t.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$") & (F.substring(t, 1, 4).cast("int") >= 1)
    return F.when(ok, F.substring(t, 1, 4).cast("int") * 12 + F.substring(t, 5, 2).cast("int") - 1)


def month_index_to_ymd(idx: Column | str) -> Column:
    """'YYYYMM' text of a month index."""
    i = _col(idx)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def date_month_index(d: Column | str) -> Column:
    """Month index of a date."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1
