"""Column expressions: text normalization, strict number parsing, dates,
rounding and district labels. Every function returns a Column built from
Spark built-ins, so it stays inside whole-stage code generation."""

from aptdeals.functions.text import strip_ws, zfill2, decomma, blank_if_null
from aptdeals.functions.numeric import parse_double, to_int_or_zero, to_double_or_zero
from aptdeals.functions.rounding import round_half_away, round_half_even_ratio
from aptdeals.functions.dates import (
    calendar_date,
    month_index,
    month_index_to_ymd,
    ymd_to_month_index,
)
from aptdeals.functions.districts import DISTRICT_NAMES, district_name, codes_for_names

__all__ = [
    "strip_ws",
    "zfill2",
    "decomma",
    "blank_if_null",
    "parse_double",
    "to_int_or_zero",
    "to_double_or_zero",
    "round_half_away",
    "round_half_even_ratio",
    "calendar_date",
    "month_index",
    "month_index_to_ymd",
    "ymd_to_month_index",
    "DISTRICT_NAMES",
    "district_name",
    "codes_for_names",
]
