"""Text normalization applied to raw item values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that count as white space when stripping names and prices:
# the Unicode white space set plus the ASCII separators U+001C-U+001F,
# which is exactly what a Python str.strip() removes.
WHITESPACE_CODEPOINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE = "".join(map(chr, WHITESPACE_CODEPOINTS))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, no-break spaces
    included); inner spaces, case and Unicode form are kept."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def decomma(c: Column | str) -> Column:
    """Drop every comma, as in '150,000' -> '150000'."""
    return F.translate(_col(c), ",", "")


def zfill2(c: Column | str) -> Column:
    """Left-pad with '0' to two characters; longer text is kept whole
    (plain lpad would cut '123' to '12')."""
    c = _col(c)
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def blank_if_null(c: Column | str) -> Column:
    """Null becomes the empty string, the store's sentinel for missing text."""
    return F.coalesce(_col(c), F.lit(""))
