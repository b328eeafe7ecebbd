"""Column expressions against plain-Python definitions on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aptdeals.functions import calendar_date, strip_ws, to_double_or_zero, to_int_or_zero, zfill2
from aptdeals.functions.text import WHITESPACE

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_double(s):
    t = (s or "").strip()
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_int(s):
    v = py_double(s)
    if v is None:
        return 0
    t = math.trunc(v)
    return t if -(2**31) <= t <= 2**31 - 1 else 0


def py_zfill(s):
    return s.rjust(2, "0")


pieces = st.sampled_from(
    ["", " ", "\t", "　", "\xa0", "\x1c", "-", "+", ".", "e", "E", "0", "1", "7", "12", "2017", "2017.0",
     "12.7", "-1.5", "1e3", "1e400", "NaN", "inf", "12d", "0x1A", ",", "99999999999", "３"]
)
texts = st.lists(pieces, min_size=0, max_size=5).map("".join)


def test_whitespace_set_is_pythons():
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_numbers_strip_and_padding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", to_int_or_zero("s").alias("i"), to_double_or_zero("s").alias("d"), strip_ws("s").alias("t"),
        zfill2("s").alias("z"),
    ).collect()
    for r in rows:
        assert r.i == py_int(r.s), r.s
        assert r.d == (py_double(r.s) or 0.0), r.s
        assert r.t == r.s.strip(), r.s
        assert r.z == py_zfill(r.s), r.s


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 10002), st.sampled_from(["00", "01", "02", "06", "12", "13", "1", "123"]),
                          st.sampled_from(["00", "01", "28", "29", "30", "31", "32", "5"])), min_size=1, max_size=30))
def test_calendar_date(spark, parts):
    import datetime as dt

    df = spark.createDataFrame(parts, "y int, m string, d string")
    for r in df.select("y", "m", "d", calendar_date(F.col("y"), F.col("m"), F.col("d")).alias("x")).collect():
        try:
            want = dt.date(r.y, int(r.m), int(r.d)) if len(r.m) == 2 and len(r.d) == 2 else None
        except ValueError:
            want = None
        assert r.x == want, (r.y, r.m, r.d)
