"""The bounded exact median against numpy on groups with ties, even and odd
sizes, and one group far larger than the others."""

import numpy as np
from pyspark.sql import functions as F

from aptdeals.operators.quantiles import exact_median


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    hot = rng.integers(0, 5000, 60001)  # a hot group with many ties, odd size
    rows += [("hot", float(v)) for v in hot]
    rows += [("even", float(v)) for v in [1, 2, 3, 10]]
    rows += [("one", 5.5)]
    rows += [("ties", 7.0)] * 9 + [("ties", 1.0)]
    wide = rng.normal(3000, 500, 20000)  # distinct doubles, even size
    rows += [("wide", float(v)) for v in wide]
    rows += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {g: float(np.median([v for k, v in rows if k == g and v is not None])) for g in {k for k, _ in rows}}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == want[g], g


def test_exact_median_of_an_expression(spark):
    df = spark.createDataFrame([(1, 10), (1, 30), (1, 20), (2, 5)], "k int, x int")
    got = {r.k: r.m for r in exact_median(df, ["k"], F.col("x") * 2, "m").collect()}
    assert got == {1: 40.0, 2: 10.0}
