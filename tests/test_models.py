"""Model and graph jobs against brute-force versions and held-out accuracy."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aptdeals import jobs
from aptdeals.operators import marts, models
from tests.sqlcheck import assert_same_rows, duck, rows_of, spark_rows


def _strip(s):
    return (s or "").strip()


def test_complex_identity_matches_union_find(spark, sf001):
    rows = pq.read_table(f"{sf001}/raw_trades.parquet", columns=["lawd_cd", "apt_name", "apt_seq"]).to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names = set()
    for r in rows:
        if r["apt_seq"]:
            n, c = ("n", r["lawd_cd"], _strip(r["apt_name"])), ("c", r["lawd_cd"], r["apt_seq"])
            names.add(n)
            parent[find(n)] = find(c)
    groups = defaultdict(list)
    for n in names:
        groups[find(n)].append(n[2])
    expected = [(n[1], n[2], min(groups[find(n)])) for n in names]
    assert_same_rows(spark_rows(jobs.complex_identity_resolution(spark, sf001)), rows_of(expected))


def test_complex_identity_links_through_codes(spark):
    # Made-up spellings: A and B share code 1, B and C share code 2.
    raw = spark.createDataFrame(
        [("1", "A ", "s1"), ("1", "B", "s1"), ("1", "B", "s2"), ("1", "C", "s2"), ("1", "D", "s3"), ("2", "A", "s1"),
         ("1", "E", None), ("1", "F", "")],
        "lawd_cd string, apt_name string, apt_seq string",
    )
    got = {(r.lawd_cd, r.apt_name): r.complex_id for r in models.complex_identity_resolution(raw).collect()}
    assert got == {("1", "A"): "A", ("1", "B"): "A", ("1", "C"): "A", ("1", "D"): "D", ("2", "A"): "A"}


def test_repeat_sales_index_matches_least_squares(spark, sf001):
    con = duck(sf001)
    d = con.execute(f"SELECT * FROM ({marts.DETAIL_SQL})").fetchdf()
    d["midx"] = d.deal_year * 12 + d.deal_month.astype(int) - 1
    d = d.sort_values(["lawd_cd", "apt_name", "area", "floor", "deal_date", "price"])
    pairs = defaultdict(list)
    for _, g in d.groupby(["lawd_cd", "apt_name", "area", "floor"], sort=False):
        prev = None
        for r in g.itertuples():
            if prev is not None and prev.midx != r.midx:
                pairs[r.sgg_nm].append((prev.midx, r.midx, np.log(r.price / prev.price)))
            prev = r
    expected = []
    for sgg, ps in pairs.items():
        months = sorted({m for p in ps for m in p[:2]})
        first = months[0]
        adj = defaultdict(set)
        for a, b, _ in ps:
            adj[a].add(b)
            adj[b].add(a)
        comp, stack = {first}, [first]
        while stack:
            for n in adj[stack.pop()]:
                if n not in comp:
                    comp.add(n)
                    stack.append(n)
        free = sorted(comp - {first})
        col = {m: i for i, m in enumerate(free)}
        x = np.zeros((len(ps), len(free)))
        y = np.zeros(len(ps))
        keep = []
        for k, (a, b, r) in enumerate(ps):
            if a in comp:
                keep.append(k)
                if b in col:
                    x[k, col[b]] += 1
                if a in col:
                    x[k, col[a]] -= 1
                y[k] = r
        sol = np.linalg.lstsq(x[keep], y[keep], rcond=None)[0] if free else []
        later = defaultdict(int)
        for a, b, _ in ps:
            later[b] += 1
        for m in [first] + free:
            b = 0.0 if m == first else sol[col[m]]
            expected.append((sgg, m // 12, f"{m % 12 + 1:02d}", round(100 * np.exp(b), 6), later[m]))
    got = [(r[0], r[1], r[2], round(r[3], 6), r[4]) for r in jobs.repeat_sales_index(spark, sf001).collect()]
    assert_same_rows(got, rows_of(expected))


def test_hedonic_model_predicts_later_trades(spark, sf001):
    pred = jobs.hedonic_price_model(spark, sf001)
    con = duck(sf001)
    n_later = con.execute(f"SELECT count(*) FROM ({marts.DETAIL_SQL}) WHERE deal_date >= DATE '2025-01-01'").fetchone()[0]
    stats = pred.select(
        F.count(F.lit(1)).alias("n"),
        F.min("predicted_price").alias("lo"),
        F.median(F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")).alias("mape"),
    ).first()
    assert stats.n == n_later and stats.lo > 0 and stats.mape <= 0.15


def test_price_anomaly_flags_the_odd_trade(spark):
    # Made-up trades: ten ordinary sales and one at five times the usual price.
    rows = [("11110", "X", 84.0, i, f"2026-01-{i + 1:02d}", 100000 + 700 * (i % 4)) for i in range(10)]
    rows += [("11110", "X", 84.0, 20, "2026-01-20", 500000)]
    detail = spark.createDataFrame(rows, "lawd_cd string, apt_name string, area double, floor int, d string, price int")
    detail = detail.select(
        "*", F.to_date("d").alias("deal_date"), F.lit(2026).alias("deal_year"), F.lit("01").alias("deal_month")
    )
    flagged = models.price_anomaly_model(detail).collect()
    assert [(r.floor, r.price) for r in flagged] == [(20, 500000)]
    assert flagged[0].score > 3.5


def test_hedonic_model_prices_a_complex_without_earlier_trades_by_its_district(spark):
    # Made-up trades: complexes X and Y of one district sell at 1,000 and 4,000 per square metre; Z is new.
    rows = [(name, area, f"2024-0{m}-01", int(area * unit)) for name, unit in (("X", 1000), ("Y", 4000)) for area, m in ((50.0, 1), (80.0, 2), (60.0, 3), (90.0, 4))]
    rows += [("X", 70.0, "2025-01-01", 1), ("Z", 70.0, "2025-01-01", 1)]
    detail = spark.createDataFrame(rows, "apt_name string, area double, d string, price int").select(
        "apt_name", "area", "price", F.lit("11110").alias("lawd_cd"), F.lit("Jongno").alias("sgg_nm"), F.lit(5).alias("floor"),
        F.to_date("d").alias("deal_date"), F.year(F.to_date("d")).alias("deal_year"), F.substring("d", 6, 2).alias("deal_month"), F.lit(0).alias("build_year"),
    )
    found = {r.apt_name: r.predicted_price for r in models.hedonic_price_model(detail).collect()}
    assert abs(found["X"] / 70_000 - 1) < 0.05 and abs(found["Z"] / 140_000 - 1) < 0.05
