"""Queries without reference SQL, checked against brute-force Python over
the same tables, sketch error bounds, or exact round trips."""

import bisect
import os
from collections import defaultdict

import pyarrow.parquet as pq

from aptdeals import jobs
from aptdeals.operators import marts
from aptdeals.operators import sqltext as q
from aptdeals.schemas import KEY, MUTABLE, STORE_COLUMNS
from tests import brute_responses as brute
from tests.sqlcheck import assert_same_rows, duck, rows_of, spark_rows


def _rank_ok(sorted_vals, value, quantile, bound=0.01):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    if lo == hi:
        return False
    target = quantile * n
    return lo - bound * n <= target <= hi + bound * n


def test_approx_price_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    prices = defaultdict(list)
    for sgg, p in con.execute(f"SELECT sgg_nm, price FROM ({marts.DETAIL_SQL})").fetchall():
        prices[sgg].append(p)
    rows = jobs.approx_price_quantiles(spark, sf001).collect()
    assert {r.sgg_nm for r in rows} == set(prices)
    for r in rows:
        vals = sorted(prices[r.sgg_nm])
        assert r.trades == len(vals)
        for qv, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], [r.q10, r.q25, r.q50, r.q75, r.q90]):
            assert _rank_ok(vals, v, qv), (r.sgg_nm, qv, v)


def test_approx_distinct_complexes_error(spark, sf001):
    con = duck(sf001)
    exact = {
        (s, y): (n, c)
        for s, y, n, c in con.execute(
            f"SELECT sgg_nm, deal_year, count(*), count(DISTINCT apt_name) FROM ({marts.DETAIL_SQL}) GROUP BY ALL"
        ).fetchall()
    }
    rows = jobs.approx_distinct_complexes(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, c = exact[(r.sgg_nm, r.deal_year)]
        assert r.trades == n
        assert abs(r.complexes - c) <= max(1, 0.05 * c)


def test_reporting_lag_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    lags = defaultdict(list)
    sql = f"""SELECT lawd_cd, date_diff('day', deal_date, CAST(min(landed_at) AS DATE))
              FROM ({q.CLEAN_RAW}) WHERE deal_date IS NOT NULL
              GROUP BY lawd_cd, apt_name, area, floor, deal_date, price"""
    for code, lag in con.execute(sql).fetchall():
        lags[code].append(lag)
    rows = jobs.reporting_lag_quantiles(spark, sf001).collect()
    assert {r.lawd_cd for r in rows} == set(lags)
    for r in rows:
        vals = sorted(lags[r.lawd_cd])
        assert r.keys == len(vals)
        for qv, v in zip([0.5, 0.9, 0.99], [r.p50, r.p90, r.p99]):
            assert _rank_ok(vals, v, qv), (r.lawd_cd, qv, v)


def test_load_delta_report_replays_batches(spark, sf001):
    con = duck(sf001)
    cleaned = con.execute(f"SELECT * FROM ({q.CLEAN_RAW_DISTINCT}) ORDER BY src_seq").fetchdf()
    state = {}
    for r in con.execute(f"SELECT {', '.join(KEY + MUTABLE)} FROM trade_store").fetchall():
        state[tuple(r[:6])] = tuple(r[6:])
    order = cleaned.groupby("batch_id")["src_seq"].min().sort_values()
    expected = []
    for batch in order.index:
        rows = cleaned[cleaned.batch_id == batch].sort_values("src_seq")
        rejected = int(rows.deal_date.isna().sum())
        before = {}
        inserted = set()
        for r in rows[rows.deal_date.notna()].itertuples():
            k = (r.lawd_cd, r.apt_name, r.area, r.floor, r.deal_date.date(), r.price)
            if k not in state:
                inserted.add(k)
                state[k] = None
            elif k not in inserted and k not in before:
                before[k] = state[k]
            state[k] = tuple(getattr(r, c) for c in MUTABLE)
        updated = sum(1 for k, v in before.items() if state[k] != v)
        expected.append((int(batch), rejected, len(inserted), updated, len(before) - updated))
    got = spark_rows(jobs.load_delta_report(spark, sf001))
    assert_same_rows(got, rows_of(expected))


def test_run_audit_counts(spark, sf001):
    runs = pq.read_table(f"{sf001}/fetch_runs.parquet").to_pylist()
    raw = pq.read_table(f"{sf001}/raw_trades.parquet", columns=["src_seq", "batch_id"]).to_pylist()
    per = defaultdict(lambda: [0, 0, 0])
    for r in brute.load(sf001):
        c = brute.classify(r)
        p = per[r["run_id"]]
        p[0] += 1
        if c[0] == "accepted":
            p[1] += 1
            p[2] += len(c[2])
    landed = defaultdict(set)
    for r in raw:
        landed[r["batch_id"]].add(r["src_seq"])
    retried = {r["retry_of"] for r in runs if r["retry_of"] is not None}
    expected = [
        (r["run_id"], r["run_kind"], r["status"], *per[r["run_id"]], len(landed[r["run_id"]]), r["run_id"] in retried)
        for r in runs
    ]
    assert_same_rows(spark_rows(jobs.run_audit(spark, sf001)), rows_of(expected))


def test_land_raw_batch_numbers_items_in_order(spark, sf001):
    items = brute.parse_responses(sf001)
    items.sort(key=lambda t: (t[1], t[0], t[2]))
    expected = [(run, i, code, *fields) for i, (rid, run, pos, code, *fields) in enumerate(items, 1)]
    assert_same_rows(spark_rows(jobs.land_raw_batch(spark, sf001)), rows_of(expected))


def test_ensure_table_keeps_existing_rows(spark, sf001):
    got = jobs.ensure_table(spark, sf001)
    assert got.columns == STORE_COLUMNS
    con = duck(sf001)
    assert_same_rows(spark_rows(got), rows_of(con.execute("SELECT * FROM trade_store").fetchall()))


def test_ensure_table_creates_empty_partitioned_table(spark, tmp_path):
    from aptdeals.plans.store import TradeStore

    store = TradeStore(spark, str(tmp_path / "store"))
    assert store.ensure() is True
    assert store.ensure() is False
    assert store.read().count() == 0
    assert store.read().columns == STORE_COLUMNS
    assert os.path.isdir(tmp_path / "store")


def test_landing_a_batch_again_does_not_duplicate_it(spark, sf001):
    from aptdeals.plans import loads
    from aptdeals.session import fresh_folder
    from aptdeals.sources.tables import Tables

    items = loads.landed_items(Tables(spark, sf001).api_responses)
    landing = fresh_folder(spark, "landing")
    first = loads.land_batches(items, landing).count()
    again = loads.land_batches(items, landing).count()
    assert first == again == items.count()


def test_runs_without_matching_rows_leave_the_store_unchanged(spark, sf0001, tmp_path):
    import shutil

    from aptdeals import jobs as j

    # A copy of the smallest folder whose run log holds no runs at all.
    folder = tmp_path / "no-runs"
    folder.mkdir()
    for name in ["district_codes", "api_responses", "raw_trades", "trade_store"]:
        shutil.copy(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")
    spark.read.parquet(f"{sf0001}/fetch_runs.parquet").where("false").write.parquet(str(folder / "fetch_runs.parquet"))
    before = spark.read.parquet(f"{sf0001}/trade_store.parquet").count()
    assert j.incremental_refresh(spark, str(folder)).count() == before
    assert j.backfill_trades(spark, str(folder)).count() == before
