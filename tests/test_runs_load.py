"""Backfill and refresh loads against plain-Python parsing of the responses
followed by the reference merge SQL on DuckDB."""

from datetime import timedelta

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from aptdeals import jobs
from aptdeals.plans.loads import load_sql
from tests import brute_responses as brute
from tests.sqlcheck import assert_same_rows, rows_of, spark_rows

TS = "2027-01-01 00:00:00"


def _merged(data_dir, responses):
    """trade_store after loading the items of `responses` in order of run,
    response and item position."""
    items = []
    for r in sorted(responses, key=lambda r: (r["run_id"], r["response_id"])):
        c = brute.classify(r)
        if c[0] != "accepted":
            continue
        for i, it in enumerate(c[2], 1):
            d = brute.item_row(it)
            items.append({"batch_id": r["run_id"], "lawd_cd": r["lawd_cd"], **d})
    frame = pd.DataFrame(items, columns=["batch_id", "lawd_cd"] + [n for n, _ in brute.TAGS])
    frame.insert(0, "src_seq", range(1, len(frame) + 1))
    for c in ["buyer_gbn", "seller_gbn", "apt_seq", "cno", "srg_mode"]:
        frame[c] = None
    frame["landed_at"] = pd.NaT
    con = duckdb.connect()
    con.register("raw_frame", frame)
    con.execute(
        "CREATE TABLE raw_trades AS SELECT src_seq, batch_id, CAST(landed_at AS TIMESTAMP) AS landed_at, lawd_cd,"
        " apt_name, price, build_year, deal_year, deal_month, deal_day, area, dong, floor, req_gbn,"
        " estate_agent_sgg_nm, CAST(buyer_gbn AS VARCHAR) AS buyer_gbn, CAST(seller_gbn AS VARCHAR) AS seller_gbn,"
        " CAST(apt_seq AS VARCHAR) AS apt_seq, CAST(cno AS VARCHAR) AS cno, CAST(srg_mode AS VARCHAR) AS srg_mode"
        " FROM raw_frame"
    )
    con.execute(f"CREATE VIEW trade_store AS SELECT * FROM read_parquet('{data_dir}/trade_store.parquet')")
    return rows_of(con.execute(load_sql("TRUE", TS)).fetchall())


def test_backfill_trades(spark, sf001):
    runs = pq.read_table(f"{sf001}/fetch_runs.parquet").to_pylist()
    run = max(r["run_id"] for r in runs if r["run_kind"] == "backfill" and r["status"] == "success")
    responses = [r for r in brute.load(sf001) if r["run_id"] == run]
    assert_same_rows(spark_rows(jobs.backfill_trades(spark, sf001)), _merged(sf001, responses))


def test_incremental_refresh(spark, sf001):
    runs = pq.read_table(f"{sf001}/fetch_runs.parquet").to_pylist()
    as_of = max(r["started_at"] for r in runs if r["run_kind"] == "refresh")
    back = as_of - timedelta(days=30)
    months = set()
    m = back.year * 12 + back.month - 1
    while m <= as_of.year * 12 + as_of.month - 1:
        months.add(f"{m // 12:04d}{m % 12 + 1:02d}")
        m += 1
    latest = {}
    for r in brute.load(sf001):
        if r["lawd_cd"] in jobs.REFRESH_DISTRICTS and r["deal_ymd"] in months and r["fetched_at"] <= as_of:
            if brute.classify(r)[0] == "accepted":
                u = (r["lawd_cd"], r["deal_ymd"])
                if u not in latest or (r["fetched_at"], r["response_id"]) > (
                    latest[u]["fetched_at"], latest[u]["response_id"]
                ):
                    latest[u] = r
    assert_same_rows(spark_rows(jobs.incremental_refresh(spark, sf001)), _merged(sf001, list(latest.values())))
