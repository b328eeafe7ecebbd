"""The stored table following what the service last reported, in one go and as answers arrive."""

import random
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aptdeals import jobs
from aptdeals.operators.source_check import backfill_plan
from aptdeals.operators.valuation import complex_valuation
from aptdeals.plans import publish
from aptdeals.plans.loads import store_over
from aptdeals.plans.sync import sync_store
from aptdeals.schemas import API_RESPONSES, INSERT_ONLY, KEY, MUTABLE, STORE_COLUMNS, TRADE_STORE
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables
from tests import brute_responses as brute
from tests.sqlcheck import assert_matches_sql, assert_same_rows, duck, rows_of, spark_rows, sql_rows
from tests.test_history import _reported

_KEY = ", ".join(KEY)
_FIRST = [c for c in INSERT_ONLY if c != "created_at"]
# Items that count: for each district and month, the pages of the run that answered last.
SOURCE_SQL = f"""
u AS (SELECT lawd_cd, deal_ymd, arg_max(run_id, (fetched_at, response_id)) AS run_id,
             max_by(struct_pack(t := total), (fetched_at, response_id)).t AS total FROM answers GROUP BY ALL),
p AS (SELECT lawd_cd, deal_ymd, page, any_value(u.total) AS total, arg_max(response_id, (fetched_at, response_id)) AS response_id,
             arg_max(items, (fetched_at, response_id)) AS items
      FROM answers JOIN u USING (lawd_cd, deal_ymd, run_id) GROUP BY ALL),
s AS (SELECT i.* REPLACE ('' AS buyer_gbn, '' AS seller_gbn, '' AS apt_seq), p.deal_ymd
      FROM items i JOIN p ON i.batch_id = p.response_id),
k AS (SELECT {_KEY}, arg_min(struct_pack({", ".join(_FIRST)}), (landed_at, batch_id, src_seq)) AS f,
             arg_max(struct_pack({", ".join(MUTABLE)}), (landed_at, batch_id, src_seq)) AS l FROM s GROUP BY ALL)"""


def _inserted(c: str) -> str:
    """Column `c` of a sale that the table gets from the service."""
    return c if c in KEY else "TIMESTAMP '2027-01-01'" if c == "created_at" else f"l.{c}" if c in MUTABLE else f"f.{c}"


def _answers(data_dir) -> duckdb.DuckDBPyConnection:
    con = _reported(data_dir)
    rows = [{k: r[k] for k in ("response_id", "lawd_cd", "deal_ymd", "fetched_at")} | {"status": brute.classify(r)[0]} for r in brute.load(data_dir)]
    con.register("attempts", pd.DataFrame(rows))
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_store(spark, data_root, folder):
    sql = f"""
    WITH {SOURCE_SQL},
    w AS (SELECT lawd_cd, deal_ymd FROM p GROUP BY ALL HAVING coalesce(any_value(total) <= sum(items), true)),
    n AS (SELECT lawd_cd, deal_ymd FROM attempts GROUP BY ALL HAVING arg_max(status, (fetched_at, response_id)) = 'accepted'),
    gone AS (SELECT {_KEY} FROM (SELECT *, strftime(deal_date, '%Y%m') AS deal_ymd FROM trade_store) t
             SEMI JOIN w USING (lawd_cd, deal_ymd) SEMI JOIN n USING (lawd_cd, deal_ymd) ANTI JOIN s USING ({_KEY}))
    SELECT {", ".join(STORE_COLUMNS)} FROM trade_store ANTI JOIN gone USING ({_KEY})
    UNION ALL SELECT {", ".join(f"{_inserted(c)} AS {c}" for c in STORE_COLUMNS)} FROM k ANTI JOIN trade_store USING ({_KEY})"""
    got = jobs.sync_store(spark, f"{data_root}/{folder}")
    assert_same_rows(spark_rows(got), sql_rows(_answers(f"{data_root}/{folder}"), sql))


def test_syncing_again_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    store, aside = store_over(spark, t.trade_store), fresh_folder(spark, "withdrawn")
    version = sync_store(store, t.api_responses, jobs.LOAD_TS, aside)
    withdrawn = spark.read.schema(TRADE_STORE).parquet(aside)
    assert withdrawn.count() > 0 and withdrawn.join(store.read(), KEY, "left_semi").count() == 0
    assert sync_store(store, t.api_responses, datetime(2028, 1, 1), aside) == version > 1


def test_stream_refresh(spark, sf001):
    merged = {c: f"CASE WHEN k.lawd_cd IS NULL THEN t.{c} ELSE l.{c} END" for c in MUTABLE}
    kept = {c: f"CASE WHEN t.lawd_cd IS NULL THEN {('k.' if c in KEY else '') + _inserted(c)} ELSE t.{c} END" for c in STORE_COLUMNS}
    sql = f"""WITH {SOURCE_SQL} SELECT {", ".join(f"{(kept | merged)[c]} AS {c}" for c in STORE_COLUMNS)}
    FROM trade_store t FULL JOIN k ON {" AND ".join(f"t.{c} = k.{c}" for c in KEY)}"""
    assert_same_rows(spark_rows(jobs.stream_refresh(spark, sf001)), sql_rows(_answers(sf001), sql))


def _month_ends(ymd: str) -> datetime:
    year, month = int(ymd[:4]), int(ymd[4:])
    return datetime(year + month // 12, month % 12 + 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_plan(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    units, now = {}, max(r["fetched_at"] for r in brute.load(data_dir))
    for r in brute.load(data_dir):
        units.setdefault((r["lawd_cd"], r["deal_ymd"]), []).append((r, brute.classify(r)))
    needs = {}
    for (code, ymd), rs in units.items():
        if len(ymd) != 6 or not ymd.isdigit() or not 1 <= int(ymd[4:]) <= 12:
            continue
        good = sorted([x for x in rs if x[1][0] == "accepted"], key=lambda x: (x[0]["fetched_at"], x[0]["response_id"]))
        pages = {r["page"]: len(c[2]) for r, c in good if r["run_id"] == good[-1][0]["run_id"]}
        partial = bool(good) and (brute.total_count(good[-1][1]) or 0) > sum(pages.values())
        closes = _month_ends(ymd) + timedelta(days=30)
        if closes <= now.replace(tzinfo=None) and (partial or not good or good[-1][0]["fetched_at"].replace(tzinfo=None) < closes):
            needs.setdefault(code, {})[int(ymd[:4]) * 12 + int(ymd[4:])] = (ymd, not good, partial)
    expected = []
    for code, months in needs.items():
        for first in (m for m in months if m - 1 not in months):
            run = [months[first]]
            while first + len(run) in months:
                run.append(months[first + len(run)])
            expected.append((code, run[0][0], run[-1][0], len(run), sum(r[1] for r in run), sum(r[2] for r in run)))
    assert expected
    assert_same_rows(spark_rows(jobs.backfill_plan(spark, data_dir)), rows_of(expected))


def test_months_answered_in_part_are_planned_again(spark):
    body = "<response><body><items><item><aptNm>A</aptNm></item></items><totalCount>{}</totalCount></body></response>"
    at = datetime(2026, 1, 1)
    # Made-up answers for five months: in full, in part twice, never, and no month.
    asked = [("202411", body.format(1)), ("202412", body.format(2)), ("202501", body.format(9)), ("202503", None), ("2025-2", None)]
    rows = [(i, 1, "11110", ymd, 1, 1, 200 if b else None, None, at, 1, b) for i, (ymd, b) in enumerate(asked)]
    got = backfill_plan(spark.createDataFrame(rows, API_RESPONSES)).orderBy("start_ymd")
    assert [tuple(r) for r in got.collect()] == [("11110", "202412", "202501", 2, 0, 2), ("11110", "202503", "202503", 1, 1, 0)]


def _plain_valuation(rows: list[dict]) -> dict:
    """Values by one dense least-squares fit over all trades, without complexes that are not linked to the newest month."""
    rows = [r for r in rows if r["price"] > 0 and r["area"] > 0]
    complexes = sorted({(r["lawd_cd"], r["apt_name"]) for r in rows})
    months = sorted({(r["deal_year"], r["deal_month"]) for r in rows})
    traded = {((r["lawd_cd"], r["apt_name"]), (r["deal_year"], r["deal_month"])) for r in rows}
    linked, size = {months[-1]}, 0
    while size < len(linked):
        size = len(linked)
        linked |= {x for a, b in traded if a in linked or b in linked for x in (a, b)}
    column = {x: i for i, x in enumerate([*complexes, *months])}
    design = np.zeros((len(rows), len(column)))
    for i, r in enumerate(rows):
        design[i, [column[r["lawd_cd"], r["apt_name"]], column[r["deal_year"], r["deal_month"]]]] = 1
    logs = [np.log(r["price"] / (r["area"] / 3.3058)) for r in rows]
    fitted = np.linalg.lstsq(design, np.array(logs), rcond=None)[0]
    out = {}
    for r in rows:
        unit = (r["lawd_cd"], r["apt_name"])
        if unit in linked:
            old = out.get((*unit, r["area"]), (0, datetime.min.date(), 0))
            last = max(old[1:3], (r["deal_date"], r["price"]))
            value = np.exp(fitted[column[unit]] + fitted[column[months[-1]]]) * r["area"] / 3.3058
            out[(*unit, r["area"])] = (old[0] + 1, *last, value)
    return out


def test_complex_valuation(spark, sf0001):
    rows = pq.read_table(f"{sf0001}/trade_store.parquet").to_pylist()
    # Two made-up complexes that trade only with each other, in months of their own.
    alone = [dict(rows[0], apt_name=n, deal_date=datetime(1990, m, 1).date(), deal_year=1990, deal_month=f"0{m}", price=100 * m, area=50.0)
             for n, m in (("x", 1), ("x", 2), ("y", 2))]
    store = Tables(spark, sf0001).trade_store.unionByName(spark.createDataFrame([[r[c] for c in STORE_COLUMNS] for r in alone], TRADE_STORE))
    expected = _plain_valuation(rows + alone)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in complex_valuation(store).collect()}
    assert got.keys() == expected.keys() and not any(k[1] in "xy" for k in got)
    for k, v in expected.items():
        assert got[k][:3] == v[:3] and got[k][3] == pytest.approx(v[3], rel=1e-6)
    dearer = complex_valuation(store.withColumn("price", F.col("price") * 3)).collect()
    assert all(r.value == pytest.approx(3 * got[tuple(r)[:3]][3], rel=1e-6) for r in dearer)


def test_published_revisions(spark, sf001):
    assert_matches_sql(jobs.published_revisions(spark, sf001), duck(sf001), publish.PUBLISHED_REVISIONS_SQL)


def test_marts_change_all_at_once(spark, sf0001, monkeypatch):
    trades, folder = Tables(spark, sf0001).trade_store, fresh_folder(spark, "marts")
    with pytest.raises(ValueError):
        publish.read_mart(spark, publish.DETAIL_VIEW, folder)
    old = publish.write_marts(trades, folder)
    counts = {n: publish.read_mart(spark, n, folder).count() for n in publish.MART_NAMES}
    fewer, ranked = trades.where("deal_year > 2022"), publish.marts.ranked_trades

    def stop(detail):
        raise KeyboardInterrupt

    # The first two marts can be written by now; the third is not.
    monkeypatch.setattr(publish.marts, "ranked_trades", stop)
    with pytest.raises(KeyboardInterrupt):
        publish.write_marts(fewer, folder)
    assert {n: publish.read_mart(spark, n, folder).count() for n in publish.MART_NAMES} == counts
    monkeypatch.setattr(publish.marts, "ranked_trades", ranked)
    new = publish.write_marts(fewer, folder)
    assert publish.mart_version(spark, folder) == new > old
    assert all(publish.read_mart(spark, n, folder).count() < counts[n] for n in publish.MART_NAMES)
    assert {n: publish.read_mart(spark, n, folder, old).count() for n in publish.MART_NAMES} == counts
    assert publish.revised_figures(spark, folder, new, new).count() == 0
