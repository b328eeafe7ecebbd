"""Versions of overwritten values, the ledger of real sales, and the stored
table held against the service's answers."""

import duckdb
import pandas as pd
import pytest

from aptdeals import jobs
from aptdeals.operators import history
from aptdeals.operators import sqltext as q
from aptdeals.schemas import KEY, STORE_COLUMNS
from aptdeals.sources.tables import Tables
from tests import brute_responses as brute
from tests.sqlcheck import assert_matches_sql, assert_same_rows, duck, rows_of, spark_rows, sql_rows

DETAIL_TAGS = {"buyer_gbn": "buyerGbn", "seller_gbn": "slerGbn", "apt_seq": "aptSeq"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trade_history(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    assert_matches_sql(jobs.trade_history(spark, f"{data_root}/{folder}"), con, history.TRADE_HISTORY_SQL)


def test_versions_do_not_depend_on_stretches(spark, sf0001):
    raw = Tables(spark, sf0001).raw_trades
    whole = spark_rows(history.trade_history(raw))
    assert_same_rows(spark_rows(history.trade_history(raw.unionByName(raw), span=3)), whole)
    assert max(r[6] for r in whole) > 1


def test_sales_ledger(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        f"SELECT lawd_cd, apt_name, area, floor, deal_date, price, src_seq, apt_seq FROM ({q.CLEAN_RAW_DISTINCT}) ORDER BY src_seq"
    ).fetchall()
    valid = {r[0] for r in con.execute(
        f"SELECT src_seq FROM ({q.CLEAN_RAW_DISTINCT}) WHERE deal_date IS NOT NULL AND price > 0 AND area > 0").fetchall()}
    # Names and codes of a district joined with a plain union-find.
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        if r[7]:
            a, b = sorted([root((r[0], 0, r[1])), root((r[0], 1, r[7]))])
            parent[b] = a
    sales = {}
    for r in rows:
        if r[6] in valid:
            name = root((r[0], 0, r[1]))[2]
            sales.setdefault((r[0], name, *r[2:5]), []).append(r)
    expected = [
        (*k, v[-1][5], v[0][5], len(v), len({r[1] for r in v}), len({(r[1], r[5]) for r in v})) for k, v in sales.items()
    ]
    assert_same_rows(spark_rows(jobs.sales_ledger(spark, sf001)), rows_of(expected))


def _reported(data_dir):
    """DuckDB with `items`: every accepted item, typed by the reference SQL,
    and `answers`: the accepted answers."""
    items, answers = [], []
    for r in brute.load(data_dir):
        c = brute.classify(r)
        if c[0] == "accepted":
            answers.append({**{k: r[k] for k in ("response_id", "run_id", "lawd_cd", "deal_ymd", "page", "fetched_at")},
                            "items": len(c[2]), "total": brute.total_count(c)})
            for pos, it in enumerate(c[2]):
                details = {k: (it.findtext(t) or "").strip() for k, t in DETAIL_TAGS.items()}
                items.append({"src_seq": len(items), "batch_id": r["response_id"], "landed_at": r["fetched_at"],
                              "lawd_cd": r["lawd_cd"], **brute.item_row(it), **details, "cno": "", "srg_mode": ""})
    con = duckdb.connect()
    con.register("raw_trades", pd.DataFrame(items))
    con.register("answers", pd.DataFrame(answers))
    con.execute(f"CREATE TABLE items AS SELECT * FROM ({q.CLEAN_RAW}) WHERE deal_date IS NOT NULL")
    con.execute(f"CREATE VIEW trade_store AS SELECT * FROM read_parquet('{data_dir}/trade_store.parquet')")
    return con


def test_fill_detail_columns(spark, sf001):
    con = _reported(sf001)
    last = ", ".join(f"arg_max({c}, (landed_at, batch_id, src_seq)) FILTER (WHERE {c} <> '') AS l_{c}" for c in DETAIL_TAGS)
    filled = {c: f"CASE WHEN coalesce(s.{c}, '') = '' THEN coalesce(l_{c}, {'only_code, ' if c == 'apt_seq' else ''}s.{c}) ELSE s.{c} END"
              for c in DETAIL_TAGS}
    sql = f"""
    WITH k AS (SELECT {", ".join(KEY)}, {last} FROM items GROUP BY ALL),
    n AS (SELECT lawd_cd, apt_name, min(apt_seq) AS only_code FROM items WHERE apt_seq <> '' GROUP BY ALL HAVING count(DISTINCT apt_seq) = 1)
    SELECT {", ".join(f"{filled.get(c, 's.' + c)} AS {c}" for c in STORE_COLUMNS)}
    FROM trade_store s LEFT JOIN k USING ({", ".join(KEY)}) LEFT JOIN n ON s.lawd_cd = n.lawd_cd AND s.apt_name = n.apt_name"""
    got = jobs.fill_detail_columns(spark, sf001)
    assert_same_rows(spark_rows(got), sql_rows(con, sql))
    assert got.where("apt_seq <> ''").count() > Tables(spark, sf001).trade_store.where("apt_seq <> ''").count()


def test_reconcile_store(spark, sf001):
    con = _reported(sf001)
    key = ", ".join(KEY)
    sql = f"""
    WITH u AS (SELECT lawd_cd, deal_ymd, arg_max(run_id, (fetched_at, response_id)) AS run_id,
                      max_by(struct_pack(t := total), (fetched_at, response_id)).t AS total FROM answers GROUP BY ALL),
    p AS (SELECT lawd_cd, deal_ymd, page, any_value(u.total) AS total, arg_max(response_id, (fetched_at, response_id)) AS response_id,
                 arg_max(items, (fetched_at, response_id)) AS items
          FROM answers JOIN u USING (lawd_cd, deal_ymd, run_id) GROUP BY ALL),
    s AS (SELECT i.*, p.deal_ymd FROM items i JOIN p ON i.batch_id = p.response_id),
    w AS (SELECT lawd_cd, deal_ymd FROM p GROUP BY ALL HAVING coalesce(any_value(total) <= sum(items), true))
    SELECT DISTINCT {key}, 'missing' AS difference FROM s ANTI JOIN trade_store USING ({key})
    UNION ALL
    SELECT {key}, 'withdrawn' FROM (SELECT *, strftime(deal_date, '%Y%m') AS deal_ymd FROM trade_store) t
    SEMI JOIN w USING (lawd_cd, deal_ymd) ANTI JOIN s USING ({key}, deal_ymd)"""
    got = spark_rows(jobs.reconcile_store(spark, sf001))
    assert_same_rows(got, sql_rows(con, sql))
    assert {r[-1] for r in got} == {"missing", "withdrawn"}
