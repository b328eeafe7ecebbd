"""Analytics, run and load queries against reference SQL."""

import pytest

from aptdeals import jobs
from aptdeals.plans import loads
from tests.sqlcheck import assert_matches_sql, duck


def test_dashboard_and_ensure_match_sql(spark, sf001):
    from aptdeals.plans import publish, store

    con = duck(sf001)
    assert_matches_sql(jobs.dashboard_views(spark, sf001), con, publish.DASHBOARD_VIEWS_SQL)
    assert_matches_sql(jobs.ensure_table(spark, sf001), con, store.ENSURE_TABLE_SQL)
    assert_matches_sql(jobs.publish_marts(spark, sf001), con, publish.PUBLISH_MARTS_SQL)
    assert_matches_sql(jobs.read_mart(spark, sf001), con, publish.READ_MART_SQL)
    assert_matches_sql(jobs.stream_load_trades(spark, sf001), con, loads.STREAM_LOAD_TRADES_SQL)
    from aptdeals.streaming import loads as stream_loads

    assert_matches_sql(jobs.stream_monthly_summary(spark, sf001), con, stream_loads.STREAM_MONTHLY_SUMMARY_SQL)


def test_dashboard_with_chosen_districts(spark, sf001):
    from aptdeals.operators import marts as m
    from aptdeals.operators import reports
    from aptdeals.plans import publish
    from aptdeals.sources.tables import Tables

    con = duck(sf001)
    publish.publish_marts(Tables(spark, sf001).trade_store)
    chosen = ["종로구", "용산구"]
    board = publish.Dashboard(spark, chosen)
    where = "WHERE sgg_nm IN ('종로구', '용산구')"
    detail = f"(SELECT * FROM ({m.DETAIL_SQL}) {where})"
    assert_matches_sql(board.kpi_cards().select("total_trades", "avg_price_eok", "avg_price_per_pyeong"), con,
                       reports.KPIS_SQL.replace(f"({m.DETAIL_SQL})", detail))
    assert_matches_sql(board.top_ten(), con, reports.TOP_TRADES_SQL.replace(f"({m.DETAIL_SQL})", detail))
    assert_matches_sql(board.listing(), con, reports.RECENT_TRADES_SQL.replace(f"({m.DETAIL_SQL})", detail), ordered=True)
    assert_matches_sql(board.trends(), con, reports.TREND_SERIES_SQL.replace(f"({m.DETAIL_SQL})", detail))
    assert {r.sgg_nm for r in board.options().collect()} >= set(chosen)
    assert publish.Dashboard(spark, []).detail().count() == 0
