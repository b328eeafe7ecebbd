"""The monthly summary kept by differences equals the one made from all trades."""

from pyspark.sql import functions as F

from aptdeals import jobs
from aptdeals.operators import marts
from aptdeals.operators.clean import clean_raw
from aptdeals.plans import totals as totals_module
from aptdeals.plans.loads import store_over
from aptdeals.plans.totals import MAINTAINED_SUMMARY_SQL, MonthlyTotals
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables
from tests.sqlcheck import assert_matches_sql, assert_same_rows, duck, spark_rows

LOAD_TS = "2027-01-01 00:00:00"


def assert_current(totals):
    assert_same_rows(spark_rows(totals.summary()), spark_rows(marts.monthly_summary(marts.trade_detail(totals.store.read()))))


def test_query_matches_sql(spark, sf0001):
    assert_matches_sql(jobs.maintained_summary(spark, sf0001), duck(sf0001), MAINTAINED_SUMMARY_SQL)


def test_loads_add_their_differences(spark, sf0001, monkeypatch):
    monkeypatch.setattr(totals_module, "MOST_PARTS", 2)
    t = Tables(spark, sf0001)
    totals = MonthlyTotals(store_over(spark, t.trade_store), fresh_folder(spark, "totals"))
    assert totals.catch_up() is None
    assert_current(totals)
    shared = F.pmod("src_seq", F.lit(40))
    # Few and many rows, then a batch that adds nothing, then an empty one.
    for chosen, most in ((shared == 1, 2), (shared > 1, 2), (shared > 1, 2), (F.lit(False), 2)):
        result = totals.load(clean_raw(t.raw_trades.where(chosen)), LOAD_TS)
        state = totals.manifests.state()
        assert state["store"] == result.version
        assert max(map(len, state["months"].values())) <= most
        assert totals.catch_up() == []
        assert_current(totals)


def test_only_new_sales_are_summed_up(spark, sf0001, monkeypatch):
    t = Tables(spark, sf0001)
    totals = MonthlyTotals(store_over(spark, t.trade_store), fresh_folder(spark, "totals"))
    totals.catch_up()
    before = totals.store.read().count()
    counted = []
    trade_totals = totals_module.trade_totals
    monkeypatch.setattr(totals_module, "trade_totals", lambda trades: counted.append(trades.count()) or trade_totals(trades))
    totals.load(clean_raw(t.raw_trades.where(F.pmod("src_seq", F.lit(40)) == 1)), LOAD_TS)
    assert counted == [totals.store.read().count() - before]


def test_changes_by_other_jobs_are_caught_up(spark, sf0001):
    t = Tables(spark, sf0001)
    store = store_over(spark, t.trade_store)
    totals = MonthlyTotals(store, fresh_folder(spark, "totals"))
    totals.catch_up()
    year, month = store.read().select("deal_year", "deal_month").first()
    # The dearest sales of a month go, as when the service withdraws them; then all of it.
    rows = store.read().where((F.col("deal_year") == year) & (F.col("deal_month") == month))
    for kept in (rows.where(F.col("price") < rows.agg(F.max("price")).first()[0]), rows.where("false")):
        store.replace_months(kept, [(year, month)], after=store.version())
        assert totals.catch_up() == [f"{year}-{month}"]
        assert_current(totals)
    store.upsert(clean_raw(t.raw_trades), LOAD_TS)
    totals.load(clean_raw(t.raw_trades), LOAD_TS)
    assert_current(totals)


def test_an_empty_table_has_an_empty_summary(spark):
    from aptdeals.plans.store import TradeStore

    store = TradeStore(spark, fresh_folder(spark, "store"))
    store.ensure()
    totals = MonthlyTotals(store, fresh_folder(spark, "totals"))
    assert totals.summary().count() == 0
