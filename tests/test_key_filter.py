"""Merges in which stored rows that match nothing skip the join."""

from pyspark.sql import functions as F

from aptdeals.operators import keyfilter
from aptdeals.operators.clean import clean_raw
from aptdeals.plans import store as store_module
from aptdeals.plans.loads import store_over
from aptdeals.schemas import KEY
from aptdeals.sources.tables import Tables
from tests.sqlcheck import assert_same_rows, spark_rows


def test_rows_that_cannot_match_are_found(spark, sf001):
    stored = Tables(spark, sf001).trade_store
    batch = stored.where(F.pmod(F.xxhash64("apt_name", "price"), F.lit(20)) == 0).select(*KEY).distinct()
    marked = keyfilter.may_match(stored, batch, batch.count())
    assert marked.count() == stored.count()
    # Every match is kept, and few others.
    assert marked.where("not _may_match").join(batch, KEY, "left_semi").count() == 0
    assert marked.where("_may_match").count() < 0.2 * stored.count()
    assert keyfilter.may_match(stored, batch, 10**9) is None


def test_merging_is_the_same_with_and_without_the_filter(spark, sf0001, monkeypatch):
    t = Tables(spark, sf0001)
    results = []
    for share in (0, 1_000_000):
        monkeypatch.setattr(store_module, "SMALL_BATCH", share)
        store = store_over(spark, t.trade_store)
        store.upsert(clean_raw(t.raw_trades), load_ts="2027-01-01 00:00:00")
        results.append(spark_rows(store.read()))
    assert_same_rows(*results)
