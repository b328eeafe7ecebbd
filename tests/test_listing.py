"""The listing page by page, and ranks that no task sorts alone."""

import re

import pytest

from aptdeals import jobs
from aptdeals.operators import marts, reports
from aptdeals.operators.listing import Listing
from aptdeals.plans.store import TradeStore
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables


def test_pages_joined_are_the_listing(spark, sf0001):
    store = TradeStore(spark, fresh_folder(spark, "listed")).seed(Tables(spark, sf0001).trade_store).read()
    listing = Listing(store, page_size=150)
    got, page = [], listing.page().collect()
    while page:
        got += page
        page = listing.page(page[-1]).collect()
    expected = jobs.recent_trades(spark, sf0001).collect()
    assert [tuple(r[c] for c in reports.LISTING) for r in got] == [tuple(r) for r in expected] and len(got) > 450


def test_a_page_reads_only_the_months_that_it_needs(spark, sf001):
    store = TradeStore(spark, fresh_folder(spark, "pruned")).seed(Tables(spark, sf001).trade_store).read()
    listing = Listing(store, districts=["종로구"], page_size=5)
    first = listing.page()
    second = listing.page(first.collect()[-1])
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*deal_year", plan) and "TakeOrderedAndProject" in plan
    assert len(listing._months_for(first.collect()[-1])) <= 3 < len(listing.months)
    assert {r.sgg_nm for r in second.collect()} == {"종로구"}
    assert Listing(store, districts=[]).page().collect() == []


@pytest.mark.parametrize("band", [3, 4096])
def test_prices_ranked_in_bands_rank_as_a_whole(spark, monkeypatch, band):
    monkeypatch.setattr(marts, "PRICE_BAND", band)
    prices = {"a": [1, 2, 2, 3, 4095, 4096, 4097, 2**31 - 1], "b": [5], "c": list(range(1, 9000, 7)) * 2}
    rows = [(name, price) for name, own in prices.items() for price in own]
    got = marts.price_ranks(spark.createDataFrame(rows, "sgg_nm string, price int")).collect()
    expected = {(name, p, n + 1) for name, own in prices.items() for n, p in enumerate(sorted(set(own), reverse=True))}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
