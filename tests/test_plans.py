"""Plan checks: filters and projections reach the scan, top-k lists plan as
limits, partitions are pruned, and the marts evaluate no Python."""

import re

from pyspark.sql import functions as F

from aptdeals import jobs
from aptdeals.operators import marts, reports
from aptdeals.operators.merge import partition_filter
from aptdeals.plans.store import TradeStore
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(jobs.monthly_summary(spark, sf001))
    assert "GreaterThan(price,0)" in p and "GreaterThan(area,0.0)" in p
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "dong" not in schema and "created_at" not in schema


def test_district_filter_reaches_the_scan(spark, sf001):
    d = marts.trade_detail(Tables(spark, sf001).trade_store)
    assert "In(lawd_cd" in plan(reports.filter_districts(d, ["중구"]))


def test_top_k_lists_plan_as_limits(spark, sf001):
    assert "WindowGroupLimit" in plan(jobs.top_per_district(spark, sf001))
    assert "TakeOrderedAndProject" in plan(jobs.top_trades(spark, sf001))
    assert "TakeOrderedAndProject" in plan(jobs.top_trade(spark, sf001))


def test_no_python_in_marts_and_reports(spark, sf001):
    for name in ["trade_detail", "monthly_summary", "ranked_trades", "kpis", "recent_trades", "normalize_fields",
                 "load_delta_report", "parse_responses", "request_grid"]:
        p = plan(getattr(jobs, name)(spark, sf001))
        assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF", p), name


def test_store_reads_prune_partitions(spark, sf001):
    store = TradeStore(spark, fresh_folder(spark, "seeded")).seed(Tables(spark, sf001).trade_store)
    p = plan(store.read().where(partition_filter([(2024, "03"), (2024, "04")])))
    assert re.search(r"PartitionFilters: \[[^\]]*deal_year", p)
    files = store.read().where(partition_filter([(2024, "03")])).select(F.input_file_name()).distinct().collect()
    assert files and all("deal_year=2024/deal_month=03" in r[0] for r in files)
    assert store.read().where(F.col("deal_year") == 2024).count() > 0
