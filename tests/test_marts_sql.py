"""The mart, dashboard and raw-landing queries against reference SQL."""

import os

import pytest

from aptdeals import jobs
from aptdeals.operators import clean, marts, reports
from tests.sqlcheck import assert_matches_sql, duck

CASES = [
    ("valid_trades", marts.VALID_TRADES_SQL, False),
    ("unit_metrics", marts.UNIT_METRICS_SQL, False),
    ("building_age", marts.BUILDING_AGE_SQL, False),
    ("label_districts", marts.LABEL_DISTRICTS_SQL, False),
    ("trade_detail", marts.TRADE_DETAIL_SQL, False),
    ("monthly_summary", marts.MONTHLY_SUMMARY_SQL, False),
    ("summary_report", marts.SUMMARY_REPORT_SQL, True),
    ("ranked_trades", marts.RANKED_TRADES_SQL, False),
    ("top_per_district", marts.TOP_PER_DISTRICT_SQL, True),
    ("filter_districts", reports.FILTER_DISTRICTS_SQL, False),
    ("district_options", reports.DISTRICT_OPTIONS_SQL, False),
    ("kpis", reports.KPIS_SQL, False),
    ("top_trade", reports.TOP_TRADE_SQL, True),
    ("top_trades", reports.TOP_TRADES_SQL, True),
    ("recent_trades", reports.RECENT_TRADES_SQL, True),
    ("trend_series", reports.TREND_SERIES_SQL, False),
    ("normalize_fields", clean.NORMALIZE_FIELDS_SQL, False),
    ("conform_columns", clean.CONFORM_COLUMNS_SQL, False),
    ("coerce_numerics", clean.COERCE_NUMERICS_SQL, False),
    ("assemble_date", clean.ASSEMBLE_DATE_SQL, False),
    ("raw_quality_report", clean.RAW_QUALITY_REPORT_SQL, False),
    ("dedupe_raw_landings", clean.DEDUPE_RAW_LANDINGS_SQL, False),
    ("union_batches", clean.UNION_BATCHES_SQL, False),
    ("column_profile", clean.COLUMN_PROFILE_SQL, True),
    ("count_by_region", clean.COUNT_BY_REGION_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, sql, ordered):
    con = duck(sf001)
    assert_matches_sql(getattr(jobs, name)(spark, sf001), con, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES[:5] + CASES[16:22], ids=[c[0] for c in CASES[:5] + CASES[16:22]])
def test_query_matches_sql_on_odd_rows(spark, data_root, name, sql, ordered):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the scale folders")
    con = duck(odd)
    assert_matches_sql(getattr(jobs, name)(spark, odd), con, sql, ordered=ordered)
