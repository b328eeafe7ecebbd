"""Response jobs against plain-Python parsing of the same table."""

import os

import pytest

from aptdeals import jobs
from tests import brute_responses as brute
from tests.sqlcheck import assert_same_rows, rows_of, spark_rows

NAMES = [
    "parse_responses",
    "response_status",
    "truncated_pages",
    "fetch_status_report",
    "failed_requests",
    "latest_response_per_unit",
    "withdrawn_trades",
    "response_changes",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_python_parsing(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    expected = rows_of(getattr(brute, name)(data_dir))
    assert_same_rows(got, expected)


def test_missing_pages(spark, data_root):
    import math

    data = os.path.join(data_root, "sf0.01")
    expected = set()
    for r in brute.load(data):
        c = brute.classify(r)
        t = brute.total_count(c)
        if c[0] == "accepted" and t is not None and t > len(c[2]):
            for p in range(r["page"] + 1, math.ceil(t / 1000) + 1):
                expected.add((r["run_id"], r["lawd_cd"], r["deal_ymd"], p))
    got = {tuple(x) for x in jobs.missing_pages(spark, data).collect()}
    assert got == expected
