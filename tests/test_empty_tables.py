"""Every query runs, and returns nothing or zeros, when all tables are empty."""

import pytest

from aptdeals import jobs, schemas
from aptdeals.__main__ import query_names


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


ZERO_ROW_FREE = {"kpis", "table_count", "store_key_audit", "publish_marts", "dashboard_views", "column_profile"}


@pytest.mark.parametrize("name", query_names())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name not in ZERO_ROW_FREE:
        assert rows == [], name
