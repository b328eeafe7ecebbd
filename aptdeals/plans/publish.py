"""Publishing the three marts as named views and serving the dashboard.

The marts are views over the stored table, so they are as current as the
last load once republished; a front end reads them by name and collects only
small results (KPIs, top ten, a page of the listing).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals.operators import marts, reports
from aptdeals.plans.loads import LOAD_TRADES_SQL
from aptdeals.plans.versions import Manifests

DETAIL_VIEW = "v_apt_trade_detail"
SUMMARY_VIEW = "v_monthly_region_summary"
RANKED_VIEW = "v_top_ranked_apts"
MART_NAMES = [DETAIL_VIEW, SUMMARY_VIEW, RANKED_VIEW]


def publish_marts(store: DataFrame, names: Mapping[str, str] | None = None) -> list[str]:
    """Creates or replaces the detail, monthly summary and ranking views over
    `store`. Call again after each load so the views see the new files."""
    detail = marts.trade_detail(store, names)
    detail.createOrReplaceTempView(DETAIL_VIEW)
    marts.monthly_summary(detail).createOrReplaceTempView(SUMMARY_VIEW)
    marts.ranked_trades(detail).createOrReplaceTempView(RANKED_VIEW)
    return list(MART_NAMES)


def write_marts(store: DataFrame, folder: str, names: Mapping[str, str] | None = None) -> int:
    """Writes the three marts as Parquet tables below `folder`, so that other
    sessions and tools can read them, and returns their version. Readers see all
    three change at once, when the last one is written; earlier versions stay."""
    spark = store.sparkSession
    manifests = Manifests(spark, folder)
    before, _ = manifests.current()
    part = f"version-{uuid.uuid4().hex[:12]}"
    detail = marts.trade_detail(store, names)
    tables = {DETAIL_VIEW: detail, SUMMARY_VIEW: marts.monthly_summary(detail), RANKED_VIEW: marts.ranked_trades(detail)}
    for name, mart in tables.items():
        mart.write.parquet(f"{folder.rstrip('/')}/{part}/{name}")
    return manifests.publish({name: f"{part}/{name}" for name in tables}, after=before)


def read_mart(spark: SparkSession, name: str, folder: str | None = None, version: int | None = None) -> DataFrame:
    """A published mart, whole, by name: the session's view, or the table that
    `write_marts` put below `folder`, in its newest or the given version. To read
    several marts of one version, give the `mart_version` found before."""
    if name not in MART_NAMES:
        raise ValueError(f"unknown mart {name!r}; published marts are {MART_NAMES}")
    if folder is None:
        return spark.table(name)
    tables = Manifests(spark, folder).state(version)
    if not tables:
        raise ValueError(f"no marts were published in {folder}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{tables[name]}")


def mart_version(spark: SparkSession, folder: str) -> int:
    """The version of the marts in force below `folder`; 0 before the first."""
    return Manifests(spark, folder).current()[0]


FIGURES = ["trade_count", "avg_price", "avg_price_per_pyeong", "max_price", "min_price"]


def revised_figures(spark: SparkSession, folder: str, old: int, new: int) -> DataFrame:
    """Months and districts whose published figures differ between two versions
    of the marts, or which only the new one has, with the figures of both. A
    group that the old version lacks had 0 trades and no other figures."""
    group = ["deal_year", "deal_month", "sgg_nm"]
    before, after = (
        read_mart(spark, SUMMARY_VIEW, folder, version).select(*group, *[F.col(c).alias(f"{side}_{c}") for c in FIGURES])
        for side, version in (("old", old), ("new", new))
    )
    both = after.join(before, group, "left").withColumn("old_trade_count", F.coalesce("old_trade_count", F.lit(0).cast("long")))
    same = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in FIGURES])
    return both.where(~same).select(*group, *[f"old_{c}" for c in FIGURES], *[f"new_{c}" for c in FIGURES])


def mart_counts(spark: SparkSession) -> DataFrame:
    """One row per published mart with its row count."""
    parts = [
        read_mart(spark, n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart_name"), "row_count")
        for n in MART_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


class Dashboard:
    """The price dashboard's queries over the published marts: district
    options, a district filter, four KPI cards, monthly volume and price
    trends, the top ten and the newest-first listing."""

    def __init__(self, spark: SparkSession, districts: Iterable[str] | None = None):
        self.spark = spark
        self.districts = None if districts is None else sorted(set(districts))

    def options(self) -> DataFrame:
        return reports.district_options(read_mart(self.spark, DETAIL_VIEW))

    def detail(self) -> DataFrame:
        return reports.filter_districts(read_mart(self.spark, DETAIL_VIEW), self.districts)

    def summary(self) -> DataFrame:
        s = read_mart(self.spark, SUMMARY_VIEW)
        return s if self.districts is None else s.where(F.col("sgg_nm").isin(self.districts))

    def kpi_cards(self) -> DataFrame:
        """Trade count, mean price in eok, mean price per pyeong and the top
        trade, as one row."""
        k = reports.kpis(self.detail())
        t = reports.top_trade(self.detail()).select(
            F.col("price_eok").alias("top_price_eok"),
            F.col("apt_name").alias("top_apt_name"),
            F.col("sgg_nm").alias("top_sgg_nm"),
        )
        # Both sides hold at most one row; the join is on a constant key.
        return k.withColumn("_one", F.lit(1)).join(t.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")

    def trends(self) -> DataFrame:
        return reports.trend_series(self.summary())

    def top_ten(self) -> DataFrame:
        return reports.top_trades(self.detail(), k=10)

    def listing(self) -> DataFrame:
        return reports.recent_trades(self.detail())

    def panels(self) -> DataFrame:
        """All panels in one table. `panel` tells them apart: `option` (one row
        per district to choose), `kpi` (one row), `trend` (per district and
        month), `top` (ten rows) and `listing` (every trade, for the page to
        sort). A row fills the columns its panel has; the others are null."""
        parts = {
            "option": self.options(),
            "kpi": self.kpi_cards(),
            "trend": self.trends(),
            "top": self.top_ten(),
            "listing": self.detail().select(*reports.LISTING),
        }
        tagged = [rows.select(F.lit(panel).alias("panel"), "*") for panel, rows in parts.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


# Reference SQL (DuckDB): row counts of the three marts over trade_store.
PUBLISH_MARTS_SQL = f"""
SELECT 'v_apt_trade_detail' AS mart_name, count(*) AS row_count FROM ({marts.DETAIL_SQL})
UNION ALL SELECT 'v_monthly_region_summary', count(*) FROM ({marts.MONTHLY_SUMMARY_SQL})
UNION ALL SELECT 'v_top_ranked_apts', count(*) FROM ({marts.DETAIL_SQL})
"""

# Reference SQL (DuckDB): the monthly summary mart read back by name.
READ_MART_SQL = marts.MONTHLY_SUMMARY_SQL

# Reference SQL (DuckDB): the dashboard's panels over all districts.
DASHBOARD_VIEWS_SQL = f"""
WITH k AS ({reports.KPIS_SQL}), t AS ({reports.TOP_TRADE_SQL}), top AS ({reports.TOP_TRADES_SQL})
SELECT 'option' AS panel, * FROM ({reports.DISTRICT_OPTIONS_SQL})
UNION ALL BY NAME
SELECT 'kpi' AS panel, k.total_trades, k.avg_price_eok, k.avg_price_per_pyeong,
       t.price_eok AS top_price_eok, t.apt_name AS top_apt_name, t.sgg_nm AS top_sgg_nm
FROM k LEFT JOIN t ON TRUE
UNION ALL BY NAME SELECT 'trend' AS panel, * FROM ({reports.TREND_SERIES_SQL})
UNION ALL BY NAME SELECT 'top' AS panel, * FROM top
UNION ALL BY NAME SELECT 'listing' AS panel, {", ".join(reports.LISTING)} FROM ({marts.DETAIL_SQL})
"""

# Reference SQL (DuckDB): monthly figures over trade_store that loading all raw rows changes.
_BOTH_FIGURES = ", ".join([f"{c} AS old_{c}" for c in FIGURES])
PUBLISHED_REVISIONS_SQL = f"""
WITH o AS (SELECT deal_year, deal_month, sgg_nm, {_BOTH_FIGURES} FROM ({marts.MONTHLY_SUMMARY_SQL})),
n AS (SELECT deal_year, deal_month, sgg_nm, {_BOTH_FIGURES.replace(" AS old_", " AS new_")}
      FROM ({marts.MONTHLY_SUMMARY_SQL.replace("FROM trade_store", f"FROM ({LOAD_TRADES_SQL})")}))
SELECT deal_year, deal_month, sgg_nm, coalesce(old_trade_count, 0) AS old_trade_count, {", ".join(f"old_{c}" for c in FIGURES[1:])},
       {", ".join(f"new_{c}" for c in FIGURES)}
FROM n LEFT JOIN o USING (deal_year, deal_month, sgg_nm)
WHERE {" OR ".join(f"old_{c} IS DISTINCT FROM new_{c}" for c in FIGURES)}
"""
