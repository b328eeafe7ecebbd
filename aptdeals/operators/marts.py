"""The three marts over the stored trade table and their building blocks.

valid trades -> district label -> unit metrics -> building age = detail mart;
the detail mart feeds the monthly summary and the price ranking.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.functions import district_name, round_half_away
from aptdeals.schemas import KEY

# Square metres in one pyeong, the Korean unit of floor area.
PYEONG_M2 = 3.3058
# Price units (10,000 KRW) in one eok (100 million KRW).
EOK_UNITS = 10000.0
# Price units in one of the bands in which prices are ranked.
PRICE_BAND = 4096

DETAIL_COLUMNS = [
    "lawd_cd",
    "sgg_nm",
    "dong",
    "apt_name",
    "deal_date",
    "deal_year",
    "deal_month",
    "price",
    "price_eok",
    "area",
    "area_pyeong",
    "price_per_pyeong",
    "floor",
    "build_year",
    "building_age",
    "req_gbn",
    "estate_agent_sgg_nm",
]

SUMMARY_COLUMNS = [
    "deal_year",
    "deal_month",
    "sgg_nm",
    "trade_count",
    "avg_price",
    "avg_price_per_pyeong",
    "max_price",
    "min_price",
]

RANKED_COLUMNS = [
    "sgg_nm",
    "dong",
    "apt_name",
    "area_pyeong",
    "price_eok",
    "price_per_pyeong",
    "deal_date",
    "floor",
    "rank_in_sgg",
]

# A total order refining "price, highest first" so ties never fall to
# incidental row order.
def price_order() -> list:
    return [F.desc("price"), *[F.asc(c) for c in ["lawd_cd", "apt_name", "area", "floor", "deal_date"]]]


def valid_trades(store: DataFrame) -> DataFrame:
    """Stored trades with a positive price and area. The others stay stored
    (price 0 and area 0.0 are sentinels of unparseable input) but reach no mart.
    The predicate reaches the Parquet scan as a pushed filter."""
    return store.where((F.col("price") > 0) & (F.col("area") > 0))


def label_districts(df: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Adds sgg_nm: the fixed name of the code, else the code itself."""
    return df.withColumn("sgg_nm", district_name("lawd_cd", names))


def ppp(price: str = "price", area: str = "area"):
    """Price per pyeong, unrounded: price over the unrounded pyeong area."""
    return F.col(price) / (F.col(area) / F.lit(PYEONG_M2))


def with_unit_metrics(df: DataFrame) -> DataFrame:
    """price_eok (2 decimals), area_pyeong (1) and price_per_pyeong (0)."""
    return df.withColumns(
        {
            "price_eok": round_half_away(F.col("price").cast("double") / F.lit(EOK_UNITS), 2),
            "area_pyeong": round_half_away(F.col("area") / F.lit(PYEONG_M2), 1),
            "price_per_pyeong": round_half_away(ppp(), 0),
        }
    )


def with_building_age(df: DataFrame) -> DataFrame:
    """Deal year minus build year, unguarded: negative for a later build year,
    equal to the deal year when the build year is the sentinel 0."""
    return df.withColumn("building_age", F.col("deal_year") - F.col("build_year"))


def unit_metrics(store: DataFrame) -> DataFrame:
    return with_unit_metrics(valid_trades(store)).select(
        *KEY, "price_eok", "area_pyeong", "price_per_pyeong"
    )


def building_age(store: DataFrame) -> DataFrame:
    return with_building_age(valid_trades(store)).select(
        "lawd_cd", "apt_name", "area", "floor", "deal_date", "price", "building_age"
    )


def district_labels(store: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    return label_districts(store, names).select(
        "lawd_cd", "apt_name", "area", "floor", "deal_date", "price", "sgg_nm"
    )


def trade_detail(store: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """The 17-column detail mart: one row per valid trade."""
    d = valid_trades(store).transform(lambda x: label_districts(x, names))
    return d.transform(with_unit_metrics).transform(with_building_age).select(*DETAIL_COLUMNS)


def monthly_summary(detail: DataFrame) -> DataFrame:
    """Per deal year, month and district name: count, mean/max/min price and
    the unweighted mean of the already rounded price per pyeong. One shuffle
    with map-side partial aggregation; the groups are few."""
    return (
        detail.groupBy("deal_year", "deal_month", "sgg_nm")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            round_half_away(F.avg("price"), 0).alias("avg_price"),
            round_half_away(F.avg("price_per_pyeong"), 0).alias("avg_price_per_pyeong"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def summary_report(detail: DataFrame) -> DataFrame:
    """The monthly summary in report order: year, month text, district name
    by code point. The sort is the last step, so no aggregate discards it."""
    return monthly_summary(detail).orderBy("deal_year", "deal_month", "sgg_nm")


def price_ranks(detail: DataFrame) -> DataFrame:
    """Dense rank of each distinct price within its district, highest first.
    Prices are ranked inside bands of fixed width, and each band starts after
    the prices of all dearer bands. So no task sorts the prices of a whole
    district, and a window never holds more rows than a band has prices or a
    district has bands."""
    prices = detail.select("sgg_nm", "price").distinct().withColumn("band", F.floor(F.col("price") / PRICE_BAND))
    dearer = Window.partitionBy("sgg_nm").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = prices.groupBy("sgg_nm", "band").agg(F.count(F.lit(1)).alias("n"))
    bands = bands.select("sgg_nm", "band", F.coalesce(F.sum("n").over(dearer), F.lit(0)).alias("before"))
    in_band = F.row_number().over(Window.partitionBy("sgg_nm", "band").orderBy(F.desc("price")))
    ranked = prices.withColumn("place", in_band).join(bands, ["sgg_nm", "band"])
    return ranked.select("sgg_nm", "price", (F.col("before") + F.col("place")).alias("rank_in_sgg"))


def ranked_trades(detail: DataFrame) -> DataFrame:
    """Every valid trade with its dense price rank in its district over all
    time; equal prices share a rank. Price itself is not output."""
    return detail.join(price_ranks(detail), ["sgg_nm", "price"]).select(*RANKED_COLUMNS)


def top_per_district(detail: DataFrame, k: int = 3) -> DataFrame:
    """Trades at the k highest distinct prices of each district; ties give
    more than k rows. The rank filter plans as a window group limit, which
    trims each partition to its top prices before the shuffle."""
    w = Window.partitionBy("sgg_nm").orderBy(F.desc("price"))
    return (
        detail.withColumn("rank_in_sgg", F.dense_rank().over(w).cast("long"))
        .where(F.col("rank_in_sgg") <= k)
        .orderBy("sgg_nm", "rank_in_sgg", "lawd_cd", "apt_name", "area", "floor", "deal_date")
        .select("sgg_nm", "apt_name", "area_pyeong", "price_eok", "deal_date", "rank_in_sgg")
    )


def table_count(store: DataFrame) -> DataFrame:
    """Stored rows, including those no mart shows."""
    return store.agg(F.count(F.lit(1)).alias("row_count"))


# Reference SQL (DuckDB) over a view named trade_store: the detail mart.
DETAIL_SQL = """
SELECT lawd_cd,
       CASE lawd_cd WHEN '11110' THEN '종로구' WHEN '11140' THEN '중구'
                    WHEN '11170' THEN '용산구' ELSE lawd_cd END AS sgg_nm,
       dong, apt_name, deal_date, deal_year, deal_month, price,
       round(CAST(price AS DOUBLE) / 10000.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS price_eok,
       area,
       round(area / 3.3058::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS area_pyeong,
       round(price / (area / 3.3058::DOUBLE), 0) AS price_per_pyeong,
       floor, build_year, CAST(deal_year - build_year AS INTEGER) AS building_age,
       req_gbn, estate_agent_sgg_nm
FROM trade_store
WHERE price > 0 AND area > 0
"""

TRADE_DETAIL_SQL = DETAIL_SQL

VALID_TRADES_SQL = "SELECT * FROM trade_store WHERE price > 0 AND area > 0"

UNIT_METRICS_SQL = f"""
SELECT lawd_cd, apt_name, area, floor, deal_date, price, price_eok, area_pyeong, price_per_pyeong
FROM ({DETAIL_SQL})
"""

BUILDING_AGE_SQL = f"""
SELECT lawd_cd, apt_name, area, floor, deal_date, price, building_age FROM ({DETAIL_SQL})
"""

LABEL_DISTRICTS_SQL = """
SELECT lawd_cd, apt_name, area, floor, deal_date, price,
       CASE lawd_cd WHEN '11110' THEN '종로구' WHEN '11140' THEN '중구'
                    WHEN '11170' THEN '용산구' ELSE lawd_cd END AS sgg_nm
FROM trade_store
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT deal_year, deal_month, sgg_nm, count(*) AS trade_count,
       round(avg(price), 0) AS avg_price,
       round(avg(price_per_pyeong), 0) AS avg_price_per_pyeong,
       max(price) AS max_price, min(price) AS min_price
FROM ({DETAIL_SQL})
GROUP BY deal_year, deal_month, sgg_nm
"""

SUMMARY_REPORT_SQL = MONTHLY_SUMMARY_SQL + "ORDER BY deal_year, deal_month, sgg_nm\n"

RANKED_TRADES_SQL = f"""
SELECT sgg_nm, dong, apt_name, area_pyeong, price_eok, price_per_pyeong, deal_date, floor,
       CAST(dense_rank() OVER (PARTITION BY sgg_nm ORDER BY price DESC) AS BIGINT) AS rank_in_sgg
FROM ({DETAIL_SQL})
"""

TOP_PER_DISTRICT_SQL = f"""
SELECT sgg_nm, apt_name, area_pyeong, price_eok, deal_date, rank_in_sgg FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY sgg_nm ORDER BY price DESC) AS BIGINT) AS rank_in_sgg
  FROM ({DETAIL_SQL}))
WHERE rank_in_sgg <= 3
ORDER BY sgg_nm, rank_in_sgg, lawd_cd, apt_name, area, floor, deal_date
"""

TABLE_COUNT_SQL = "SELECT count(*) AS row_count FROM trade_store"
