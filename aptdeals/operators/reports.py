"""Dashboard queries over the detail mart: district filter, KPIs, top trade,
top ten, recent listing and trend series. Each returns a lazy DataFrame;
only the small results are meant to be collected by a front end."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.functions import codes_for_names, round_half_even_ratio, zfill2
from aptdeals.operators.marts import DETAIL_SQL, price_order, monthly_summary


def filter_districts(
    df: DataFrame,
    selected: Iterable[str] | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows whose sgg_nm is exactly one of `selected`; None keeps all and an
    empty choice keeps none. The names are also turned into district codes
    so the filter on lawd_cd reaches the Parquet scan."""
    if selected is None:
        return df
    chosen = sorted(set(selected))
    if not chosen:
        return df.where(F.lit(False))
    codes = codes_for_names(chosen, names)
    return df.where(F.col("lawd_cd").isin(codes) & F.col("sgg_nm").isin(chosen))


def district_rows(detail: DataFrame, selected: Iterable[str] | None = None) -> DataFrame:
    return filter_districts(detail, selected).select(
        "lawd_cd", "sgg_nm", "apt_name", "area", "floor", "deal_date", "price"
    )


def district_options(detail: DataFrame) -> DataFrame:
    """Distinct district names that have at least one valid trade."""
    return detail.select("sgg_nm").distinct()


def kpis(detail: DataFrame) -> DataFrame:
    """Trade count, mean price in eok and mean price per pyeong over the
    given rows. Both means are of the rounded per-trade values, summed as
    integers (hundredths of an eok, whole price units) and rounded half to
    even, so the answer does not depend on partitioning. All 0 when empty."""
    agg = detail.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.round(F.col("price_eok") * 100.0, 0).cast("long")).alias("eok_hundredths"),
        F.sum(F.col("price_per_pyeong").cast("long")).alias("ppp_total"),
    )
    return agg.select(
        F.col("n").alias("total_trades"),
        F.when(F.col("n") > 0, round_half_even_ratio("eok_hundredths", "n") / F.lit(100.0))
        .otherwise(F.lit(0.0))
        .alias("avg_price_eok"),
        F.when(F.col("n") > 0, round_half_even_ratio("ppp_total", "n").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("avg_price_per_pyeong"),
    )


def top_trade(detail: DataFrame) -> DataFrame:
    """The trade with the highest rounded price in eok; ties go to the higher
    exact price, then the smallest key. No row on empty input. Plans as a
    per-partition top-1 followed by a merge, not a full sort."""
    return (
        detail.orderBy(F.desc("price_eok"), *price_order())
        .limit(1)
        .select("price_eok", "apt_name", "sgg_nm")
    )


def top_trades(detail: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-priced trades across all given districts."""
    return (
        detail.orderBy(*price_order())
        .limit(k)
        .select("sgg_nm", "apt_name", "area_pyeong", "price_eok", "deal_date")
    )


# Columns of the listing.
LISTING = ["deal_date", "sgg_nm", "dong", "apt_name", "area_pyeong", "floor", "price_eok"]


def recent_trades(detail: DataFrame) -> DataFrame:
    """Every given trade, newest deal first, for the listing."""
    return detail.orderBy(
        F.desc("deal_date"), F.desc("price"), "lawd_cd", "apt_name", "area", "floor"
    ).select(*LISTING)


def trend_series(summary: DataFrame) -> DataFrame:
    """Monthly volume and mean price per pyeong per district keyed by a
    'YYYY-MM' label. Months without trades are absent."""
    return summary.select(
        F.concat_ws("-", F.col("deal_year").cast("string"), zfill2("deal_month")).alias("ym"),
        "sgg_nm",
        "trade_count",
        "avg_price_per_pyeong",
    )


def trend_from_detail(detail: DataFrame) -> DataFrame:
    return trend_series(monthly_summary(detail))


FILTER_DISTRICTS_SQL = f"""
SELECT lawd_cd, sgg_nm, apt_name, area, floor, deal_date, price FROM ({DETAIL_SQL})
"""

DISTRICT_OPTIONS_SQL = f"SELECT DISTINCT sgg_nm FROM ({DETAIL_SQL})"

KPIS_SQL = f"""
WITH d AS ({DETAIL_SQL}),
a AS (SELECT count(*) AS n,
             CAST(sum(CAST(round(price_eok * 100.0::DOUBLE, 0) AS BIGINT)) AS BIGINT) AS e,
             CAST(sum(CAST(price_per_pyeong AS BIGINT)) AS BIGINT) AS p FROM d)
SELECT n AS total_trades,
       CASE WHEN n = 0 THEN 0.0::DOUBLE ELSE
         CAST(e // n + CASE WHEN 2 * (e % n) > n OR (2 * (e % n) = n AND (e // n) % 2 = 1)
                            THEN 1 ELSE 0 END AS DOUBLE) / 100.0::DOUBLE END AS avg_price_eok,
       CASE WHEN n = 0 THEN 0.0::DOUBLE ELSE
         CAST(p // n + CASE WHEN 2 * (p % n) > n OR (2 * (p % n) = n AND (p // n) % 2 = 1)
                            THEN 1 ELSE 0 END AS DOUBLE) END AS avg_price_per_pyeong
FROM a
"""

TOP_TRADE_SQL = f"""
SELECT price_eok, apt_name, sgg_nm FROM ({DETAIL_SQL})
ORDER BY price_eok DESC, price DESC, lawd_cd, apt_name, area, floor, deal_date
LIMIT 1
"""

TOP_TRADES_SQL = f"""
SELECT sgg_nm, apt_name, area_pyeong, price_eok, deal_date FROM ({DETAIL_SQL})
ORDER BY price DESC, lawd_cd, apt_name, area, floor, deal_date
LIMIT 10
"""

RECENT_TRADES_SQL = f"""
SELECT deal_date, sgg_nm, dong, apt_name, area_pyeong, floor, price_eok FROM ({DETAIL_SQL})
ORDER BY deal_date DESC, price DESC, lawd_cd, apt_name, area, floor
"""

TREND_SERIES_SQL = f"""
SELECT CAST(deal_year AS VARCHAR) || '-' || lpad(deal_month, 2, '0') AS ym, sgg_nm,
       count(*) AS trade_count, round(avg(price_per_pyeong), 0) AS avg_price_per_pyeong
FROM ({DETAIL_SQL})
GROUP BY deal_year, deal_month, sgg_nm
"""
