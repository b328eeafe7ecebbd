"""Analytics over the detail mart: period-over-period changes, rolling
trends, exact and approximate quantiles, size and age bands, trade kinds,
agent flows, complex histories, record highs, outliers and a gap-filled
summary. All are aggregations first; windows and joins then run on the
aggregated rows, which are few per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.functions import round_half_away, strip_ws
from aptdeals.functions.dates import month_index
from aptdeals.operators import sqltext as q
from aptdeals.operators.marts import DETAIL_SQL, ppp
from aptdeals.operators.quantiles import exact_median
from aptdeals.operators.shared import written
from aptdeals.schemas import KEY

# Trade kinds reported in reqGbn: a direct sale between the parties, or one
# handled by a licensed agent.
DIRECT_TRADE = "직거래"
BROKERED_TRADE = "중개거래"

# Size bands by exclusive area in square metres, upper bounds inclusive.
AREA_BANDS = [("<=60", 60.0), ("60-85", 85.0), ("85-135", 135.0)]
AREA_BAND_TOP = ">135"

# Building age bands by lower bound in years; negative ages count as new.
AGE_BANDS = [("30+", 30), ("20-29", 20), ("10-19", 10), ("5-9", 5)]

MONTH = ["deal_year", "deal_month", "sgg_nm"]


def _with_ppp(detail: DataFrame) -> DataFrame:
    return detail.withColumn("ppp", ppp())


def _midx(df: DataFrame) -> DataFrame:
    return df.withColumn("midx", month_index("deal_year", "deal_month"))


def month_over_month_change(detail: DataFrame) -> DataFrame:
    """Mean unrounded price per pyeong per district and month against the
    immediately preceding calendar month (null when it had no trades)."""
    m = _midx(_with_ppp(detail).groupBy(*MONTH).agg(F.avg("ppp").alias("mean_ppp")))
    prev = m.select("sgg_nm", (F.col("midx") + 1).alias("midx"), F.col("mean_ppp").alias("prev_mean_ppp"))
    j = m.join(prev, ["sgg_nm", "midx"], "left")
    return j.select(
        *MONTH,
        "mean_ppp",
        "prev_mean_ppp",
        (F.lit(100.0) * (F.col("mean_ppp") / F.col("prev_mean_ppp") - 1)).alias("pct_change"),
    )


def year_over_year_change(detail: DataFrame) -> DataFrame:
    """Exact median price per district and month against the same month a
    year earlier. `median` merges per-group value counts, so memory follows
    the distinct prices of a group, not its rows."""
    m = exact_median(detail, MONTH, "price", "median_price")
    prev = m.select(
        (F.col("deal_year") + 1).alias("deal_year"), "deal_month", "sgg_nm", F.col("median_price").alias("prev_median")
    )
    j = m.join(prev, MONTH, "left")
    return j.select(
        *MONTH,
        "median_price",
        "prev_median",
        (F.lit(100.0) * (F.col("median_price") / F.col("prev_median") - 1)).alias("yoy_pct"),
    )


def rolling_price_trend(detail: DataFrame, months: int = 3) -> DataFrame:
    """Trailing `months`-month trade count and trade-weighted mean price per
    pyeong per district; months without trades give no row but count in the
    window (a range frame over the month index)."""
    m = _midx(
        _with_ppp(detail).groupBy(*MONTH).agg(F.count(F.lit(1)).alias("n"), F.sum("ppp").alias("s"))
    )
    w = Window.partitionBy("sgg_nm").orderBy("midx").rangeBetween(-(months - 1), 0)
    r = m.withColumns({"trades_3m": F.sum("n").over(w), "s3": F.sum("s").over(w)})
    return r.select(*MONTH, F.col("trades_3m").cast("long"), (F.col("s3") / F.col("trades_3m")).alias("ppp_3m"))


def median_price_per_pyeong(detail: DataFrame) -> DataFrame:
    """Exact median of unrounded price per pyeong per district and month."""
    d = _with_ppp(detail)
    counts = d.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("trade_count"))
    return counts.join(exact_median(d, MONTH, "ppp", "median_ppp"), MONTH).select(
        *MONTH, "trade_count", "median_ppp"
    )


def approx_price_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price deciles and quartiles per district over all time from a mergeable
    sketch: each value is an actual price within 1/accuracy of its exact rank,
    in memory bounded by the accuracy, however large a district is."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = detail.groupBy("sgg_nm").agg(
        F.count(F.lit(1)).alias("trades"), F.percentile_approx("price", qs, accuracy).alias("q")
    )
    names = ["q10", "q25", "q50", "q75", "q90"]
    return agg.select("sgg_nm", "trades", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct_complexes(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct complex names traded per district and year, estimated with
    HyperLogLog++ (relative standard deviation `rsd`, so within 5% with
    probability well above 0.95), plus the exact trade count."""
    return detail.groupBy("sgg_nm", "deal_year").agg(
        F.count(F.lit(1)).alias("trades"), F.approx_count_distinct("apt_name", rsd).alias("complexes")
    )


def area_band(area: str = "area"):
    a = F.col(area)
    expr = None
    for name, upper in AREA_BANDS:
        expr = F.when(a <= upper, F.lit(name)) if expr is None else expr.when(a <= upper, F.lit(name))
    return expr.otherwise(F.lit(AREA_BAND_TOP))


def area_band_summary(detail: DataFrame) -> DataFrame:
    """Trades, mean price per pyeong and price range per district and size band."""
    return _with_ppp(detail).groupBy("sgg_nm", area_band().alias("band")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("ppp").alias("mean_ppp"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def direct_trade_share(detail: DataFrame) -> DataFrame:
    """Per district and month: direct, brokered and unknown trades and the
    direct share of the known ones."""
    kind = strip_ws(F.coalesce(F.col("req_gbn"), F.lit("")))
    agg = detail.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum((kind == DIRECT_TRADE).cast("long")).alias("direct"),
        F.sum((kind == BROKERED_TRADE).cast("long")).alias("brokered"),
    )
    known = F.col("direct") + F.col("brokered")
    return agg.select(
        *MONTH,
        "trades",
        "direct",
        "brokered",
        (F.col("trades") - known).alias("unknown"),
        F.when(known > 0, F.col("direct") / known).alias("direct_share"),
    )


def agent_district_flow(detail: DataFrame) -> DataFrame:
    """Brokered trades per sale district and agent district. The agent field
    may list several districts separated by commas; each named district
    counts once per trade, blanks are skipped."""
    names = F.array_distinct(
        F.filter(F.transform(F.split(F.coalesce("estate_agent_sgg_nm", F.lit("")), ","), strip_ws), lambda x: x != "")
    )
    return (
        detail.select("sgg_nm", F.explode(names).alias("agent_district"))
        .groupBy("sgg_nm", "agent_district")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def complex_price_history(detail: DataFrame) -> DataFrame:
    """Monthly trades, mean price per pyeong and top price per complex."""
    return _with_ppp(detail).groupBy("lawd_cd", "apt_name", "deal_year", "deal_month").agg(
        F.count(F.lit(1)).alias("trades"), F.avg("ppp").alias("mean_ppp"), F.max("price").alias("max_price")
    )


def complex_record_highs(detail: DataFrame) -> DataFrame:
    """Trades that beat every earlier-dated price of their complex and unit
    size; trades on the same day are compared only with earlier days, and a
    type's first day is all records. The window runs over one row per type
    and day (the day's top price), so its size follows the calendar, not the
    number of trades of a busy complex."""
    unit = ["lawd_cd", "apt_name", "area"]
    daily = detail.groupBy(*unit, "deal_date").agg(F.max("price").alias("day_max"))
    w = Window.partitionBy(*unit).orderBy("deal_date").rowsBetween(Window.unboundedPreceding, -1)
    highs = daily.select(*unit, "deal_date", F.max("day_max").over(w).alias("prev_high"))
    h = detail.join(highs, [*unit, "deal_date"])
    return h.where(F.col("prev_high").isNull() | (F.col("price") > F.col("prev_high"))).select(*KEY, "prev_high")


def top_complexes_by_volume(detail: DataFrame, k: int = 10) -> DataFrame:
    """The k complexes with most trades per district (ties by name). The rank
    filter becomes a per-partition group limit ahead of the final window."""
    c = detail.groupBy("sgg_nm", "apt_name").agg(F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("sgg_nm").orderBy(F.desc("trades"), "apt_name")
    return (
        c.withColumn("rank_in_sgg", F.row_number().over(w))
        .where(F.col("rank_in_sgg") <= k)
        .select("sgg_nm", "apt_name", "trades", F.col("rank_in_sgg").cast("int"))
    )


def summary_gap_fill(detail: DataFrame) -> DataFrame:
    """The monthly summary on the complete grid of districts by months from
    the first to the last month with trades; empty months get 0 trades and a
    null mean. Each district row generates its own month sequence."""
    m = _midx(
        detail.groupBy(*MONTH).agg(
            F.count(F.lit(1)).alias("trade_count"), round_half_away(F.avg("price"), 0).alias("avg_price")
        )
    )
    span = m.groupBy("sgg_nm").agg(F.min("midx").alias("lo"), F.max("midx").alias("hi"))
    everywhere = Window.partitionBy()
    span = span.select(
        "sgg_nm", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi")
    )
    grid = span.select("sgg_nm", F.explode(F.sequence("lo", "hi")).alias("midx"))
    j = grid.join(m.drop("deal_year", "deal_month"), ["sgg_nm", "midx"], "left")
    year = F.floor(F.col("midx") / 12).cast("int")
    return j.select(
        year.alias("deal_year"),
        F.lpad((F.col("midx") - year * 12 + 1).cast("string"), 2, "0").alias("deal_month"),
        "sgg_nm",
        F.coalesce("trade_count", F.lit(0)).cast("long").alias("trade_count"),
        "avg_price",
    )


def price_outliers(detail: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Trades whose price per pyeong lies more than `threshold` median
    absolute deviations from their district-month median."""
    d = written(_with_ppp(detail).select(*dict.fromkeys([*KEY, *MONTH]), "ppp"), "unit-prices")
    d = d.join(exact_median(d, MONTH, "ppp", "med"), MONTH)
    d = d.join(exact_median(d, MONTH, F.abs(F.col("ppp") - F.col("med")), "mad"), MONTH)
    dev = F.col("ppp") - F.col("med")
    return d.where((F.col("mad") > 0) & (F.abs(dev) > threshold * F.col("mad"))).select(
        *KEY, (dev / F.col("mad")).alias("score")
    )


def age_band():
    age = F.col("deal_year") - F.col("build_year")
    expr = F.when(F.col("build_year") == 0, F.lit("unknown"))
    for name, lower in AGE_BANDS:
        expr = expr.when(age >= lower, F.lit(name))
    return expr.otherwise(F.lit("new"))


def building_age_profile(detail: DataFrame) -> DataFrame:
    """Trades and mean price per district and building age band."""
    return detail.groupBy("sgg_nm", age_band().alias("band")).agg(
        F.count(F.lit(1)).alias("trades"), F.avg("price").alias("mean_price")
    )


def store_key_audit(store: DataFrame) -> DataFrame:
    """One row checking the stored table's promises: unique keys, valid
    dates, two-digit month text agreeing with the date, and sentinel counts."""
    month_ok = F.col("deal_month").rlike(r"^(0[1-9]|1[0-2])$") & (
        F.col("deal_date").isNull() | (F.col("deal_month").cast("int") == F.month("deal_date"))
    )
    flags = {
        "null_dates": F.col("deal_date").isNull(),
        "bad_month_text": ~month_ok,
        "zero_price": F.col("price") == 0,
        "zero_area": F.col("area") == 0,
        "zero_build_year": F.col("build_year") == 0,
    }
    # Per key first (partially aggregated), then one row over the keys: the
    # distinct-key count and the row counts come out of the same pass.
    per_key = store.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v.cast("long")).alias(k) for k, v in flags.items()]
    )
    totals = per_key.agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys"), *[F.sum(k).alias(k) for k in flags]
    )
    return totals.select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) - F.col("keys")).cast("long").alias("duplicate_keys"),
        *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in flags],
    )


_D = f"(SELECT *, price / (area / 3.3058::DOUBLE) AS ppp, deal_year * 12 + CAST(deal_month AS INT) - 1 AS midx FROM ({DETAIL_SQL}))"

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (SELECT deal_year, deal_month, sgg_nm, any_value(midx) AS midx, avg(ppp) AS mean_ppp FROM {_D} GROUP BY ALL)
SELECT a.deal_year, a.deal_month, a.sgg_nm, a.mean_ppp, b.mean_ppp AS prev_mean_ppp,
       100.0 * (a.mean_ppp / b.mean_ppp - 1) AS pct_change
FROM m a LEFT JOIN m b ON a.sgg_nm = b.sgg_nm AND b.midx = a.midx - 1
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH m AS (SELECT deal_year, deal_month, sgg_nm, CAST(median(price) AS DOUBLE) AS median_price FROM {_D} GROUP BY ALL)
SELECT a.deal_year, a.deal_month, a.sgg_nm, a.median_price, b.median_price AS prev_median,
       100.0 * (a.median_price / b.median_price - 1) AS yoy_pct
FROM m a LEFT JOIN m b ON a.sgg_nm = b.sgg_nm AND b.deal_year = a.deal_year - 1 AND b.deal_month = a.deal_month
"""

ROLLING_PRICE_TREND_SQL = f"""
WITH m AS (SELECT deal_year, deal_month, sgg_nm, any_value(midx) AS midx, count(*) AS n, sum(ppp) AS s
           FROM {_D} GROUP BY ALL)
SELECT a.deal_year, a.deal_month, a.sgg_nm, CAST(sum(b.n) AS BIGINT) AS trades_3m, sum(b.s) / sum(b.n) AS ppp_3m
FROM m a JOIN m b ON a.sgg_nm = b.sgg_nm AND b.midx BETWEEN a.midx - 2 AND a.midx
GROUP BY a.deal_year, a.deal_month, a.sgg_nm
"""

MEDIAN_PRICE_PER_PYEONG_SQL = f"""
SELECT deal_year, deal_month, sgg_nm, count(*) AS trade_count, median(ppp) AS median_ppp FROM {_D} GROUP BY ALL
"""

AREA_BAND_SUMMARY_SQL = f"""
SELECT sgg_nm, CASE WHEN area <= 60 THEN '<=60' WHEN area <= 85 THEN '60-85' WHEN area <= 135 THEN '85-135'
                    ELSE '>135' END AS band,
       count(*) AS trades, avg(ppp) AS mean_ppp, min(price) AS min_price, max(price) AS max_price
FROM {_D} GROUP BY ALL
"""

DIRECT_TRADE_SHARE_SQL = f"""
WITH a AS (SELECT deal_year, deal_month, sgg_nm, count(*) AS trades,
    CAST(sum(CASE WHEN {q.strip("coalesce(req_gbn, '')")} = '직거래' THEN 1 ELSE 0 END) AS BIGINT) AS direct,
    CAST(sum(CASE WHEN {q.strip("coalesce(req_gbn, '')")} = '중개거래' THEN 1 ELSE 0 END) AS BIGINT) AS brokered
  FROM {_D} GROUP BY ALL)
SELECT deal_year, deal_month, sgg_nm, trades, direct, brokered, trades - direct - brokered AS unknown,
       CASE WHEN direct + brokered > 0 THEN direct / (direct + brokered) END AS direct_share
FROM a
"""

AGENT_DISTRICT_FLOW_SQL = f"""
WITH t AS (SELECT rowid_ AS r, sgg_nm, unnest(string_split(coalesce(estate_agent_sgg_nm, ''), ',')) AS part
           FROM (SELECT row_number() OVER () AS rowid_, * FROM {_D})),
n AS (SELECT DISTINCT r, sgg_nm, {q.strip("part")} AS agent_district FROM t)
SELECT sgg_nm, agent_district, count(*) AS trades FROM n WHERE agent_district <> '' GROUP BY ALL
"""

COMPLEX_PRICE_HISTORY_SQL = f"""
SELECT lawd_cd, apt_name, deal_year, deal_month, count(*) AS trades, avg(ppp) AS mean_ppp, max(price) AS max_price
FROM {_D} GROUP BY ALL
"""

COMPLEX_RECORD_HIGHS_SQL = f"""
SELECT lawd_cd, apt_name, area, floor, deal_date, price, prev_high FROM (
  SELECT *, max(price) OVER (PARTITION BY lawd_cd, apt_name, area ORDER BY deal_date
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prev_high
  FROM {_D})
WHERE prev_high IS NULL OR price > prev_high
"""

TOP_COMPLEXES_BY_VOLUME_SQL = f"""
SELECT sgg_nm, apt_name, trades, CAST(rank_in_sgg AS INTEGER) AS rank_in_sgg FROM (
  SELECT sgg_nm, apt_name, count(*) AS trades,
         row_number() OVER (PARTITION BY sgg_nm ORDER BY count(*) DESC, apt_name) AS rank_in_sgg
  FROM {_D} GROUP BY sgg_nm, apt_name)
WHERE rank_in_sgg <= 10
"""

SUMMARY_GAP_FILL_SQL = f"""
WITH m AS (SELECT sgg_nm, any_value(midx) AS midx, count(*) AS trade_count, round(avg(price), 0) AS avg_price
           FROM {_D} GROUP BY deal_year, deal_month, sgg_nm),
g AS (SELECT s.sgg_nm, i AS midx FROM (SELECT DISTINCT sgg_nm FROM m) s,
      (SELECT unnest(generate_series((SELECT min(midx) FROM m), (SELECT max(midx) FROM m))) AS i))
SELECT CAST(g.midx // 12 AS INTEGER) AS deal_year, lpad(CAST(g.midx % 12 + 1 AS VARCHAR), 2, '0') AS deal_month,
       g.sgg_nm, coalesce(m.trade_count, 0) AS trade_count, m.avg_price
FROM g LEFT JOIN m ON g.sgg_nm = m.sgg_nm AND g.midx = m.midx
"""

PRICE_OUTLIERS_SQL = f"""
WITH d AS {_D},
md AS (SELECT deal_year, deal_month, sgg_nm, median(ppp) AS med FROM d GROUP BY ALL),
dm AS (SELECT d.*, md.med FROM d JOIN md USING (deal_year, deal_month, sgg_nm)),
ma AS (SELECT deal_year, deal_month, sgg_nm, median(abs(ppp - med)) AS mad FROM dm GROUP BY ALL)
SELECT lawd_cd, apt_name, area, floor, deal_date, price, (ppp - med) / mad AS score
FROM dm JOIN ma USING (deal_year, deal_month, sgg_nm)
WHERE mad > 0 AND abs(ppp - med) > 5 * mad
"""

BUILDING_AGE_PROFILE_SQL = f"""
SELECT sgg_nm, CASE WHEN build_year = 0 THEN 'unknown' WHEN building_age >= 30 THEN '30+'
                    WHEN building_age >= 20 THEN '20-29' WHEN building_age >= 10 THEN '10-19'
                    WHEN building_age >= 5 THEN '5-9' ELSE 'new' END AS band,
       count(*) AS trades, avg(price) AS mean_price
FROM {_D} GROUP BY ALL
"""

STORE_KEY_AUDIT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT lawd_cd, apt_name, area, floor, deal_date, price FROM trade_store)) AS duplicate_keys,
       CAST(sum(CASE WHEN deal_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dates,
       CAST(sum(CASE WHEN regexp_full_match(deal_month, '0[1-9]|1[0-2]')
                      AND (deal_date IS NULL OR CAST(deal_month AS INT) = month(deal_date)) THEN 0 ELSE 1 END) AS BIGINT) AS bad_month_text,
       CAST(sum(CASE WHEN price = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_price,
       CAST(sum(CASE WHEN area = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_area,
       CAST(sum(CASE WHEN build_year = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_build_year
FROM trade_store
"""

