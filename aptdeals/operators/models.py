"""Models and graph jobs over the trades: complex identities from shared
sequence codes, a repeat-sales price index, a hedonic price model and a
review list of unusually priced trades.

Heavy lifting stays in Spark (joins, aggregations, MLlib); Python runs only
on small per-district systems of normal equations inside applyInPandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aptdeals.functions import blank_if_null, strip_ws
from aptdeals.functions.dates import month_index
from aptdeals.operators.components import connected_components
from aptdeals.operators.marts import ppp
from aptdeals.operators.quantiles import exact_median
from aptdeals.operators.shared import written
from aptdeals.schemas import KEY


# --- complex identities -------------------------------------------------------------

def complex_identity_resolution(raw: DataFrame) -> DataFrame:
    """Groups complex-name spellings of a district that share an apartment
    sequence code, directly or through other names. complex_id is the smallest
    name of the group by code point."""
    names = (
        raw.select("lawd_cd", strip_ws(blank_if_null("apt_name")).alias("apt_name"), "apt_seq")
        .where(F.col("apt_seq").isNotNull() & (F.col("apt_seq") != ""))
        .distinct()
        .withColumn("node", F.struct("lawd_cd", "apt_name"))
    )
    # Names with one code are linked to the smallest of them, not to each other.
    first = names.groupBy("lawd_cd", "apt_seq").agg(F.min("node").alias("first"))
    groups = connected_components(names.join(first, ["lawd_cd", "apt_seq"]).select("node", "first"))
    return groups.select("node.lawd_cd", "node.apt_name", F.col("component.apt_name").alias("complex_id"))


# --- repeat-sales index ----------------------------------------------------------------

UNIT = ["lawd_cd", "apt_name", "area", "floor"]

_SOLVE_SCHEMA = T.StructType(
    [
        T.StructField("sgg_nm", T.StringType()),
        T.StructField("midx", T.IntegerType()),
        T.StructField("log_index", T.DoubleType()),
    ]
)


def repeat_sale_pairs(detail: DataFrame) -> DataFrame:
    """Consecutive valid sales of one unit (complex, area, floor) in different
    months, with the log price ratio. Consecutive sales in different months
    are always the last sale of one month with sales and the first sale of
    the next, so each unit is first reduced to one row per month; the window
    then runs over months, not over every sale of a busy unit."""
    d = detail.withColumn("midx", month_index("deal_year", "deal_month"))
    order = F.struct("deal_date", "price")
    months = d.groupBy(*UNIT, "sgg_nm", "midx").agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price")
    )
    w = Window.partitionBy(*UNIT).orderBy("midx")
    lagged = months.select(
        "sgg_nm",
        "midx",
        "first_price",
        F.lag("midx").over(w).alias("m1"),
        F.lag("last_price").over(w).alias("p1"),
    )
    return lagged.where(F.col("m1").isNotNull()).select(
        "sgg_nm",
        F.col("m1").cast("int").alias("m1"),
        F.col("midx").cast("int").alias("m2"),
        F.log(F.col("first_price") / F.col("p1")).alias("r"),
    )


def repeat_sales_index(detail: DataFrame) -> DataFrame:
    """Monthly price index per district from repeat sales, fitted over all
    months at once: log index b_m minimizes the squared error of
    log(p2/p1) - b_m2 + b_m1 over all pairs, with the first month at 0 and
    index = 100 exp(b). The normal equations are summed in Spark (one row per
    district and month pair), so only a months-by-months system per district
    reaches Python."""
    # Nested so it is shipped to the Python workers by value with the job.
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        """Least squares for one district from its aggregated normal equations:
        rows (i, j, a) of X'X and (i, -1, b) of X'y, with b at the first month
        fixed to 0; months not connected to the first one are left out."""
        sgg = pdf["sgg_nm"].iloc[0]
        mat = pdf[pdf["j"] >= 0]
        months = sorted(set(mat["i"]))
        first = months[0]
        adj: dict[int, set[int]] = {m: set() for m in months}
        for i, j in zip(mat["i"], mat["j"]):
            if i != j:
                adj[i].add(j)
        seen, stack = {first}, [first]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        comp = sorted(seen)
        free = [m for m in comp if m != first]
        pos = {m: k for k, m in enumerate(free)}
        a = np.zeros((len(free), len(free)))
        b = np.zeros(len(free))
        for i, j, v in zip(mat["i"], mat["j"], mat["v"]):
            if i in pos and j in pos:
                a[pos[i], pos[j]] += v
        vec = pdf[pdf["j"] < 0]
        for i, v in zip(vec["i"], vec["v"]):
            if i in pos:
                b[pos[i]] += v
        sol = np.linalg.solve(a, b) if free else np.zeros(0)
        out = [(sgg, first, 0.0)] + [(sgg, m, float(sol[pos[m]])) for m in free]
        return pd.DataFrame(out, columns=["sgg_nm", "midx", "log_index"])

    pairs = repeat_sale_pairs(detail)
    entries = pairs.select(
        "sgg_nm",
        F.explode(
            F.array(
                F.struct(F.col("m2").alias("i"), F.col("m2").alias("j"), F.lit(1.0).alias("v")),
                F.struct(F.col("m1").alias("i"), F.col("m1").alias("j"), F.lit(1.0).alias("v")),
                F.struct(F.col("m1").alias("i"), F.col("m2").alias("j"), F.lit(-1.0).alias("v")),
                F.struct(F.col("m2").alias("i"), F.col("m1").alias("j"), F.lit(-1.0).alias("v")),
                F.struct(F.col("m2").alias("i"), F.lit(-1).alias("j"), F.col("r").alias("v")),
                F.struct(F.col("m1").alias("i"), F.lit(-1).alias("j"), (-F.col("r")).alias("v")),
            )
        ).alias("e"),
    ).select("sgg_nm", "e.i", "e.j", "e.v")
    system = entries.groupBy("sgg_nm", "i", "j").agg(F.sum("v").alias("v"))
    solved = system.groupBy("sgg_nm").applyInPandas(solve, _SOLVE_SCHEMA)
    counts = pairs.groupBy("sgg_nm", F.col("m2").alias("midx")).agg(F.count(F.lit(1)).alias("pairs_in_month"))
    j = solved.join(counts, ["sgg_nm", "midx"], "left")
    year = F.floor(F.col("midx") / 12).cast("int")
    return j.select(
        "sgg_nm",
        year.alias("deal_year"),
        F.lpad((F.col("midx") - year * 12 + 1).cast("string"), 2, "0").alias("deal_month"),
        (F.lit(100.0) * F.exp("log_index")).alias("index"),
        F.coalesce("pairs_in_month", F.lit(0)).cast("long").alias("pairs_in_month"),
    )


# --- hedonic price model ---------------------------------------------------------------

#: What a price depends on besides the complex.
TRAITS = ["log_area", "floor_d", "age_d", "midx_d"]


def _features(detail: DataFrame) -> DataFrame:
    built = F.when(F.col("build_year") > 0, F.col("build_year")).otherwise(F.col("deal_year"))
    return detail.select(
        *KEY,
        "sgg_nm",
        F.log("area").alias("log_area"),
        F.col("floor").cast("double").alias("floor_d"),
        (F.col("deal_year") - built).cast("double").alias("age_d"),
        month_index("deal_year", "deal_month").cast("double").alias("midx_d"),
        F.log("price").alias("label"),
    )


def trait_slopes(trades: DataFrame, complexes: DataFrame, reg_param: float = 0.001) -> list[float]:
    """The weight of each trait, from how trades differ from the mean of their
    complex: the weights that a regression with one effect per complex finds,
    without a column for each complex."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    differences = trades.join(complexes, ["lawd_cd", "apt_name"]).select(
        *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in [*TRAITS, "label"]]
    )
    rows = VectorAssembler(inputCols=TRAITS, outputCol="features").transform(differences)
    return LinearRegression(regParam=reg_param, fitIntercept=False, solver="normal").fit(rows).coefficients.tolist()


def hedonic_price_model(detail: DataFrame, split_date: str = "2025-01-01") -> DataFrame:
    """Fits log prices before `split_date` on log area, floor, building age
    (missing build year as new), a linear month trend and an effect of each
    complex, and predicts the price of every trade from that date on. A complex
    without earlier trades has the mean effect of its district, or of all."""
    f = _features(detail)
    earlier = f.where(F.col("deal_date") < F.lit(split_date).cast("date"))
    later = f.where(F.col("deal_date") >= F.lit(split_date).cast("date"))
    if earlier.isEmpty():
        # Nothing to learn from: the later trades, with no prediction.
        return later.select(*KEY, F.lit(None).cast("double").alias("predicted_price"))
    means = [F.avg(c).alias(f"mean_{c}") for c in [*TRAITS, "label"]]
    complexes = earlier.groupBy("lawd_cd", "apt_name").agg(F.first("sgg_nm").alias("district"), F.count(F.lit(1)).alias("n"), *means)
    complexes = written(complexes, "complex-means")
    slopes = trait_slopes(earlier, complexes)

    def explained(prefix: str = ""):
        return sum((F.col(prefix + c) * w for c, w in zip(TRAITS, slopes)), F.lit(0.0))

    effects = complexes.select("lawd_cd", "apt_name", "district", "n", (F.col("mean_label") - explained("mean_")).alias("effect"))
    mean_effect = F.sum(F.col("effect") * F.col("n")) / F.sum("n")
    districts = effects.groupBy(F.col("district").alias("sgg_nm")).agg(mean_effect.alias("district_effect"))
    overall = effects.agg(mean_effect).first()[0]
    known = later.join(effects.drop("district", "n"), ["lawd_cd", "apt_name"], "left").join(districts, "sgg_nm", "left")
    effect = F.coalesce("effect", "district_effect", F.lit(overall))
    return known.select(*KEY, F.exp(effect + explained()).alias("predicted_price"))


# --- unusual prices for review -----------------------------------------------------------

def price_anomaly_model(
    detail: DataFrame, threshold: float = 3.5, min_trades: int = 3, min_scale: float = 0.05
) -> DataFrame:
    """Trades whose price per pyeong is far from what is normal for their
    complex in that month. Normal is the median of the complex's trades that
    month; the spread is the complex's median absolute deviation of log
    residuals over all months, scaled to a standard deviation and floored at
    `min_scale` (so a complex of near-identical prices does not flag trivial
    differences). A month with fewer than `min_trades` trades has no median of
    its own to speak of, so its trades are held against the complex's median
    over all months. Trades with a robust z-score beyond `threshold` are listed."""
    cm = ["lawd_cd", "apt_name", "deal_year", "deal_month"]
    d = written(detail.select(*dict.fromkeys([*KEY, *cm]), F.log(ppp()).alias("log_ppp")), "unit-prices")
    month_trades = d.groupBy(*cm).agg(F.count(F.lit(1)).alias("month_trades"))
    overall = exact_median(d, cm[:2], "log_ppp", "usual_log")
    d = d.join(exact_median(d, cm, "log_ppp", "month_log"), cm).join(month_trades, cm).join(overall, cm[:2])
    d = d.withColumn("normal_log", F.when(F.col("month_trades") >= min_trades, F.col("month_log")).otherwise(F.col("usual_log")))
    d = written(d.withColumn("resid", F.col("log_ppp") - F.col("normal_log")), "price-residuals")
    mad = exact_median(d, ["lawd_cd", "apt_name"], F.abs(F.col("resid")), "mad")
    d = d.join(mad, ["lawd_cd", "apt_name"]).withColumn(
        "scale", F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(min_scale))
    )
    z = F.col("resid") / F.col("scale")
    return d.where(F.abs(z) > threshold).select(
        *KEY,
        F.exp("log_ppp").alias("price_per_pyeong"),
        F.exp("normal_log").alias("normal_price_per_pyeong"),
        z.alias("score"),
    )
