"""What each unit size of each complex is worth in the newest month.

Prices per pyeong are explained by a value of the complex and a value of the
month, fitted to the logarithms of all trades by least squares. A complex that
last sold years ago is then carried to the newest month by the month values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.functions.dates import month_index
from aptdeals.operators.marts import PYEONG_M2, ppp, valid_trades
from aptdeals.operators.shared import written

COMPLEX = ["lawd_cd", "apt_name"]


def month_values(cells: DataFrame) -> dict[int, float]:
    """The least-squares value of each month, relative to the newest one, from
    trades summed up by complex and month (midx, n, total). Only months linked
    to the newest one have a value: a complex traded in both, or in months that
    are linked themselves.

    Without the complex values, which follow from the month values, one equation
    for each month remains. Spark sums up their coefficients; only a table of
    months by months reaches the driver."""
    sums = {"n": F.sum("n"), "total": F.sum("total"), "months": F.collect_list(F.struct("midx", "n", "total"))}
    complexes = cells.groupBy(*COMPLEX).agg(*[v.alias(k) for k, v in sums.items()])
    first = complexes.select("n", "months", (F.col("total") / F.col("n")).alias("mean"), F.explode("months").alias("a"))
    right = F.col("a.total") - F.col("a.n") * F.col("mean")
    rows = first.groupBy(F.col("a.midx").alias("i")).agg(F.sum(right).alias("right"), F.sum("a.n").alias("n")).collect()
    pairs = first.select("n", "a", F.explode("months").alias("b"))
    shared = pairs.groupBy(F.col("a.midx").alias("i"), F.col("b.midx").alias("j")).agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("n")).alias("v")).collect()
    if not rows:
        return {}
    months = sorted(r.i for r in rows)
    place = {m: k for k, m in enumerate(months)}
    matrix, known = np.zeros((len(months), len(months))), np.zeros(len(months))
    for r in rows:
        matrix[place[r.i], place[r.i]] += r.n
        known[place[r.i]] = r.right
    linked = np.zeros_like(matrix, bool)
    for r in shared:
        matrix[place[r.i], place[r.j]] -= r.v
        linked[place[r.i], place[r.j]] = True
    reached = np.arange(len(months)) == len(months) - 1
    while (more := reached | linked[reached].any(0)).sum() > reached.sum():
        reached = more
    free = np.flatnonzero(reached)[:-1]
    values = np.linalg.solve(matrix[np.ix_(free, free)], known[free])
    return {months[-1]: 0.0} | {months[k]: float(v) for k, v in zip(free, values)}


def complex_valuation(store: DataFrame) -> DataFrame:
    """One row per complex and unit size with valid trades: their number, the
    latest date and the highest price on it, and the value in the newest month,
    in the unit of price. Complexes that no chain of common months links to the
    newest month have no such value and are left out."""
    trades = valid_trades(store).select(*COMPLEX, "area", "deal_date", "price", month_index("deal_year", "deal_month").alias("midx"), F.log(ppp()).alias("y"))
    cells = written(trades.groupBy(*COMPLEX, "midx").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total")), "complex-months")
    values = store.sparkSession.createDataFrame(list(month_values(cells).items()), "midx int, month_value double")
    # One row per month of the calendar.
    explained = cells.join(F.broadcast(values), "midx")
    complexes = explained.groupBy(*COMPLEX).agg(
        (F.sum(F.col("total") - F.col("n") * F.col("month_value")) / F.sum("n")).alias("complex_value")
    )
    units = trades.groupBy(*COMPLEX, "area").agg(F.count(F.lit(1)).alias("trades"), F.max("deal_date").alias("last_date"), F.max_by("price", F.struct("deal_date", "price")).alias("last_price"))
    return units.join(complexes, COMPLEX).select(
        *COMPLEX, "area", "trades", "last_date", "last_price", (F.exp("complex_value") * F.col("area") / F.lit(PYEONG_M2)).alias("value")
    )
