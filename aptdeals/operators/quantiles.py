"""Exact medians that stay bounded when one group holds most of the rows.

`F.median` keeps every distinct value of a group in one aggregation buffer.
Here a mergeable sketch (`percentile_approx`) first brackets the two middle
ranks of each group. One aggregation then reduces each group to three kinds
of cells: the count below the bracket, the count above it, and one count per
distinct value inside it (a small fraction of the group). A window over those
few cells per group gives every cell's rank span, so the values at the middle
ranks are found exactly by counting. A group whose bracket misses a middle
rank (the sketch's rank guarantee makes that rare) is computed with
`F.median` instead.

The per-group results are small and are written as they are computed, so
calling `exact_median` runs its passes right away. It reads `df` twice: a caller
whose `df` takes work to compute writes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.operators.shared import written

SKETCH_ACCURACY = 10000
BRACKET = 4.0 / SKETCH_ACCURACY


def exact_median(df: DataFrame, keys: list[str], value, name: str = "median") -> DataFrame:
    """One row per group of `keys` with `name` = the median of `value`
    (a column or column name), the mean of the two middle values for an even
    count, as a double. Nulls are ignored."""
    v = F.col(value) if isinstance(value, str) else value
    d = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo_q, hi_q = max(0.0, 0.5 - BRACKET), min(1.0, 0.5 + BRACKET)
    # One row per group; written so the sketch pass is not repeated by the
    # passes that use it.
    sketched = d.groupBy(*keys).agg(F.percentile_approx("_v", [lo_q, hi_q], SKETCH_ACCURACY).alias("_b"))
    bounds = written(sketched, "median-brackets")
    j = d.join(bounds, keys)
    side = (
        F.when(F.col("_v") < F.col("_b")[0], F.lit(-1))
        .when(F.col("_v") > F.col("_b")[1], F.lit(1))
        .otherwise(F.lit(0))
    )
    cells = j.groupBy(*keys, side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_iv")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    # Cells in rank order: below, inside values ascending, above.
    w = Window.partitionBy(*keys).orderBy("_side", "_iv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(*keys)
    spans = cells.select(
        *keys,
        "_side",
        "_iv",
        (F.sum("_c").over(w) - F.col("_c")).alias("_start"),
        F.sum("_c").over(w).alias("_stop"),
        F.sum("_c").over(everything).alias("_n"),
    )
    k1 = F.expr("(_n - 1) div 2")
    k2 = F.expr("_n div 2")
    inside = F.col("_side") == 0
    hit1 = inside & (F.col("_start") <= k1) & (k1 < F.col("_stop"))
    hit2 = inside & (F.col("_start") <= k2) & (k2 < F.col("_stop"))
    middle = spans.groupBy(*keys).agg(
        F.max(F.when(hit1, F.col("_iv"))).alias("_v1"), F.max(F.when(hit2, F.col("_iv"))).alias("_v2")
    )
    picked = written(middle, "medians")
    ok = F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    found = picked.where(ok).select(*keys, ((F.col("_v1") + F.col("_v2")) / 2).alias(name))
    missed = picked.where(~ok).select(*keys)
    if missed.isEmpty():
        return found
    fallback = d.join(missed, keys, "left_semi").groupBy(*keys).agg(F.median("_v").alias(name))
    return found.unionByName(fallback)
