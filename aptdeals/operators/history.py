"""What the stored table leaves out of the landed reports: earlier versions of
overwritten values, and which stored rows are one and the same sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.operators import sqltext as q
from aptdeals.operators.clean import clean_raw
from aptdeals.operators.merge import valid_rows
from aptdeals.operators.models import complex_identity_resolution
from aptdeals.schemas import KEY, MUTABLE

SALE = ["lawd_cd", "complex_id", "area", "floor", "deal_date"]


def _joined_runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """Neighbouring rows of a group with equal `vals` as one row, numbered by
    `version` within the group in order of `src_seq`; `reports` are summed."""
    order = Window.partitionBy(*group).orderBy("src_seq")
    starts = (~F.lag("vals").over(order).eqNullSafe(F.col("vals"))).cast("int")
    numbered = rows.withColumn("starts", starts).withColumn(
        "version", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy(*group, "version").agg(
        F.min_by("valid_from", "src_seq").alias("valid_from"),
        F.first("vals").alias("vals"),
        F.sum("reports").alias("reports"),
        F.min("src_seq").alias("src_seq"),
    )


def trade_history(raw: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Every version of the six columns that an upsert overwrites, per key,
    with the landing time from which it held and the one that ended it (null
    for the version still in force). Copies of a landed row count once.

    Reports of a key are first joined within stretches of `span` arrival
    numbers, so a key with a large share of all rows is spread over many tasks
    and only its changes meet in one."""
    rows = valid_rows(clean_raw(raw)).select(
        *KEY,
        "src_seq",
        F.floor(F.col("src_seq") / span).alias("stretch"),
        F.col("landed_at").alias("valid_from"),
        F.struct(*MUTABLE).alias("vals"),
    )
    # Copies of a landed row are neighbours in arrival order.
    arrival = Window.partitionBy(*KEY, "stretch").orderBy("src_seq")
    copy = F.lag("src_seq").over(arrival).eqNullSafe(F.col("src_seq"))
    rows = rows.withColumn("reports", F.when(copy, 0).otherwise(1).cast("long"))
    versions = _joined_runs(_joined_runs(rows, [*KEY, "stretch"]).drop("version"), KEY)
    return versions.select(
        *KEY,
        "version",
        "vals.*",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version")).alias("valid_to"),
        "reports",
    )


def sales_ledger(raw: DataFrame) -> DataFrame:
    """One row per real sale: spellings of a complex that share a code are
    united, and of several reported prices the last one counts. Rows without a
    real date, a price or an area are left out; copies of a landed row count
    once. Reports collapse per stored key before they meet as one sale."""
    rows = valid_rows(clean_raw(raw)).where("price > 0 AND area > 0").select(*KEY, "src_seq")
    keys = rows.dropDuplicates(["src_seq"]).groupBy(*KEY).agg(
        F.min("src_seq").alias("first_seq"), F.max("src_seq").alias("last_seq"), F.count(F.lit(1)).alias("reports")
    )
    named = keys.join(complex_identity_resolution(raw), ["lawd_cd", "apt_name"], "left").withColumn(
        "complex_id", F.coalesce("complex_id", "apt_name")
    )
    return named.groupBy(*SALE).agg(
        F.max_by("price", "last_seq").alias("price"),
        F.min_by("price", "first_seq").alias("first_price"),
        F.sum("reports").alias("reports"),
        F.count_distinct("apt_name").cast("int").alias("spellings"),
        F.count(F.lit(1)).cast("int").alias("stored_rows"),
    )


_KEY = ", ".join(KEY)
_VALUES = ", ".join(MUTABLE)

# Reference SQL (DuckDB): versions numbered by a running count of changes.
TRADE_HISTORY_SQL = f"""
WITH c AS (SELECT *, struct_pack({_VALUES}) AS vals FROM ({q.CLEAN_RAW_DISTINCT}) WHERE deal_date IS NOT NULL),
s AS (SELECT *, CAST(lag(vals) OVER (PARTITION BY {_KEY} ORDER BY src_seq) IS DISTINCT FROM vals AS INTEGER) AS starts
      FROM c),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY {_KEY} ORDER BY src_seq) AS INTEGER) AS version FROM s),
g AS (SELECT {_KEY}, version, any_value(vals) AS vals, arg_min(landed_at, src_seq) AS valid_from, count(*) AS reports
      FROM v GROUP BY {_KEY}, version)
SELECT {_KEY}, version, {", ".join(f"vals.{c} AS {c}" for c in MUTABLE)}, valid_from,
       lead(valid_from) OVER (PARTITION BY {_KEY} ORDER BY version) AS valid_to, reports
FROM g
"""
