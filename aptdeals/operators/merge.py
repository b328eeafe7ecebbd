"""Merging cleaned batches into the stored trades, as DataFrame functions.

Rows of a batch act as if applied one by one in arrival order: per key, the
first row sets the insert-only columns and the last row sets the six mutable
ones; a key already stored keeps everything but the mutable columns. That is
computed in one aggregation per key (min_by / max_by on the arrival order,
partially aggregated before the shuffle, so a hot key costs one row per task)
and one full outer join with the stored rows of the touched partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.operators import sqltext as q
from aptdeals.operators.clean import clean_raw
from aptdeals.operators.shared import small_side, written
from aptdeals.schemas import INSERT_ONLY, KEY, MUTABLE, PARTITION_COLUMNS, STORE_COLUMNS

INSERT_FIELDS = [c for c in INSERT_ONLY if c != "created_at"]


def valid_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("deal_date").isNotNull())


def collapse_batch(cleaned: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per key of a cleaned batch: insert-only columns from the first
    row and mutable ones from the last row in `order` (default src_seq).
    Rows without a deal date are left out; they are rejects."""
    order = order or ["src_seq"]
    seq = F.struct(*[F.col(c) for c in order])
    good = valid_rows(cleaned)
    agg = good.groupBy(*KEY).agg(
        F.min_by(F.struct(*INSERT_FIELDS), seq).alias("_first"),
        F.max_by(F.struct(*MUTABLE), seq).alias("_last"),
    )
    return agg.select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in INSERT_FIELDS], *[
        F.col(f"_last.{c}").alias(c) for c in MUTABLE
    ])


def merge_into(existing: DataFrame, collapsed: DataFrame, load_ts) -> DataFrame:
    """Stored rows merged with a collapsed batch: new keys are inserted with
    created_at = load_ts; matched keys take the batch's six mutable values,
    '' included, and keep the rest; unmatched stored rows are unchanged."""
    e = existing.select(*[F.col(c).alias(f"e_{c}") for c in STORE_COLUMNS], F.lit(True).alias("_in_store"))
    b = collapsed.select(*[F.col(c).alias(f"b_{c}") for c in collapsed.columns], F.lit(True).alias("_in_batch"))
    cond = [F.col(f"e_{k}") == F.col(f"b_{k}") for k in KEY]
    j = e.join(b, cond, "full_outer")
    stored = F.col("_in_store").isNotNull()
    batched = F.col("_in_batch").isNotNull()
    if isinstance(load_ts, Column):
        ts = load_ts
    else:
        # Text in the session time zone, so the stamp does not depend on the
        # Python process's local zone.
        ts = F.lit(load_ts.isoformat(sep=" ") if hasattr(load_ts, "isoformat") else str(load_ts)).cast("timestamp")
    out = []
    for c in STORE_COLUMNS:
        if c in KEY or c in INSERT_FIELDS:
            v = F.when(stored, F.col(f"e_{c}")).otherwise(F.col(f"b_{c}"))
        elif c in MUTABLE:
            v = F.when(batched, F.col(f"b_{c}")).otherwise(F.col(f"e_{c}"))
        else:
            v = F.when(stored, F.col(f"e_{c}")).otherwise(ts)
        out.append(v.alias(c))
    return j.select(*out)


def touched_partitions(raw: DataFrame) -> DataFrame:
    """Deal-year and month partitions each landed batch rewrites when loaded,
    with the number of valid rows (repeats counted)."""
    good = valid_rows(clean_raw(raw))
    return good.groupBy(
        "batch_id",
        F.year("deal_date").alias("deal_year"),
        F.lpad(F.month("deal_date").cast("string"), 2, "0").alias("deal_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def partition_filter(parts: list[tuple[int, str]]) -> Column:
    """A predicate on the partition columns selecting exactly `parts`, which
    Spark evaluates against the partition listing, not the files."""
    cond = F.lit(False)
    by_year: dict[int, list[str]] = {}
    for y, m in parts:
        by_year.setdefault(y, []).append(m)
    for y, months in sorted(by_year.items()):
        cond = cond | ((F.col(PARTITION_COLUMNS[0]) == y) & F.col(PARTITION_COLUMNS[1]).isin(sorted(months)))
    return cond


def batch_key_conflicts(raw: DataFrame) -> DataFrame:
    """Keys that occur more than once within one landed batch, and whether
    those rows disagree on neighborhood, trade kind, agent district or build
    year. Identical repeated landings count once."""
    good = valid_rows(clean_raw(raw.dropDuplicates(["src_seq"])))
    detail = F.struct("dong", "req_gbn", "estate_agent_sgg_nm", "build_year")
    agg = good.groupBy("batch_id", *KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(detail).alias("_variants")
    )
    return agg.where(F.col("rows") >= 2).select(
        "batch_id", *KEY, "rows", (F.col("_variants") > 1).alias("differs")
    )


def dong_collisions(raw: DataFrame) -> DataFrame:
    """Keys whose reports name different neighborhoods, so distinct sales may
    have collapsed into one stored row. stored_dong is the first report's."""
    good = valid_rows(clean_raw(raw))
    agg = good.groupBy(*KEY).agg(
        F.array_sort(F.collect_set("dong")).alias("dongs"), F.min_by("dong", "src_seq").alias("stored_dong")
    )
    return agg.where(F.size("dongs") >= 2).select(*KEY, "dongs", "stored_dong")


def price_corrections(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Sales reported again with a different price, which the key turns into a
    second stored row. A sale is the key without price; store rows count as
    earlier than every raw row."""
    sale = [c for c in KEY if c != "price"]
    raw_rows = valid_rows(clean_raw(raw)).where(F.col("price") != 0).select(
        *sale, "price", F.lit(1).alias("tag"), F.col("src_seq").alias("seq"), F.lit(None).cast("timestamp").alias("ts")
    )
    store_rows = store.where(F.col("price") > 0).select(
        *sale, "price", F.lit(0).alias("tag"), F.lit(0).cast("long").alias("seq"), F.col("created_at").alias("ts")
    )
    both = store_rows.unionByName(raw_rows)
    order = F.struct("tag", "ts", "seq", "price")
    agg = both.groupBy(*sale).agg(
        F.array_sort(F.collect_set("price")).alias("prices"),
        F.min_by("price", order).alias("first_price"),
        F.max_by(F.when(F.col("tag") == 1, F.col("price")), F.when(F.col("tag") == 1, F.col("seq"))).alias("last_price"),
    )
    return agg.where(F.size("prices") >= 2).select(*sale, "prices", "first_price", "last_price")


def first_landings(raw: DataFrame) -> DataFrame:
    """Per key of the valid raw rows: when it first landed and the lag in
    whole days from the deal date."""
    good = valid_rows(clean_raw(raw))
    agg = good.groupBy(*KEY).agg(F.min("landed_at").alias("first_landed"))
    return agg.withColumn("lag_days", F.datediff(F.to_date("first_landed"), F.col("deal_date")).cast("int"))


def late_reported_trades(raw: DataFrame) -> DataFrame:
    """Sales that first landed after their deal month's refresh window closed
    (for a January deal, after 1 March 00:00): only a backfill catches them."""
    f = first_landings(raw)
    closes = F.add_months(F.trunc("deal_date", "month"), 2).cast("timestamp")
    return f.where(F.col("first_landed") > closes).select(*KEY, "first_landed", "lag_days")


def reporting_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district, quartile-style quantiles of the reporting lag (days from
    deal to first landing) over keys. Sketch-based (rank error 1/accuracy),
    so a district with a third of all keys still aggregates in bounded memory."""
    f = first_landings(raw)
    agg = f.groupBy("lawd_cd").agg(
        F.count(F.lit(1)).alias("keys"),
        F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "lawd_cd", "keys", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def load_delta_report(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Per landed batch, applied in order of smallest src_seq onto the stored
    table: rejected rows, keys inserted, keys updated (a mutable value
    changed) and keys unchanged. Each key's history is one row per batch that
    carries it, ordered by a window per key, not a replay loop."""
    cleaned = clean_raw(raw.dropDuplicates(["src_seq"]))
    # One pass over the raw rows gives all that follows; rejects are the keys without a date.
    per_key = written(
        cleaned.groupBy("batch_id", *KEY).agg(
            F.max_by(F.struct(*MUTABLE), "src_seq").alias("vals"),
            F.min("src_seq").alias("first_seq"),
            F.count(F.lit(1)).alias("rows"),
        ),
        "batch-keys",
    )
    dateless = F.when(F.col("deal_date").isNull(), F.col("rows"))
    batches = per_key.groupBy("batch_id").agg(F.min("first_seq").alias("batch_order"), F.sum(dateless).alias("rejected"))
    batches = small_side(written(batches, "batches"))
    per_batch = valid_rows(per_key).drop("first_seq", "rows").join(batches.drop("rejected"), "batch_id")
    seeded = store.select(
        F.lit(None).cast("long").alias("batch_id"), *KEY, F.struct(*MUTABLE).alias("vals"),
        F.lit(None).cast("long").alias("batch_order"),
    )
    events = per_batch.unionByName(seeded)
    w = Window.partitionBy(*KEY).orderBy(F.col("batch_order").asc_nulls_first())
    hist = events.withColumn("prev", F.lag("vals").over(w)).withColumn("n", F.row_number().over(w))
    hist = hist.where(F.col("batch_id").isNotNull())
    kind = F.when(F.col("prev").isNull() & (F.col("n") == 1), "inserted").when(
        F.col("prev") != F.col("vals"), "updated"
    ).otherwise("unchanged")
    counts = hist.groupBy("batch_id").agg(
        F.sum((kind == "inserted").cast("long")).alias("inserted"),
        F.sum((kind == "updated").cast("long")).alias("updated"),
        F.sum((kind == "unchanged").cast("long")).alias("unchanged"),
    )
    return (
        batches.join(counts, "batch_id", "left")
        .select(
            "batch_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["rejected", "inserted", "updated", "unchanged"]],
        )
    )


_MUT = ", ".join(MUTABLE)
_INS = ", ".join(INSERT_FIELDS)
_KEY = ", ".join(KEY)

def load_sql(raw_where: str, load_ts: str) -> str:
    """DuckDB SQL for the table after loading the raw rows matching
    `raw_where` onto trade_store, new keys stamped `load_ts`."""
    cols = []
    for c in STORE_COLUMNS:
        if c in KEY:
            cols.append(f"CASE WHEN s.lawd_cd IS NOT NULL THEN s.{c} ELSE b.{c} END AS {c}")
        elif c in INSERT_FIELDS:
            cols.append(f"CASE WHEN s.lawd_cd IS NOT NULL THEN s.{c} ELSE b.f.{c} END AS {c}")
        elif c in MUTABLE:
            cols.append(f"CASE WHEN b.lawd_cd IS NOT NULL THEN b.l.{c} ELSE s.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN s.lawd_cd IS NOT NULL THEN s.created_at ELSE TIMESTAMP '{load_ts}' END AS created_at")
    return f"""
WITH c AS (SELECT * FROM ({q.CLEAN_RAW}) WHERE {raw_where}),
g AS (SELECT * FROM c WHERE deal_date IS NOT NULL),
b AS (SELECT {_KEY},
        arg_min(struct_pack({_INS}), src_seq) AS f,
        arg_max(struct_pack({_MUT}), src_seq) AS l
      FROM g GROUP BY {_KEY})
SELECT {", ".join(cols)}
FROM trade_store s FULL OUTER JOIN b
  ON s.lawd_cd = b.lawd_cd AND s.apt_name = b.apt_name AND s.area = b.area AND s.floor = b.floor
 AND s.deal_date = b.deal_date AND s.price = b.price
"""


TOUCHED_PARTITIONS_SQL = f"""
SELECT batch_id, CAST(year(deal_date) AS INTEGER) AS deal_year, strftime(deal_date, '%m') AS deal_month,
       count(*) AS rows
FROM ({q.CLEAN_RAW}) WHERE deal_date IS NOT NULL
GROUP BY ALL
"""

BATCH_KEY_CONFLICTS_SQL = f"""
SELECT batch_id, {_KEY}, count(*) AS rows,
       count(DISTINCT struct_pack(dong, req_gbn, estate_agent_sgg_nm, build_year)) > 1 AS differs
FROM ({q.CLEAN_RAW_DISTINCT}) WHERE deal_date IS NOT NULL
GROUP BY batch_id, {_KEY} HAVING count(*) >= 2
"""

DONG_COLLISIONS_SQL = f"""
SELECT {_KEY}, list_sort(list(DISTINCT dong)) AS dongs, arg_min(dong, src_seq) AS stored_dong
FROM ({q.CLEAN_RAW}) WHERE deal_date IS NOT NULL
GROUP BY {_KEY} HAVING count(DISTINCT dong) >= 2
"""

_FIRST = f"""
SELECT {_KEY}, min(landed_at) AS first_landed,
       CAST(date_diff('day', deal_date, CAST(min(landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM ({q.CLEAN_RAW}) WHERE deal_date IS NOT NULL GROUP BY {_KEY}
"""

LATE_REPORTED_TRADES_SQL = f"""
SELECT * FROM ({_FIRST})
WHERE first_landed > CAST(date_trunc('month', deal_date) + INTERVAL 2 MONTH AS TIMESTAMP)
"""

PRICE_CORRECTIONS_SQL = f"""
WITH r AS (SELECT lawd_cd, apt_name, area, floor, deal_date, price, 1 AS tag, src_seq AS seq,
                  CAST(NULL AS TIMESTAMP) AS ts
           FROM ({q.CLEAN_RAW}) WHERE deal_date IS NOT NULL AND price <> 0),
s AS (SELECT lawd_cd, apt_name, area, floor, deal_date, price, 0 AS tag, CAST(0 AS BIGINT) AS seq,
             created_at AS ts FROM trade_store WHERE price > 0),
a AS (SELECT * FROM s UNION ALL SELECT * FROM r)
SELECT lawd_cd, apt_name, area, floor, deal_date,
       list_sort(list(DISTINCT price)) AS prices,
       arg_min(price, (tag, ts, seq, price)) AS first_price,
       arg_max(price, seq) FILTER (WHERE tag = 1) AS last_price
FROM a GROUP BY lawd_cd, apt_name, area, floor, deal_date
HAVING count(DISTINCT price) >= 2
"""
