"""Cleaning landed raw trades: the text normalization of the parser, column
conforming, strict numeric coercion, date assembly and the quarantine of
rows without a real deal date, plus profiles of the raw landing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals.functions import (
    blank_if_null,
    calendar_date,
    decomma,
    parse_double,
    strip_ws,
    to_double_or_zero,
    to_int_or_zero,
    zfill2,
)
from aptdeals.operators import sqltext as q
from aptdeals.operators.shared import small_side, written
from aptdeals.schemas import OPTIONAL_FIELDS, RAW_TRADES, REQUIRED_FIELDS

# Fields the parser strips of outer white space.
STRIPPED = ["apt_name", "price", "dong", "req_gbn", "estate_agent_sgg_nm"]


def normalize_fields(raw: DataFrame) -> DataFrame:
    """The parser's text rules: strip five fields, drop commas from price,
    left-pad month and day shorter than two characters; null becomes ''."""
    return raw.select(
        "src_seq",
        strip_ws(blank_if_null("apt_name")).alias("apt_name"),
        decomma(strip_ws(blank_if_null("price"))).alias("price"),
        zfill2(blank_if_null("deal_month")).alias("deal_month"),
        zfill2(blank_if_null("deal_day")).alias("deal_day"),
        strip_ws(blank_if_null("dong")).alias("dong"),
        strip_ws(blank_if_null("req_gbn")).alias("req_gbn"),
        strip_ws(blank_if_null("estate_agent_sgg_nm")).alias("estate_agent_sgg_nm"),
    )


def conform_columns(raw: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Every row gets the 17 required columns. A column a batch does not carry
    (absent from the frame, or null in every row of that batch) becomes '';
    nulls in a column the batch carries stay null. Presence is one row of flags
    per batch, computed right away and joined back on the batch id without
    moving the rows, as one batch may hold a large part of them."""
    present_cols = [c for c in REQUIRED_FIELDS if c in raw.columns]
    presence = raw.groupBy(batch_col).agg(
        *[F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in present_cols]
    )
    joined = raw.join(small_side(written(presence, "batch-columns")), batch_col, "left")
    out = [F.col("src_seq")]
    for c in REQUIRED_FIELDS:
        if c in present_cols:
            out.append(F.when(F.col(f"_has_{c}"), F.col(c)).otherwise(F.lit("")).alias(c))
        else:
            out.append(F.lit("").alias(c))
    return joined.select(*out)


def clean_raw(raw: DataFrame, keep: Sequence[str] = ("src_seq", "batch_id")) -> DataFrame:
    """Typed rows as the loader stores them, plus the columns `keep` and
    landed_at, with deal_date null where year, month and day do not form a
    real calendar date. Missing optional columns are read as null and become
    ''. Unparseable numbers become the sentinel 0."""
    cols = set(raw.columns)

    def text(c: str):
        return blank_if_null(c) if c in cols else F.lit("")

    year = to_int_or_zero(text("deal_year"))
    # Only two plain digits make a real date, so however a batch wrote its months
    # and days, a sale always lands in the same partition.
    month, day = zfill2(strip_ws(text("deal_month"))), zfill2(strip_ws(text("deal_day")))
    out = [
        *keep,
        *(["landed_at"] if "landed_at" in cols else []),
        "lawd_cd",
        strip_ws(text("apt_name")).alias("apt_name"),
        to_int_or_zero(decomma(text("price"))).alias("price"),
        to_int_or_zero(text("build_year")).alias("build_year"),
        year.alias("deal_year"),
        month.alias("deal_month"),
        day.alias("deal_day"),
        calendar_date(year, month, day).alias("deal_date"),
        to_double_or_zero(text("area")).alias("area"),
        strip_ws(text("dong")).alias("dong"),
        to_int_or_zero(text("floor")).alias("floor"),
        strip_ws(text("req_gbn")).alias("req_gbn"),
        strip_ws(text("estate_agent_sgg_nm")).alias("estate_agent_sgg_nm"),
        *[text(c).alias(c) for c in OPTIONAL_FIELDS],
    ]
    return raw.select(*out)


def coerce_numerics(raw: DataFrame) -> DataFrame:
    """Price, build year, deal year and floor as ints, area as a double;
    unparseable values become 0."""
    return raw.select(
        "src_seq",
        to_int_or_zero(decomma(F.col("price"))).alias("price"),
        to_int_or_zero("build_year").alias("build_year"),
        to_int_or_zero("deal_year").alias("deal_year"),
        to_int_or_zero("floor").alias("floor"),
        to_double_or_zero("area").alias("area"),
    )


def assemble_date(raw: DataFrame) -> DataFrame:
    """deal_date from the parsed year and the stripped, padded month and day;
    null when no such calendar date exists."""
    return raw.select(
        "src_seq",
        calendar_date(
            to_int_or_zero("deal_year"),
            zfill2(strip_ws(blank_if_null("deal_month"))),
            zfill2(strip_ws(blank_if_null("deal_day"))),
        ).alias("deal_date"),
    )


def invalid_dates(raw: DataFrame) -> DataFrame:
    """Rows that form no real calendar date, with the first reason found:
    bad_month (not 01-12), bad_year (unparseable, 0 or beyond 1-9999), else
    bad_day. The load writes these aside instead of failing."""
    year = to_int_or_zero("deal_year")
    month = zfill2(strip_ws(blank_if_null("deal_month")))
    day = zfill2(strip_ws(blank_if_null("deal_day")))
    date = calendar_date(year, month, day)
    reason = (
        F.when(~month.rlike(r"^(0[1-9]|1[0-2])$"), F.lit("bad_month"))
        .when((year < 1) | (year > 9999), F.lit("bad_year"))
        .otherwise(F.lit("bad_day"))
    )
    return raw.where(date.isNull()).select(
        "src_seq", "batch_id", "deal_year", "deal_month", "deal_day", reason.alias("reason")
    )


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per landed batch, how many rows carry each defect the load turns into
    a sentinel or a rejection. One aggregation pass; repeats counted."""

    def bad(c):
        return F.sum(parse_double(c).isNull().cast("long"))

    date = calendar_date(
        to_int_or_zero("deal_year"),
        zfill2(strip_ws(blank_if_null("deal_month"))),
        zfill2(strip_ws(blank_if_null("deal_day"))),
    )
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        bad(decomma(blank_if_null("price"))).alias("bad_price"),
        bad(blank_if_null("area")).alias("bad_area"),
        bad(blank_if_null("build_year")).alias("bad_build_year"),
        bad(blank_if_null("floor")).alias("bad_floor"),
        F.sum(date.isNull().cast("long")).alias("bad_date"),
        F.sum((strip_ws(blank_if_null("apt_name")) == "").cast("long")).alias("blank_name"),
    )


def dedupe_raw_landings(raw: DataFrame) -> DataFrame:
    """Each landed row once. Rows equal in src_seq are copies of one landing,
    so deduplicating on src_seq alone keeps the shuffle key narrow."""
    return raw.dropDuplicates(["src_seq"])


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Appends landed batches by column name, keeping duplicates; a column a
    batch lacks is null there. With no batches, an empty raw frame."""
    if not batches:
        return SparkSession.active().createDataFrame([], RAW_TRADES)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column, in table order: Spark type name, non-null count and the
    row total. One aggregate over the table, then unpivoted."""
    cols = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)]
    )
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"_nn{i}").alias("non_null"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("p")
    return (
        counts.select(stack, "_total")
        .select("p.pos", "p.column_name", "p.data_type", "p.non_null", F.col("_total").alias("total_rows"))
        .orderBy("pos")
        .drop("pos")
    )


def count_by_region(raw: DataFrame) -> DataFrame:
    """Raw rows per district code, largest first, repeats counted."""
    return (
        raw.groupBy("lawd_cd")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), "lawd_cd")
    )


NORMALIZE_FIELDS_SQL = f"""
SELECT src_seq,
       {q.strip("coalesce(apt_name, '')")} AS apt_name,
       {q.decomma(q.strip("coalesce(price, '')"))} AS price,
       {q.zfill2("coalesce(deal_month, '')")} AS deal_month,
       {q.zfill2("coalesce(deal_day, '')")} AS deal_day,
       {q.strip("coalesce(dong, '')")} AS dong,
       {q.strip("coalesce(req_gbn, '')")} AS req_gbn,
       {q.strip("coalesce(estate_agent_sgg_nm, '')")} AS estate_agent_sgg_nm
FROM raw_trades
"""

CONFORM_COLUMNS_SQL = """
WITH p AS (SELECT batch_id,
    bool_or(buyer_gbn IS NOT NULL) AS b, bool_or(seller_gbn IS NOT NULL) AS s,
    bool_or(apt_seq IS NOT NULL) AS a, bool_or(cno IS NOT NULL) AS c,
    bool_or(srg_mode IS NOT NULL) AS m, bool_or(req_gbn IS NOT NULL) AS r,
    bool_or(lawd_cd IS NOT NULL) AS l
  FROM raw_trades GROUP BY batch_id)
SELECT src_seq,
       CASE WHEN l THEN lawd_cd ELSE '' END AS lawd_cd,
       CASE WHEN b THEN buyer_gbn ELSE '' END AS buyer_gbn,
       CASE WHEN s THEN seller_gbn ELSE '' END AS seller_gbn,
       CASE WHEN a THEN apt_seq ELSE '' END AS apt_seq,
       CASE WHEN c THEN cno ELSE '' END AS cno,
       CASE WHEN m THEN srg_mode ELSE '' END AS srg_mode,
       CASE WHEN r THEN req_gbn ELSE '' END AS req_gbn
FROM raw_trades JOIN p USING (batch_id)
"""

COERCE_NUMERICS_SQL = f"""
SELECT src_seq, {q.to_int(q.decomma("price"))} AS price, {q.to_int("build_year")} AS build_year,
       {q.to_int("deal_year")} AS deal_year, {q.to_int("floor")} AS floor, {q.to_double("area")} AS area
FROM raw_trades
"""

ASSEMBLE_DATE_SQL = f"""
SELECT src_seq, deal_date FROM ({q.CLEAN_RAW})
"""

REJECT_INVALID_DATES_SQL = f"""
SELECT src_seq, batch_id, deal_year, deal_month, deal_day,
       CASE WHEN NOT regexp_full_match({q.zfill2(q.strip("coalesce(deal_month, '')"))}, '0[1-9]|1[0-2]')
            THEN 'bad_month'
            WHEN {q.to_int("deal_year")} NOT BETWEEN 1 AND 9999 THEN 'bad_year'
            ELSE 'bad_day' END AS reason
FROM raw_trades
WHERE {q.calendar_date(q.to_int("deal_year"), q.zfill2(q.strip("coalesce(deal_month, '')")), q.zfill2(q.strip("coalesce(deal_day, '')")))} IS NULL
"""

RAW_QUALITY_REPORT_SQL = f"""
SELECT batch_id, count(*) AS rows,
       CAST(sum(CASE WHEN {q.parse_double(q.decomma("coalesce(price, '')"))} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_price,
       CAST(sum(CASE WHEN {q.parse_double("coalesce(area, '')")} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_area,
       CAST(sum(CASE WHEN {q.parse_double("coalesce(build_year, '')")} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_build_year,
       CAST(sum(CASE WHEN {q.parse_double("coalesce(floor, '')")} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_floor,
       CAST(sum(CASE WHEN {q.calendar_date(q.to_int("deal_year"), q.zfill2(q.strip("coalesce(deal_month, '')")), q.zfill2(q.strip("coalesce(deal_day, '')")))} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_date,
       CAST(sum(CASE WHEN {q.strip("coalesce(apt_name, '')")} = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank_name
FROM raw_trades GROUP BY batch_id
"""

DEDUPE_RAW_LANDINGS_SQL = "SELECT DISTINCT * FROM raw_trades"

UNION_BATCHES_SQL = "SELECT * FROM raw_trades"

COUNT_BY_REGION_SQL = """
SELECT lawd_cd, count(*) AS row_count FROM raw_trades GROUP BY lawd_cd
ORDER BY row_count DESC, lawd_cd
"""

_RAW_TYPES = {f.name: f.dataType.simpleString() for f in RAW_TRADES.fields}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, '{_RAW_TYPES[c]}' AS data_type, count({c}) AS non_null,"
    f" count(*) AS total_rows FROM raw_trades"
    for i, c in enumerate(_RAW_TYPES)
)
COLUMN_PROFILE_SQL = (
    f"SELECT column_name, data_type, non_null, total_rows FROM ({COLUMN_PROFILE_SQL}) ORDER BY pos"
)
