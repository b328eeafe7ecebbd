"""The stored table held against what the service reported: detail columns
filled in from its answers, sales that only one side has, and the months that
must be asked for again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.functions.dates import ymd_to_month_index
from aptdeals.operators.clean import clean_raw
from aptdeals.operators.responses import classified
from aptdeals.schemas import KEY, STORE_COLUMNS
from aptdeals.sources.xml_responses import OPTIONAL_TAGS, detail_fields, item_fields, parse_documents

DETAILS = list(OPTIONAL_TAGS)
ANSWER = ["response_id", "run_id", "lawd_cd", "deal_ymd", "page", "fetched_at", "status", "item_count", "total_count"]
UNIT = ["lawd_cd", "deal_ymd"]
#: Days after the end of a month in which its sales may still be reported.
REPORTING_DAYS = 30


def typed_items(responses: DataFrame) -> DataFrame:
    """One row per item of each accepted answer, typed as the load types it,
    with its position `pos` and its answer's columns; an answer without items,
    or not accepted, keeps one row whose `pos` is null."""
    items = (
        parse_documents(responses)
        .select(*ANSWER, F.posexplode_outer("items").alias("pos", "item"))
        .select(*ANSWER, "pos", *item_fields(F.col("item")), *detail_fields(F.col("item")))
        .dropDuplicates(["response_id", "pos"])
    )
    return clean_raw(items, keep=[c for c in ANSWER if c != "lawd_cd"] + ["pos"])


def accepted_items(responses: DataFrame) -> DataFrame:
    """The key and detail columns of `typed_items` of accepted answers. Bodies
    are parsed once: the narrow rows are checkpointed, so callers may use them
    several times."""
    typed = typed_items(responses)
    return typed.select(*ANSWER, "pos", *[c for c in KEY if c != "lawd_cd"], *DETAILS).checkpoint().where("status = 'accepted'")


def fill_detail_columns(store: DataFrame, responses: DataFrame) -> DataFrame:
    """The stored table with blank buyer kinds, seller kinds and apartment codes
    filled in from answers: the last value reported for the row's key, and for
    a code still blank the one code that all reports of the complex share, if
    they agree. Values already there stay, so a second run changes nothing."""
    items = accepted_items(responses).where("deal_date IS NOT NULL")
    order = F.struct("fetched_at", "response_id", "pos")
    told = {c: F.col(c) != "" for c in DETAILS}
    code = F.when(told["apt_seq"], F.col("apt_seq"))
    sales = items.groupBy(*KEY).agg(
        *[F.max_by(c, F.when(told[c], order)).alias(f"last_{c}") for c in DETAILS],
        F.min(code).alias("low"),
        F.max(code).alias("high"),
    )
    complexes = (
        sales.groupBy("lawd_cd", "apt_name")
        .agg(F.min("low").alias("only_code"), F.max("high").alias("high"))
        .where("only_code = high")
        .drop("high")
    )
    found = {c: F.col(f"last_{c}") for c in DETAILS} | {"apt_seq": F.coalesce("last_apt_seq", "only_code")}
    joined = store.join(sales.drop("low", "high"), KEY, "left").join(complexes, ["lawd_cd", "apt_name"], "left")
    return joined.select(
        *[
            F.when(F.coalesce(c, F.lit("")) == "", F.coalesce(found[c], c)).otherwise(F.col(c)).alias(c) if c in found else c
            for c in STORE_COLUMNS
        ]
    )


def source_answers(accepted: DataFrame) -> DataFrame:
    """The answers that say what the service last reported, from one row per
    accepted answer: for each district and month those of the run that answered
    last, for each page the latest one. Columns: the unit, response_id,
    item_count and `expected`, the total that the unit's latest answer gave."""
    latest = F.struct("fetched_at", "response_id")
    runs = accepted.groupBy(*UNIT).agg(F.max_by(F.struct("run_id", "total_count"), latest).alias("last"))
    runs = runs.select(*UNIT, "last.run_id", F.col("last.total_count").alias("expected"))
    return (
        accepted.join(runs, [*UNIT, "run_id"])
        .groupBy(*UNIT, "page", "expected")
        .agg(F.max_by(F.struct("response_id", "item_count"), latest).alias("last"))
        .select(*UNIT, "expected", "last.*")
    )


def unit_totals(pages: DataFrame) -> DataFrame:
    """For each unit of `source_answers`: whether fewer items came than expected."""
    got = pages.groupBy(*UNIT, "expected").agg(F.sum("item_count").alias("got"))
    return got.select(*UNIT, F.coalesce(F.col("expected") > F.col("got"), F.lit(False)).alias("incomplete"))


def reconcile_store(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Sales that the service last reported and the store lacks (`missing`), and
    stored sales that it no longer reports (`withdrawn`). A district and month
    is judged by the run that answered last, each page by its latest answer.
    Months that were never answered, or only in part, withdraw nothing."""
    items = accepted_items(responses)
    pages = source_answers(items.select(*ANSWER).dropDuplicates(["response_id"]))
    reported = items.where("deal_date IS NOT NULL").join(pages.select("response_id"), "response_id", "left_semi")
    missing = reported.select(*KEY).distinct().join(store, KEY, "left_anti")
    whole = unit_totals(pages).where("not incomplete")
    stored = store.select(*KEY, F.date_format("deal_date", "yyyyMM").alias("deal_ymd")).join(whole, UNIT, "left_semi")
    withdrawn = stored.join(reported, [*KEY, "deal_ymd"], "left_anti").select(*KEY)
    return missing.withColumn("difference", F.lit("missing")).unionByName(withdrawn.withColumn("difference", F.lit("withdrawn")))


def backfill_plan(responses: DataFrame, reporting_days: int = REPORTING_DAYS) -> DataFrame:
    """Month ranges per district that still need a backfill: start_ymd, end_ymd,
    months, and how many of them were never answered or only in part.

    A month closes when its last sales must have been reported. It needs a
    backfill if it has closed by the newest answer of all and was not answered
    in full since then. Neighbouring months form one range. What was asked for
    something that is no month is left out."""
    facts = classified(responses).select(*ANSWER).checkpoint()
    now = facts.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    answered = F.max(F.when(F.col("status") == "accepted", F.col("fetched_at")))
    units = facts.groupBy(*UNIT).agg(answered.alias("last_answer")).withColumn("midx", ymd_to_month_index("deal_ymd")).where("midx IS NOT NULL")
    units = units.join(unit_totals(source_answers(facts.where("status = 'accepted'"))), UNIT, "left")
    closes = F.date_add(F.add_months(F.to_date("deal_ymd", "yyyyMM"), 1), reporting_days).cast("timestamp")
    late = F.col("last_answer").isNull() | (F.col("last_answer") < closes)
    units = units.withColumn("incomplete", F.coalesce("incomplete", F.lit(False)))
    due = units.where((closes <= F.timestamp_micros(F.lit(now).cast("long"))) & (F.col("incomplete") | late))
    # One row per month of the calendar in each district.
    run = F.col("midx") - F.row_number().over(Window.partitionBy("lawd_cd").orderBy("midx"))
    return due.withColumn("run", run).groupBy("lawd_cd", "run").agg(
        F.min("deal_ymd").alias("start_ymd"),
        F.max("deal_ymd").alias("end_ymd"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.count_if(F.col("last_answer").isNull()).cast("int").alias("unanswered"),
        F.count_if("incomplete").cast("int").alias("incomplete"),
    ).drop("run")
