"""Bringing the stored table in line with what the service last reported."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.operators.merge import collapse_batch, merge_into, partition_filter
from aptdeals.operators.source_check import ANSWER, UNIT, source_answers, typed_items, unit_totals
from aptdeals.plans.store import TradeStore
from aptdeals.schemas import KEY, OPTIONAL_FIELDS, PARTITION_COLUMNS, STORE_COLUMNS

#: The order in which reported items count as if they had been loaded one by one.
REPORTED_ORDER = ["fetched_at", "response_id", "pos"]


def withdrawn_sales(stored: DataFrame, answers: DataFrame, pages: DataFrame, reported: DataFrame) -> DataFrame:
    """Stored rows that the service has taken back. Their district and month was
    answered in full, and its newest answer was accepted: after a failed one the
    store may know more than the last good answer. A sale reported for another
    month stays. `answers` has all answers, `pages` those that count, and
    `reported` their items."""
    newest = answers.groupBy(*UNIT).agg(F.max_by("status", F.struct("fetched_at", "response_id")).alias("status"))
    judged = unit_totals(pages).where("not incomplete").join(newest.where("status = 'accepted'"), UNIT, "left_semi").select(*UNIT)
    dated = stored.withColumn("deal_ymd", F.date_format("deal_date", "yyyyMM")).join(judged, UNIT, "left_semi")
    return dated.join(reported.select(*KEY), KEY, "left_anti").select(*STORE_COLUMNS)


def sync_store(store: TradeStore, responses: DataFrame, load_ts: datetime, withdrawn_path: str) -> int:
    """Inserts the sales that the service last reported and the table lacks, takes
    out those that it withdrew, and writes these to `withdrawn_path`. All other
    rows stay as they are. Readers see both changes at once; returns the
    number of the table's new state. Run again, it changes nothing and leaves
    the withdrawn rows of the last change where they are."""
    version = store.version()
    stored = store.read(version or None)
    items = typed_items(responses).withColumns({c: F.lit("") for c in OPTIONAL_FIELDS}).drop("landed_at").checkpoint()
    answers = items.select(*ANSWER).dropDuplicates(["response_id"])
    pages = source_answers(answers.where("status = 'accepted'")).checkpoint()
    reported = items.where("pos IS NOT NULL AND deal_date IS NOT NULL").join(pages.select("response_id"), "response_id", "left_semi")
    missing = collapse_batch(reported, REPORTED_ORDER).join(stored.select(*KEY), KEY, "left_anti").checkpoint()
    withdrawn = withdrawn_sales(stored, answers, pages, reported).checkpoint()
    changed = missing.select(*PARTITION_COLUMNS).union(withdrawn.select(*PARTITION_COLUMNS)).distinct()
    # At most 12 months per year of deals.
    months = [tuple(r) for r in changed.collect()]
    if not months:
        return version
    withdrawn.write.mode("overwrite").parquet(withdrawn_path)
    kept = stored.where(partition_filter(months)).join(withdrawn.select(*KEY), KEY, "left_anti").select(*STORE_COLUMNS)
    return store.replace_months(merge_into(kept, missing, load_ts), months, after=version)
