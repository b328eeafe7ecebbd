"""Loading landed rows into the stored table: whole landings, one batch, one
backfill run, the monthly refresh, and the landing of parsed responses."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aptdeals import schemas
from aptdeals.operators.clean import clean_raw, invalid_dates
from aptdeals.operators.merge import load_sql
from aptdeals.operators.responses import parsed_once
from aptdeals.plans.store import TradeStore, UpsertResult
from aptdeals.session import fresh_folder

RAW_FIELDS = ["lawd_cd"] + schemas.ITEM_FIELDS


def load_raw(
    store: TradeStore,
    raw: DataFrame,
    load_ts: datetime | None = None,
    rejects_path: str | None = None,
) -> UpsertResult:
    """Cleans raw landed rows and upserts them in src_seq order. Rows without
    a real deal date are written to `rejects_path` instead of failing the load."""
    return store.upsert(clean_raw(raw), load_ts=load_ts, order=["src_seq"], rejects_path=rejects_path)


def write_rejects(raw: DataFrame, path: str) -> DataFrame:
    """Quarantines rows that form no real calendar date, with the reason, in
    their own table; returns that table read back."""
    rejected = invalid_dates(raw)
    rejected.write.mode("errorifexists").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def number_landing(items: DataFrame) -> DataFrame:
    """Gives parsed items a dense arrival number src_seq = 1, 2, ... in order
    of run, response and item position. Offsets come from item counts per
    response and per run (small aggregates), so no task ever sorts all items."""
    per_resp = items.groupBy("run_id", "response_id").agg(F.count(F.lit(1)).alias("n"))
    w_run = Window.partitionBy("run_id").orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    per_resp = per_resp.withColumn("resp_offset", F.coalesce(F.sum("n").over(w_run), F.lit(0)))
    per_run = per_resp.groupBy("run_id").agg(F.sum("n").alias("run_n"))
    # One row per run: a single ordered window over runs is small.
    w_all = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.withColumn("run_offset", F.coalesce(F.sum("run_n").over(w_all), F.lit(0)))
    offsets = per_resp.join(per_run, "run_id").select("run_id", "response_id", "resp_offset", "run_offset")
    return items.join(offsets, ["run_id", "response_id"]).withColumn(
        "src_seq", (F.col("run_offset") + F.col("resp_offset") + F.col("item_pos")).cast("long")
    )


def landed_items(responses: DataFrame, latest_only: bool = False) -> DataFrame:
    """Items of accepted responses as a raw batch: batch_id is the run,
    src_seq numbers rows by run, response and item position; identical
    repeated responses count once. With `latest_only`, only the last accepted
    response of each district and month is landed. Bodies are parsed once."""
    facts, items = parsed_once(responses)
    if latest_only:
        latest = (
            facts.where(F.col("status") == "accepted")
            .groupBy("lawd_cd", "deal_ymd")
            .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
        )
        items = items.join(latest.select("response_id"), "response_id", "left_semi")
    numbered = number_landing(items)
    return numbered.select(F.col("run_id").alias("batch_id"), "src_seq", *RAW_FIELDS)


def land_batches(raw_batch: DataFrame, landing_path: str) -> DataFrame:
    """Writes raw rows to a landing folder partitioned by batch. Dynamic
    partition overwrite replaces a batch that lands again (after a stopped
    run) instead of duplicating it. Returns the landing read back."""
    (
        raw_batch.hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(landing_path)
    )
    return read_landing(raw_batch.sparkSession, landing_path, raw_batch.columns)


def read_landing(spark: SparkSession, landing_path: str, columns: list[str]) -> DataFrame:
    fields = [f for f in schemas.RAW_TRADES.fields if f.name in columns]
    return spark.read.schema(T.StructType(fields)).parquet(landing_path).select(*columns)


def load_landed_responses(
    store: TradeStore,
    responses: DataFrame,
    landing_path: str,
    load_ts: datetime | None = None,
    rejects_path: str | None = None,
    latest_only: bool = False,
) -> UpsertResult | None:
    """Parses accepted responses (see `landed_items`), lands them as a raw
    batch, then loads the landing in order of response and item position. Nothing is written to
    the store when no items were received."""
    landed = land_batches(landed_items(responses, latest_only), landing_path)
    if landed.isEmpty():
        return None
    return store.upsert(clean_raw(landed), load_ts=load_ts, order=["src_seq"], rejects_path=rejects_path)


def refresh_months(as_of: datetime, lookback_days: int = 30) -> list[str]:
    """'YYYYMM' months from the month of as_of - lookback_days to the month
    of as_of, inclusive."""
    back = as_of - timedelta(days=lookback_days)
    lo, hi = back.year * 12 + back.month - 1, as_of.year * 12 + as_of.month - 1
    return [f"{m // 12:04d}{m % 12 + 1:02d}" for m in range(lo, hi + 1)]


def refresh_responses(
    responses: DataFrame,
    as_of: datetime,
    districts: Iterable[str],
    lookback_days: int = 30,
) -> DataFrame:
    """The responses a refresh at `as_of` chooses from: those for the chosen
    districts (repeats ignored) and the months from the month of as_of -
    lookback to the month of as_of that were fetched by then."""
    as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    months = refresh_months(as_of, lookback_days)
    return responses.where(
        F.col("lawd_cd").isin(sorted(set(districts))) & F.col("deal_ymd").isin(months) & (F.col("fetched_at") <= as_of_col)
    )


def store_over(spark: SparkSession, rows: DataFrame) -> TradeStore:
    """A new store that stands on the snapshot `rows`, for jobs that must leave
    the given table as it is: only the months they touch are written."""
    store = TradeStore(spark, fresh_folder(spark, "trade-store"), snapshot=rows)
    store.ensure()
    return store


# Reference SQL (DuckDB): the table after loading every raw row onto
# trade_store with the default job load time.
LOAD_TRADES_SQL = load_sql("TRUE", "2027-01-01 00:00:00")

# Reference SQL (DuckDB): the table after merging the newest landed batch.
MERGE_TRADES_SQL = load_sql("batch_id = (SELECT max(batch_id) FROM raw_trades)", "2027-01-01 00:00:00")

# Reference SQL (DuckDB): streaming all raw rows ends in the same table as
# loading them at once.
STREAM_LOAD_TRADES_SQL = LOAD_TRADES_SQL
