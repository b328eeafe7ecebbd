"""Streaming upserts of landed raw rows, and a monthly summary kept current."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aptdeals import schemas
from aptdeals.operators import marts
from aptdeals.operators.clean import clean_raw
from aptdeals.operators.merge import partition_filter
from aptdeals.plans.store import TradeStore, rebalanced


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw rows arriving as Parquet files in `folder`, in arrival order,
    checked against the raw schema. `file_glob` restricts the files read."""
    reader = spark.readStream.schema(schemas.RAW_TRADES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream: DataFrame, apply, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def stream_load_trades(
    store: TradeStore,
    stream: DataFrame,
    checkpoint: str,
    rejects_root: str,
    load_ts: datetime | None = None,
    once: bool = True,
):
    """Upserts every micro-batch of raw rows into `store` in src_seq order.
    Rejected rows of micro-batch n go to rejects_root/epoch=n, replaced if
    the batch is replayed; the upsert itself is idempotent."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        store.upsert(clean_raw(batch), load_ts=load_ts, order=["src_seq"], rejects_path=f"{rejects_root}/epoch={epoch_id}")

    return _run(stream, apply, checkpoint, once)


def write_summary(summary: DataFrame, path: str) -> None:
    """Writes monthly summary rows into the summary table, replacing only the
    deal-year and month partitions present in `summary`."""
    (
        rebalanced(summary)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.PARTITION_COLUMNS)
        .parquet(path)
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    schema = "deal_year int, deal_month string, sgg_nm string, trade_count bigint, avg_price double, " \
             "avg_price_per_pyeong double, max_price int, min_price int"
    return spark.read.schema(schema).parquet(path).select(*marts.SUMMARY_COLUMNS)


def stream_monthly_summary(
    store: TradeStore,
    stream: DataFrame,
    summary_path: str,
    checkpoint: str,
    rejects_root: str,
    load_ts: datetime | None = None,
    once: bool = True,
):
    """Keeps a monthly district summary table current while raw rows stream
    in: each micro-batch is upserted, then only the months it touched are
    re-summarized from the store and their summary partitions replaced."""
    store.ensure()
    write_summary(marts.monthly_summary(marts.trade_detail(store.read())), summary_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        result = store.upsert(
            clean_raw(batch), load_ts=load_ts, order=["src_seq"], rejects_path=f"{rejects_root}/epoch={epoch_id}"
        )
        if result.touched:
            months = store.read().where(partition_filter(result.touched))
            write_summary(marts.monthly_summary(marts.trade_detail(months)), summary_path)

    return _run(stream, apply, checkpoint, once)


def _summary_sql() -> str:
    from aptdeals.operators.marts import MONTHLY_SUMMARY_SQL
    from aptdeals.plans.loads import LOAD_TRADES_SQL

    return MONTHLY_SUMMARY_SQL.replace("FROM trade_store", f"FROM ({LOAD_TRADES_SQL})")


# Reference SQL (DuckDB): the monthly summary of the table after every raw
# row is loaded.
STREAM_MONTHLY_SUMMARY_SQL = _summary_sql()
