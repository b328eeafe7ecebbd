"""Streams restarted from their checkpoint, and micro-batches applied twice,
end in the same state as loading everything at once."""

import os

from pyspark.sql import functions as F

from aptdeals import jobs
from aptdeals.operators import clean, marts
from aptdeals.plans.store import TradeStore
from aptdeals.schemas import API_RESPONSES
from aptdeals.session import fresh_folder
from aptdeals.streaming import loads as stream_loads
from tests import brute_responses as brute
from tests.golden import raw_frame
from tests.sqlcheck import assert_same_rows, rows_of, spark_rows

TS = __import__("datetime").datetime(2026, 2, 1)


def _landing_with(spark, folder, frame, name):
    frame.write.mode("errorifexists").parquet(os.path.join(folder, name))


def test_stream_restart_equals_one_load(spark):
    raw = raw_frame(spark)
    landing = fresh_folder(spark, "landing")
    _landing_with(spark, landing, raw.where(F.col("src_seq") <= 4), "batch=1")
    store = TradeStore(spark, fresh_folder(spark, "stream-store"))
    store.ensure()
    ckpt, rejects = fresh_folder(spark, "ckpt"), fresh_folder(spark, "rejects")
    stream_loads.stream_load_trades(store, stream_loads.read_landing_stream(spark, landing), ckpt, rejects, TS)
    # A later arrival after the stream stopped; the restart reads only it.
    _landing_with(spark, landing, raw.where(F.col("src_seq") > 4), "batch=2")
    stream_loads.stream_load_trades(store, stream_loads.read_landing_stream(spark, landing), ckpt, rejects, TS)
    once = TradeStore(spark, fresh_folder(spark, "batch-store"))
    once.ensure()
    once.upsert(clean.clean_raw(raw), load_ts=TS)
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, once.read().collect()))


def test_micro_batch_applied_twice_changes_nothing(spark):
    store = TradeStore(spark, fresh_folder(spark, "twice"))
    store.ensure()
    raw = raw_frame(spark)
    for _ in range(2):
        store.upsert(clean.clean_raw(raw), load_ts=TS, rejects_path=fresh_folder(spark, "rejects") + "/epoch=0")
    assert store.read().count() == 8


def test_streamed_summary_follows_the_store(spark):
    raw = raw_frame(spark)
    landing = fresh_folder(spark, "landing")
    _landing_with(spark, landing, raw.where(F.col("src_seq") <= 5), "batch=1")
    _landing_with(spark, landing, raw.where(F.col("src_seq") > 5), "batch=2")
    store = TradeStore(spark, fresh_folder(spark, "summary-store"))
    summary = fresh_folder(spark, "summary")
    stream = stream_loads.read_landing_stream(spark, landing, max_files_per_trigger=1)
    stream_loads.stream_monthly_summary(store, stream, summary, fresh_folder(spark, "ckpt"), fresh_folder(spark, "rej"), TS)
    got = sorted(map(tuple, stream_loads.read_summary(spark, summary).collect()))
    want = sorted(map(tuple, marts.monthly_summary(marts.trade_detail(store.read())).collect()))
    assert got == want and len(got) == 3


def test_stream_parse_matches_batch_parse(spark, sf001):
    got = spark_rows(jobs.stream_parse_responses(spark, sf001))
    expected = [(r[0], r[2], r[3], r[4], r[5], r[7], r[8], r[9], r[10], r[12]) for r in brute.parse_responses(sf001)]
    assert_same_rows(got, rows_of(expected))
