"""Hand-made rows with known answers: rounding, ties, sentinels, bad dates,
empty district choices, and the upsert rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aptdeals.operators import clean, marts, reports
from aptdeals.plans.store import TradeStore
from aptdeals.schemas import STORE_COLUMNS
from aptdeals.session import fresh_folder
from tests.golden import raw_frame

TS1 = datetime(2026, 2, 1)
TS2 = datetime(2026, 3, 1)


@pytest.fixture()
def store(spark):
    s = TradeStore(spark, fresh_folder(spark, "golden-store"))
    s.ensure()
    s.upsert(clean.clean_raw(raw_frame(spark)), load_ts=TS1)
    return s


def by_name(df, *cols):
    return {r.apt_name: tuple(r[c] for c in cols) for r in df.collect()}


def test_stored_rows_and_rejects(spark, store):
    rows = store.read()
    assert rows.count() == 8
    stored = by_name(rows, "price", "area", "build_year", "floor")
    assert "H" not in stored
    assert stored["F"][0] == 0 and stored["G"][1] == 0.0 and stored["C"][2] == 0 and stored["I"][3] == 0
    bad = clean.invalid_dates(raw_frame(spark)).collect()
    assert [(r.src_seq, r.reason) for r in bad] == [(8, "bad_day")]


def test_detail_and_rank(spark, store):
    detail = marts.trade_detail(store.read())
    got = by_name(detail, "sgg_nm", "price_eok", "area_pyeong", "price_per_pyeong", "building_age")
    assert got == {
        "A": ("종로구", 15.0, 25.7, 5845.0, 9),
        "B": ("종로구", 15.0, 18.1, 8278.0, 21),
        "C": ("종로구", 10.07, 25.7, 3920.0, 2026),
        "D": ("종로구", 9.0, 15.0, 6011.0, -2),
        "E": ("종로구", 8.0, 10.0, 8000.0, 26),
        "I": ("11200", 15.0, 34.5, 4343.0, 5),
    }
    ranks = by_name(marts.ranked_trades(detail), "rank_in_sgg")
    assert ranks == {"A": (1,), "B": (1,), "C": (2,), "D": (3,), "E": (4,), "I": (1,)}


def test_summary_in_report_order(spark, store):
    rows = [tuple(r) for r in marts.summary_report(marts.trade_detail(store.read())).collect()]
    assert rows == [
        (2025, "11", "11200", 1, 150040.0, 4343.0, 150040, 150040),
        (2025, "12", "종로구", 2, 85000.0, 7006.0, 90000, 80000),
        (2026, "01", "종로구", 3, 133583.0, 6014.0, 150000, 100750),
    ]


def test_orders_of_top_lists(spark, store):
    detail = marts.trade_detail(store.read())
    assert [r.apt_name for r in marts.top_per_district(detail).collect()] == ["I", "A", "B", "C", "D"]
    assert [r.apt_name for r in reports.top_trades(detail).collect()] == ["I", "A", "B", "C", "D", "E"]
    assert [r.apt_name for r in reports.recent_trades(detail).collect()] == ["C", "B", "A", "D", "E", "I"]


def test_kpis_and_top_trade(spark, store):
    detail = marts.trade_detail(store.read())
    assert tuple(reports.kpis(detail).first()) == (6, 12.01, 6066.0)
    assert tuple(reports.top_trade(detail).first()) == (15.0, "I", "11200")
    none = reports.filter_districts(detail, [])
    assert tuple(reports.kpis(none).first()) == (0, 0.0, 0.0)
    assert reports.top_trade(none).count() == 0
    assert reports.filter_districts(detail, ["종로구"]).count() == 5


def test_replay_changes_nothing(spark, store):
    before = sorted(tuple(r) for r in store.read().collect())
    store.upsert(clean.clean_raw(raw_frame(spark)), load_ts=TS2)
    assert sorted(tuple(r) for r in store.read().collect()) == before


def test_matched_key_overwrites_only_mutable_columns(spark, store):
    changed = raw_frame(spark, batch_id=2, A={"dong": "D9", "build_year": "1990"}).withColumn(
        "req_gbn", F.when(F.col("apt_name") == "A", "직거래").otherwise(F.col("req_gbn"))
    )
    store.upsert(clean.clean_raw(changed.where(F.col("apt_name") == "A")), load_ts=TS2)
    a = store.read().where(F.col("apt_name") == "A").first()
    assert (a.req_gbn, a.dong, a.build_year, a.created_at) == ("직거래", "D1", 2017, TS1)
    blank = raw_frame(spark, batch_id=3).where(F.col("apt_name") == "A")
    store.upsert(clean.clean_raw(blank), load_ts=TS2)
    assert store.read().where(F.col("apt_name") == "A").first().req_gbn == ""


def test_corrected_price_adds_a_row(spark, store):
    fixed = raw_frame(spark, batch_id=2, A={"price": "151000"}).where(F.col("apt_name") == "A")
    store.upsert(clean.clean_raw(fixed), load_ts=TS2)
    assert sorted(r.price for r in store.read().where(F.col("apt_name") == "A").collect()) == [150000, 151000]
    assert store.read().count() == 9


def test_repeated_new_key_first_dong_last_trade_kind(spark, store):
    rows = [
        (20, "11110", "N", "99000", "2001", "2026", "01", "07", "70.1", "first", "9"),
        (21, "11110", "N", "99000", "2001", "2026", "01", "07", "70.1", "second", "9"),
    ]
    batch = raw_frame(spark, rows=rows, batch_id=5).withColumn(
        "req_gbn", F.when(F.col("src_seq") == 20, "중개거래").otherwise("직거래")
    )
    store.upsert(clean.clean_raw(batch), load_ts=TS2)
    n = store.read().where(F.col("apt_name") == "N").collect()
    assert [(r.dong, r.req_gbn, r.created_at) for r in n] == [("first", "직거래", TS2)]


def test_partition_rewrite_keeps_other_rows(spark, store):
    rows = [(30, "11170", "Z", "99000", "2001", "2025", "11", "03", "70.1", "D8", "9")]
    store.upsert(clean.clean_raw(raw_frame(spark, rows=rows, batch_id=6)), load_ts=TS2)
    names = {r.apt_name for r in store.read().where((F.col("deal_year") == 2025) & (F.col("deal_month") == "11")).collect()}
    assert names == {"F", "G", "I", "Z"}


def test_empty_batch_writes_nothing(spark, store):
    empty = raw_frame(spark).where(F.lit(False))
    before = store.version()
    result = store.upsert(clean.clean_raw(empty), load_ts=TS2)
    assert result.touched == [] and result.version == store.version() == before


def test_loading_in_parts_equals_loading_at_once(spark):
    whole = TradeStore(spark, fresh_folder(spark, "whole"))
    whole.ensure()
    whole.upsert(clean.clean_raw(raw_frame(spark)), load_ts=TS1)
    parts = TradeStore(spark, fresh_folder(spark, "parts"))
    parts.ensure()
    raw = raw_frame(spark)
    parts.upsert(clean.clean_raw(raw.where(F.col("src_seq") <= 4)), load_ts=TS1)
    parts.upsert(clean.clean_raw(raw.where(F.col("src_seq") > 4)), load_ts=TS1)
    assert sorted(map(tuple, whole.read().collect())) == sorted(map(tuple, parts.read().collect()))
    assert whole.read().columns == STORE_COLUMNS


def test_hot_key_in_a_batch(spark):
    from aptdeals import schemas

    # Made-up reports: one sale reported 3,000 times among 6,000 other rows.
    hot = [(i, 1, None, "11110", "HOT", "99000", "2001", "2026", "01", "07", "70.1", f"d{i}", "9",
            "중개거래" if i < 2999 else "직거래", "", None, None, None, None, None) for i in range(1, 3001)]
    cold = [(3000 + i, 1, None, "11140", f"C{i}", str(50000 + i), "2001", "2026", "01", "08", "60.0", "x", "3",
             "", "", None, None, None, None, None) for i in range(1, 6001)]
    raw = spark.createDataFrame(hot + cold, schemas.RAW_TRADES).repartition(8)
    store = TradeStore(spark, fresh_folder(spark, "hot-store"))
    store.ensure()
    store.upsert(clean.clean_raw(raw), load_ts=TS1)
    rows = store.read()
    assert rows.count() == 6001
    h = rows.where(F.col("apt_name") == "HOT").collect()
    assert [(r.dong, r.req_gbn) for r in h] == [("d1", "직거래")]
