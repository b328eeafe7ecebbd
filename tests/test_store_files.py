"""Which files an upsert writes: only those of the months it touches."""

import os
from urllib.parse import unquote

import pytest

from aptdeals.operators.clean import clean_raw
from aptdeals.plans.loads import store_over
from aptdeals.plans.store import TradeStore
from aptdeals.plans.versions import Manifests, OtherWriter
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables
from tests.golden import raw_frame

# One more sale for January 2026, made up for the test.
LATER = [(40, "11110", "Z", "99000", "2001", "2026", "01", "07", "70.1", "D8", "9")]


def _files(store):
    """The files of months in the table's present state and when each was written."""
    paths = [unquote(f.removeprefix("file://")) for f in store.read().inputFiles()]
    return {f: os.stat(f).st_mtime_ns for f in paths if "deal_year" in f}


def test_untouched_months_keep_their_files(spark):
    store = TradeStore(spark, fresh_folder(spark, "months"))
    store.ensure()
    store.upsert(clean_raw(raw_frame(spark)))
    before = _files(store)
    result = store.upsert(clean_raw(raw_frame(spark, rows=LATER)))
    after = _files(store)
    assert result.touched == [(2026, "01")] and len(before) > 2
    assert {f for f in before if before[f] != after.get(f)} == {f for f in before if "deal_year=2026/deal_month=01" in f}
    # Who opened the table before the merge can still read all of it.
    assert store.read(result.version - 1).count() == store.read().count() - 1


def test_a_stopped_merge_changes_nothing_for_readers(spark, monkeypatch):
    store = TradeStore(spark, fresh_folder(spark, "stopped"))
    store.ensure()
    store.upsert(clean_raw(raw_frame(spark)))
    opened, before = store.read(), sorted(map(str, store.read().collect()))
    reader = TradeStore(spark, store.path)

    def stop(content, after):
        raise KeyboardInterrupt

    monkeypatch.setattr(store.manifests, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        store.upsert(clean_raw(raw_frame(spark, rows=LATER)))
    # All rows of the merge are written by now, and no reader sees one.
    assert sorted(map(str, reader.read().collect())) == before
    again = TradeStore(spark, store.path)
    again.upsert(clean_raw(raw_frame(spark, rows=LATER)))
    assert reader.read().count() == len(before) + 1
    assert sorted(map(str, opened.collect())) == before


def test_of_two_writers_the_later_one_starts_again(spark):
    root = fresh_folder(spark, "manifests")
    one, other = Manifests(spark, root), Manifests(spark, root)
    assert one.current() == (0, {}) and one.publish({"a": "x"}, after=0) == 1
    with pytest.raises(OtherWriter):
        other.publish({"a": "y"}, after=0)
    # A manifest cut short while it was written, made up for the test, is passed over.
    with open(f"{root.removeprefix('file:')}/_manifests/00000002.json", "w") as f:
        f.write('{"a": ')
    assert other.current() == (1, {"a": "x"}) and other.publish({"a": "종로구"}, after=1) == 3
    assert one.state() == {"a": "종로구"} and one.state(1) == {"a": "x"}
    with pytest.raises(ValueError):
        one.state(2)


def test_a_snapshot_is_never_copied(spark, sf0001):
    given = Tables(spark, sf0001).trade_store
    store = store_over(spark, given)
    assert _files(store) == {} and store.read().count() == given.count()
    for _ in range(2):
        store.upsert(clean_raw(raw_frame(spark, rows=LATER)))
        assert store.read().count() == given.count() + 1
        assert _files(store) and all("deal_year=2026/deal_month=01" in f for f in _files(store))


def test_rows_inserted_by_name_take_the_current_time(spark):
    store = TradeStore(spark, fresh_folder(spark, "named"))
    store.ensure()
    store.upsert(clean_raw(raw_frame(spark)))
    store.register("named_trades")
    try:
        spark.sql("INSERT INTO named_trades (lawd_cd, apt_name, price, deal_year, deal_month) VALUES ('11110', 'NEW', 5, 2026, '02')")
        assert spark.table("named_trades").count() == store.read().count() == 9
        new = store.read().where("apt_name = 'NEW'").first()
        assert new.created_at is not None and new.deal_month == "02"
    finally:
        spark.sql("DROP TABLE named_trades")
