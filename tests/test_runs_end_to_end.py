"""A backfill and a refresh end to end with a scripted transport, and XML
documents read from files."""

import os
from datetime import datetime
from xml.sax.saxutils import escape

from aptdeals.operators.responses import parse_responses
from aptdeals.plans.runs import run_backfill, run_refresh
from aptdeals.plans.store import TradeStore
from aptdeals.session import fresh_folder
from aptdeals.sources.fetch import Reply
from aptdeals.sources.xml_responses import read_response_files


def doc(items, code="000"):
    """A response document as the service sends it; the sale values are made up for the test."""
    body = "".join(
        "<item>" + "".join(f"<{k}>{escape(v)}</{k}>" for k, v in it.items()) + "</item>" for it in items
    )
    return (f'<?xml version="1.0" encoding="UTF-8"?><response><header><resultCode>{code}</resultCode>'
            f"<resultMsg>OK</resultMsg></header><body><items>{body}</items><totalCount>{len(items)}</totalCount>"
            "</body></response>")


def item(name, price, month, day, area="84.9", floor="5"):
    return {"aptNm": f" {name} ", "dealAmount": f" {price}", "buildYear": "2010", "dealYear": "2025",
            "dealMonth": month, "dealDay": day, "excluUseAr": area, "umdNm": "홍파동", "floor": floor,
            "reqGbn": "중개거래", "estateAgentSggNm": "서울 종로구"}


def transport_factory():
    class Service:
        def get(self, request, attempt):
            ymd = request["deal_ymd"]
            if request["lawd_cd"] == "11140" and attempt == 1:
                return Reply(None, None, "timeout", 15000)
            if ymd == "202511":
                return Reply(200, doc([item("A&B", "150,000", "11", "5"), item("C", "90,000", "11", "31")]), None, 5)
            if ymd == "202512":
                return Reply(200, doc([item("D", "80,000", "12", "1")], code="99"), None, 5)
            return Reply(200, doc([]), None, 5)

    return Service()


def test_backfill_end_to_end(spark):
    store = TradeStore(spark, fresh_folder(spark, "e2e"))
    r = run_backfill(spark, store, ["11110", "11140"], "202511", "202601", transport_factory,
                     run_id=7, load_ts=datetime(2026, 2, 1), sleep=lambda s: None, partitions=2)
    assert r.loaded and r.fetched == 9  # 6 units; the three of 11140 retried after a timeout
    rows = sorted((x.lawd_cd, x.apt_name, x.price, x.deal_month, x.deal_day) for x in store.read().collect())
    assert rows == [("11110", "A&B", 150000, "11", "05"), ("11140", "A&B", 150000, "11", "05")]
    assert [tuple(x)[:4] for x in r.report.collect()] == [(2025, "11", "종로구", 1), (2025, "11", "중구", 1)]
    again = run_backfill(spark, store, ["11110", "11140"], "202511", "202601", transport_factory,
                         run_id=8, load_ts=datetime(2026, 3, 1), sleep=lambda s: None, partitions=2)
    assert again.loaded and store.read().count() == 2


def test_refresh_with_nothing_to_load_writes_nothing(spark):
    store = TradeStore(spark, fresh_folder(spark, "e2e-empty"))
    r = run_refresh(spark, store, ["11110"], transport_factory, as_of=datetime(2026, 1, 31, 6), run_id=9,
                    sleep=lambda s: None, partitions=1)
    assert not r.loaded and r.report is None and store.read().count() == 0


def test_documents_read_from_files(spark):
    folder = fresh_folder(spark, "xml-files").replace("file:", "")
    os.makedirs(folder)
    with open(os.path.join(folder, "11110_202511.xml"), "w", encoding="utf-8") as f:
        f.write(doc([item("A", "1,000", "11", "5"), item("B", "2,000", "11", "6")]))
    with open(os.path.join(folder, "11170_202512.xml"), "w", encoding="utf-8") as f:
        f.write(doc([item("C", "3,000", "12", "7")])[:-20])  # cut short: malformed
    rows = parse_responses(read_response_files(spark, folder)).collect()
    assert sorted((r.lawd_cd, r.item_pos, r.apt_name, r.price) for r in rows) == [
        ("11110", 1, "A", "1000"), ("11110", 2, "B", "2000")
    ]


def test_later_pages_are_fetched(spark):
    big = [item(f"N{i}", str(50000 + i), "11", "5", floor=str(i % 40)) for i in range(1500)]

    def paged():
        class Pages:
            def get(self, request, attempt):
                page = int(request["page"])
                part = big[(page - 1) * 1000: page * 1000]
                return Reply(200, doc(part).replace(f"<totalCount>{len(part)}</totalCount>", "<totalCount>1500</totalCount>"), None, 1)

        return Pages()

    store = TradeStore(spark, fresh_folder(spark, "pages"))
    r = run_backfill(spark, store, ["11110"], "202511", "202511", paged, sleep=lambda s: None, partitions=1)
    assert r.fetched == 2 and store.read().count() == 1500
