"""Plain-Python versions of the response queries, for checking the Spark
jobs on small tables: ElementTree parsing and dictionaries, row by row."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TAGS = [
    ("apt_name", "aptNm"),
    ("price", "dealAmount"),
    ("build_year", "buildYear"),
    ("deal_year", "dealYear"),
    ("deal_month", "dealMonth"),
    ("deal_day", "dealDay"),
    ("area", "excluUseAr"),
    ("dong", "umdNm"),
    ("floor", "floor"),
    ("req_gbn", "reqGbn"),
    ("estate_agent_sgg_nm", "estateAgentSggNm"),
]


def load(data_dir: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def classify(r: dict):
    """(status, result_code, items) of one response."""
    try:
        root = ET.fromstring(r["body"].encode("utf-8")) if r["body"] is not None else None
    except ET.ParseError:
        root = None
    code = root.findtext(".//resultCode") if root is not None else None
    if r["http_status"] is None:
        return "no_reply", code, []
    if r["http_status"] != 200:
        return "http_error", code, []
    if root is None:
        return "malformed", None, []
    if code is not None and code not in ("00", "000", ""):
        return "rejected", code, []
    return "accepted", code, root.findall(".//item"), root


def item_row(item) -> dict:
    out = {}
    for name, tag in TAGS:
        v = item.findtext(tag) or ""
        if name in ("apt_name", "dong", "req_gbn", "estate_agent_sgg_nm"):
            v = v.strip()
        if name == "price":
            v = v.strip().replace(",", "")
        if name in ("deal_month", "deal_day"):
            v = v.rjust(2, "0")
        out[name] = v
    out["listed_price"] = (item.findtext("dealAmount") or "").replace(",", "")
    return out


def parse_responses(data_dir: str) -> list[tuple]:
    out = []
    for r in load(data_dir):
        c = classify(r)
        if c[0] != "accepted":
            continue
        for i, it in enumerate(c[2], 1):
            d = item_row(it)
            out.append((r["response_id"], r["run_id"], i, r["lawd_cd"], *[d[n] for n, _ in TAGS]))
    return out


def response_status(data_dir: str) -> list[tuple]:
    out = []
    for r in load(data_dir):
        c = classify(r)
        out.append((r["response_id"], c[0], c[1] if c[0] != "malformed" else None, len(c[2]) if c[0] == "accepted" else 0))
    return out


def total_count(c) -> int | None:
    if c[0] != "accepted":
        return None
    t = c[3].findtext(".//totalCount")
    try:
        return int(t.strip()) if t is not None else None
    except ValueError:
        return None


def truncated_pages(data_dir: str) -> list[tuple]:
    out = []
    for r in load(data_dir):
        c = classify(r)
        if c[0] == "accepted":
            t = total_count(c)
            if t is not None and t > len(c[2]):
                out.append((r["response_id"], r["lawd_cd"], r["deal_ymd"], len(c[2]), t, t - len(c[2])))
    return out


def fetch_status_report(data_dir: str) -> list[tuple]:
    units = defaultdict(list)
    for r in load(data_dir):
        units[(r["run_id"], r["lawd_cd"], r["deal_ymd"], r["page"])].append(r)
    out = []
    for u, rs in units.items():
        last = max(rs, key=lambda r: (r["attempt"], r["response_id"]))
        c = classify(last)
        items = len(c[2]) if c[0] == "accepted" else 0
        t = total_count(c)
        out.append((*u, len(rs), c[0], items, t, items >= 1000 or (t is not None and t > items)))
    return out


def failed_requests(data_dir: str) -> list[tuple]:
    units = defaultdict(list)
    for r in load(data_dir):
        units[(r["lawd_cd"], r["deal_ymd"])].append(r)
    out = []
    for u, rs in units.items():
        if not any(classify(r)[0] == "accepted" for r in rs):
            out.append((*u, len(rs), max(r["fetched_at"] for r in rs)))
    return out


def _accepted_by_unit(data_dir: str):
    units = defaultdict(list)
    for r in load(data_dir):
        c = classify(r)
        if c[0] == "accepted":
            units[(r["lawd_cd"], r["deal_ymd"])].append((r, c))
    for v in units.values():
        v.sort(key=lambda x: (x[0]["fetched_at"], x[0]["response_id"]))
    return units


def latest_response_per_unit(data_dir: str) -> list[tuple]:
    out = []
    for u, rs in _accepted_by_unit(data_dir).items():
        r, c = rs[-1]
        out.append((*u, r["response_id"], r["fetched_at"], len(c[2])))
    return out


def withdrawn_trades(data_dir: str) -> list[tuple]:
    out = set()
    for u, rs in _accepted_by_unit(data_dir).items():
        def sales(c):
            return {
                (d["apt_name"], d["area"], d["floor"], d["deal_year"], d["deal_month"], d["deal_day"], d["price"])
                for d in map(item_row, c[2])
            }
        latest_r, latest_c = rs[-1]
        now = sales(latest_c)
        for r, c in rs[:-1]:
            for s in sales(c) - now:
                out.add((*u, s[0], s[1], s[2], s[5], s[6], latest_r["response_id"]))
    return sorted(out)


def response_changes(data_dir: str) -> list[tuple]:
    out = []
    for u, rs in _accepted_by_unit(data_dir).items():
        def ms(c):
            return Counter(
                (d["apt_name"], d["listed_price"], d["area"], d["floor"], d["deal_day"]) for d in map(item_row, c[2])
            )
        for (pr, pc), (r, c) in zip(rs, rs[1:]):
            a, b = ms(c), ms(pc)
            out.append((r["response_id"], *u, pr["response_id"], sum((a - b).values()), sum((b - a).values())))
    return out
