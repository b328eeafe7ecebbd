"""Small hand-made raw rows covering ties, rounding, sentinels and a bad date."""

from datetime import datetime

from aptdeals import schemas

COLUMNS = ["src_seq", "lawd_cd", "apt_name", "price", "build_year", "deal_year", "deal_month", "deal_day", "area", "dong", "floor"]

ROWS = [
    (1, "11110", "A", "150000", "2017", "2026", "01", "05", "84.835", "D1", "12"),
    (2, "11110", "B", "150000", "2005", "2026", "01", "09", "59.9", "D1", "3"),
    (3, "11110", "C", "100750", "", "2026", "01", "20", "84.97", "D2", "-1"),
    (4, "11110", "D", "90000", "2027", "2025", "12", "31", "49.5", "D2", "7"),
    (5, "11110", "E", "80000", "1999", "2025", "12", "01", "33.058", "D2", "2"),
    (6, "11140", "F", "N/A", "2000", "2025", "11", "15", "84.0", "D3", "5"),
    (7, "11140", "G", "70000", "2000", "2025", "11", "16", "", "D3", "5"),
    (8, "11170", "H", "300000", "2010", "2025", "11", "31", "120.5", "D4", "20"),
    (9, "11200", "I", "150040", "2020", "2025", "11", "02", "114.2", "D5", ""),
]

LANDED = datetime(2026, 2, 1, 6, 0, 0)


def raw_frame(spark, rows=ROWS, batch_id=1, **changes):
    """Raw rows as strings with every raw column; columns not given are ''."""
    out = []
    for r in rows:
        d = dict(zip(COLUMNS, r))
        d.update(changes.get(d["apt_name"], {}))
        full = {c: "" for c in schemas.REQUIRED_FIELDS}
        full.update({k: v for k, v in d.items() if k != "src_seq"})
        out.append((d["src_seq"], batch_id, LANDED, *[full[c] for c in schemas.REQUIRED_FIELDS]))
    return spark.createDataFrame(out, schemas.RAW_TRADES)
