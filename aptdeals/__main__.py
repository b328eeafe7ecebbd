"""Run one named query over a data folder.

    python -m aptdeals summary_report /data/apt --show 20
    python -m aptdeals load_trades /data/apt --out /warehouse/exports/trades
    python -m aptdeals --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aptdeals import jobs
from aptdeals.session import build_session


def query_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="aptdeals", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("query", nargs="?", help="query name (see --list)")
    p.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet files")
    p.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    p.add_argument("--out", help="write the whole result as Parquet here instead of printing")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default: as spark-submit sets it")
    p.add_argument("--list", action="store_true", help="list query names and exit")
    a = p.parse_args(argv)
    if a.list:
        print("\n".join(query_names()))
        return 0
    if not a.query or not a.data_dir or a.query not in query_names():
        p.error("give a query name from --list and a data folder")
    spark = build_session(a.master)
    df = getattr(jobs, a.query)(spark, a.data_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
