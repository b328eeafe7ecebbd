"""The listing of recent trades, page by page.

A page is asked for by the last row of the page before it, not by a row number,
so trades that are loaded meanwhile neither repeat nor hide rows. The number of
trades in each month tells which months the page can come from; only those are
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aptdeals.operators import marts, reports
from aptdeals.operators.merge import partition_filter
from aptdeals.schemas import KEY, PARTITION_COLUMNS

#: The listing's order: newest first, then dearest first, then by the rest of the key. True is descending.
ORDER = {"deal_date": True, "price": True, "lawd_cd": False, "apt_name": False, "area": False, "floor": False}


def _after(last: Row) -> Column:
    """Whether a trade comes later in the listing than the key of `last`."""
    later, equal = F.lit(False), F.lit(True)
    for name, descending in ORDER.items():
        value = F.lit(last[name])
        beyond = F.col(name) < value if descending else F.col(name) > value
        later, equal = later | (equal & beyond), equal & (F.col(name) == value)
    return later


class Listing:
    """Pages of the recent trades of `store`, for all or for chosen districts."""

    def __init__(self, store: DataFrame, districts: list[str] | None = None, page_size: int = 50):
        self.store, self.districts, self.page_size = store, districts, page_size
        counted = self._detail(store).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        # At most 12 months per year of deals.
        self.months = sorted(((r.deal_year, r.deal_month, r.n) for r in counted.collect()), reverse=True)

    def _detail(self, store: DataFrame) -> DataFrame:
        return reports.filter_districts(marts.trade_detail(store), self.districts)

    def _months_for(self, last: Row | None) -> list[tuple[int, str]]:
        """The month of the last row seen, whose rest may be short, and as many
        older ones as fill a page."""
        wanted, found = [], 0
        newest = (last.deal_date.year, f"{last.deal_date.month:02d}") if last else None
        for year, month, n in self.months:
            if newest and (year, month) > newest:
                continue
            if found >= self.page_size:
                break
            wanted.append((year, month))
            found += n if (year, month) != newest else 0
        return wanted

    def page(self, last: Row | None = None) -> DataFrame:
        """The first page, or the one after the row `last` of an earlier page:
        the listing's columns and the key, which the next call needs."""
        rows = self._detail(self.store.where(partition_filter(self._months_for(last))))
        if last is not None:
            rows = rows.where(_after(last))
        order = [F.desc(c) if descending else F.asc(c) for c, descending in ORDER.items()]
        return rows.orderBy(*order).limit(self.page_size).select(*dict.fromkeys([*reports.LISTING, *KEY]))
