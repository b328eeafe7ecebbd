"""The monthly summary kept current by differences.

Price and area belong to a sale's key, so a load never changes the figures of a
sale that is stored: it only adds sales. The table of totals holds counts, sums and
extremes per month and district, and each load adds a small part with those of
its new sales. The summary is the sum of the parts, and equals the one worked out
from all trades.

A manifest says which parts make up each month and for which state of the store.
When another job has changed the store, or a load stopped before its part
was published, the months that differ are summed up again from the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.functions import round_half_away
from aptdeals.operators.marts import MONTHLY_SUMMARY_SQL, SUMMARY_COLUMNS, label_districts, valid_trades, with_unit_metrics
from aptdeals.operators.merge import partition_filter
from aptdeals.plans.loads import MERGE_TRADES_SQL
from aptdeals.plans.store import TradeStore, UpsertResult
from aptdeals.plans.versions import Manifests
from aptdeals.schemas import PARTITION_COLUMNS

TOTALS = (
    "deal_year int, deal_month string, lawd_cd string, trade_count bigint, price_sum bigint,"
    " price_per_pyeong_sum double, max_price int, min_price int"
)
#: Parts of a month after which the totals are written anew as one part.
MOST_PARTS = 16


def trade_totals(trades: DataFrame) -> DataFrame:
    """Counts, sums and extremes of the valid trades per month and district code.
    Prices per pyeong are whole numbers, so their sums do not depend on the order."""
    return (
        with_unit_metrics(valid_trades(trades))
        .groupBy(*PARTITION_COLUMNS, "lawd_cd")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("price").alias("price_sum"),
            F.sum("price_per_pyeong").alias("price_per_pyeong_sum"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
        )
    )


def merged_totals(totals: DataFrame, by: str) -> DataFrame:
    """Totals of several parts or district codes, one row per month and `by`."""
    sums = [F.sum(c).alias(c) for c in ("trade_count", "price_sum", "price_per_pyeong_sum")]
    return totals.groupBy(*PARTITION_COLUMNS, by).agg(*sums, F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"))


class MonthlyTotals:
    """The totals of `store`, kept below the folder `path`."""

    def __init__(self, store: TradeStore, path: str):
        self.store = store
        self.path = path.rstrip("/")
        self.manifests = Manifests(store.spark, self.path)

    def _write(self, totals: DataFrame) -> str:
        part = f"p{uuid.uuid4().hex[:12]}"
        # A row per month and district: small, whatever the number of trades.
        totals.coalesce(1).write.parquet(f"{self.path}/part={part}")
        return part

    def _months_in(self, part: str) -> list[str]:
        rows = self.store.spark.read.schema(TOTALS).parquet(f"{self.path}/part={part}").select(*PARTITION_COLUMNS).distinct()
        return [f"{r.deal_year}-{r.deal_month}" for r in rows.collect()]

    def _read(self, months: Mapping[str, list[str]]) -> DataFrame:
        spark = self.store.spark
        used = sorted({part for parts in months.values() for part in parts})
        if not used:
            return spark.createDataFrame([], TOTALS)
        read = spark.read.schema(f"{TOTALS}, part string").option("basePath", self.path)
        rows = read.parquet(*[f"{self.path}/part={part}" for part in used])
        valid = [f"{part}/{month}" for month, parts in months.items() for part in parts]
        return rows.where(F.concat("part", F.lit("/"), "deal_year", F.lit("-"), "deal_month").isin(valid)).drop("part")

    def _changed_months(self, old: int, new: int) -> list[str]:
        """Months whose files differ between two states of the store."""
        before, after = (self.store.manifests.state(v) if v else {} for v in (old, new))
        return sorted(m for m in before.keys() | after.keys() if before.get(m, "") != after.get(m, ""))

    def catch_up(self) -> list[str] | None:
        """Sums up again the months that changed since the totals were last
        published, and returns them; None if the totals had to be made from the
        whole table."""
        number, state = self.manifests.current()
        version = self.store.version()
        if number and state["store"] == version:
            return []
        trades, changed, months = self.store.read(version or None), None, {}
        if number:
            changed = self._changed_months(state["store"], version)
            trades = trades.where(partition_filter([(int(m.split("-")[0]), m.split("-")[1]) for m in changed]))
            months = {m: parts for m, parts in state["months"].items() if m not in changed}
        part = self._write(trade_totals(trades))
        self.manifests.publish({"store": version, "months": months | {m: [part] for m in self._months_in(part)}}, after=number)
        return changed

    def load(self, cleaned: DataFrame, load_ts: datetime | None = None, order: list[str] | None = None, rejects_path: str | None = None) -> UpsertResult:
        """Merges a cleaned batch into the store (see `TradeStore.upsert`) and adds
        the totals of its new sales. Trades stored before are not summed up again."""
        self.catch_up()
        number, state = self.manifests.current()
        parts: list[str] = []
        result = self.store.upsert(cleaned, load_ts, order, rejects_path, on_added=lambda added: parts.append(self._write(trade_totals(added))))
        if not parts:
            return result
        if result.replaced != state["store"]:
            self.catch_up()
            return result
        months = dict(state["months"])
        for month in self._months_in(parts[0]):
            months[month] = [*months.get(month, []), parts[0]]
        if max(map(len, months.values()), default=0) > MOST_PARTS:
            whole = self._write(merged_totals(self._read(months), "lawd_cd"))
            months = {month: [whole] for month in months}
        self.manifests.publish({"store": result.version, "months": months}, after=number)
        return result

    def summary(self, names: Mapping[str, str] | None = None) -> DataFrame:
        """The monthly summary (see `marts.monthly_summary`) from the totals as
        they were last published."""
        totals = merged_totals(label_districts(self._read(self.manifests.state().get("months", {})), names), "sgg_nm")
        return totals.withColumns(
            {c: round_half_away(F.col(f"{s}_sum") / F.col("trade_count"), 0) for c, s in (("avg_price", "price"), ("avg_price_per_pyeong", "price_per_pyeong"))}
        ).select(*SUMMARY_COLUMNS)


# Reference SQL (DuckDB): the summary of the table after the newest landed batch is merged.
MAINTAINED_SUMMARY_SQL = MONTHLY_SUMMARY_SQL.replace("FROM trade_store", f"FROM ({MERGE_TRADES_SQL})")
