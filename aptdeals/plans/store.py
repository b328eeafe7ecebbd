"""The stored trade table: Parquet files by deal year and month.

A merge writes the months that it touches to a folder of its own and then
publishes a manifest that says which folder holds each month (see `versions`).
So a reader sees the table before or after a merge, however long the merge takes
and wherever it stops, and months without changes are never written again. The
merge itself is idempotent: rerunning a load gives the same table.

Months that no manifest names come from the table folder itself, so a plain
partitioned Parquet folder can be used as it is. A table can also stand on a
snapshot: rows that are only read, a month at a time, until a merge replaces
that month.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals import schemas
from aptdeals.operators.keyfilter import may_match
from aptdeals.operators.merge import collapse_batch, merge_into, partition_filter
from aptdeals.plans.versions import Manifests
from aptdeals.schemas import KEY


def rebalanced(df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
    """Rows grouped by table partition for writing. The rebalance hint lets
    adaptive execution split a partition holding a large share of the rows
    over several tasks and merge small ones, so files stay few and no task
    writes a hot month alone. `sort_by` orders rows inside each file, which
    tightens Parquet row-group statistics on those columns."""
    out = df.hint("rebalance", *schemas.PARTITION_COLUMNS)
    return out.sortWithinPartitions(*sort_by) if sort_by else out


# Stored rows are sorted by district and complex inside each file, so a
# district filter (which reaches the scan as lawd_cd IN (...)) skips row
# groups within every month partition.
STORE_SORT = ["lawd_cd", "apt_name", "deal_date"]


# A batch is small when its months hold so many times more rows than it has keys.
SMALL_BATCH = 4


@dataclass
class UpsertResult:
    touched: list[tuple[int, str]]
    version: int  # the state of the table after the merge
    rejects_at: str | None
    replaced: int  # the state that the merge started from


class TradeStore:
    """A trade table at `path`, with the months it does not hold taken from
    `snapshot` (store columns), if given."""

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshot = snapshot
        self.manifests = Manifests(spark, self.path)

    def _plain(self) -> DataFrame:
        """Rows in the table folder itself, outside the folders of merges."""
        return self.spark.read.schema(schemas.TRADE_STORE).parquet(self.path).select(*schemas.STORE_COLUMNS)

    def exists(self) -> bool:
        if self.manifests.current()[0]:
            return True
        try:
            self._plain().schema
            return True
        except AnalysisException:
            return False

    def ensure(self) -> bool:
        """Creates the table, empty, if absent; an existing table is left
        untouched. Returns True when it created the table."""
        if self.exists():
            return False
        self.manifests.publish({}, after=0)
        return True

    def version(self) -> int:
        """The number of the table's present state, for reading it again later."""
        return self.manifests.current()[0]

    def base(self) -> DataFrame:
        """The rows that the table stands on, before any merge."""
        return self._plain() if self.snapshot is None else self.snapshot.select(*schemas.STORE_COLUMNS)

    def _month_folder(self, load: str, month: str) -> str:
        year, month = month.split("-")
        return f"{self.path}/_loads/load={load}/deal_year={int(year)}/deal_month={month}"

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table in its present or an earlier state, columns in store
        order; partition values are read as declared (month '01' stays text)."""
        months = self.manifests.state(version)
        if not months:
            return self.base()
        replaced = partition_filter([(int(m.split("-")[0]), m.split("-")[1]) for m in months])
        base = self.base().where(~F.coalesce(replaced, F.lit(False)))
        folders = [self._month_folder(load, month) for month, load in sorted(months.items()) if load]
        if not folders:
            return base
        merged = self.spark.read.schema(schemas.TRADE_STORE).option("basePath", f"{self.path}/_loads").parquet(*folders)
        return base.unionByName(merged.select(*schemas.STORE_COLUMNS))

    def register(self, name: str) -> None:
        """Names the table's present state in the session's catalog for SQL, or
        moves a name given before on to it. Rows inserted there without a
        created_at take the current time."""
        stamped = {"created_at": " DEFAULT current_timestamp()"}
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}{stamped.get(f.name, '')}" for f in schemas.TRADE_STORE)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
            f" PARTITIONED BY ({', '.join(schemas.PARTITION_COLUMNS)}) LOCATION '{self.path}'"
        )
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for month, load in self.manifests.state().items():
            if not load:
                continue
            partition = "PARTITION (deal_year={}, deal_month='{}')".format(*month.split("-"))
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition}")
            self.spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{self._month_folder(load, month)}'")

    def seed(self, rows: DataFrame) -> "TradeStore":
        """Writes `rows` (store columns) as the initial partitioned table."""
        if self.exists():
            raise ValueError(f"{self.path} holds a table already")
        self.replace_months(rows.select(*schemas.STORE_COLUMNS), [], after=0)
        return self

    def replace_months(self, rows: DataFrame, months: list[tuple[int, str]], after: int) -> int:
        """Writes whole months and puts them in the place of those that state
        `after` has; of `months`, those without rows become empty. Returns the
        number of the new state."""
        load = uuid.uuid4().hex[:12]
        folder = f"{self.path}/_loads/load={load}"
        rebalanced(rows, STORE_SORT).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(folder)
        written = self.spark.read.schema(schemas.TRADE_STORE).parquet(folder).select(*schemas.PARTITION_COLUMNS).distinct()
        # At most 12 months per year of deals.
        filled = {f"{r.deal_year}-{r.deal_month}": load for r in written.collect()}
        emptied = {f"{year}-{month}": None for year, month in months}
        return self.manifests.publish((self.manifests.state(after) if after else {}) | emptied | filled, after)

    def upsert(
        self,
        cleaned: DataFrame,
        load_ts: datetime | None = None,
        order: list[str] | None = None,
        rejects_path: str | None = None,
        on_added: Callable[[DataFrame], None] | None = None,
    ) -> UpsertResult:
        """Merges a cleaned batch (see `clean_raw`) into the table.

        Rows without a deal date are written to `rejects_path` (replacing
        what a previous attempt of the same load wrote there) and are not
        loaded. An empty batch writes nothing. Only months holding a key
        of the batch are written; every other month keeps its files.

        `on_added` is given the sales of the batch that the table lacks, before the
        merge is published. It must use them before it returns."""
        load_ts = load_ts or datetime.now(timezone.utc).replace(tzinfo=None)
        if rejects_path is not None:
            cleaned.where(F.col("deal_date").isNull()).write.mode("overwrite").parquet(rejects_path)
        # Kept for the passes below (touched months, then the merge); spills to
        # disk when large and is recomputed from lineage if an executor is lost.
        collapsed = collapse_batch(cleaned, order).persist(StorageLevel.MEMORY_AND_DISK)
        held = [collapsed]
        try:
            # The touched months are bounded by the calendar (12 per year of
            # deals), so they are safe to bring to the driver as a filter that
            # prunes the table's files.
            touched = [tuple(r) for r in collapsed.select(*schemas.PARTITION_COLUMNS).distinct().collect()]
            version = replaced = self.version()
            if touched:
                stored = self.read(version or None).where(partition_filter(touched))
                candidates, others = split_by_match(stored, collapsed)
                if on_added:
                    if others is not None:
                        candidates = candidates.persist(StorageLevel.MEMORY_AND_DISK)
                        held.append(candidates)
                    on_added(collapsed.join(candidates.select(*KEY), KEY, "left_anti"))
                merged = merge_into(candidates, collapsed, load_ts)
                version = self.replace_months(merged if others is None else merged.unionByName(others), touched, after=version)
            return UpsertResult(sorted(touched), version, rejects_path, replaced)
        finally:
            for rows in held:
                rows.unpersist()


def split_by_match(stored: DataFrame, collapsed: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The stored rows that a batch may match, and the others, which can go around
    the join, so that a large month is not shuffled for a few late sales. A batch
    with many keys gets all rows and None."""
    keys = collapsed.count()
    marked = may_match(stored, collapsed, keys) if keys * SMALL_BATCH <= stored.count() else None
    if marked is None:
        return stored, None
    return marked.where("_may_match").select(*schemas.STORE_COLUMNS), marked.where("not _may_match").select(*schemas.STORE_COLUMNS)


# Reference SQL (DuckDB): an existing table is returned unchanged.
ENSURE_TABLE_SQL = "SELECT * FROM trade_store"
