"""The stored table kept current while answers of the service arrive.

Answers come in any order, some of them twice, and a later answer for a district
and month takes the place of earlier ones. So nothing is merged into the table
for good: the items of every answer are kept in a log, and the months that an
arriving answer concerns are built anew from the rows that the table held at the
start and the items that count now. What a superseded answer had brought is
thereby gone, and an older answer that arrives late changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.operators.merge import collapse_batch, merge_into, partition_filter
from aptdeals.operators.source_check import ANSWER, UNIT, source_answers, typed_items
from aptdeals.plans.publish import write_marts
from aptdeals.plans.store import TradeStore
from aptdeals.plans.sync import REPORTED_ORDER
from aptdeals.schemas import OPTIONAL_FIELDS, PARTITION_COLUMNS


def rebuild_months(store: TradeStore, start: int, log: DataFrame, arrived: DataFrame, load_ts: datetime) -> int | None:
    """Builds the months anew that the answers `arrived` concern: all deal months
    of any item that was ever reported for their districts and months. `start` is
    the state of the table before the first answer, `log` has all items so far.
    Returns the number of the new state, or None if no month was concerned."""
    items = log.where("status = 'accepted'").dropDuplicates(["response_id", "pos"])
    dated = items.where("deal_date IS NOT NULL")
    units = arrived.where("status = 'accepted'").select(*UNIT).distinct()
    # At most 12 months per year of deals.
    months = [tuple(r) for r in dated.join(units, UNIT, "left_semi").select(*PARTITION_COLUMNS).distinct().collect()]
    if not months:
        return None
    pages = source_answers(items.select(*ANSWER).dropDuplicates(["response_id"]))
    counting = dated.where(partition_filter(months)).join(pages.select("response_id"), "response_id", "left_semi")
    before = store.read(start) if start else store.base()
    merged = merge_into(before.where(partition_filter(months)), collapse_batch(counting, REPORTED_ORDER), load_ts)
    return store.replace_months(merged, months, after=store.version())


def stream_refresh(
    store: TradeStore,
    stream: DataFrame,
    folder: str,
    load_ts: datetime,
    start: int = 0,
    marts_folder: str | None = None,
    once: bool = True,
):
    """Keeps `store` current from a stream of answers. `start` is the number of
    the table's state that the stream began with; keep it, `load_ts` and `folder`
    when starting again after a stop.

    Below `folder` lie the stream's checkpoint, the log of items and, under
    `rejects`, the items without a real date. Each micro-batch writes its
    own part of both, which a repeated one replaces, and then builds months anew
    from the whole log, so repeating it has no further effect. The marts
    are published again after each change, if `marts_folder` is given."""
    spark = store.spark

    def apply(batch: DataFrame, epoch: int) -> None:
        part = f"{folder}/items/epoch={epoch}"
        items = typed_items(batch).withColumns({c: F.lit("") for c in OPTIONAL_FIELDS})
        items.write.mode("overwrite").parquet(part)
        arrived = spark.read.schema(items.schema).parquet(part)
        arrived.where("pos IS NOT NULL AND deal_date IS NULL").write.mode("overwrite").parquet(f"{folder}/rejects/epoch={epoch}")
        log = spark.read.schema(items.schema).parquet(f"{folder}/items")
        if rebuild_months(store, start, log, arrived, load_ts) and marts_folder:
            write_marts(store.read(), marts_folder)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query
