"""End-to-end runs: a backfill of chosen districts and months, and the
scheduled monthly refresh. Each run plans its request grid, fetches through
the given transport, lands the responses and the parsed items, upserts them,
republishes the marts and returns the monthly summary report."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals import schemas
from aptdeals.operators import marts
from aptdeals.operators.requests import request_grid
from aptdeals.operators.responses import follow_up_requests
from aptdeals.plans import loads, publish
from aptdeals.plans.store import TradeStore
from aptdeals.session import fresh_folder
from aptdeals.sources.fetch import fetch_responses, land_responses


@dataclass
class RunResult:
    run_id: int
    responses_at: str
    fetched: int
    loaded: bool
    report: DataFrame | None


def _run_row(
    spark: SparkSession,
    run_id: int,
    kind: str,
    districts: list[str],
    start_ymd: str | None,
    end_ymd: str | None,
    started_at: datetime,
) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, kind, districts, start_ymd, end_ymd, started_at, None, "success", None)], schemas.FETCH_RUNS
    )


def run(
    spark: SparkSession,
    store: TradeStore,
    runs: DataFrame,
    transport_factory: Callable[[], object],
    load_ts: datetime | None = None,
    partitions: int = 4,
    pause_sec: float = 0.2,
    sleep: Callable[[float], None] | None = None,
    max_pages: int | None = None,
) -> list[RunResult]:
    """Executes every run row of `runs` (the fetch_runs schema): fetch, land,
    load and publish. Pages that an accepted first page reports as missing are
    requested too, up to `max_pages` pages of a unit if it is given. A run that fetched no accepted items writes nothing to the
    store, as the original pipeline stops early."""
    import time

    store.ensure()
    results = []
    for row in runs.select("run_id").collect():
        run_id = row[0]
        grid = request_grid(runs.where(F.col("run_id") == F.lit(run_id))).withColumn("page", F.lit(1))
        responses_at = fresh_folder(spark, f"responses-{run_id}")
        fetch = dict(partitions=partitions, pause_sec=pause_sec, sleep=sleep or time.sleep)
        responses = land_responses(fetch_responses(grid, transport_factory, **fetch), f"{responses_at}/first-pages")
        if max_pages != 1:
            last_seq = grid.agg(F.max("seq")).first()[0] or 0
            more = follow_up_requests(responses, max_pages, first_seq=last_seq)
            if not more.isEmpty():
                extra = land_responses(
                    fetch_responses(more, transport_factory, **fetch), f"{responses_at}/later-pages"
                )
                responses = responses.unionByName(extra)
        result = loads.load_landed_responses(
            store, responses, fresh_folder(spark, f"landing-{run_id}"), load_ts, fresh_folder(spark, f"rejects-{run_id}")
        )
        report = None
        if result is not None:
            publish.publish_marts(store.read())
            report = marts.summary_report(publish.read_mart(spark, publish.DETAIL_VIEW))
        results.append(RunResult(run_id, responses_at, responses.count(), result is not None, report))
    return results


def run_backfill(
    spark: SparkSession,
    store: TradeStore,
    districts: Iterable[str],
    start_ymd: str,
    end_ymd: str,
    transport_factory: Callable[[], object],
    run_id: int | None = None,
    **kwargs,
) -> RunResult:
    """Backfill of the given districts (in order, repeats kept) for every
    month from start_ymd to end_ymd inclusive."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rid = run_id if run_id is not None else int(now.timestamp())
    row = _run_row(spark, rid, "backfill", list(districts), start_ymd, end_ymd, now)
    return run(spark, store, row, transport_factory, **kwargs)[0]


def run_refresh(
    spark: SparkSession,
    store: TradeStore,
    districts: Iterable[str],
    transport_factory: Callable[[], object],
    as_of: datetime | None = None,
    run_id: int | None = None,
    **kwargs,
) -> RunResult:
    """The scheduled refresh: the months from as_of minus 30 days to as_of
    (default now) for the given districts."""
    now = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    rid = run_id if run_id is not None else int(now.timestamp())
    row = _run_row(spark, rid, "refresh", list(districts), None, None, now)
    return run(spark, store, row, transport_factory, **kwargs)[0]
