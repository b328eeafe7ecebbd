"""One function per named query, each taking (spark, data_dir).

`data_dir` is a folder holding the landed tables as `<name>.parquet`
(district_codes, fetch_runs, api_responses, raw_trades, trade_store). Every
function reads whole tables through their explicit schemas and returns a lazy
DataFrame; jobs that write use a fresh folder below spark.checkpoint.dir.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals.operators import (
    analytics, clean, history, marts, merge, models, reports, requests, responses, source_check, valuation,
)
from aptdeals.plans import loads, publish, sync
from aptdeals.plans.store import TradeStore
from aptdeals.plans.totals import MonthlyTotals
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables, table_path
from aptdeals.streaming import loads as stream_loads
from aptdeals.streaming import refresh
from aptdeals.streaming import responses as stream_responses

# Load time stamped on rows a job inserts, fixed so reruns are comparable.
LOAD_TS = datetime(2027, 1, 1, 0, 0, 0)


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trade_detail(Tables(spark, data_dir).trade_store)


# --- marts over the stored table -------------------------------------------

def valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.valid_trades(Tables(spark, data_dir).trade_store)


def unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.unit_metrics(Tables(spark, data_dir).trade_store)


def building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.building_age(Tables(spark, data_dir).trade_store)


def label_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.district_labels(Tables(spark, data_dir).trade_store)


def trade_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_summary(_detail(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.summary_report(_detail(spark, data_dir))


def ranked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.ranked_trades(_detail(spark, data_dir))


def top_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_per_district(_detail(spark, data_dir), k=3)


# --- dashboard ---------------------------------------------------------------

def filter_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_rows(_detail(spark, data_dir), selected=None)


def district_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_options(_detail(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpis(_detail(spark, data_dir))


def top_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_trade(_detail(spark, data_dir))


def top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_trades(_detail(spark, data_dir), k=10)


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_trades(_detail(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_from_detail(_detail(spark, data_dir))


# --- raw landing ---------------------------------------------------------------

def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_fields(Tables(spark, data_dir).raw_trades)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.conform_columns(Tables(spark, data_dir).raw_trades).select(
        "src_seq", "lawd_cd", "buyer_gbn", "seller_gbn", "apt_seq", "cno", "srg_mode", "req_gbn"
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.coerce_numerics(Tables(spark, data_dir).raw_trades)


def assemble_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.assemble_date(Tables(spark, data_dir).raw_trades)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.raw_quality_report(Tables(spark, data_dir).raw_trades)


def dedupe_raw_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_raw_landings(Tables(spark, data_dir).raw_trades)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.union_batches([Tables(spark, data_dir).raw_trades])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.column_profile(Tables(spark, data_dir).raw_trades)


def count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.count_by_region(Tables(spark, data_dir).raw_trades)


# --- responses ------------------------------------------------------------------

def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(Tables(spark, data_dir).api_responses)


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.response_status(Tables(spark, data_dir).api_responses)


def fetch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.fetch_status_report(Tables(spark, data_dir).api_responses)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.failed_requests(Tables(spark, data_dir).api_responses)


def truncated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.truncated_pages(Tables(spark, data_dir).api_responses)


def latest_response_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.latest_response_per_unit(Tables(spark, data_dir).api_responses)


def withdrawn_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.withdrawn_trades(Tables(spark, data_dir).api_responses)


def response_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.response_changes(Tables(spark, data_dir).api_responses)


# --- runs and requests --------------------------------------------------------------

def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.month_range(Tables(spark, data_dir).fetch_runs)


def refresh_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.refresh_window(Tables(spark, data_dir).fetch_runs)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_grid(Tables(spark, data_dir).fetch_runs)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return requests.run_audit(t.fetch_runs, t.api_responses, t.raw_trades)


def district_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return requests.district_code_audit(t.district_codes, t.fetch_runs, t.api_responses, t.raw_trades)


# --- loads into the stored table ----------------------------------------------------

def _fresh_store(spark: SparkSession, data_dir: str):
    return loads.store_over(spark, Tables(spark, data_dir).trade_store)


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed raw row upserted onto the stored table as given."""
    store = _fresh_store(spark, data_dir)
    loads.load_raw(store, Tables(spark, data_dir).raw_trades, LOAD_TS, fresh_folder(spark, "rejects"))
    return store.read()


def newest_batch_id(raw: DataFrame) -> int | None:
    row = raw.agg(F.max("batch_id")).first()
    return None if row is None else row[0]


def merge_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed batch merged into the stored table as given."""
    raw = Tables(spark, data_dir).raw_trades
    store = _fresh_store(spark, data_dir)
    batch = newest_batch_id(raw)
    loads.load_raw(store, raw.where(F.col("batch_id") == F.lit(batch)), LOAD_TS, fresh_folder(spark, "rejects"))
    return store.read()


def reject_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.write_rejects(Tables(spark, data_dir).raw_trades, fresh_folder(spark, "rejects"))


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of the data folder, created empty only if absent."""
    store = TradeStore(spark, table_path(data_dir, "trade_store"))
    store.ensure()
    return store.read()


def land_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = fresh_folder(spark, "landing")
    landed = loads.land_batches(loads.landed_items(Tables(spark, data_dir).api_responses), landing)
    return landed.select("batch_id", "src_seq", *loads.RAW_FIELDS)


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.touched_partitions(Tables(spark, data_dir).raw_trades)


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.batch_key_conflicts(Tables(spark, data_dir).raw_trades)


def dong_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.dong_collisions(Tables(spark, data_dir).raw_trades)


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.price_corrections(t.raw_trades, t.trade_store)


def late_reported_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.late_reported_trades(Tables(spark, data_dir).raw_trades)


def reporting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.reporting_lag_quantiles(Tables(spark, data_dir).raw_trades)


def load_delta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.load_delta_report(t.raw_trades, t.trade_store)


def _as_table(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a folder of its own and read back."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the overwritten columns, written as a table."""
    return _as_table(history.trade_history(Tables(spark, data_dir).raw_trades), "trade-history")


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real sale, written as a table."""
    return _as_table(history.sales_ledger(Tables(spark, data_dir).raw_trades), "sales-ledger")


def fill_detail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with blank detail columns filled in, written as a new
    table; the given one stays as it is."""
    t = Tables(spark, data_dir)
    filled = source_check.fill_detail_columns(t.trade_store, t.api_responses)
    return TradeStore(spark, fresh_folder(spark, "filled-store")).seed(filled).read()


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return source_check.reconcile_store(t.trade_store, t.api_responses)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_check.backfill_plan(Tables(spark, data_dir).api_responses)


def sync_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table brought in line with the service's last answers, written
    as a new state over the given table; marts republished."""
    store = _fresh_store(spark, data_dir)
    sync.sync_store(store, Tables(spark, data_dir).api_responses, LOAD_TS, fresh_folder(spark, "withdrawn"))
    publish.write_marts(store.read(), fresh_folder(spark, "marts"))
    return store.read()


# --- analytics over the detail mart -------------------------------------------------

def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.month_over_month_change(_detail(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_over_year_change(_detail(spark, data_dir))


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_price_trend(_detail(spark, data_dir))


def median_price_per_pyeong(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.median_price_per_pyeong(_detail(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(_detail(spark, data_dir))


def approx_distinct_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_complexes(_detail(spark, data_dir))


def area_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.area_band_summary(_detail(spark, data_dir))


def direct_trade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.direct_trade_share(_detail(spark, data_dir))


def agent_district_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.agent_district_flow(_detail(spark, data_dir))


def complex_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.complex_price_history(_detail(spark, data_dir))


def complex_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.complex_record_highs(_detail(spark, data_dir))


def top_complexes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_complexes_by_volume(_detail(spark, data_dir))


def summary_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.summary_gap_fill(_detail(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_outliers(_detail(spark, data_dir))


def building_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.building_age_profile(_detail(spark, data_dir))


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.store_key_audit(Tables(spark, data_dir).trade_store)


# --- published marts and the dashboard --------------------------------------------------

def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    publish.publish_marts(Tables(spark, data_dir).trade_store)
    return publish.mart_counts(spark)


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    publish.publish_marts(Tables(spark, data_dir).trade_store)
    return publish.read_mart(spark, publish.SUMMARY_VIEW)


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the dashboard shows, over all districts."""
    publish.publish_marts(Tables(spark, data_dir).trade_store)
    return publish.Dashboard(spark).panels()


def published_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures that loading all landed rows revises, between the marts
    published before and after it."""
    store, folder = _fresh_store(spark, data_dir), fresh_folder(spark, "marts")
    old = publish.write_marts(store.read(), folder)
    loads.load_raw(store, Tables(spark, data_dir).raw_trades, LOAD_TS, fresh_folder(spark, "rejects"))
    new = publish.write_marts(store.read(), folder)
    return publish.revised_figures(spark, folder, old, new)


def maintained_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary after the newest landed batch is loaded: the totals of
    the stored table plus those of the sales that the batch adds."""
    totals = MonthlyTotals(_fresh_store(spark, data_dir), fresh_folder(spark, "monthly-totals"))
    raw = Tables(spark, data_dir).raw_trades
    batch = raw.where(F.col("batch_id") == F.lit(newest_batch_id(raw)))
    totals.load(clean.clean_raw(batch), LOAD_TS, ["src_seq"], fresh_folder(spark, "rejects"))
    return totals.summary()


# --- backfill and refresh runs ----------------------------------------------------------

# Districts the monthly refresh covers by default: the three central Seoul
# districts the marts name.
REFRESH_DISTRICTS = ["11110", "11140", "11170"]


def latest_backfill_run(runs: DataFrame) -> int | None:
    row = runs.where((F.col("run_kind") == "backfill") & (F.col("status") == "success")).agg(F.max("run_id")).first()
    return None if row is None else row[0]


def latest_refresh_time(runs: DataFrame):
    row = runs.where(F.col("run_kind") == "refresh").agg(F.max("started_at")).first()
    return None if row is None else row[0]


def backfill_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful backfill run's responses loaded onto the stored
    table as given, marts republished."""
    t = Tables(spark, data_dir)
    run = latest_backfill_run(t.fetch_runs)
    store = _fresh_store(spark, data_dir)
    responses = t.api_responses.where(F.col("run_id") == F.lit(run))
    loads.load_landed_responses(
        store, responses, fresh_folder(spark, "landing"), LOAD_TS, fresh_folder(spark, "rejects")
    )
    publish.publish_marts(store.read())
    return store.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly refresh as of the latest scheduled run, for the three
    named districts, onto the stored table as given; marts republished."""
    t = Tables(spark, data_dir)
    as_of = latest_refresh_time(t.fetch_runs)
    store = _fresh_store(spark, data_dir)
    if as_of is None:
        # No scheduled run yet: nothing to refresh.
        return store.read()
    chosen = loads.refresh_responses(t.api_responses, as_of, REFRESH_DISTRICTS)
    loads.load_landed_responses(
        store, chosen, fresh_folder(spark, "landing"), LOAD_TS, fresh_folder(spark, "rejects"), latest_only=True
    )
    publish.publish_marts(store.read())
    return store.read()


# --- streams: a pattern, unlike a plain path, may name one file or a folder of part files ---

def stream_load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_trades read as a file stream and upserted per micro-batch onto
    the stored table as given."""
    store = _fresh_store(spark, data_dir)
    stream = stream_loads.read_landing_stream(spark, f"{data_dir}/raw_trades.parque[t]")
    stream_loads.stream_load_trades(
        store, stream, fresh_folder(spark, "checkpoint"), fresh_folder(spark, "rejects"), LOAD_TS
    )
    return store.read()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary table kept current while raw_trades streams in."""
    store = _fresh_store(spark, data_dir)
    summary_path = fresh_folder(spark, "monthly-summary")
    stream = stream_loads.read_landing_stream(spark, f"{data_dir}/raw_trades.parque[t]")
    stream_loads.stream_monthly_summary(
        store, stream, summary_path, fresh_folder(spark, "checkpoint"), fresh_folder(spark, "rejects"), LOAD_TS
    )
    return stream_loads.read_summary(spark, summary_path)


def stream_parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """api_responses read as a file stream and parsed as responses arrive."""
    items_path = fresh_folder(spark, "parsed-items")
    stream = stream_responses.read_response_stream(spark, f"{data_dir}/api_responses.parque[t]")
    stream_responses.stream_parse_responses(
        stream, items_path, fresh_folder(spark, "malformed"), fresh_folder(spark, "checkpoint")
    )
    return stream_responses.read_items(spark, items_path).select(
        "response_id", "item_pos", "lawd_cd", "apt_name", "price", "deal_year", "deal_month", "deal_day", "area", "floor"
    )


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table as given, kept current from api_responses read as a
    stream; marts republished."""
    store = _fresh_store(spark, data_dir)
    stream = stream_responses.read_response_stream(spark, f"{data_dir}/api_responses.parque[t]")
    refresh.stream_refresh(store, stream, fresh_folder(spark, "refresh"), LOAD_TS, marts_folder=fresh_folder(spark, "marts"))
    return store.read()


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.table_count(Tables(spark, data_dir).trade_store)


# --- models and graphs -------------------------------------------------------------------

def complex_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.complex_identity_resolution(Tables(spark, data_dir).raw_trades)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.repeat_sales_index(_detail(spark, data_dir))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hedonic_price_model(_detail(spark, data_dir))


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.price_anomaly_model(_detail(spark, data_dir))


def complex_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.complex_valuation(Tables(spark, data_dir).trade_store)


def backfill_range_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill runs whose requested range yields no months: malformed
    bounds or a reversed range."""
    return requests.invalid_ranges(Tables(spark, data_dir).fetch_runs)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later page that accepted answers report as missing, for
    re-fetching: all pages up to totalCount / page size, uncapped."""
    answered = Tables(spark, data_dir).api_responses
    return responses.follow_up_requests(answered, max_pages=None).select(
        "run_id", "lawd_cd", "deal_ymd", "page"
    )
