"""Queries over the response table: classification, fetch status per request
unit, gaps to re-fetch, truncated pages, the latest answer per unit, and how
answers for the same unit change between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.functions import blank_if_null, decomma
from aptdeals.sources.xml_responses import TAGS, explode_items, item_fields, parse_documents

UNIT = ["run_id", "lawd_cd", "deal_ymd", "page"]

# Page size the service is asked for; a page this full may hide more rows.
PAGE_SIZE = 1000


def classified(responses: DataFrame) -> DataFrame:
    """One narrow row per distinct response: ids, unit, fetched_at, status,
    result code, item and total counts. Copies of a response (equal
    response_id) collapse after parsing, so the shuffle carries no bodies."""
    parsed = parse_documents(responses)
    return parsed.select(
        "response_id",
        "run_id",
        "lawd_cd",
        "deal_ymd",
        "page",
        "attempt",
        "http_status",
        "fetched_at",
        "status",
        "result_code",
        "item_count",
        "total_count",
    ).dropDuplicates(["response_id"])


def response_status(responses: DataFrame) -> DataFrame:
    """accepted, rejected, malformed, http_error or no_reply per response."""
    return classified(responses).select(
        "response_id", "status", "result_code", F.col("item_count").cast("int").alias("item_count")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """One raw trade row of strings per item of every accepted response,
    with response_id, run_id, item_pos and the district of the request."""
    items = explode_items(parse_documents(responses), ["response_id", "run_id", "lawd_cd"])
    return items.dropDuplicates(["response_id", "item_pos"]).select(
        "response_id",
        "run_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        "lawd_cd",
        "apt_name",
        "price",
        "build_year",
        "deal_year",
        "deal_month",
        "deal_day",
        "area",
        "dong",
        "floor",
        "req_gbn",
        "estate_agent_sgg_nm",
    )


def fetch_status_report(responses: DataFrame) -> DataFrame:
    """Per run and request unit: attempts, the outcome of the last attempt,
    its items and totalCount, and whether the page was full so rows may be
    missing. One aggregation per unit over narrow rows."""
    c = classified(responses)
    last = F.max_by(F.struct("status", "item_count", "total_count"), F.struct("attempt", "response_id"))
    agg = c.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("attempts"), last.alias("last"))
    items = F.col("last.item_count")
    total = F.col("last.total_count")
    return agg.select(
        *UNIT,
        F.col("attempts").cast("int").alias("attempts"),
        F.col("last.status").alias("final_status"),
        items.cast("int").alias("items"),
        total.alias("total_count"),
        ((items >= PAGE_SIZE) | F.coalesce(total > items, F.lit(False))).alias("full_page"),
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """Districts and months that no run ever got an accepted answer for."""
    c = classified(responses)
    return (
        c.groupBy("lawd_cd", "deal_ymd")
        .agg(
            F.count(F.lit(1)).alias("tries"),
            F.max("fetched_at").alias("last_try"),
            F.max((F.col("status") == "accepted").cast("int")).alias("ok"),
        )
        .where(F.col("ok") == 0)
        .select("lawd_cd", "deal_ymd", "tries", "last_try")
    )


def truncated_pages(responses: DataFrame) -> DataFrame:
    """Accepted responses whose totalCount exceeds the items delivered."""
    c = classified(responses).where((F.col("status") == "accepted") & (F.col("total_count") > F.col("item_count")))
    return c.select(
        "response_id",
        "lawd_cd",
        "deal_ymd",
        F.col("item_count").cast("int").alias("items"),
        "total_count",
        (F.col("total_count") - F.col("item_count")).cast("int").alias("missing"),
    )


def latest_accepted(responses: DataFrame) -> DataFrame:
    """Per district and month, the accepted response with the greatest
    fetched_at (ties to the greatest response_id)."""
    c = classified(responses).where(F.col("status") == "accepted")
    best = F.max_by(F.struct("response_id", "fetched_at", "item_count"), F.struct("fetched_at", "response_id"))
    return c.groupBy("lawd_cd", "deal_ymd").agg(best.alias("b")).select(
        "lawd_cd",
        "deal_ymd",
        F.col("b.response_id").alias("response_id"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.item_count").cast("int").alias("items"),
    )


def latest_response_per_unit(responses: DataFrame) -> DataFrame:
    return latest_accepted(responses)


FACT_COLUMNS = ["response_id", "run_id", "lawd_cd", "deal_ymd", "fetched_at", "status"]


def parsed_once(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-response facts, items) from one parse of the bodies. The narrow
    parsed rows (one per item, and one per response without items) are
    checkpointed to spark.checkpoint.dir, so both outputs read that copy
    instead of parsing the XML a second time."""
    parsed = parse_documents(responses)
    rows = (
        parsed.select(*FACT_COLUMNS, F.posexplode_outer("items").alias("pos", "item"))
        .select(*FACT_COLUMNS, "pos", *item_fields(F.col("item")), decomma(blank_if_null(F.col("item")[TAGS["price"]])).alias("listed_price"))
        .dropDuplicates(["response_id", "pos"])
        .checkpoint()
    )
    facts = rows.select(*FACT_COLUMNS).dropDuplicates(["response_id"])
    items = rows.where(F.col("pos").isNotNull()).withColumn("item_pos", F.col("pos") + 1).drop("pos")
    return facts, items


def withdrawn_trades(responses: DataFrame) -> DataFrame:
    """Sales seen in an earlier accepted answer for a district and month but
    missing from its latest one: reported, then withdrawn upstream. An
    anti-join of earlier sales against the latest answer's sales."""
    sale = ["apt_name", "area", "floor", "deal_year", "deal_month", "deal_day", "price"]
    facts, sales = parsed_once(responses)
    best = F.max_by("response_id", F.struct("fetched_at", "response_id"))
    latest = (
        facts.where(F.col("status") == "accepted")
        .groupBy("lawd_cd", "deal_ymd")
        .agg(best.alias("latest_response_id"))
    )
    tagged = sales.join(latest, ["lawd_cd", "deal_ymd"])
    in_latest = tagged.where(F.col("response_id") == F.col("latest_response_id")).select(
        "lawd_cd", "deal_ymd", *sale
    ).distinct()
    earlier = tagged.where(F.col("response_id") != F.col("latest_response_id")).select(
        "lawd_cd", "deal_ymd", *sale, "latest_response_id"
    ).distinct()
    gone = earlier.join(in_latest, ["lawd_cd", "deal_ymd", *sale], "left_anti")
    return gone.select("lawd_cd", "deal_ymd", "apt_name", "area", "floor", "deal_day", "price", "latest_response_id")


def response_changes(responses: DataFrame) -> DataFrame:
    """Between consecutive accepted fetches of one district and month: sales
    added and removed, as multiset differences of (name, price, area, floor,
    day), the price as listed but for its commas. Counts per sale are joined, never pairs of rows."""
    sale = ["apt_name", "listed_price", "area", "floor", "deal_day"]
    facts, items = parsed_once(responses)
    acc = facts.where(F.col("status") == "accepted")
    w = Window.partitionBy("lawd_cd", "deal_ymd").orderBy("fetched_at", "response_id")
    pairs = (
        acc.select("response_id", "lawd_cd", "deal_ymd", "fetched_at")
        .withColumn("prev_response_id", F.lag("response_id").over(w))
        .where(F.col("prev_response_id").isNotNull())
        .select("response_id", "lawd_cd", "deal_ymd", "prev_response_id")
    )
    counts = items.groupBy("response_id", *sale).agg(F.count(F.lit(1)).alias("n"))
    cur = counts.join(pairs.select("response_id"), "response_id").withColumnRenamed("n", "cur")
    prev = (
        counts.withColumnRenamed("response_id", "prev_response_id")
        .join(pairs.select("response_id", "prev_response_id"), "prev_response_id")
        .drop("prev_response_id")
        .withColumnRenamed("n", "prv")
    )
    diff = cur.join(prev, ["response_id", *sale], "full_outer").select(
        "response_id",
        F.greatest(F.coalesce("cur", F.lit(0)) - F.coalesce("prv", F.lit(0)), F.lit(0)).alias("a"),
        F.greatest(F.coalesce("prv", F.lit(0)) - F.coalesce("cur", F.lit(0)), F.lit(0)).alias("r"),
    )
    per = diff.groupBy("response_id").agg(F.sum("a").alias("added"), F.sum("r").alias("removed"))
    return pairs.join(per, "response_id", "left").select(
        "response_id",
        "lawd_cd",
        "deal_ymd",
        "prev_response_id",
        F.coalesce("added", F.lit(0)).cast("int").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("int").alias("removed"),
    )


def follow_up_requests(
    responses: DataFrame, max_pages: int | None = None, first_seq: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Requests for the pages after an accepted page whose totalCount says
    more rows exist, up to `max_pages` pages per unit if given, without those
    already answered: one row per (run, district, month, page), numbered by `seq` after `first_seq` in district,
    month and page order (truncated pages are few, so one window suffices)."""
    page = ["run_id", "lawd_cd", "deal_ymd", "page"]
    accepted = classified(responses).where(F.col("status") == "accepted")
    c = accepted.where(F.col("total_count") > F.col("item_count"))
    last_page = F.ceil(F.col("total_count") / F.lit(page_size)).cast("int")
    if max_pages is not None:
        last_page = F.least(F.lit(max_pages), last_page)
    nxt = c.where(F.col("page") < last_page).select(
        "run_id", "lawd_cd", "deal_ymd", F.explode(F.sequence(F.col("page") + 1, last_page)).alias("page")
    ).distinct().join(accepted.select(*page), page, "left_anti")
    order = Window.partitionBy("run_id").orderBy("lawd_cd", "deal_ymd", "page")
    return nxt.withColumn("seq", (F.lit(first_seq) + F.row_number().over(order)).cast("int"))
