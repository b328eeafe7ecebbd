"""Tables written as folders of part files, and sales that are spelled differently in later batches."""

from pyspark.sql import functions as F

from aptdeals import jobs
from aptdeals.operators.clean import clean_raw, union_batches
from aptdeals.operators.components import connected_components
from aptdeals.operators.responses import follow_up_requests, parse_responses, response_status
from aptdeals.plans.store import TradeStore
from aptdeals.schemas import API_RESPONSES, RAW_TRADES
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables
from tests.sqlcheck import assert_same_rows, spark_rows


def _parts(spark, source):
    folder = fresh_folder(spark, "part-tables")
    for name in ("raw_trades", "api_responses", "trade_store"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_folders_of_part_files(spark, sf0001):
    folder = _parts(spark, sf0001)
    for streamed, batch in ((jobs.stream_load_trades, jobs.load_trades), (jobs.stream_parse_responses, jobs.parse_responses)):
        got, expected = streamed(spark, folder), batch(spark, sf0001)
        columns = [c for c in expected.columns if c in got.columns]
        assert got.count() > 0
        assert_same_rows(spark_rows(got.select(columns)), spark_rows(expected.select(columns)))


def test_other_spelling_of_the_month_is_the_same_sale(spark, sf0001):
    sale = Tables(spark, sf0001).raw_trades.where("deal_day = '05' and price rlike '^[1-9]'").limit(1)
    store = TradeStore(spark, fresh_folder(spark, "spelled"))
    store.ensure()
    for month in ("01", "1 ", " 1", "1"):
        store.upsert(clean_raw(sale.withColumn("deal_month", F.lit(month))))
        assert [r.deal_month for r in store.read().collect()] == ["01"]


def _answers(spark, bodies):
    """Answers with made-up bodies, for pages 1, 2, ... of one request."""
    rows = [(n, 1, "11110", "202511", n, 1, 200, None, None, 1, body) for n, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, API_RESPONSES)


def test_result_codes_and_items_anywhere(spark):
    item = "<item><aptNm>A</aptNm></item>"
    bodies = [
        f"<response><body><items>{item}</items></body></response> and more",
        f"<response><resultCode>99</resultCode><body><items>{item}</items></body></response>",
        "<Error><info><resultCode>30</resultCode></info></Error>",
        f"<response><header><resultCode>00</resultCode></header><body>{item}{item}</body></response>\n",
    ]
    answers = _answers(spark, bodies)
    assert [r.status for r in response_status(answers).orderBy("response_id").collect()] == ["malformed", "rejected", "rejected", "accepted"]
    assert parse_responses(answers).count() == 2


def test_answered_pages_are_not_requested_again(spark):
    body = "<response><body><items><item><aptNm>A</aptNm></item></items><totalCount>3500</totalCount></body></response>"
    assert sorted(r.page for r in follow_up_requests(_answers(spark, [body] * 2)).collect()) == [3, 4]
    assert follow_up_requests(_answers(spark, [body] * 4)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150)] + [("x", "y"), ("z", "z")], "a string, b string")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert {found[f"n{i:03d}"] for i in range(151)} == {"n000"}
    assert (found["x"], found["y"], found["z"]) == ("x", "x", "z")


def test_union_of_batches(spark):
    one = spark.createDataFrame([("11110", 1)], "lawd_cd string, src_seq long")
    two = spark.createDataFrame([(1, "11140", "x")], "src_seq long, lawd_cd string, cno string")
    got = sorted(map(tuple, union_batches([one, two]).select("lawd_cd", "cno").collect()), key=str)
    assert got == [("11110", None), ("11140", "x")]
    assert union_batches([]).schema == RAW_TRADES and union_batches([]).count() == 0
