"""Answers whose items, codes or ends stand in unusual places, against a plain XML parser."""

import re
import xml.etree.ElementTree as ET

from aptdeals.operators.responses import parse_responses, response_status
from aptdeals.schemas import API_RESPONSES
from aptdeals.session import fresh_folder
from aptdeals.sources.tables import Tables

ITEM = "<item><aptNm>{}</aptNm><dealAmount>1</dealAmount></item>"
PAGE = "<response><header><resultCode>00</resultCode></header><body><items>{}</items></body></response>"
ONE = PAGE.format(ITEM.format("a"))
# Documents made up for the test, some of them broken on purpose.
BODIES = [
    ONE,
    ONE + "junk>",
    ONE + "junk",
    ONE + "<b/>",
    ONE + ONE,
    ONE + "\n<!-- the end -->\n",
    ONE + "<?note the end?>",
    ONE[:-3],
    ONE[:60],
    "<!-- <resultCode>99</resultCode> -->" + ONE,
    PAGE.format("<!-- " + ITEM.format("no") + " -->" + ITEM.format("b")),
    PAGE.format("<group>" + ITEM.format("c") + "</group>" + ITEM.format("d") + "<x><y>" + ITEM.format("e") + "</y></x>"),
    "<other>" + ITEM.format("f") + "<item/></other>\n",
    "<other><resultCode>30</resultCode>" + ITEM.format("g") + "</other>",
    "<?xml version='1.0' encoding='UTF-8'?>\n<a><b><resultCode/></b><c>" + ITEM.format("h") + "</c></a>",
    "<!DOCTYPE response><response><item kind='1'><aptNm>i</aptNm></item></response>",
    PAGE.format(ITEM.format("<![CDATA[j & <!-- k -->]]>") + ITEM.format("l &amp; &#48;")),
    PAGE.format("<items>" + ITEM.format("m") + "</items><itemized>1</itemized>"),
    "",
    "   ",
    "no markup",
    None,
]


def _plainly(body):
    try:
        root = ET.fromstring(body or "")
    except ET.ParseError:
        return "malformed", None, []
    code = root.findtext(".//resultCode")
    if code not in (None, "", "00", "000"):
        return "rejected", code, []
    return "accepted", code, [i.findtext("aptNm") or "" for i in root.findall(".//item")]


def test_documents_are_judged_as_a_whole(spark):
    answers = spark.createDataFrame([(n, 1, "11110", "202501", 1, 1, 200, None, None, 1, b) for n, b in enumerate(BODIES)], API_RESPONSES)
    expected = [_plainly(b) for b in BODIES]
    status = response_status(answers).orderBy("response_id").collect()
    assert [(r.status, r.result_code, r.item_count) for r in status] == [(s, c, len(i)) for s, c, i in expected]
    items = parse_responses(answers).orderBy("response_id", "item_pos").collect()
    assert [(r.response_id, r.item_pos, r.apt_name) for r in items] == [(n, k, v) for n, e in enumerate(expected) for k, v in enumerate(e[2], 1)]


def test_tables_of_many_files_are_parsed_where_they_are_read(spark, sf0001):
    folder = fresh_folder(spark, "many-files")
    Tables(spark, sf0001).api_responses.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(f"{folder}/api_responses.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        plan = response_status(Tables(spark, folder).api_responses)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    # The lines below the parse, down to the scan.
    below = plan[plan.rindex("from_xml") :]
    assert "Scan parquet" in below and not re.search("Exchange", below)
