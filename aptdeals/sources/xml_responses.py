"""Parsing XML responses of the sale report service with Spark's own XML
reader (`from_xml`), JVM-side, with an explicit all-string schema.

A response is accepted when its HTTP status is 200, the body is well-formed
XML and its result code is '00', '000', empty or absent. Accepted documents
give one raw trade row per <item>, in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aptdeals.functions import blank_if_null, decomma, strip_ws, zfill2

# XML tag of each raw trade field, in the order the raw table lists them.
TAGS = {
    "apt_name": "aptNm",
    "price": "dealAmount",
    "build_year": "buildYear",
    "deal_year": "dealYear",
    "deal_month": "dealMonth",
    "deal_day": "dealDay",
    "area": "excluUseAr",
    "dong": "umdNm",
    "floor": "floor",
    "req_gbn": "reqGbn",
    "estate_agent_sgg_nm": "estateAgentSggNm",
}

# Tags of the optional columns some feeds carry.
OPTIONAL_TAGS = {"apt_seq": "aptSeq", "buyer_gbn": "buyerGbn", "seller_gbn": "slerGbn"}

ACCEPTED_CODES = ["00", "000", ""]

CORRUPT = "_corrupt_record"


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


ITEM_SCHEMA = _strings(list(TAGS.values()) + list(OPTIONAL_TAGS.values()))

# The envelope: response/header/resultCode and response/body/items/item.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("header", _strings(["resultCode", "resultMsg"]), True),
        T.StructField(
            "body",
            T.StructType(
                [
                    T.StructField(
                        "items",
                        T.StructType([T.StructField("item", T.ArrayType(ITEM_SCHEMA, True), True)]),
                        True,
                    ),
                    T.StructField("item", T.ArrayType(ITEM_SCHEMA, True), True),
                    T.StructField("numOfRows", T.StringType(), True),
                    T.StructField("pageNo", T.StringType(), True),
                    T.StructField("totalCount", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("item", T.ArrayType(ITEM_SCHEMA, True), True),
        T.StructField(CORRUPT, T.StringType(), True),
    ]
)

# Spark's reader takes elements at fixed places only and stops at the end of the
# root element. The rest of a document is judged by the patterns below.
# Comments; character data, which may look like one, is kept.
COMMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"
# The first resultCode element, wherever it stands; some error replies have an envelope of their own.
FIRST_RESULT_CODE = r"<resultCode(?:\s[^>]*)?>([^<]*)</resultCode"
# One item element, wherever it stands.
ITEM = r"(?s)<item(?:\s[^>]*)?(?:/>|(?<!/)>.*?</item\s*>)"
# What may stand before the root element.
PROLOG = r"(?s)^\s*<\?xml.*?\?>|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>"
ROOT_END = "</response>"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # Keep leaf text as written; only chosen fields are stripped later.
    "ignoreSurroundingSpaces": "false",
}

# A document put into an outer element: its root elements, and text beside them.
ROOTS_SCHEMA = T.StructType(
    [T.StructField("_VALUE", T.StringType()), T.StructField("root", T.ArrayType(T.StringType())), T.StructField(CORRUPT, T.StringType())]
)


def spread(responses: DataFrame) -> DataFrame:
    """Parsing takes far more time than moving the bodies, so the rows of a table
    whose files give fewer tasks than there are cores are spread over all
    shuffle partitions. Larger tables are parsed where they are read."""
    spark = responses.sparkSession
    if responses.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return responses
    return responses.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "response_id")


def _one_root(text: Column) -> Column:
    """Whether nothing but white space follows the root element of a document without comments."""
    inner = F.regexp_replace(F.regexp_replace(text, PROLOG, ""), r"(?s)<\?.*?\?>", "")
    outer = F.from_xml(F.concat(F.lit("<outer>"), inner, F.lit("</outer>")), ROOTS_SCHEMA, {**XML_OPTIONS, "wildcardColName": "root"})
    beside = F.trim(F.coalesce(outer["_VALUE"], F.lit("")), F.lit(" \r\n\t"))
    return outer[CORRUPT].isNull() & (F.size(outer["root"]) == 1) & (beside == "")


def parse_documents(responses: DataFrame, body: str = "body") -> DataFrame:
    """Adds `doc` (the parsed envelope), `result_code`, `status`, `items`,
    `item_count` and `total_count` to each response row.

    status: no_reply (no HTTP status), http_error (not 200), malformed (no
    body, or not well-formed), rejected (any other result code), accepted.

    Items and the result code count wherever they stand. Most documents have them
    in their usual places and end with the usual tag; only the others are looked
    at more closely."""
    # Columns of their own, so that each scan of a body runs once however often the rules below use it.
    text = F.when(F.col(body).contains("<!--"), F.regexp_replace(F.col(body), COMMENT, "$1")).otherwise(F.col(body))
    scanned = spread(responses).withColumns({"doc": F.from_xml(F.col(body), RESPONSE_SCHEMA, XML_OPTIONS), "_text": text})
    tags = sum((F.length("_text") - F.length(F.replace(F.col("_text"), F.lit(t)))) / len(t) for t in ("<item>", "<item ", "<item/"))
    none = F.array().cast(T.ArrayType(ITEM_SCHEMA))
    usual_end = F.instr("_text", ROOT_END) + len(ROOT_END) > F.length(F.rtrim(F.col("_text"), F.lit(" \r\n\t")))
    scanned = scanned.withColumns(
        {
            "_parsed": F.coalesce(F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull(), F.lit(False)),
            "_usual_end": F.col("_text").contains(ROOT_END) & usual_end,
            "_first_code": F.when(F.col("_text").contains("<resultCode"), F.regexp_extract("_text", FIRST_RESULT_CODE, 1)),
            "_tags": tags,
            "_placed": F.concat(*[F.coalesce(F.col(at), none) for at in ("doc.body.items.item", "doc.body.item", "doc.item")]),
        }
    )
    parsed = scanned.withColumn("_well_formed", F.when(F.col("_parsed"), F.col("_usual_end") | _one_root(F.col("_text"))).otherwise(F.lit(False)))
    well_formed, elsewhere, in_place = F.col("_well_formed"), F.col("_first_code"), F.col("doc.header.resultCode")
    code = F.when(well_formed & elsewhere.isNotNull(), F.coalesce(F.nullif(elsewhere, F.lit("")), in_place, F.lit("")))
    status = (
        F.when(F.col("http_status").isNull(), F.lit("no_reply"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~well_formed, F.lit("malformed"))
        .when(code.isNotNull() & ~code.isin(ACCEPTED_CODES), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    accepted = status == "accepted"
    anywhere = F.transform(F.regexp_extract_all("_text", F.lit(ITEM), F.lit(0)), lambda item: F.from_xml(item, ITEM_SCHEMA, XML_OPTIONS))
    items = F.when(accepted, F.when(F.size("_placed") == F.col("_tags"), F.col("_placed")).otherwise(anywhere))
    return parsed.withColumns(
        {
            "result_code": code,
            "status": status,
            "items": items,
            "item_count": F.when(accepted, F.size(items)).otherwise(F.lit(0)),
            "total_count": F.when(accepted, F.trim(F.col("doc.body.totalCount")).try_cast("int")),
        }
    ).drop("_text", "_parsed", "_usual_end", "_first_code", "_tags", "_placed", "_well_formed")


def item_fields(item: Column) -> list[Column]:
    """The eleven raw fields of an item with the parser's text rules: absent
    tags give '', five fields are stripped, price loses commas, month and
    day are padded to two characters; other values stay as written."""
    out = []
    for name, tag in TAGS.items():
        v = blank_if_null(item[tag])
        if name in ("apt_name", "dong", "req_gbn", "estate_agent_sgg_nm"):
            v = strip_ws(v)
        elif name == "price":
            v = decomma(strip_ws(v))
        elif name in ("deal_month", "deal_day"):
            v = zfill2(v)
        out.append(v.alias(name))
    return out


def detail_fields(item: Column) -> list[Column]:
    """The optional detail fields of an item, stripped; absent tags give ''."""
    return [strip_ws(blank_if_null(item[tag])).alias(name) for name, tag in OPTIONAL_TAGS.items()]


def explode_items(parsed: DataFrame, keep: list[str], also: Column | None = None) -> DataFrame:
    """One row per item of each accepted response: the `keep` columns,
    item_pos (1-based, document order) and the eleven raw fields. Responses
    without items that meet `also`, a condition on `keep` columns, give one
    row without item_pos."""
    # `items` is null unless the response was accepted. The outer generator
    # plus a filter on its output keeps every predicate above the parse: a
    # filter on status, or the non-empty-array filter Spark infers for a
    # plain explode, would be pushed below it and repeat from_xml once per
    # reference to the parsed document.
    wanted = F.col("pos").isNotNull() if also is None else F.col("pos").isNotNull() | also
    exploded = parsed.select(*keep, F.posexplode_outer("items").alias("pos", "item")).where(wanted)
    return exploded.select(*keep, (F.col("pos") + 1).alias("item_pos"), *item_fields(F.col("item")))


def read_response_files(spark, path: str, name_pattern: str = r"([0-9]{5})_([0-9]{6})"):
    """Responses saved as one XML file each, for parsing like the response
    table: `path` is a folder or glob; the district and month come from the
    file name (`name_pattern`, whose first group is the district code and
    second the YYYYMM month; by default 11110_202601.xml). Files are read whole; a file counts as a 200 reply."""
    files = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("path"), F.col("value").alias("body")
    )
    name = F.regexp_extract("path", r"[^/]*$", 0)
    return files.select(
        F.xxhash64("path").alias("response_id"),
        F.lit(None).cast("long").alias("run_id"),
        F.regexp_extract(name, name_pattern, 1).alias("lawd_cd"),
        F.regexp_extract(name, name_pattern, 2).alias("deal_ymd"),
        F.lit(1).alias("page"),
        F.lit(1).alias("attempt"),
        F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("error_kind"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("int").alias("elapsed_ms"),
        "body",
        "path",
    )
