"""Explicit schemas of every table the jobs read or write.

Reads always pass a schema: nothing is inferred, partition values such as
'01' stay text, and a landing that drifts from its declared schema fails loudly.
"""

from pyspark.sql import types as T

S, L, I, D, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DISTRICT_CODES = _struct(
    ("lawd_cd", S), ("sido_nm", S), ("sgg_nm", S), ("created_on", DT), ("abolished_on", DT)
)

FETCH_RUNS = _struct(
    ("run_id", L),
    ("run_kind", S),
    ("lawd_cds", T.ArrayType(S)),
    ("start_ymd", S),
    ("end_ymd", S),
    ("started_at", TS),
    ("finished_at", TS),
    ("status", S),
    ("retry_of", L),
)

API_RESPONSES = _struct(
    ("response_id", L),
    ("run_id", L),
    ("lawd_cd", S),
    ("deal_ymd", S),
    ("page", I),
    ("attempt", I),
    ("http_status", I),
    ("error_kind", S),
    ("fetched_at", TS),
    ("elapsed_ms", I),
    ("body", S),
)

# Item values as the parser delivers them: all text.
ITEM_FIELDS = [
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
]

# Columns a raw batch may lack; they are read as null and loaded as ''.
OPTIONAL_FIELDS = ["buyer_gbn", "seller_gbn", "apt_seq", "cno", "srg_mode"]

# The 17 text columns the load needs from every raw row, in order.
REQUIRED_FIELDS = ["lawd_cd"] + ITEM_FIELDS + OPTIONAL_FIELDS

RAW_TRADES = _struct(
    ("src_seq", L),
    ("batch_id", L),
    ("landed_at", TS),
    *[(c, S) for c in REQUIRED_FIELDS],
)

TRADE_STORE = _struct(
    ("lawd_cd", S),
    ("apt_name", S),
    ("price", I),
    ("build_year", I),
    ("deal_year", I),
    ("deal_month", S),
    ("deal_day", S),
    ("deal_date", DT),
    ("area", D),
    ("dong", S),
    ("floor", I),
    ("req_gbn", S),
    ("estate_agent_sgg_nm", S),
    ("buyer_gbn", S),
    ("seller_gbn", S),
    ("apt_seq", S),
    ("cno", S),
    ("srg_mode", S),
    ("created_at", TS),
)
STORE_COLUMNS = [f.name for f in TRADE_STORE.fields]

# The key of a stored trade. Price is part of it, so a corrected price adds
# a row; dong is not, so sales differing only in neighborhood collapse.
KEY = ["lawd_cd", "apt_name", "area", "floor", "deal_date", "price"]

# Overwritten on every key match, even with ''.
MUTABLE = ["req_gbn", "estate_agent_sgg_nm", "buyer_gbn", "seller_gbn", "cno", "srg_mode"]

# Kept from the first row that inserted the key.
INSERT_ONLY = [c for c in STORE_COLUMNS if c not in KEY and c not in MUTABLE]

# The stored table is partitioned by deal year and month; both follow from
# the key column deal_date, so a key match never crosses partitions.
PARTITION_COLUMNS = ["deal_year", "deal_month"]

TABLES = {
    "district_codes": DISTRICT_CODES,
    "fetch_runs": FETCH_RUNS,
    "api_responses": API_RESPONSES,
    "raw_trades": RAW_TRADES,
    "trade_store": TRADE_STORE,
}
