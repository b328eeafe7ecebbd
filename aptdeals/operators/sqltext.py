"""DuckDB SQL fragments for the reference queries that test the jobs.

These mirror, in plain SQL over the same Parquet tables, the parsing rules of
`aptdeals.functions`, so a test can compute a query's expected rows
independently of Spark.
"""

# Outer white space as the loader strips it (RE2 syntax).
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def decomma(x: str) -> str:
    return f"replace({x}, ',', '')"


def zfill2(x: str) -> str:
    return f"(CASE WHEN length({x}) < 2 THEN lpad({x}, 2, '0') ELSE {x} END)"


def parse_double(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{NUMBER}') AND isfinite(TRY_CAST({s} AS DOUBLE))"
        f" THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def to_int(x: str) -> str:
    d = parse_double(x)
    return (
        f"(CASE WHEN {d} IS NOT NULL AND trunc({d}) BETWEEN -2147483648 AND 2147483647"
        f" THEN CAST(trunc({d}) AS INTEGER) ELSE 0 END)"
    )


def to_double(x: str) -> str:
    return f"coalesce({parse_double(x)}, 0.0::DOUBLE)"


def calendar_date(y: str, m2: str, d2: str) -> str:
    return (
        f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND regexp_full_match({m2}, '0[1-9]|1[0-2]')"
        f" AND regexp_full_match({d2}, '[0-9]{{2}}')"
        f" THEN CAST(try_strptime(lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || {m2} || '-' || {d2},"
        f" '%Y-%m-%d') AS DATE) END)"
    )


def district_name(code: str = "lawd_cd") -> str:
    return (
        f"CASE {code} WHEN '11110' THEN '종로구' WHEN '11140' THEN '중구'"
        f" WHEN '11170' THEN '용산구' ELSE {code} END"
    )


# raw_trades cleaned as the loader cleans it, with the parsed deal date.
CLEAN_RAW = f"""
SELECT src_seq, batch_id, landed_at, lawd_cd,
       {strip("coalesce(apt_name, '')")} AS apt_name,
       {to_int(decomma("coalesce(price, '')"))} AS price,
       {to_int("build_year")} AS build_year,
       {to_int("deal_year")} AS deal_year,
       {zfill2("coalesce(deal_month, '')")} AS deal_month,
       {zfill2("coalesce(deal_day, '')")} AS deal_day,
       {calendar_date(to_int("deal_year"), zfill2(strip("coalesce(deal_month, '')")), zfill2(strip("coalesce(deal_day, '')")))} AS deal_date,
       {to_double("area")} AS area,
       {strip("coalesce(dong, '')")} AS dong,
       {to_int("floor")} AS floor,
       {strip("coalesce(req_gbn, '')")} AS req_gbn,
       {strip("coalesce(estate_agent_sgg_nm, '')")} AS estate_agent_sgg_nm,
       coalesce(buyer_gbn, '') AS buyer_gbn, coalesce(seller_gbn, '') AS seller_gbn,
       coalesce(apt_seq, '') AS apt_seq, coalesce(cno, '') AS cno, coalesce(srg_mode, '') AS srg_mode
FROM raw_trades
"""

# Distinct landings only: rows equal in src_seq are copies.
CLEAN_RAW_DISTINCT = f"SELECT * FROM ({CLEAN_RAW}) QUALIFY row_number() OVER (PARTITION BY src_seq) = 1"
