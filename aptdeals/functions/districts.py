"""District names attached to district codes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names the marts give the three central Seoul district codes
# (Jongno-gu, Jung-gu, Yongsan-gu); every other code labels itself.
DISTRICT_NAMES: dict[str, str] = {
    "11110": "종로구",
    "11140": "중구",
    "11170": "용산구",
}


def district_name(code: Column | str = "lawd_cd", names: Mapping[str, str] | None = None) -> Column:
    """sgg_nm for a district code: its fixed name, else the code itself.
    A CASE over a handful of literals stays inside generated code; no join."""
    names = DISTRICT_NAMES if names is None else names
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in names.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return c if expr is None else expr.otherwise(c)


def codes_for_names(selected: Iterable[str], names: Mapping[str, str] | None = None) -> list[str]:
    """District codes whose sgg_nm is in `selected`, so a district filter can
    run on the stored lawd_cd column and reach the Parquet scan, which a
    filter on the derived name cannot."""
    names = DISTRICT_NAMES if names is None else names
    chosen = set(selected)
    codes = {k for k, v in names.items() if v in chosen}
    codes |= {s for s in chosen if s not in names}
    return sorted(codes)
