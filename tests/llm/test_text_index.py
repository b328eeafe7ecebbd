"""The index of exact duplicates with small buckets, against a plain comparison."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from aptdeals.llm import exact_dedup


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("capacity", [3, 100_000])
def test_look_ups_through_the_directory(spark, capacity):
    rng = random.Random(5)
    texts = [None, "", "É", "é", "x" * 200_000] + [f"Text {n}" for n in range(300)]
    rows = [(n, rng.choice(texts) if n % 3 else "COPIED everywhere") for n in range(900)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    expected = set()
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected |= {(n, max(ids), len(ids), n == max(ids), digest) for n in ids}
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), capacity).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_buckets_split_until_they_fit(spark):
    loads = {0: 5, 3: 1, 8: 2, 15: 9}
    assert exact_dedup.split_buckets(loads, 4, 5) == [(0, 3), (2, 3), (4, 2), (8, 2), (12, 3), (14, 4), (15, 4)]
    assert exact_dedup.split_buckets({}, 4, 5) == [(0, 0)]
    keys = spark.range(500).select(F.xxhash64("id").alias("entry_key"))
    directory, bits = exact_dedup.grow_directory(keys, 5)
    held = [r["count"] for r in exact_dedup.in_buckets(keys, directory, bits).groupBy("bucket").count().collect()]
    assert sum(held) == 500 and max(held) <= 5 and directory.count() == 2**bits


def test_keys_that_agree_stay_in_one_chain(spark):
    keys = spark.range(40).select(F.col("id").alias("entry_key"))
    directory, bits = exact_dedup.grow_directory(keys, 5)
    assert exact_dedup.in_buckets(keys, directory, bits).groupBy("bucket").count().first()["count"] == 40
