"""Exact duplicates through an extendible-hash index kept in shared files.

Every distinct text has one entry in the index, under a 64-bit key. Entries lie
in buckets, and a directory says which bucket holds the keys with each prefix.
The directory doubles, so tells longer prefixes apart, until no bucket holds more
entries than its capacity; a bucket that is not overfull keeps its shorter
prefix. Buckets are key ranges, each sorted and written by one task.

Documents are looked up by way of the directory: the prefix of their key leads to
a bucket, and there their key and digest lead to the entry. Texts whose keys
collide form a chain of entries, told apart by the texts themselves when the
index is built, so two texts share an entry only when they are equal byte for byte.

Copies are combined before the shuffle, so a text that a third of all rows
share reaches the index as one row per task.
"""

from __future__ import annotations

import bisect
import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, small_side, unused_names, written

#: Entries of a bucket, some 10 MB.
BUCKET_CAPACITY = 100_000
KEY_BITS = 63
#: How often the directory doubles beyond the size that evenly spread keys need.
#: Keys that agree even then stay in one longer chain.
MORE_BITS = 8


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is."""
    pure_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_buckets(loads: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """(first cell, prefix length) of each bucket in key order, for `loads`:
    entries by key prefix of `depth` bits, its cell. Overfull buckets are split
    in two until they fit or hold a single cell."""
    cells = sorted(loads)
    before = list(itertools.accumulate((loads[c] for c in cells), initial=0))
    ready, waiting = [], [(0, 0)]
    while waiting:
        start, own = waiting.pop()
        width = 1 << (depth - own)
        held = before[bisect.bisect_left(cells, start + width)] - before[bisect.bisect_left(cells, start)]
        if held > capacity and own < depth:
            waiting += [(start, own + 1), (start + width // 2, own + 1)]
        else:
            ready.append((start, own))
    return sorted(ready)


def key_prefix(bits: int) -> Column:
    """The first `bits` bits of the key, from 0 to 63."""
    return F.shiftrightunsigned(F.shiftrightunsigned("entry_key", 1), KEY_BITS - bits)


def grow_directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory for `entries` (entry_key), a table of cell and bucket, and
    the prefix length of its cells."""

    def counted(rows: DataFrame, bits: int) -> dict[int, int]:
        # Two to four cells for each full bucket.
        return dict(map(tuple, rows.groupBy(key_prefix(bits)).count().collect()))

    depth = min(KEY_BITS, (entries.count() // capacity).bit_length() + 1)
    loads = counted(entries, depth)
    longest = min(KEY_BITS, depth + MORE_BITS)
    overfull = [cell for cell, n in loads.items() if n > capacity]
    if overfull:
        finer = counted(entries.where(key_prefix(depth).isin(overfull)), longest)
        loads = {cell << (longest - depth): n for cell, n in loads.items() if n <= capacity} | finer
        depth = longest
    buckets = split_buckets(loads, depth, capacity)
    bits = max(own for _, own in buckets)
    rows = [(n, start >> (depth - bits), (start >> (depth - bits)) + (1 << (bits - own)) - 1) for n, (start, own) in enumerate(buckets)]
    ranges = entries.sparkSession.createDataFrame(rows, "bucket long, first long, last long")
    return written(ranges.select(F.explode(F.sequence("first", "last")).alias("cell"), "bucket"), "text-directory"), bits


def build_index(rows: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, DataFrame, int]:
    """The index of the distinct texts of `rows` (entry_key, content, doc_id):
    bucket, entry_key, text_sha256, keep_id (largest doc_id) and group_size;
    with its directory and the prefix length of that."""
    entries = written(
        rows.groupBy("entry_key", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("entry_key", F.sha2(F.encode("content", "UTF-8"), 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-entries",
    )
    directory, bits = grow_directory(entries, capacity)
    placed = in_buckets(entries, directory, bits)
    return written(placed.repartitionByRange("bucket").sortWithinPartitions("bucket", "entry_key"), "text-index"), directory, bits


def in_buckets(keyed: DataFrame, directory: DataFrame, bits: int) -> DataFrame:
    """`keyed` (entry_key) with the bucket that the directory names for each key."""
    return keyed.withColumn("cell", key_prefix(bits)).join(small_side(directory), "cell").drop("cell")


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty. Of equal texts the largest doc_id stays. When that
    id occurs on several of the rows, one of them stays. Null ids lose to any
    other; a group that has only null ids keeps one of its rows."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lower_ascii(doc_text()).alias("content"))
    rows = rows.withColumn("entry_key", F.xxhash64("content"))
    index, directory, bits = build_index(rows, capacity)
    found = (
        rows.select("doc_id", "entry_key", F.sha2(F.encode("content", "UTF-8"), 256).alias("text_sha256"))
        .groupBy("doc_id", "entry_key", "text_sha256")
        .agg(F.count(F.lit(1)).alias("repeats"))
    )
    return (
        in_buckets(found, directory, bits)
        .join(index, ["bucket", "entry_key", "text_sha256"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns, whatever their names."""
    digest, kept_id, kept_text = unused_names(docs, 3)
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_text))
    keyed = docs.withColumn(digest, F.sha2(F.encode(lower_ascii(doc_text()), "UTF-8"), 256))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_text))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
