"""Packing tokenised documents into training sequences with little padding.

Documents are dealt at random into groups of some millions of characters, and
each group is packed by itself: first-fit decreasing, where a tournament tree
over the free space of all open sequences finds the first one that has room.
Afterwards the emptiest sequences are cut up to fill the gaps of the others,
until one sequence of the group is left with padding at most.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.bpe import WordEncoder
from aptdeals.llm.tables import doc_text
from aptdeals.llm.words import in_chunks

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Characters of the documents packed together, on average.
GROUP_CHARS = 8_000_000
#: Smaller gaps are left as padding rather than filled with a scrap of text.
MIN_GAP = 16
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

_encoder = functools.lru_cache(maxsize=1)(WordEncoder)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """The items of each bin. Largest items go first, each to the first bin
    with room. `free` is a tournament tree: a node holds the most free space
    of any bin below it, so the first bin with room is one walk down."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def fill_gaps(bins: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Cuts the emptiest bins of (document, start, length) pieces to fill the
    others' gaps as long as that empties a bin, and then moves what the last
    one has beyond a power of two, where a sequence needs no padding."""
    bins = sorted(bins, key=lambda b: -sum(n for _, _, n in b))
    free = [capacity - sum(n for _, _, n in b) for b in bins]
    gap = 0

    def move(amount: int) -> None:
        nonlocal gap
        while amount:
            while free[gap] < MIN_GAP:
                gap += 1
            doc, start, length = bins[-1].pop()
            cut = min(amount, free[gap], length)
            bins[gap].append((doc, start + length - cut, cut))
            free[gap] -= cut
            free[-1] += cut
            amount -= cut
            if cut < length:
                bins[-1].append((doc, start, length - cut))

    while len(bins) > 1:
        room = sum(f for f in free[gap:-1] if f >= MIN_GAP)
        held = capacity - free[-1]
        if held > room:
            beyond = held - (1 << (held.bit_length() - 1))
            if beyond <= room:
                move(beyond)
            break
        move(held)
        bins.pop()
        free.pop()
    return bins


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces for documents of `lengths` tokens."""
    whole = [[(doc, start, capacity)] for doc, n in enumerate(lengths.tolist()) for start in range(0, n - capacity + 1, capacity)]
    rest = lengths % capacity
    left = np.flatnonzero(rest)
    bins = first_fit_decreasing(rest[left], capacity)
    pieces = [[(int(left[i]), int(lengths[left[i]] - rest[left[i]]), int(rest[left[i]])) for i in b] for b in bins]
    return whole + fill_gaps(pieces, capacity)


def _tokenise(tokenizer: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    encoder = _encoder(tokenizer)
    for batch in batches:
        for first, texts in in_chunks(batch["text"]):
            ids = [np.append(x, x.dtype.type(END_OF_DOCUMENT)).tobytes() for x in encoder.encode(texts)]
            rows = slice(first, first + len(texts))
            yield pd.DataFrame({"doc_id": batch["doc_id"][rows], "pack_group": batch["pack_group"][rows], "ids": ids})


def _pack_group(dtype: str, capacity: int, key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
    docs = docs.sort_values("doc_id", kind="stable", ignore_index=True)
    ids = [np.frombuffer(x, dtype) for x in docs["ids"]]
    rows = []
    for number, sequence in enumerate(pack(np.array([len(x) for x in ids]), capacity)):
        offset = 0
        for doc, start, length in sequence:
            crc = zlib.crc32(ids[doc][start : start + length].astype("<u4").tobytes())
            rows.append((docs["doc_id"][doc], start, length, crc, len(ids[doc]), (int(key[0]) << 32) + number, offset))
            offset += length
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])


def packed_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, group_chars: int = GROUP_CHARS
) -> DataFrame:
    """Packs every row of `docs` (doc_id, text) into sequences of at most
    `capacity` tokens of the tokenizer file `tokenizer`. One row per piece:
    its document, where it starts there and how long it is, the CRC-32 of its
    ids, the document's tokens, and its sequence and place in it.

    A document is its text's ids and an end-of-document id, so a null or empty
    text has one token. Rows that repeat are packed each on their own."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    chars = docs.select(F.sum(F.char_length(doc_text()))).first()[0] or 0
    groups = chars // group_chars + 1
    rows = rows.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 100)), F.lit(groups)).cast("int"))
    dtype = "<u2" if _encoder(tokenizer).ids.dtype == np.uint16 else "<u4"
    return (
        rows.mapInPandas(functools.partial(_tokenise, tokenizer), "doc_id long, pack_group int, ids binary")
        .groupBy("pack_group")
        .applyInPandas(_grouped(dtype, capacity), PIECE_SCHEMA)
    )


def _grouped(dtype: str, capacity: int):
    def pack_group(key, docs):
        return _pack_group(dtype, capacity, key, docs)

    return pack_group
