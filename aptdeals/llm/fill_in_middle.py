"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix. To find the
places, its UTF-8 bytes are cut into chunks where a rolling hash of the last
bytes ends in zeros, so passages that texts share give the same chunks. What a
chunk adds to a text is remembered: its number of characters, whether it holds
a mark, and its outer bytes, where a mark may cross into the next chunk. Adding
up the counts of a text's chunks leads to the chunk of each cut, and only that
one is searched for the character.
"""

from __future__ import annotations

import functools
import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Of 100 texts so many are rearranged, and of 100 rearranged ones so many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: A chunk ends where so many low bits of the hash of the last 16 bytes are zero: every 1,024 bytes on average.
CHUNK_BITS = 10
#: Chunks above this size are not worth remembering; a cache holds at most 32 MB of text.
LONGEST_KEPT, CACHED_CHUNKS = 8192, 4096
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class Summary(NamedTuple):
    """What a chunk adds to its text."""

    content: bytes
    chars: int
    marked: bool


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end, by its content alone."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    width, base = 1, 0x01000193
    # The hash of 2w bytes follows from those of its two halves.
    while width < 16 and len(data) > width:
        data = data[:-width] * np.uint32(base) + data[width:]
        base, width = base * base % (1 << 32), 2 * width
    inner = np.flatnonzero(((data * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHUNK_BITS)) == 0) + width
    return np.unique(np.append(inner, len(text)))


def characters(text: bytes) -> np.ndarray:
    """Where each character of UTF-8 bytes starts."""
    return np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)


class ChunkCache:
    """Summaries of chunks seen before, by a hash of the chunk. A hit counts only if the content is the same."""

    def __init__(self) -> None:
        self.known: dict[int, Summary] = {}

    def summary(self, chunk: bytes) -> Summary:
        key = hash(chunk)
        found = self.known.get(key)
        if found is None or found.content != chunk:
            found = Summary(chunk, len(characters(chunk)), any(m in chunk for m in MARKS))
            if len(chunk) <= LONGEST_KEPT:
                if len(self.known) >= CACHED_CHUNKS:
                    self.known.clear()
                self.known[key] = found
        return found


class CountedText:
    """A text with the character counts of its chunks."""

    def __init__(self, text: bytes, cache: ChunkCache):
        self.text = text
        ends = chunk_ends(text).tolist()
        self.starts = [0, *ends[:-1]]
        chunks = [cache.summary(text[a:b]) for a, b in zip(self.starts, ends)]
        self.before = np.cumsum([0, *(c.chars for c in chunks)])
        across = (text[max(0, end - 2) : end + 2] for end in ends[:-1])
        self.marked = any(c.marked for c in chunks) or any(m in edge for edge in across for m in MARKS)

    def __len__(self) -> int:
        return int(self.before[-1])

    def byte_at(self, char: int) -> int:
        """The byte where a character starts, or the end of the text."""
        if char == len(self):
            return len(self.text)
        chunk = int(np.searchsorted(self.before, char, "right")) - 1
        start = self.starts[chunk]
        end = self.starts[chunk + 1] if chunk + 1 < len(self.starts) else len(self.text)
        return start + int(characters(self.text[start:end])[char - self.before[chunk]])


def rearranged(doc_id: int | None, text: bytes, seed: int, cache: ChunkCache) -> tuple:
    """n, form, prefix_chars, middle_chars, output of one text."""
    counted = CountedText(text, cache)
    n = len(counted)
    h = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if not n or counted.marked or h[2] % 100 >= REARRANGED:
        return n, "plain", None, None, text
    first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    a, b = counted.byte_at(first), counted.byte_at(last)
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    form, output = ("spm", suffix + prefix + middle) if h[3] % 100 < SUFFIX_FIRST else ("psm", prefix + suffix + middle)
    return n, form, first, last - first, output


def _rearrange(seed: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache = ChunkCache()
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for batch in batches:
        ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
        rows = [(i, *rearranged(i, text, seed, cache)) for i, text in zip(ids, batch["text"])]
        out = pd.DataFrame(rows, columns=names)
        yield out.astype({c: "Int64" for c in ("doc_id", "n", "prefix_chars", "middle_chars")})


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, n (characters of the text), form, prefix_chars, middle_chars, output.

    The output has a mark before each part. In form `psm` the suffix follows
    the prefix, in form `spm` it comes first; the middle is always last. A tenth
    of the texts stay as they are, in form `plain` and without lengths, as do
    empty ones and those that hold a mark. A null text is empty. Cuts
    and forms follow from `seed` and doc_id, so rows with equal ids and texts
    come out alike, and all rows without an id share one draw."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().cast("binary").alias("text"))
    done = rows.mapInPandas(functools.partial(_rearrange, seed), SCHEMA)
    return done.withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from a rearranged one and its form."""
    prefix, suffix, middle = (F.lit(m.decode()) for m in MARKS)

    def part(mark: Column, following: Column) -> Column:
        return F.split_part(F.split_part(F.col(output), following, F.lit(1)), mark, F.lit(2))

    end = F.split_part(F.col(output), middle, F.lit(2))
    return (
        F.when(F.col(form) == "psm", F.concat(part(prefix, suffix), end, part(suffix, middle)))
        .when(F.col(form) == "spm", F.concat(part(prefix, middle), end, part(suffix, prefix)))
        .otherwise(F.col(output))
    )
