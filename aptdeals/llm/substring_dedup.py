"""Removing passages of many words that stand anywhere else, by seed and extend.

Every run of `window_words` words (a window) has an anchor: its 12-word sequence
with the smallest hash. Equal windows have equal anchors at the same place, so
only texts that share an anchor need to be compared. Neighbouring windows mostly
have the same anchor; the stretch of words they cover is the span of the anchor,
as far as a match can extend around it in both directions.

Documents are joined on their anchors. Where all spans of an anchor are equal,
the whole span repeats. Where they differ, one span of each kind is extended word
by word, and the windows that some other span shares are what repeats. So a
passage that very many documents hold is compared once for each kind of
surroundings, and never document with document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, small_side, written
from aptdeals.llm.words import mixed, run_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
#: Entries of up to four numbers that may be broadcast in lists, all texts together: some 30 MB.
LISTED_ENTRIES = 1_000_000
SPAN_SCHEMA = "text_id long, start int, windows int, anchor long, span long"
WINDOW_SCHEMA = "anchor long, span long, at int, window long"
KEPT_SCHEMA = "doc_id long, text binary, n_words long, n_removed long"
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0xD1342543DE82EF95


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


class Words:
    """The words between white space of some texts, with hashes of any run of them."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(~_SPACE[self.data], prepend=False))
        self.starts, self.stops = edges[::2], edges[1::2]
        #: The words before the end of each text.
        self.ends = np.searchsorted(self.starts, np.cumsum([len(t) + 1 for t in texts]))
        self.begins = np.concatenate(([0], self.ends[:-1]))

    @functools.cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.starts)
        up, down = _powers(1 << max(10, size.bit_length()))
        hashes = run_hashes(self.data, self.starts, self.stops - self.starts) if size else np.zeros(0, np.uint64)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:size], dtype=np.uint64))), down

    def hashed(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A hash of the words from `start` to before `stop`."""
        sums, down = self._sums
        return mixed((sums[stop] - sums[start]) * down[start]).astype(np.int64)


def in_batches(texts: pd.Series, size: int = 1_000_000) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive rows of about `size` bytes; a longer text comes alone."""
    ends = np.cumsum([len(t) for t in texts])
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(first, stop), texts.iloc[first:stop].tolist()
        first = stop


def _spans(width: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans of all anchors of each text: where they start, and how many windows they have."""
    for batch in batches:
        for rows, texts in in_batches(batch["text"]):
            words = Words(texts)
            if len(words.starts) < width:
                continue
            places = np.arange(len(words.starts) - ANCHOR_WORDS + 1)
            seeds = words.hashed(places, places + ANCHOR_WORDS)
            anchors = sliding_window_view(seeds, width - ANCHOR_WORDS + 1).argmin(1)
            anchors += places[: len(anchors)]
            text = np.searchsorted(words.ends, places[: len(anchors)], "right")
            windows = np.flatnonzero(places[: len(anchors)] + width <= words.ends[text])
            if not len(windows):
                continue
            firsts = np.flatnonzero(np.diff(anchors[windows], prepend=-1))
            counts = np.diff(np.append(firsts, len(windows)))
            start = windows[firsts]
            yield pd.DataFrame(
                {
                    "text_id": batch["text_id"].to_numpy()[rows][text[start]],
                    "start": (start - words.begins[text[start]]).astype(np.int32),
                    "windows": counts.astype(np.int32),
                    "anchor": seeds[anchors[start]],
                    "span": words.hashed(start, start + counts + width - 1),
                }
            )


def _extend(width: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All windows of the wanted spans of each text."""
    for batch in batches:
        for rows, texts in in_batches(batch["text"]):
            words, wanted = Words(texts), batch.iloc[rows]
            sizes = [len(x) for x in wanted["start"]]
            start = np.concatenate(wanted["start"].tolist()) + np.repeat(words.begins, sizes)
            counts = np.concatenate(wanted["windows"].tolist())
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            first = np.repeat(start, counts) + at
            yield pd.DataFrame(
                {
                    "anchor": np.repeat(np.concatenate(wanted["anchor"].tolist()), counts),
                    "span": np.repeat(np.concatenate(wanted["span"].tolist()), counts),
                    "at": at.astype(np.int32),
                    "window": words.hashed(first, first + width),
                }
            )


def _keep(width: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each text outside the windows in `repeats`."""
    offsets = np.arange(width - ANCHOR_WORDS + 1)
    for batch in batches:
        for rows, texts in in_batches(batch["text"]):
            words = Words(texts)
            total = len(words.starts)
            covered = np.zeros(total + 1, np.int32)
            for begin, packed in zip(words.begins, batch["repeats"].iloc[rows]):
                if packed is not None and len(packed):
                    span, at = np.nonzero((packed[:, None] >> offsets) & 1)
                    first = begin + (packed[span] >> len(offsets)) + at
                    np.add.at(covered, first, 1)
                    np.add.at(covered, first + width, -1)
            stays = np.cumsum(covered[:total]) == 0
            # Each word that stays is copied with the byte after it, which becomes a space.
            held = np.zeros(len(words.data) + 1, np.int8)
            held[words.starts[stays]] += 1
            held[words.stops[stays] + 1] -= 1
            kept = np.where(_SPACE[words.data], np.uint8(32), words.data)[np.cumsum(held[:-1], dtype=np.int8) > 0].tobytes()
            sizes = np.concatenate(([0], np.cumsum(np.where(stays, words.stops - words.starts + 1, 0))))
            left = np.concatenate(([0], np.cumsum(stays)))
            a, b = words.begins, words.ends
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[rows].array,
                    "text": [kept[i : max(i, j - 1)] for i, j in zip(sizes[a].tolist(), sizes[b].tolist())],
                    "n_words": b - a,
                    "n_removed": b - a - (left[b] - left[a]),
                }
            )


def _small_lists(rows: DataFrame, column: str) -> DataFrame:
    """Marks an already written table for broadcast if its lists are short all together."""
    entries = rows.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(rows) if entries <= LISTED_ENTRIES else rows


def repeated_spans(rows: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """For each text of `rows` (text_id, text) with words that repeat: text_id
    and `repeats`, one number per span with a repeated window. Its low bits tell
    which windows of the span repeat, the others where the span starts."""
    bits = window_words - ANCHOR_WORDS + 1
    spans = written(rows.mapInPandas(functools.partial(_spans, window_words), SPAN_SCHEMA), "anchor-spans")
    shared = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    shared = small_side(written(shared.where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike")), "shared-anchors"))
    found = spans.join(shared, "anchor")

    # One span of each kind stands for all that are equal to it.
    kinds = found.where("not alike").groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("text_id", "start", "windows")]
    )
    kinds = written(kinds, "span-kinds")
    fields = ["start", "windows", "anchor", "span"]
    wanted = kinds.groupBy("text_id").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    wanted = wanted.select("text_id", *[F.col(f"wanted.{c}").alias(c) for c in fields])
    wanted = _small_lists(written(wanted, "spans-to-extend"), "start")
    windows = rows.join(wanted, "text_id").select("text", *fields).mapInPandas(functools.partial(_extend, window_words), WINDOW_SCHEMA)
    windows = written(windows, "windows")
    same = ["anchor", "window"]
    elsewhere = windows.groupBy(*same).agg(F.min("span").alias("low"), F.max("span").alias("high")).where("low <> high").select(*same)
    partly = windows.join(elsewhere, same).groupBy("anchor", "span").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("some"))
    whole = F.expr("shiftleft(1L, windows) - 1")
    repeats = kinds.join(partly, ["anchor", "span"], "left").select("anchor", "span", F.when(F.col("n") > 1, whole).otherwise(F.col("some")).alias("some"))
    repeats = small_side(written(repeats.where("some is not null"), "repeated-kinds"))

    place = F.shiftleft(F.col("start").cast("long"), bits)
    alike = found.where("alike").select("text_id", place.bitwiseOR(whole).alias("packed"))
    differing = found.where("not alike").join(repeats, ["anchor", "span"]).select("text_id", place.bitwiseOR(F.col("some")).alias("packed"))
    return alike.unionAll(differing).groupBy("text_id").agg(F.collect_set("packed").alias("repeats"))


def without_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, text (the words that stay, with one space between them), n_words
    and n_removed.

    A word goes if it lies in a run of `window_words` words (12 to 43) that also starts
    anywhere else, in another row or further on in the same text, so no copy of
    a repeated passage stays. Words are what stands between ASCII white space,
    compared as they are written. A null text has no words. Rows that are equal
    are copies of each other, so both lose all runs of that length."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    rows = rows.select("doc_id", F.xxhash64("doc_id", "text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    repeats = _small_lists(written(repeated_spans(rows.select("text_id", "text"), window_words), "repeats"), "repeats")
    kept = rows.join(repeats, "text_id", "left").select("doc_id", "text", "repeats").mapInPandas(functools.partial(_keep, window_words), KEPT_SCHEMA)
    return kept.withColumn("text", F.col("text").cast("string"))
