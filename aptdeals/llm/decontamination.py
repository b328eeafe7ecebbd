"""Finding benchmark passages in documents, also with words replaced.

Every stretch of words is hashed under a few spaced masks that ignore some
positions. With the four masks here, 14 words with any three of them replaced
still have an unchanged place under some mask; shorter items get masks of their
own that do the same for every replacement they allow. Equal hashes of a document and a
benchmark item line the two up; the words around the hit are then compared one
by one, and the best stretch counts when enough of its words agree.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text
from aptdeals.llm.words import in_chunks, window_hashes, word_hashes

#: Word positions that count, from the start of a stretch.
MASKS = ((0, 2, 4, 5, 6), (0, 5, 6, 8, 9), (0, 1, 2, 3, 5), (0, 2, 4, 6, 9))
#: Words of an item that must agree, or this share of a shorter item.
MIN_WORDS = 12
MIN_SHARE = 0.75
#: Words from which the masks above find an item with any three replaced.
FULL_WORDS = 14
#: Benchmark items held in memory at once; more are searched in further passes.
BLOCK_ITEMS = 20_000
LEAK_TYPE = "array<struct<item_id:long,start_word:int,n_words:int,matched_words:int>>"
_FILTER_BITS = 22


@dataclass
class Block:
    """Benchmark items with the sorted seed hashes of each mask."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: list[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


@functools.cache
def short_masks(n_words: int) -> tuple[tuple[int, ...], ...]:
    """Masks one of which fits somewhere between the replaced words of an item
    of `n_words`, whichever words are replaced, as many as its share allows."""
    replaced = int(n_words * (1 - MIN_SHARE))
    if not replaced:
        return (tuple(range(n_words)),)
    size = min(5, max(3, n_words - 2 * replaced))
    missing = {frozenset(c) for c in itertools.combinations(range(n_words), replaced)}
    places = {}
    for rest in itertools.combinations(range(1, n_words), size - 1):
        shifts = [{s, *(p + s for p in rest)} for s in range(n_words - rest[-1])]
        places[(0, *rest)] = {m for m in missing if any(m.isdisjoint(s) for s in shifts)}
    chosen = []
    while missing:
        best = max(places, key=lambda mask: len(places[mask] & missing))
        missing -= places[best]
        chosen.append(best)
    return tuple(chosen)


def build_block(items: list[tuple[int, str]]) -> Block:
    """Short items get masks of their own; items without words are never found."""
    words = [word_hashes([text])[0] for _, text in items]
    short = sorted({len(w) for w in words if 0 < len(w) < FULL_WORDS})
    seeds = []
    for mask, length in (*((m, None) for m in MASKS), *((m, n) for n in short for m in short_masks(n))):
        use = [i for i, w in enumerate(words) if (len(w) == length if length else len(w) >= FULL_WORDS)]
        if not use:
            continue
        hashes = [window_hashes(words[i], mask) for i in use]
        item = np.repeat(use, [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        values = np.concatenate(hashes)
        order = np.argsort(values, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[values >> np.uint64(64 - _FILTER_BITS)] = True
        seeds.append((mask, values[order], item[order], place[order], present))
    return Block([i for i, _ in items], words, seeds)


def best_stretch(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the highest score, where an equal
    word counts 1 and a replaced one -2."""
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -2))))
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    return int(np.argmin(sums[: end + 1])), end


def find_leaks(words: np.ndarray, text_ends: np.ndarray, block: Block) -> list[list[tuple[int, int, int, int]]]:
    """For each text (item_id, start_word, n_words, matched_words) of every
    item found in it, the best stretch of each."""
    text_starts = np.concatenate(([0], text_ends[:-1]))
    found: list[dict[int, tuple[int, int, int]]] = [{} for _ in text_ends]
    pairs = set()
    for mask, values, item, place, present in block.seeds:
        hashes = window_hashes(words, mask)
        at = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
        left, right = np.searchsorted(values, hashes[at]), np.searchsorted(values, hashes[at], "right")
        for position, a, b in zip(at[left < right].tolist(), left[left < right].tolist(), right[left < right].tolist()):
            text = int(np.searchsorted(text_ends, position, "right"))
            pairs.update((text, int(item[k]), position - int(place[k])) for k in range(a, b))
    for text, number, shift in pairs:
        wanted = block.words[number]
        first, last = max(shift, text_starts[text]), min(shift + len(wanted), text_ends[text])
        same = words[first:last] == wanted[first - shift : last - shift]
        # The whole overlap if enough of the item agrees, else its best stretch.
        start, end = (0, len(same)) if same.sum() >= MIN_SHARE * len(wanted) else best_stretch(same)
        matched = int(same[start:end].sum())
        if matched >= min(MIN_WORDS, np.ceil(MIN_SHARE * len(wanted))) and matched >= MIN_SHARE * (end - start):
            row = (int(first - text_starts[text]) + start, end - start, matched)
            best = found[text].get(number)
            if best is None or (matched, -row[0]) > (best[2], -best[0]):
                found[text][number] = row
    return [[(block.ids[n], *row) for n, row in sorted(f.items())] for f in found]


def _search(block: Broadcast) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    names = ("item_id", "start_word", "n_words", "matched_words")

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            leaks = []
            for _, chunk in in_chunks(texts):
                leaks += find_leaks(*word_hashes(chunk), block.value)
            yield pd.Series([[dict(zip(names, leak)) for leak in found] for found in leaks], dtype=object)

    return search


def leak_searches(benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> list[Column]:
    """For each block of `benchmark` (item_id, text), a column with the leaks
    of its items in the column `text`. A block is the part of the benchmark
    that is held in memory; the number of blocks follows its size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), doc_text().alias("text"))
    blocks = items.count() // block_items + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    searches = []
    for n in range(blocks):
        block = build_block([tuple(r) for r in items.where(number == n).collect()])
        shared = benchmark.sparkSession.sparkContext.broadcast(block)
        searches.append(F.pandas_udf(_search(shared), LEAK_TYPE)(doc_text()))
    return searches


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text) and benchmark item found in it:
    doc_id, item_id, start_word, n_words, matched_words.

    An item is found where at least 12 words, or three quarters of a shorter
    item, agree in order, with at most a quarter of the stretch replaced. Case
    and punctuation do not matter. Null texts and items are empty and never match."""
    parts = [docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline(s)) for s in leak_searches(benchmark)]
    return functools.reduce(DataFrame.unionAll, parts)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark item is found."""
    for search in leak_searches(benchmark):
        docs = docs.where(F.size(search) == 0)
    return docs
