"""Hashes of the words of many texts at once, with numpy.

A word is a run of letters, digits, their marks and underscores, lower-cased.
In scripts without spaces between words each letter is a word, and so is each
emoji or other pictorial sign. Hashes are the same in every process.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_GAP, _INSIDE, _MARK, _ALONE, _IGNORED = range(5)
#: Starts of the Unicode names of letters in scripts without spaces between words.
_UNSPACED = (
    "CJK ", "HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO ", "YI SYLLABLE", "THAI ", "LAO ", "KHMER ", "MYANMAR ",
    "TIBETAN ", "TAI ", "NEW TAI LUE ", "JAVANESE ", "BALINESE ",
)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least `size` of each."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each run of character codes; runs are in order and do not overlap."""
    up, down = _power_tables(len(data))
    values = (data + np.uint64(1)) * up[: len(data)]
    bounds = np.stack((starts, starts + lengths), 1).ravel()
    if bounds[-1] == len(data):
        bounds = bounds[:-1]
    return mixed(np.add.reduceat(values, bounds)[::2] * down[starts])


def _kind(char: str) -> int:
    """How a character takes part in words."""
    category = unicodedata.category(char)
    if char < "\x80":
        return _INSIDE if char.isalnum() or char == "_" else _GAP
    if category == "So" or category in ("Lo", "Lm") and unicodedata.name(char, "").startswith(_UNSPACED):
        return _ALONE
    if category == "Cf":
        return _GAP if char == "\u200b" else _IGNORED
    if category[0] == "M":
        return _MARK
    return _GAP if category[0] in "PZS" or category == "Cc" else _INSIDE


@functools.cache
def _kinds() -> np.ndarray:
    return np.array([_kind(chr(c)) for c in range(0x110000)], np.uint8)


def _word_edges(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop; the last character is a gap."""
    inside = kinds != _GAP
    if kinds.max() < _ALONE:
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return edges[::2], edges[1::2]
    # Marks belong to the letter before them.
    letter = np.maximum.accumulate(np.where(kinds == _MARK, 0, np.arange(len(kinds))))
    after_alone = np.concatenate(([False], kinds[letter[:-1]] == _ALONE))
    after_gap = np.concatenate(([True], ~inside[:-1]))
    starts = inside & (after_gap | (kinds == _ALONE) | after_alone & (kinds != _MARK))
    stops = np.concatenate((~inside[1:] | starts[1:], [True])) & inside
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text where its words end."""
    parts = [t.lower() + "\n" for t in texts]
    joined = "".join(parts)
    if not joined:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    text_ends = np.cumsum([len(p) for p in parts])
    if joined.isascii():
        data = np.frombuffer(joined.encode(), np.uint8)
    else:
        data = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[data]
    ignored = kinds == _IGNORED
    if ignored.any():
        text_ends = text_ends - np.cumsum(ignored)[text_ends - 1]
        data, kinds = data[~ignored], kinds[~ignored]
    starts, stops = _word_edges(kinds)
    ends = np.searchsorted(starts, text_ends)
    return (run_hashes(data, starts, stops - starts) if len(starts) else np.zeros(0, np.uint64)), ends


def window_hashes(words: np.ndarray, positions: Iterable[int]) -> np.ndarray:
    """A hash for each start of a window, over the words at `positions` in it."""
    positions = list(positions)
    n = max(0, len(words) - positions[-1])
    total = np.zeros(n, np.uint64)
    for p in positions:
        total = total * _STEP + words[p : p + n]
    return mixed(total)


def in_chunks(texts: pd.Series, max_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of consecutive rows of about `max_chars` characters;
    a longer text comes alone. Nulls are read as empty."""
    chunk, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if chunk and size + len(text) > max_chars:
            yield first, chunk
            chunk, size, first = [], 0, i
        chunk.append(text)
        size += len(text)
    if chunk:
        yield first, chunk
