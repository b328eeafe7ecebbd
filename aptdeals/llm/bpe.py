"""Token ids of whole texts by a word-level BPE tokenizer file, with the words
of many texts merged side by side in numpy.

The `tokenizers` library needs some 17 microseconds for each new word, which is
most of the time of packing a corpus. Texts in ASCII and accented Latin letters
are cut into words here, and each distinct word is merged once. Other texts,
and those with contractions such as "it's", go to the library.
"""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

from aptdeals.llm.words import run_hashes

_OTHER_LETTERS = re.compile("[^\\x00-\\x1b\\x20-\\x7eÀ-ÖØ-öø-ÿ]")
_CONTRACTION = re.compile("'(?:[stmd]|re|ve|ll)", re.IGNORECASE)
_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_KINDS = np.array(
    [
        _SPACE if c in "\t\n\v\f\r " else _LETTER if c.isalpha() or ord(c) > 127 else _DIGIT if c.isdigit() else _MARK
        for c in map(chr, range(256))
    ],
    np.uint8,
)
_NO_MERGE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 bytes as themselves, the others from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def needs_library(text: str) -> bool:
    """Whether `text` holds more than plain Latin words, digits and marks."""
    return bool(_OTHER_LETTERS.search(text)) or "'" in text and bool(_CONTRACTION.search(text)) or "<|" in text


class PairTable:
    """Ranks of mergeable pairs of ids: hashed tables, each holding the pairs
    that found their place in the one before taken."""

    SLOTS = 20

    def __init__(self, keys: np.ndarray):
        self.tables = []
        ranks, factor = np.arange(len(keys), dtype=np.int32), 0x9E3779B97F4A7C15
        while len(keys):
            slots = self._slots(keys, factor)
            held, rank = np.full(1 << self.SLOTS, -1, np.int64), np.zeros(1 << self.SLOTS, np.int32)
            held[slots], rank[slots] = keys, ranks
            self.tables.append((factor, held, rank))
            lost = held[slots] != keys
            keys, ranks, factor = keys[lost], ranks[lost], factor * 5 % (1 << 64)

    def _slots(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(factor) >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 20 | right
        out = np.full(keys.shape, _NO_MERGE, np.int32)
        for factor, held, rank in self.tables:
            slots = self._slots(keys, factor)
            hit = held[slots] == keys
            out[hit] = rank[slots[hit]]
        return out


class WordEncoder:
    """Encodes texts with the tokenizer in `path`. Ids of up to `max_words`
    words are kept between calls."""

    def __init__(self, path: str, max_words: int = 2_000_000):
        self.library = Tokenizer.from_file(path)
        self.max_words = max_words
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairTable(np.array([vocab[a] << 20 | vocab[b] for a, b in merges]))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(1 << 21, np.uint64), np.zeros(1 << 21, np.int32)
        self.ids, self.ends = np.zeros(0, np.uint16 if self.merged.max() < 1 << 16 else np.uint32), np.zeros(1, np.int64)

    def merge_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at `starts` in the bytes `data`, in order, and
        how many each word has. Words of one length advance together: each
        step joins the pair of lowest rank in every word that has one."""
        done = []
        order = np.argsort(lengths, kind="stable")
        for length, n in zip(*np.unique(lengths, return_counts=True)):
            rows, order = order[:n], order[n:]
            block = data[starts[rows][:, None] + np.arange(length)]
            ids = self.inner[block]
            ids[:, -1] = self.last[block[:, -1]]
            ranks = self.pairs.rank(ids[:, :-1], ids[:, 1:])
            while ids.shape[1] > 1:
                at = ranks.argmin(1)
                best = ranks[np.arange(len(rows)), at]
                go = best != _NO_MERGE
                done.append((rows[~go], ids[~go]))
                rows, ids, ranks, at, best = rows[go], ids[go], ranks[go], at[go], best[go]
                if not len(rows):
                    break
                each = np.arange(len(rows))
                ids[each, at] = self.merged[best]
                keep = np.arange(ids.shape[1]) != at[:, None] + 1
                ids = ids[keep].reshape(len(rows), -1)
                ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
                for row, side in ((each[at > 0], at[at > 0] - 1), (each[at < ids.shape[1] - 1], at[at < ids.shape[1] - 1])):
                    ranks[row, side] = self.pairs.rank(ids[row, side], ids[row, side + 1])
            done.append((rows, ids))
        counts = np.zeros(len(lengths), np.int64)
        for rows, ids in done:
            counts[rows] = ids.shape[1]
        first = np.cumsum(counts) - counts
        flat = np.zeros(counts.sum(), self.ids.dtype)
        for rows, ids in done:
            flat[first[rows][:, None] + np.arange(ids.shape[1])] = ids
        return flat, counts

    def _entries(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each word's entry in `ids`, adding entries for new words."""
        if len(self.ends) > self.max_words:
            self._forget()
        keys = run_hashes(data, starts, lengths)
        slots = (keys & np.uint64(len(self.known) - 1)).astype(np.int64)
        entries = self.entry[slots]
        new = np.flatnonzero(self.known[slots] != keys)
        if len(new):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            ids, counts = self.merge_words(data, starts[first], lengths[first])
            added = len(self.ends) - 1 + np.arange(len(first), dtype=np.int32)
            self.ids = np.concatenate((self.ids, ids))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))
            self.known[slots[first]], self.entry[slots[first]] = keys[first], added
            entries[new] = added[which]
        return entries

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        slow = list(map(needs_library, texts))
        parts = [b"" if s else t.lower().encode() for t, s in zip(texts, slow)]
        data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        kinds = _KINDS[data]
        new = np.ones(len(data), bool)
        new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        starts = np.flatnonzero(new)
        lengths = np.diff(starts, append=len(data))
        words = kinds[starts] != _SPACE
        starts, lengths = starts[words], lengths[words]
        entries = self._entries(data, starts, lengths) if len(starts) else np.zeros(0, np.int64)
        counts = self.ends[entries + 1] - self.ends[entries]
        ids = self.ids[ranges(self.ends[entries], counts)]
        word_ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
        text_ends = np.concatenate(([0], np.cumsum(counts)))[word_ends]
        out = np.split(ids, text_ends[:-1]) if texts else []
        for i in np.flatnonzero(slow):
            out[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, ids.dtype)
        return out
