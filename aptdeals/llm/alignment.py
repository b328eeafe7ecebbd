"""Aligning the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level BPE, the other a sentencepiece model. Each turns a
text into tokens that cover its bytes without gaps, which gives two incidence
matrices with a row for each token and a column for each byte. Their product
links the tokens that share bytes and counts how many. Where two linked tokens
end at the same byte, both tokenizations can be cut, and the tokens between two
cuts form a group. The product of the token-group matrices links all tokens of
a group.

Neither tokenizer merges across the single space between two words, so of all
texts that a task reads at a time, each distinct word is tokenised and aligned
once. Each text is read only once: its linked pairs of ids are kept in a table,
which gives the counts over all texts, and the counts then go back to each text.
"""

from __future__ import annotations

import collections
import functools
import itertools
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, written
from aptdeals.llm.words import in_chunks

#: How byte-level BPE tokenizers split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the texts whose words are aligned together.
CHUNK_CHARS = 2_000_000
TOKEN_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_group_links long, groups string,"
    " pairs array<long>, uses array<int>"
)
TEXT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, n_overlaps long, n_group_links long, groups string"
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: White space beyond ASCII, and what a space must not be next to for a plain split.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BESIDE_SPACE = [p for c in " \t\n\v\f\r\x1c\x1d\x1e\x1f" for p in {" " + c, c + " "}]


class Incidence(NamedTuple):
    """A sparse matrix of ones by rows: the columns of row i are columns[bounds[i]:bounds[i + 1]]."""

    bounds: np.ndarray
    columns: np.ndarray

    def transposed(self, n_columns: int) -> Incidence:
        rows = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        bounds = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=n_columns))))
        return Incidence(bounds, rows[np.argsort(self.columns, kind="stable")])


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of the product's entries that are not zero, row by
    row: each row of `left` adds up the rows of `right` that its columns name."""
    rows = np.repeat(np.arange(len(left.bounds) - 1), np.diff(left.bounds))
    sizes = np.diff(right.bounds)[left.columns]
    ends = np.cumsum(sizes)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    columns = right.columns[np.repeat(right.bounds[left.columns], sizes) + within]
    width = int(right.columns.max(initial=0)) + 1
    entries, values = np.unique(np.repeat(rows, sizes) * width + columns, return_counts=True)
    return entries // width, entries % width, values


class BytePairs:
    """A byte-level BPE from a tokenizers file, its special tokens read as plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is no byte-level BPE")
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        # Ids follow the order of the merges.
        self.encoding = tiktoken.Encoding("byte-pairs", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int64)


class Pieces:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)
        ]
        self.lengths = np.array([len(b) for b in self.bytes])
        #: Whether no piece reaches from one word into the next.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)

    def encode(self, words: list[str]) -> np.ndarray:
        """The ids of words with a space between them. The model takes much longer for one long text than for many short ones."""
        texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
        return np.fromiter(itertools.chain.from_iterable(self.model.encode(texts, num_threads=1)), np.int64)

    def decoded(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


class Aligned(NamedTuple):
    """The tokens of some words, aligned."""

    counts: np.ndarray  # n_a, n_b, n_groups, n_overlaps, n_group_links of each word
    groups: list[str]
    link_word: np.ndarray  # in order
    link_pair: np.ndarray  # a_id << 32 | b_id of tokens that end together


def align(a_ids: np.ndarray, a_sizes: np.ndarray, b_ids: np.ndarray, b_sizes: np.ndarray, word_ends: np.ndarray) -> Aligned:
    """Aligns two tokenizations of the same bytes: for each side the ids and the
    bytes of each token. Both cut the bytes at `word_ends`."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    length, n_words = int(word_ends[-1]), len(word_ends)
    every_byte = np.arange(length)
    token_a, token_b = Incidence(np.append(0, a_ends), every_byte), Incidence(np.append(0, b_ends), every_byte)
    row, column, _ = product(token_a, token_b.transposed(length))
    together = a_ends[row] == b_ends[column]
    last_a, last_b = row[together], column[together]

    cuts = a_ends[last_a]
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    group_a = Incidence(np.arange(len(a_ids) + 1), a_group)
    group_b = Incidence(np.arange(len(b_ids) + 1), b_group)
    in_group, _, _ = product(group_a, group_b.transposed(len(cuts)))

    a_word, b_word = np.searchsorted(word_ends, a_ends), np.searchsorted(word_ends, b_ends)
    counted = (a_word, b_word, a_word[last_a], a_word[row], a_word[in_group])
    counts = np.stack([np.bincount(x, minlength=n_words) for x in counted], 1)
    groups = _group_texts(a_ids, a_group, b_ids, b_group, counts[:, 0] + counts[:, 1])
    return Aligned(counts, groups, a_word[last_a], a_ids[last_a] << 32 | b_ids[last_b])


@functools.lru_cache(maxsize=1)
def _marked_ids(size: int) -> np.ndarray:
    """Every id below `size` followed by each mark."""
    return np.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], object)


def _group_texts(a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The groups of words with `sizes` tokens as text: a1,a2|b1;a3|b2,b3."""
    side = np.concatenate((a_group * 2, b_group * 2 + 1))
    order = np.argsort(side, kind="stable")
    ids, side = np.concatenate((a_ids, b_ids))[order], side[order]
    mark = np.where(np.diff(side, append=side[-1] + 1) == 0, 0, 1 + side % 2)
    parts = _marked_ids(1 << int(ids.max()).bit_length())[ids * 3 + mark].tolist()
    ends = np.cumsum(sizes).tolist()
    return ["".join(parts[a:b])[:-1] for a, b in zip([0, *ends], ends)]


class Aligner:
    """Both tokenizers, and how they split texts into words."""

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = BytePairs(a_file), Pieces(b_file)

    def split(self, text: str) -> list[str]:
        """The parts of a text that are tokenised by themselves."""
        if not text:
            return []
        if not self.b.by_word:
            return [text]
        plain = text[0] != " " != text[-1] and not any(p in text for p in _BESIDE_SPACE)
        return text.split(" ") if plain and (text.isascii() or not _WIDE_SPACE.search(text)) else _WORD_GAP.split(text)

    def align(self, words: list[str]) -> Aligned | None:
        """The words aligned as one text with a space between them, or None if pieces do not give it back."""
        text = " ".join(words)
        a_ids, b_ids, data = self.a.encode(text), self.b.encode(words), text.encode()
        if self.b.decoded(b_ids) != b" " + data:
            return None
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        if len(data) > len(text):
            # From characters to bytes; each end counts the space before the text.
            starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            ends = np.append(starts, len(data))[ends - 1] + 1
        return align(a_ids, self.a.lengths[a_ids], b_ids, self.b.lengths[b_ids], ends)

    def align_all(self, words: list[str], alone: set[int]) -> tuple[Aligned, np.ndarray]:
        """All words aligned, and which of them could be. Those in `alone` are not read beside others."""
        parts = [[i for i in range(len(words)) if i not in alone], *([i] for i in alone)]
        counts, usable = np.zeros((len(words), 5), np.int64), np.zeros(len(words), bool)
        groups, link_word, link_pair = np.full(len(words), "", object), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while parts:
            part = np.array(parts.pop(), np.int64)
            done = self.align([words[i] for i in part]) if len(part) else None
            if done:
                counts[part], groups[part], usable[part] = done.counts, done.groups, True
                link_word.append(part[done.link_word])
                link_pair.append(done.link_pair)
            elif len(part) > 1:
                parts += [part[: len(part) // 2], part[len(part) // 2 :]]
        word, pair = np.concatenate(link_word), np.concatenate(link_pair)
        order = np.argsort(word, kind="stable")
        return Aligned(counts, groups.tolist(), word[order], pair[order]), usable


_aligner = functools.lru_cache(maxsize=1)(Aligner)


def _lists(values: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    return [values[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def _tokenise(a_file: str, b_file: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    aligner = _aligner(a_file, b_file)
    for batch in batches:
        for first, texts in in_chunks(batch["text"], CHUNK_CHARS):
            split = [aligner.split(t) for t in texts]
            sizes = np.array([len(w) for w in split])
            # A word that is new gets the next number.
            numbers: dict[str, int] = collections.defaultdict(itertools.count().__next__)
            found = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(split)), np.int64, int(sizes.sum()))
            # White space at either end of a text would run into that of its neighbours.
            outer = {w for ws in split if ws for w in (ws[0], ws[-1]) if w != w.strip() or not aligner.b.by_word}
            done, usable = aligner.align_all(list(numbers), {numbers[w] for w in outer})
            owner = np.repeat(np.arange(len(texts)), sizes)
            # One word that cannot be aligned leaves its whole text without tokens.
            whole = np.bincount(owner[~usable[found]], minlength=len(texts)) == 0
            found, owner, sizes = found[whole[owner]], owner[whole[owner]], np.where(whole, sizes, 0)
            ends = np.cumsum(sizes)
            totals = np.concatenate((np.zeros((1, 5), np.int64), np.cumsum(done.counts[found], 0)))
            totals = totals[ends] - totals[ends - sizes]

            # The links of each word, repeated for each text and time that it stands there.
            pairs, link_pair = np.unique(done.link_pair, return_inverse=True)
            per_word = np.bincount(done.link_word, minlength=len(numbers))
            uses = per_word[found]
            at = np.arange(uses.sum()) + np.repeat((np.cumsum(per_word) - per_word)[found] - np.cumsum(uses) + uses, uses)
            keys, counts = np.unique(np.repeat(owner, uses) * max(1, len(pairs)) + link_pair[at], return_counts=True)
            bounds = np.searchsorted(keys, np.arange(1, len(texts) + 1) * max(1, len(pairs)))
            words = list(map(done.groups.__getitem__, found.tolist()))
            columns = ["n_a", "n_b", "n_groups", "n_overlaps", "n_group_links"]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].iloc[first : first + len(texts)].array}
                | dict(zip(columns, totals.T))
                | {
                    "groups": [";".join(words[e - s : e]) for s, e in zip(sizes.tolist(), ends.tolist())],
                    "pairs": _lists(pairs[keys % len(pairs)] if len(pairs) else keys, bounds),
                    "uses": _lists(counts.astype(np.int32), bounds),
                }
            )


class PairCounts(NamedTuple):
    """Pairs of ids in order, how often they end together, and whether that is the most for the pair's second id."""

    pairs: np.ndarray
    links: np.ndarray
    best: np.ndarray


def pair_counts(tokenised: DataFrame) -> PairCounts:
    """Counts over all rows of `tokenised`. The result is small for any number
    of texts: of two tokens that end at the same byte the shorter one is an
    ending of the longer one, so there are no more pairs than the bytes of all
    tokens in both vocabularies."""
    used = tokenised.select(F.explode(F.arrays_zip("pairs", "uses")).alias("used"))
    rows = used.groupBy(F.col("used.pairs").alias("pair")).agg(F.sum("used.uses").alias("links")).orderBy("pair").toPandas()
    best = rows["links"] == rows.groupby(rows["pair"] & 0xFFFFFFFF)["links"].transform("max")
    return PairCounts(rows["pair"].to_numpy(np.int64), rows["links"].to_numpy(np.int64), best.to_numpy(bool))


def _rate(shared, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the counts of each text's links."""
    counts: PairCounts = shared.value
    for batch in batches:
        sizes = np.array([len(x) for x in batch["pairs"]], np.int64)
        place = np.searchsorted(counts.pairs, np.concatenate([*batch["pairs"], np.zeros(0, np.int64)]))
        uses = np.concatenate([*batch["uses"], np.zeros(0, np.int64)]).astype(np.int64)
        ends = np.cumsum(sizes)
        for name, value in (("n_best", counts.best[place] * uses), ("count_sum", counts.links[place] * uses)):
            total = np.append(0, np.cumsum(value))
            batch[name] = total[ends] - total[ends - sizes]
        batch["n_links"] = batch["n_groups"]
        yield batch.drop(columns=["pairs", "uses"])


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str, groups_as: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are ignored), for
    the tokens A of the byte-level BPE `a_file` and B of the sentencepiece model
    `b_file`. Both read the text after a space, special tokens as plain text.

    n_a, n_b: tokens. groups: the ids of each group, as `a1,a2|b1;a3|b2,b3`;
    n_groups: their number. n_links: pairs of tokens that end at the same byte,
    one for each group. n_best: links whose pair of ids is linked most often of
    all pairs with that B id, over all rows, ties included. count_sum: the
    number of times that the pairs of all links are linked over all rows.
    n_overlaps: pairs of tokens that share bytes. n_group_links: pairs in the
    same group.

    Groups are several times as long as the text. Where a digest or a part of
    them is enough, `groups_as` makes it from the column before it is stored.

    Null and empty texts, and texts that B does not give back byte for byte, have
    no tokens: all numbers are 0 and groups is ''."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    tokenised = rows.mapInPandas(functools.partial(_tokenise, a_file, b_file), TOKEN_SCHEMA)
    tokenised = written(tokenised.withColumn("groups", groups_as(F.col("groups"))) if groups_as else tokenised, "aligned-tokens")
    counts = docs.sparkSession.sparkContext.broadcast(pair_counts(tokenised))
    return tokenised.mapInPandas(functools.partial(_rate, counts), TEXT_SCHEMA)
