"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from bands of min-hashes: each tree groups documents by a prefix
of its min-hashes, and documents under one prefix are compared. All prefixes have
one length, the longest that finds pairs at the threshold with the target recall.
Every candidate pair is then verified on the full shingle sets.

Texts with the same shingle set are compared once. A pair is verified only in
the first tree that brings it together. A prefix with many texts is cut into
blocks, and each task compares two blocks, returning counts and one edge per
text, so neither a task nor a table holds all pairs of a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, small_side, written
from aptdeals.llm.words import in_chunks, mixed, window_hashes, word_hashes
from aptdeals.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
TARGET_RECALL = 0.9999
#: Texts of one prefix that a task compares with each other or with another block.
BLOCK_TEXTS = 256
_SEEDS = np.random.default_rng(17).integers(0, 1 << 63, (TREES, 16), np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = TARGET_RECALL, trees: int = TREES, longest: int = 16) -> int:
    """The longest prefix with which `trees` trees bring together a pair of
    this similarity with the probability `recall`."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted. A text of one to four words
    has one shingle of them all; a text without words has none."""
    words, ends = word_hashes(texts)
    shingles = window_hashes(words, range(SHINGLE_WORDS))
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            sets.append(window_hashes(words[start:end], range(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets


def _set_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None


def tree_prefixes(sets: list[np.ndarray], length: int) -> np.ndarray:
    """The hashed prefix of each non-empty set in each tree."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), TREES), np.uint64)
    for tree in range(TREES):
        for seed in _SEEDS[tree, :length]:
            out[:, tree] = mixed(out[:, tree] * np.uint64(31) + np.minimum.reduceat(flat * seed, starts))
    return out.astype(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    length = prefix_length()
    for batch in batches:
        for first, texts in in_chunks(batch["text"]):
            sets = shingle_sets(texts)
            worded = [i for i, s in enumerate(sets) if len(s)]
            prefixes: list = [None] * len(sets)
            if worded:
                for i, row in zip(worded, tree_prefixes([sets[i] for i in worded], length)):
                    prefixes[i] = row
            ids = batch["doc_id"][first : first + len(texts)]
            yield pd.DataFrame({"doc_id": ids.array, "set_key": list(map(_set_key, sets)), "prefixes": prefixes})


def overlaps(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """The number of shared shingles of each pair of sets, as a matrix product
    over some thousand shingles at a time."""
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    column, row = (np.cumsum(shared) - 1)[column][shared[column]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, (low, low + columns))
        held = np.zeros((len(sets), min(columns, int(shared.sum()) - low)), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        total += held @ held.T
    return total


def _verify(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
    """Links among the texts of one task: for each linked text the number of
    documents and of different texts linked to it, and the smallest node that
    it is connected to here."""
    tree, _, low_block, high_block = key
    sets = [s for _, chunk in in_chunks(texts["text"]) for s in shingle_sets(chunk)]
    own = np.array([_set_key(s) == k for s, k in zip(sets, texts["set_key"])])
    texts, sets = texts[own], [s for s, mine in zip(sets, own) if mine]
    empty = pd.DataFrame({"node": [], "root": [], "linked_docs": [], "linked_texts": []}, dtype="int64")
    if len(texts) < 2:
        return empty
    node, block = texts["node"].to_numpy(), texts["block"].to_numpy()
    prefixes = np.stack(texts["prefixes"].to_numpy())
    met_before = np.zeros((len(sets), len(sets)), bool)
    for earlier in range(tree):
        met_before |= prefixes[:, None, earlier] == prefixes[None, :, earlier]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
    linked &= ~met_before & (node[:, None] != node)
    if low_block != high_block:
        linked &= block[:, None] != block
    if not linked.any():
        return empty
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
    some = linked.any(1)
    docs = linked @ texts["copies"].to_numpy()
    return pd.DataFrame({"node": node, "root": root, "linked_docs": docs, "linked_texts": linked.sum(1)})[some]


def verified_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """node, root, linked_docs and linked_texts from each task; `sets` has a
    row for each shingle set: node, set_key, copies, prefixes."""
    entries = sets.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    crowded = entries.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = written(entries.join(crowded, ["tree", "prefix"]).join(sets, "node"), "forest-members")
    # A prefix whose texts all share an earlier tree's prefix brings no new pair together.
    ends = [f(F.col("prefixes")[t]).alias(f"{name}{t}") for t in range(TREES - 1) for name, f in (("low", F.min), ("high", F.max))]
    met = F.lit(False)
    for t in range(TREES - 1):
        met = met | ((F.col("tree") > t) & (F.col(f"low{t}") == F.col(f"high{t}")))
    new = members.groupBy("tree", "prefix").agg(*ends).where(~met).select("tree", "prefix")
    members = written(members.join(new, ["tree", "prefix"], "left_semi"), "forest-pairs")
    wanted = small_side(written(members.select(F.col("node").alias("wanted")).distinct(), "forest-texts"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    texts = texts.join(wanted, texts["doc_id"] == wanted["wanted"]).select(F.col("doc_id").alias("node"), "text")
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    tasks = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", other)
        .withColumns({"low_block": F.least("block", "other"), "high_block": F.greatest("block", "other")})
        .drop("other", "texts")
    )
    return (
        tasks.join(texts, "node")
        .groupBy("tree", "prefix", "low_block", "high_block")
        .applyInPandas(_verify, "node long, root long, linked_docs long, linked_texts long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, class_id, n_links,
    n_linked_texts.

    Documents linked directly or through others have one class, named by its
    smallest doc_id. n_links counts the other documents of similarity 0.8 or
    more, and n_linked_texts the different shingle sets among them. Null texts
    are empty; a text without words is in a class of its own. A row without an
    id can only share the class of rows with its own shingles."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    sketches = written(rows.mapInPandas(_sketch, "doc_id long, set_key binary, prefixes array<long>"), "sketches")
    sets = written(
        sketches.where("set_key is not null")
        .groupBy("set_key", "prefixes")
        .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.coalesce("node", F.xxhash64("set_key"))),
        "shingle-sets",
    )
    links = written(verified_links(docs, sets), "verified-links")
    classes = connected_components(links.select("node", "root"))
    counts = links.groupBy("node").agg(F.sum("linked_docs").alias("linked_docs"), F.sum("linked_texts").alias("linked_texts"))
    known = sets.drop("prefixes").join(classes, "node", "left").join(counts, "node", "left")
    return (
        sketches.select("doc_id", "set_key")
        .join(known, "set_key", "left")
        .select(
            "doc_id",
            F.coalesce("component", "node", "doc_id").alias("class_id"),
            (F.coalesce("linked_docs", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("linked_texts", F.lit(0)).alias("n_linked_texts"),
        )
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that name their class: one document of each group.
    Rows without an id stay."""
    found = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(found, docs["doc_id"].cast("long") == found["dropped_id"], "left_anti")
