"""Rearranged texts, aligned tokens and removed passages, against brute force on made-up rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aptdeals.llm import alignment, fill_in_middle, substring_dedup
from tests.llm.test_small_rows import ODD, table, words

CLASHING = "doc_id long, text string, text_id string, repeats int, n int, form string, groups string, output int, anchor int"


def made_up_texts(seed: int) -> list:
    """Texts with odd white space, marks, many scripts and very long words, made up for the test."""
    rng = random.Random(seed)
    odd = ["▁", "<P>", "<S", ">", " ", "é", "한국어", "😀", "\n", "  ", "\t", "\x00", "<|endoftext|>", "<s>", "<0x41>", "　", "'s", "x" * 3000]
    texts = [" ".join(words(rng, 3) if rng.random() < 0.7 else rng.choice(odd) for _ in range(rng.randrange(40))) for _ in range(150)]
    return [*texts, *texts[:9], None, "", " ", "  ", "a ", " a", "<S<S>"]


@pytest.mark.parametrize("seed", [1, 5])
def test_fill_in_middle(spark, seed):
    texts = made_up_texts(seed) + ["é" * 70_000 + words(random.Random(3), 30_000)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    made = fill_in_middle.fill_in_middle(table(spark, rows, CLASHING), seed).withColumn("back", fill_in_middle.restored()).collect()
    assert len(made) == len(rows)
    want = collections.Counter()
    for doc_id, text in rows:
        text = text or ""
        n = len(text)
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want[doc_id, n, "plain", None, None, text, text] += 1
        elif h[3] % 100 < 20:
            want[doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text] += 1
        else:
            want[doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text] += 1
    assert collections.Counter(map(tuple, made)) == want
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_chunks_depend_on_content_alone():
    rng = random.Random(4)
    shared = words(rng, 4000).encode()
    a, b = b"one " + shared, words(rng, 50).encode() + shared
    inside = [{t[i:j] for i, j in zip(e, e[1:])} for t, e in ((x, fill_in_middle.chunk_ends(x).tolist()) for x in (a, b))]
    assert len(inside[0] & inside[1]) > 10


def test_a_chunk_with_an_equal_hash_is_not_mistaken():
    cache = fill_in_middle.ChunkCache()
    cache.known[hash(b"abc")] = fill_in_middle.Summary(b"other", 5, True)
    assert cache.summary(b"abc") == (b"abc", 3, False)


def test_product_of_incidence_matrices():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 30)) < 0.2, rng.random((30, 9)) < 0.2

    def sparse(m):
        return alignment.Incidence(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1])

    dense = np.zeros((12, 9), int)
    row, column, value = alignment.product(sparse(a), sparse(b))
    dense[row, column] = value
    assert (dense == a.astype(int) @ b.astype(int)).all()
    back = sparse(b).transposed(9)
    assert (back.columns == sparse(b.T).columns).all() and (back.bounds == sparse(b.T).bounds).all()


def plainly_aligned(texts: list, a_file: str, b_file: str) -> list:
    """Tokens of whole texts, cut where both end, in plain Python."""
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    size = {}
    ends, counts = [], collections.Counter()
    for text in texts:
        text = text or ""
        a_ids = a.encode(" " + text, add_special_tokens=False).ids
        b_ids = b.encode(text)
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            ends.append(None)
            continue
        a_end = dict(zip(np.cumsum([len(a.id_to_token(i)) for i in a_ids]).tolist(), range(len(a_ids))))
        b_end = dict(zip(np.cumsum([len(x) for x in b_bytes]).tolist(), range(len(b_ids))))
        cuts = sorted(a_end.keys() & b_end.keys())
        links = [(a_ids[a_end[c]], b_ids[b_end[c]]) for c in cuts]
        counts.update(links)
        groups, i, j = [], 0, 0
        for c in cuts:
            groups.append(",".join(map(str, a_ids[i : a_end[c] + 1])) + "|" + ",".join(map(str, b_ids[j : b_end[c] + 1])))
            i, j = a_end[c] + 1, b_end[c] + 1
        ends.append((len(a_ids), len(b_ids), links, ";".join(groups)))
    best = collections.defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (0,) * 6 + ("",) if e is None
        else (e[0], e[1], len(e[2]), len(e[2]), sum(counts[p] == best[p[1]] for p in e[2]), sum(counts[p] for p in e[2]), e[3])
        for e in ends
    ]


@pytest.mark.parametrize("chunk", [4_000_000, 200])
def test_aligned_tokens(spark, monkeypatch, chunk):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = made_up_texts(2)
    wanted = plainly_aligned(texts, *files)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", chunk)
    got = alignment.aligned_tokens(table(spark, list(enumerate(texts)), CLASHING), *files).collect()
    fields = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r[f] for f in fields) for r in sorted(got)] == wanted
    assert all(r.n_links <= r.n_overlaps <= r.n_group_links for r in got)
    assert sum(w[0] == 0 for w in wanted) > 5
    assert alignment.aligned_tokens(table(spark, [], CLASHING), *files).collect() == []


def without_windows(texts: list, size: int) -> list:
    """Words outside windows that start more than once, in plain Python."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = collections.Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - size + 1) if starts[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("size, lists", [(35, 1_000_000), (13, 0), (12, 1_000_000), (20, 0)])
def test_repeated_passages(spark, monkeypatch, size, lists):
    monkeypatch.setattr(substring_dedup, "LISTED_ENTRIES", lists)
    rng = random.Random(size)
    shared = [words(rng, n) for n in (12, 20, 34, 35, 36, 50, 90)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else words(rng, rng.randrange(30)) for _ in range(rng.randrange(6))]
        if rng.random() < 0.2:
            # Parts of a passage, and runs of a few words over and over.
            parts += [shared[-1][rng.randrange(200) :], "a b " * rng.randrange(40), "c " * rng.randrange(60)]
        texts.append(rng.choice([" ", "\n", "\t \r\n", "  "]).join(parts))
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), *[(500 + i, t) for i, (_, t) in enumerate(ODD)], (900, "w " * 100_000)]
    got = substring_dedup.without_repeated_passages(table(spark, rows, CLASHING), size).select("doc_id", "n_words", "n_removed", "text").collect()
    want = collections.Counter((i, *w) for (i, _), w in zip(rows, without_windows([t for _, t in rows], size)))
    assert collections.Counter(map(tuple, got)) == want
    assert sum(r.n_removed > 0 for r in got) > 20
    assert substring_dedup.without_repeated_passages(table(spark, [], CLASHING), size).collect() == []
