"""Each operator on small rows made up for the tests, with odd ones among them,
against brute force, an exact round trip or held-out accuracy."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from aptdeals.llm import (
    bpe, decontamination, exact_dedup, html_text, licences, line_dedup, near_duplicates, packing, personal_data, toxicity, warc,
)

DOCS = "doc_id long, text string, keep_id string, copies int, n int"


def table(spark, rows, schema=DOCS):
    """Rows with columns whose names operators use themselves, all null."""
    width = schema.count(",") + 1
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


ODD = [(1, None), (2, ""), (None, "ÀB c"), (3, "Àb C"), (3, "Àb C"), (None, None), (5, "x" * 50_000), (6, "a\nb\r\n\tc")]


def test_exact_duplicates(spark):
    got = exact_dedup.exact_duplicates(table(spark, ODD)).collect()
    assert len(got) == len(ODD)
    kept = [(r.doc_id, r.group_size) for r in got if r.kept]
    assert sorted(kept) == [(2, 3), (3, 3), (5, 1), (6, 1)]
    assert {r.text_sha256 for r in got if r.doc_id == 3} == {hashlib.sha256("Àb c".encode()).hexdigest()}
    assert sorted(r.doc_id for r in exact_dedup.without_duplicates(table(spark, ODD)).collect()) == [2, 3, 5, 6]


def test_directory_doubles_until_buckets_fit():
    loads = {0: 5, 1: 5, 40_000: 3}
    buckets = exact_dedup.split_buckets(loads, 16, 6)
    starts = [s for s, _ in buckets] + [1 << 16]
    assert starts[:2] == [0, 1] and sum(1 << (16 - d) for _, d in buckets) == 1 << 16
    assert all(sum(n for c, n in loads.items() if a <= c < b) <= 6 for a, b in itertools.pairwise(starts))


def test_licence_notices(spark):
    rows = [*ODD, (7, "some words\nReleased under the MIT licence... no\nreleased UNDER the mit -- license!\nmore"), (8, "the license of the work is open")]
    assert [(r.doc_id, r.licence) for r in licences.licence_notices(table(spark, rows)).collect()] == [(7, "MIT")]


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices("a_@.-19 +(", k=40))
        spans = personal_data.pattern_spans(text)
        assert [s[:2] for s in spans if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[:2] for s in spans if s[2] == "ip"] == [m.span() for m in ip.finditer(text) if max(map(int, m[0].split("."))) <= 255]


def test_random_field_on_new_sentences():
    rng, field, right = random.Random(77), personal_data.trained_field(), 0
    for _ in range(400):
        text, entity = personal_data._made_up(rng)
        found = [s for t in personal_data.number_stretches(text) for s in field.best(text, t)]
        right += found == ([entity] if entity else [])
    assert right >= 380


def test_personal_data_rows(spark):
    rows = personal_data.personal_data(table(spark, [*ODD, (9, "é a.b@c.de, tel (017) 555-7713")])).collect()
    assert len(rows) == len(ODD) + 1
    assert [(r.n_email, r.spans) for r in rows if r.doc_id == 9] == [(1, "email:2:10,local_phone:16:30")]
    assert {r.base_sha256 for r in rows if r.doc_id != 9} == {hashlib.sha256(b"").hexdigest()}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(4)
    docs = [(i, "\n".join(rng.choice(["a b", "c", "d e f", "g", "", "h i"]) for _ in range(rng.randint(0, 9)))) for i in range(40)]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table(spark, docs), 6).collect()}
    runs, expected = {}, {}
    for i, text in docs:
        lines = [(n, x) for n, x in enumerate(text.split("\n")) if x]
        gone = set()
        for a, b in itertools.combinations(range(len(lines) + 1), 2):
            run = tuple(x for _, x in lines[a:b])
            if sum(len(x.split()) for x in run) >= 6:
                first_text, first_line = runs.setdefault(run, (i, a))
                if first_text != i or a >= first_line + b - a:
                    gone |= {n for n, _ in lines[a:b]}
        expected[i] = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
    assert got == expected
    assert line_dedup.without_repeated_lines(table(spark, ODD)).count() == len(ODD)


def test_main_text(spark):
    rng, model = random.Random(99), html_text.train(600)
    pages = [html_text.made_up_page(rng) for _ in range(150)]
    labels = model.label([html_text.page_blocks(p) for p, _ in pages])
    assert np.mean([a == b for found, (_, truth) in zip(labels, pages) for a, b in zip(found.tolist(), truth)]) > 0.99
    page = "<nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>One\n two<br>three<p><b>Four</article><!-- x --><footer>F</footer>"
    rows = [(1, "u", page), (2, None, None), (None, "u", ""), (3, "u", "<"), (4, "u", "<script>x")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.main_text(table(spark, rows, "page_id long, url string, html string, text int"), model).collect()}
    assert got[1] == ("T & U\nOne two three\nFour", 24) and got[2] == got[None] == got[4] == ("", 0) and len(got) == 5


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    docs = []
    for _ in range(12):
        base = words(rng, rng.choice((3, 30, 90))).split()
        for _ in range(rng.randint(1, 6)):
            text = [w if rng.random() > 0.02 else "new" for w in base]
            docs.append((len(docs), " ".join(text)))
    docs += [(len(docs), None), (len(docs) + 1, ""), (len(docs) + 2, "...")]
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets([t or "" for _, t in docs])]
    near = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(table(spark, docs)).collect()}
    assert {i: n for i, (_, n) in got.items()} == {i: len(n) for i, n in enumerate(near)}
    assert all(got[i][0] == got[j][0] for i, n in enumerate(near) for j in n)
    left = [r.doc_id for r in near_duplicates.without_near_duplicates(table(spark, docs)).collect()]
    assert sorted(left) == sorted({c for c, _ in got.values()})


def test_packing_round_trip(spark):
    rng, path = random.Random(8), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [(i, words(rng, rng.choice((0, 5, 200, 3000)))) for i in range(60)] + [(90, None), (91, "it's ΟΔΟΣ <|endoftext|> \x1c x9"), (91, "b")]
    encoder = bpe.WordEncoder(path)
    texts = [t or "" for _, t in docs]
    ids = encoder.encode(texts)
    assert [i.tolist() for i in ids] == [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    pieces = packing.packed_sequences(table(spark, docs), path).toPandas()
    assert pieces["length"].sum() == sum(len(i) + 1 for i in ids)
    fill = pieces.groupby("sequence_id")["length"].sum()
    assert fill.max() <= 4096 and len(fill) == -(-fill.sum() // 4096)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert packing.packed_sequences(table(spark, []), path).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(10)
    labels = [(i, int(i % 5 == 0)) for i in range(600)]
    docs = [(i, words(rng, 30) + (" grumblo" + rng.choice(("n", "ns", "nish")) + " " + words(rng, 20)) * bad) for i, bad in labels]
    scored = {r.doc_id: r for r in toxicity.toxicity(table(spark, docs + [(900, None), (None, "x")]), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    tested = [(scored[i].predicted, bad) for i, bad in labels if scored[i].held_out]
    assert len(tested) > 100 and np.mean([p == bad for p, bad in tested]) > 0.95
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored.values())


def test_every_letter_sequence_keeps_its_own_evidence():
    rng = random.Random(21)
    known = {"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)): n for n in range(300_000)}
    evidence = toxicity.EvidenceTable.of(list(known), np.array(list(known.values()), float))
    asked = [*known, *("".join(rng.choices("абвгдежзиклмноп", k=6)) for _ in range(100_000))]
    codes = np.array([[ord(c) for c in x] for x in asked])
    found = evidence.look_up(toxicity.sequence_keys(list(codes.T)))
    assert found[: len(known)].tolist() == list(known.values()) and np.isnan(found[len(known) :]).all()


def test_toxicity_is_the_same_with_joined_evidence(spark, monkeypatch):
    rng = random.Random(13)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = table(spark, [*((i, words(rng, 12) + " grumblo" * (i % 4 == 0)) for i in range(200)), (900, None), (None, "x"), (901, "12")])

    def scores():
        rows = toxicity.toxicity(docs, labels).collect()
        kept = toxicity.without_toxic(docs, labels)
        assert kept.columns == docs.columns
        return {r.doc_id: r.score for r in rows}, {r.doc_id for r in kept.collect()}

    held, kept = scores()
    monkeypatch.setattr(toxicity, "TABLE_ROWS", 0)
    joined, also_kept = scores()
    assert joined == pytest.approx(held, abs=1e-4) and len(held) == 203
    assert also_kept == kept and len(kept) < 160


def test_benchmark_leaks_with_replaced_words(spark):
    rng = random.Random(12)
    items = [(i, words(rng, rng.randint(14, 50))) for i in range(30)] + [(90, None), (91, "one two three four five")]
    docs = [(100 + i, words(rng, 40)) for i in range(20)] + [*ODD, (200, "so ONE, two three four five it is")]
    for i, text in items[:30]:
        leaked = text.upper().split()
        for place in rng.sample(range(len(leaked)), 2):
            leaked[place] = "other"
        docs.append((i, f"{words(rng, 20)} {' '.join(leaked)}. {words(rng, 9)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table(spark, docs[:20] + docs[28:]), benchmark).collect())
    assert got == [*((i, i) for i in range(30)), (200, 91)]
    assert decontamination.without_leaks(table(spark, docs), benchmark).count() == 28


def test_archives_round_trip(spark):
    shared = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [(5, "http://a/\r\nx", shared), (3, "b", shared), (None, None, shared), (4, "c", "short"), (6, "c", "short"), (7, "d", None)]
    got = {r.page_id: r for r in warc.archived(table(spark, rows, "page_id long, url string, html string, digest int")).collect()}
    assert len(got) == 6
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {5: ("revisit", 3), None: ("revisit", 3)}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, licences.licence_notices, personal_data.personal_data, line_dedup.without_repeated_lines,
    near_duplicates.near_duplicates,
])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
