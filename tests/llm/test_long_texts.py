"""Texts with very many spans or repeated lines, against plain comparisons."""

import random
import time

from aptdeals.llm import line_dedup, personal_data


def test_covered_places_agree_with_comparing_every_span():
    rng = random.Random(3)
    spans = sorted((s, s + rng.randrange(1, 9), "card") for s in (rng.randrange(500) for _ in range(60)))
    covered = personal_data.Covered(spans)
    for start in range(520):
        for end in range(start + 1, start + 12):
            assert covered.touches(start, end) == any(s < end and start < e for s, e, _ in spans)


def test_time_grows_with_the_addresses_of_a_text():
    field = personal_data.trained_field()

    def seconds(n):
        text = "\n\n".join(f"from 10.0.{i % 250}.{i % 199} at" for i in range(n))
        known, start = personal_data.pattern_spans(text), time.perf_counter()
        assert len(known) == n and personal_data.learned_spans(text, known, field) == []
        return time.perf_counter() - start

    seconds(1000)
    # Comparing every address with every other would take hundreds of times as long.
    assert seconds(40_000) < 60 * max(seconds(2_000), 0.01)


def test_many_lines_go_from_one_text(spark):
    passage = [f"line {n} of a long list that two documents share word for word" for n in range(30_000)]
    first, second = "\n".join(passage), "\n".join(["its own start", "", *passage, "", "its own end"])
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: (first, 0), 2: ("its own start\n\n\nits own end", 30_000)}
