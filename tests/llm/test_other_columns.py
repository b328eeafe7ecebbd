"""Stages that drop documents return all columns of the others, whatever their names."""

import random

import pytest

from aptdeals.llm import decontamination, exact_dedup, near_duplicates, toxicity
from tests.llm.test_small_rows import words

EXTRA = ["toxic", "kept_text", "kept_id", "labelled_id", "features", "text_key", "own_0", "OWN_1", "dropped_id", "item_id", "letters", "word"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    texts = [words(rng, 40) for _ in range(30)]
    # Made up: texts with an insult, a copy and a near copy.
    texts += [words(rng, 20) + " zzyx zzyx " + words(rng, 5) for _ in range(20)] + [texts[0].upper(), texts[1] + " more"]
    rows = [(i, t, *[f"{c}{i}" for c in EXTRA]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *[f"{c} string" for c in EXTRA]]))


@pytest.mark.parametrize("on_disk", [False, True])
def test_every_stage_keeps_other_columns(spark, docs, on_disk, monkeypatch):
    labels = spark.createDataFrame([(i, int(30 <= i < 50)) for i in range(52)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, docs.where("doc_id = 5").first().text)], "item_id long, text string")
    if on_disk:
        monkeypatch.setattr(toxicity, "TABLE_ROWS", 0)
        stages = {"toxicity": lambda: toxicity.without_toxic(docs, labels)}
    else:
        stages = {
            "toxicity": lambda: toxicity.without_toxic(docs, labels),
            "copies": lambda: exact_dedup.without_duplicates(docs),
            "near copies": lambda: near_duplicates.without_near_duplicates(docs),
            "benchmark": lambda: decontamination.without_leaks(docs, benchmark),
        }
    given = set(map(tuple, docs.collect()))
    for name, stage in stages.items():
        left = stage()
        assert left.columns == docs.columns, name
        rows = set(map(tuple, left.collect()))
        assert rows < given and len(rows) >= 20, name
