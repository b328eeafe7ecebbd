"""Licence notices as they are printed: over several lines and paragraphs, or inside a longer line."""

import random
import re
import textwrap

import pytest

from aptdeals.llm import licences
from aptdeals.llm.licence_texts import TEMPLATES

LONG = {name: text for name, text in TEMPLATES if len(text) > 200}
NAMES = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "Unlicense"]
WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r.doc_id, r.licence) for r in licences.licence_notices(docs).collect())


def printed(text, width=72, mark=""):
    """`text` in lines, with a blank line before each numbered clause and sentence in capitals."""
    paragraphs = re.split(r" (?=\d\. [A-Z])|(?<=\.) (?=Unless|See|This program is dist|The above)", " ".join(text.split()))
    return f"\n{mark}\n".join(textwrap.fill(p, width, initial_indent=mark, subsequent_indent=mark) for p in paragraphs)


def test_long_notices_in_print(spark):
    texts = []
    for name in NAMES:
        texts.append(f"Copyright (c) 2021 Jane Roe\n\n{printed(LONG[name])}\n\n{WARRANTY}\n")
        texts.append(f"import os\n{printed(LONG[name], 60, ' * ')}\n\nint main() {{ return 0; }}")
        texts.append(f"Copyright 2021 Jane Roe. {' '.join(LONG[name].split())} {WARRANTY} More about boats follows here.")
    assert found(spark, texts) == [(n, name) for n, name in enumerate(name for name in NAMES for _ in range(3))]


def test_short_notices_inside_lines(spark):
    texts = [
        "Copyright 2021 Jane Roe. Licensed under the MIT License.",
        "Licensed under the MIT License. Released under the MIT License.\nThis work is licensed under CC BY 4.0.",
        "He was under the impression that the licence of the pub had gone.",
        None,
        "",
        "MIT",
    ]
    assert found(spark, texts) == [(0, "MIT"), (1, "CC-BY-4.0"), (1, "MIT"), (1, "MIT")]


def plain_pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("seed", [1, 2])
def test_single_sentences_agree_with_comparing_all(spark, seed):
    rng = random.Random(seed)
    short = [(name, text) for name, text in TEMPLATES if len(text) < 200]
    texts = []
    for _ in range(150):
        words = rng.choice(short)[1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["boat", "the", "License", "under"])
        texts.append(" ".join(words))
    expected = []
    for n, text in enumerate(texts):
        own = plain_pairs(text)
        scores = [(2 * len(own & other) / (len(own) + len(other)), name) for name, t in TEMPLATES for other in [plain_pairs(t)]]
        if max(scores)[0] >= licences.SIMILARITY:
            expected.append((n, max(scores)[1]))
    assert found(spark, texts) == expected and 20 < len(expected) < 150
