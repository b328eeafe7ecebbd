"""Words of texts beyond ASCII, and the operators that compare them."""

import pytest

from aptdeals.llm import decontamination, near_duplicates
from aptdeals.llm.words import word_hashes

CHINESE = "春天的早晨我们沿着河边慢慢地走看见许多小船停在岸旁老人坐在树下讲述从前城里发生过的故事孩子们安静听着"


def hashes(text):
    return word_hashes([text])[0].tolist()


@pytest.mark.parametrize("text, plain", [
    ("one\u00a0two\u2014three", "one two three"), ("\u201cone\u201d two\u2026 three", "one two three"), ("co\u00adoperate", "cooperate"),
    ("一二three四", "一 二 three 四"), ("\u0e01\u0e34\u0e19a", "\u0e01\u0e34 \u0e19 a"), ("na\u00efve Stra\u00dfe, e\u0301t", "na\u00efve stra\u00dfe e\u0301t"),
    ("ok\U0001f600\U0001f600", "ok \U0001f600 \U0001f600"),
])
def test_words_beyond_ascii(text, plain):
    assert hashes(text) == [h for word in plain.split() for h in hashes(word)] and len(hashes(text)) == len(plain.split())


def test_text_ends_skip_ignored_characters():
    assert word_hashes(["\u00ada b", "", "c\u00ad", "一二"])[1].tolist() == [2, 2, 3, 5]


def test_texts_without_spaces(spark):
    near = CHINESE + "后来天色渐渐暗了大家收拾东西回家。"
    docs = spark.createDataFrame([(1, near), (2, near.replace("暗", "黑")), (3, "完全不同的内容在这里")], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}
    items = spark.createDataFrame([(9, CHINESE[10:30])], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.benchmark_leaks(docs, items).collect()) == [1, 2]
