"""Passages that one document holds more than once."""

from aptdeals.llm import line_dedup


def test_later_copies_in_the_same_document_go(spark):
    passage = "\n".join(f"line {n} of a passage that comes back" for n in range(8))
    chant = "\n".join(["ten words in each line of a song that repeats"] * 12)
    docs = spark.createDataFrame([(1, f"{passage}\nbetween\n{passage}\nend"), (2, chant)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[1] == (f"{passage}\nbetween\nend", 8)
    assert got[2] == ("\n".join(chant.split("\n")[:5]), 7)
