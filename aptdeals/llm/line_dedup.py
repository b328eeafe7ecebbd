"""Removing passages that stood before, in an earlier document or the same one, line by line.

Documents are sequences of lines, and their suffixes are ranked by distributed
prefix doubling: ranks by the first line give ranks by the first two, those by
the first four, and so on. Suffixes with equal ranks share their first lines,
so the ranks show which stretches of lines repeat, like the intervals of a
longest-common-prefix table.

A repeated run counts from 50 words. It is covered exactly by its shortest
stretches of 50 words, seen forwards from each line and backwards from each
line, so no run has to be followed to its end, however long it is. Lines that
occur once end every run and drop out before the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, small_side, written

MIN_WORDS = 50


def _ranked(keys: DataFrame) -> DataFrame:
    """`keys`, all different, with a `rank` that grows in their order."""
    ordered = keys.repartitionByRange(*keys.columns).sortWithinPartitions(*keys.columns)
    return written(ordered.withColumn("rank", F.monotonically_increasing_id()), "ranks")


def document_lines(docs: DataFrame) -> DataFrame:
    """text_id, doc_id, at, line_no, line_key, words of each line that is not blank."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    lines = rows.select(F.xxhash64("doc_id", "text").alias("text_id"), "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line <> ''")
    return lines.select("text_id", "doc_id", "line_no", F.xxhash64("line").alias("line_key"), F.size(F.split("line", r"\s+")).alias("words"))


def stretches(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """text_id, at, n_lines: from each line the fewest lines on, and the fewest
    lines back, that have `min_words` words."""
    text = Window.partitionBy("text_id")
    forwards = text.orderBy("before").rangeBetween(0, min_words - 1)
    backwards = text.orderBy("after").rangeBetween(-(min_words - 1), 0)
    sized = lines.withColumns({"on": F.count(F.lit(1)).over(forwards), "back": F.count(F.lit(1)).over(backwards), "total": F.max("after").over(text)})
    on = sized.where(F.col("before") + min_words <= F.col("total")).select("text_id", "at", F.col("on").alias("n_lines"))
    back = sized.where(F.col("after") >= min_words).select("text_id", (F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("n_lines"))
    return on.unionAll(back).distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """text_id, line_no of every line in a run of `min_words` words or more
    that stands before, in a document with a smaller doc_id or further up in
    the same one without overlap."""
    lines = document_lines(docs).distinct()
    order = Window.partitionBy("text_id").orderBy("line_no")
    lines = lines.withColumns({"at": F.row_number().over(order).cast("long"), "after": F.sum("words").over(order)})
    lines = written(lines.withColumn("before", F.col("after") - F.col("words")), "lines")
    shared = lines.groupBy("line_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_key")
    ranks = _ranked(shared)
    places = written(lines.join(ranks, "line_key").select("text_id", "doc_id", "at", "rank"), "suffixes")
    wanted = written(stretches(lines, min_words).join(places.select("text_id", "at"), ["text_id", "at"], "left_semi"), "stretches")
    longest = wanted.agg(F.max("n_lines")).first()[0] or 0

    later, length = [], 1
    while length <= longest:
        # Two stretches of equal length are equal when their first and their last `length` lines are.
        now = wanted.where(F.col("n_lines").between(length, 2 * length - 1))
        last = places.select("text_id", F.col("at").alias("last_at"), F.col("rank").alias("last_rank"))
        named = now.join(places, ["text_id", "at"]).withColumn("last_at", F.col("at") + F.col("n_lines") - length).join(last, ["text_id", "last_at"])
        name = ["n_lines", "rank", "last_rank"]
        first = named.groupBy(*name).agg(F.min(F.struct("doc_id", "text_id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        apart = (F.col("text_id") != F.col("first.text_id")) | (F.col("at") >= F.col("first.at") + F.col("n_lines"))
        copies = named.join(first, name).where(apart)
        later.append(written(copies.select("text_id", "at", "n_lines"), "later-copies"))
        following = F.max("rank").over(Window.partitionBy("text_id").orderBy("at").rangeBetween(length, length))
        length *= 2
        if length <= longest:
            pairs = places.withColumn("next_rank", following).where("next_rank is not null").withColumnRenamed("rank", "own_rank")
            twice = pairs.groupBy("own_rank", "next_rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
            places = written(pairs.join(_ranked(twice), ["own_rank", "next_rank"]).select("text_id", "doc_id", "at", "rank"), "suffixes")
    if not later:
        return lines.select("text_id", "line_no").limit(0)
    runs = later[0]
    for more in later[1:]:
        runs = runs.unionAll(more)
    covered = runs.select("text_id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("n_lines") - 1)).alias("at")).distinct()
    return covered.join(lines, ["text_id", "at"]).select("text_id", "line_no")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text without the lines
    that repeat an earlier passage, removed_lines.

    Runs of lines count from `min_words` words, compared without outer spaces;
    shorter repeats stay. The first place of a run stays, in the document with
    the smallest doc_id, a null id before all others; later places go, also in
    the same document, unless they overlap the first. Blank
    lines neither end nor count in a run. Rows with the same id and text are
    one document and are treated alike. Null texts are empty."""
    gone = repeated_lines(docs, min_words).groupBy("text_id").agg(F.collect_set("line_no").alias("gone"))
    gone = small_side(written(gone, "repeated-lines"), 200_000)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    rows = rows.withColumn("text_id", F.xxhash64("doc_id", "text")).join(gone, "text_id", "left")
    # Exploding a one-element array keeps Spark from splitting the text again for each line.
    to_cut = F.when(F.col("gone").isNotNull(), F.split("text", "\n"))
    rows = rows.withColumn("lines", F.explode(F.array(to_cut)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return rows.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda n: F.get("lines", n)), "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
    )
