"""Licence notices in documents, by the Dice coefficient of word bigrams.

Texts are cut into sentences, at line ends too, and normalised. A short notice
is a single sentence that reaches the similarity with a template. A longer one
is printed over many lines and paragraphs: there, neighbouring sentences that
each share at least half their word pairs with one template are put together
again and compared with it as a whole.

Two sets of m and n bigrams cannot reach a coefficient above 2 min(m, n) / (m + n),
so templates that differ too much in size are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aptdeals.llm.licence_texts import TEMPLATES
from aptdeals.llm.tables import doc_text, written

SIMILARITY = 0.85
#: Where sentences end: at line ends and after a mark that follows a word, not a number or letter of a list.
SENTENCE_END = r"\n|(?<=[\p{L}\p{N}]{2}[.!?])\s"


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits, one space apart."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def bigrams(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words of a normalised text."""
    # The words stand in an array of one, so that they are split once.
    split_once = F.array(F.split(text, " "))
    pairs = F.transform(
        split_once,
        lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), lambda a, b: F.xxhash64(a, b)),
    )
    return F.array_distinct(F.flatten(pairs))


def in_reach(size: Column, similarity: float) -> Column:
    """Whether sets of `size` and `template_size` pairs can be so similar."""
    return 2 * F.least(size, F.col("template_size")) >= similarity * (size + F.col("template_size"))


def dice(common: Column, size: Column) -> Column:
    return 2.0 * common / (size + F.col("template_size"))


def known_templates(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """template, licence, template_size, template_pairs of each of the few templates."""
    known = docs.sparkSession.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, licence string, text string")
    known = known.select("template", "licence", bigrams(normalised(F.col("text"))).alias("template_pairs"))
    return known.withColumn("template_size", F.size("template_pairs"))


def similar_sentences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """row_id, doc_id, at, sentence, size, template, licence, template_size, common:
    the sentences that share at least half their word pairs with a template.
    Sentences of a single word are passed over and not counted in `at`."""
    # As many pairs as the templates have words, some thousand.
    pairs = sorted({p for r in known.select("template_pairs").collect() for p in r.template_pairs})
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    cut = F.transform(F.split("text", SENTENCE_END), normalised)
    sentences = texts.select("row_id", "doc_id", F.posexplode(F.filter(cut, lambda s: F.contains(s, F.lit(" ")))).alias("at", "sentence"))
    # Exploding a one-element array keeps Spark from computing the pairs once for each use.
    paired = sentences.withColumn("pairs", F.explode(F.array(bigrams(F.col("sentence"))))).withColumn("size", F.size("pairs"))
    familiar = paired.where(2 * F.size(F.filter("pairs", lambda p: p.isin(pairs))) >= F.col("size"))
    by_pair = known.select("template", "licence", "template_size", F.explode("template_pairs").alias("pair"))
    shared = familiar.select("row_id", "doc_id", "at", "sentence", "size", F.explode("pairs").alias("pair")).join(F.broadcast(by_pair), "pair")
    keys = ["row_id", "doc_id", "at", "sentence", "size", "template", "licence", "template_size"]
    return shared.groupBy(*keys).agg(F.count(F.lit(1)).alias("common")).where(2 * F.col("common") >= F.col("size"))


def single_notices(sentences: DataFrame, similarity: float) -> DataFrame:
    """Sentences that reach the similarity alone, with their most similar template: the columns of `longer_notices`."""
    alike = sentences.withColumn("similarity", dice(F.col("common"), F.col("size"))).where(F.col("similarity") >= similarity)
    best = alike.groupBy("row_id", "doc_id", "at", "sentence").agg(F.max(F.struct("similarity", "licence", "common")).alias("best"))
    return best.select("row_id", "doc_id", "at", "best.common", "best.similarity", "best.licence", F.col("at").alias("start"), F.col("sentence").alias("notice"))


def longer_notices(sentences: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """Runs of neighbouring `sentences` that reach the similarity with their
    template together: row_id, doc_id, at, common, similarity, licence, start
    and notice, once for each sentence `at` of the run."""
    here = Window.partitionBy("row_id", "template").orderBy("at")
    numbered = sentences.withColumn("run", F.col("at") - F.row_number().over(here))
    parts = F.array_sort(F.collect_list(F.struct("at", "sentence")))
    runs = numbered.groupBy("row_id", "doc_id", "template", "run").agg(parts.alias("parts")).where(F.size("parts") > 1)
    runs = runs.withColumn("notice", F.array_join("parts.sentence", " ")).withColumn("pairs", F.explode(F.array(bigrams(F.col("notice")))))
    size = F.size("pairs")
    compared = runs.join(F.broadcast(known), "template").where(in_reach(size, similarity))
    compared = compared.withColumn("common", F.size(F.array_intersect("pairs", "template_pairs")).cast("long"))
    alike = compared.withColumn("similarity", dice(F.col("common"), size)).where(F.col("similarity") >= similarity)
    return alike.select("row_id", "doc_id", F.explode("parts.at").alias("at"), "common", "similarity", "licence", F.col("parts")[0]["at"].alias("start"), "notice")


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """One row per notice in `docs` (doc_id, text): doc_id, licence, similarity
    and the notice, normalised. Of several templates the most similar one
    names the licence, the last by name when they tie.

    A notice is a sentence, or several neighbouring sentences or lines. Where
    notices overlap, one stays if it is the best for any of its sentences: the
    one with most word pairs in common with its template, then the most similar
    one. Of a longer notice printed twice in a row, both copies are one notice.
    Null and empty texts have none; repeated rows repeat their notices."""
    known = known_templates(docs, templates)
    # Few sentences resemble a licence; both searches below read them.
    sentences = written(similar_sentences(docs, known), "licence-sentences")
    notices = single_notices(sentences, similarity).unionByName(longer_notices(sentences, known, similarity))
    choice = F.max(F.struct("common", "similarity", "licence", "start", "notice")).alias("best")
    best = notices.groupBy("row_id", "doc_id", "at").agg(choice).select("row_id", "doc_id", "best.*").distinct()
    return best.select("doc_id", "licence", "similarity", "notice")
