"""Toxicity scores from two Kneser-Ney language models of words, one for each class.

The models spell words letter by letter. A letter is predicted from the five
before it by counts of the class, discounted, and what the discount frees goes
to a shared model of one letter less, which is estimated over all documents.
Rare or inflected insults so get their weight from their stems, and words that
neither class has seen weigh nothing.

A text's evidence is the log-likelihood ratio of both models, averaged over its
most toxic passages of one and of three words and over the letters of the whole
text. A logistic function of the three gives the score. It is fitted on labelled
rows that the models have not counted, so rare words weigh what they should.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, small_side, written
from aptdeals.llm.words import in_chunks, run_hashes

ORDER = 6
DISCOUNT = 0.75
#: Words of the passages over which evidence is averaged.
PASSAGE_WORDS = (1, 3)
#: One labelled row in so many is kept for fitting the logistic function.
CALIBRATION_SHARE = 5
THRESHOLD = 0.3
#: Labelled rows on which the logistic function is fitted, about.
CALIBRATION_ROWS = 20_000
#: Letter sequences that scoring may hold in memory, some 100 MB. Evidence on more is joined to the words.
TABLE_ROWS = 8_000_000
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_START, _END = 1, 2
_WORD_BREAKS = r"[^\p{L}]+"


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """word, toxic, ordinary, everywhere: occurrences in the texts of each
    class of `labels` (doc_id, toxic), and in all of `docs`."""
    classes = small_side(written(labels.select(F.col("doc_id").cast("long").alias("labelled_id"), "toxic"), "toxicity-labels"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text"))
    words = F.explode(F.split(F.lower("text"), _WORD_BREAKS))
    return (
        rows.join(classes, rows["doc_id"] == classes["labelled_id"], "left")
        .select("toxic", words.alias("word"))
        .where("word <> ''")
        .groupBy("word")
        .agg(
            F.count_if(F.col("toxic") == 1).alias("toxic"),
            F.count_if(F.col("toxic") == 0).alias("ordinary"),
            F.count(F.lit(1)).alias("everywhere"),
        )
    )


def spelled_words(words: DataFrame, *columns: str) -> DataFrame:
    """The given columns and `letters`, each letter of `word` and its end with the five before it."""
    spelled = F.concat(F.lit(chr(_START) * (ORDER - 1)), "word", F.lit(chr(_END)))
    ends = F.explode(F.sequence(F.lit(1), F.char_length("word") + 1))
    return words.select(*columns, spelled.alias("spelled"), ends.alias("at")).select(
        *columns, F.substring("spelled", F.col("at"), F.lit(ORDER)).alias("letters")
    )


def letter_evidence(words: DataFrame) -> DataFrame:
    """letters, evidence: the log ratio of the toxic and the ordinary
    probability of the last of six letters after the first five; and, for five
    letters, the ratio for any letter not seen after them.

    Six letters that neither class has weigh as much as any letter not seen
    after the first five, and five that neither has weigh nothing, so both are
    left out."""
    grams = (
        spelled_words(words, "toxic", "ordinary")
        .groupBy("letters")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    grams = written(grams.withColumn("context", F.left("letters", F.lit(ORDER - 1))), "letter-counts")
    contexts = grams.groupBy("context").agg(
        F.sum("toxic").alias("toxic_all"),
        F.sum("ordinary").alias("ordinary_all"),
        F.count_if(F.col("toxic") > 0).alias("toxic_kinds"),
        F.count_if(F.col("ordinary") > 0).alias("ordinary_kinds"),
    )
    # The shared model counts in how many different contexts a letter follows four others.
    shared = grams.groupBy(F.right("letters", F.lit(ORDER - 1)).alias("ending")).agg(F.count(F.lit(1)).alias("places"))
    stems = shared.groupBy(F.left("ending", F.lit(ORDER - 2)).alias("stem")).agg(F.sum("places").alias("stem_places"))

    def freed(name: str) -> Column:
        return F.when(F.col(f"{name}_all") > 0, DISCOUNT * F.col(f"{name}_kinds") / F.col(f"{name}_all")).otherwise(1.0)

    def probability(name: str) -> Column:
        own = F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{name}_all"), F.lit(1))
        return own + freed(name) * F.col("places") / F.col("stem_places")

    seen = (
        grams.where("toxic > 0 or ordinary > 0")
        .join(contexts, "context")
        .withColumn("ending", F.right("letters", F.lit(ORDER - 1)))
        .join(shared, "ending")
        .withColumn("stem", F.left("ending", F.lit(ORDER - 2)))
        .join(stems, "stem")
        .select("letters", F.log(probability("toxic") / probability("ordinary")).alias("evidence"))
    )
    unseen = contexts.where("toxic_all > 0 or ordinary_all > 0").select(F.col("context").alias("letters"), F.log(freed("toxic") / freed("ordinary")).alias("evidence"))
    return seen.unionAll(unseen)


def sequence_keys(codes: list[np.ndarray]) -> np.ndarray:
    """64-bit hashes of letter sequences, given as the codes at each place."""
    total = np.zeros(len(codes[0]), np.uint64)
    for place in codes:
        total = total * _STEP + place.astype(np.uint64)
    return total


@dataclass
class EvidenceTable:
    """Evidence by the hash of a letter sequence, in the order of the hashes."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, letters: list[str], values: np.ndarray) -> EvidenceTable:
        keys = np.zeros(len(letters), np.uint64)
        lengths = np.array([len(x) for x in letters], np.int64)
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            codes = np.frombuffer("".join([letters[i] for i in rows]).encode("utf-32-le"), np.uint32).reshape(-1, n)
            keys[rows] = sequence_keys(list(codes.T))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The evidence of each key, NaN where there is none."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)


@dataclass
class ToxicityModel:
    """Evidence on letter sequences, in memory or as rows (letters, evidence)
    if there are too many, and the logistic weights."""

    evidence: Broadcast | DataFrame
    weights: np.ndarray


_LETTERS = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _LETTERS[codes]


def word_evidence(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, evidence: EvidenceTable) -> np.ndarray:
    """The summed evidence of each word, from its start to the mark at its end.
    Letters are looked up once for each different word."""
    _, first, same = np.unique(run_hashes(codes.astype(np.uint64), starts, ends - starts), return_index=True, return_inverse=True)
    sizes = (ends - starts + 1)[first]
    begins = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    codes = codes[np.repeat(starts[first], sizes) + place]
    before = []
    for i in range(ORDER - 1, -1, -1):
        shifted = np.concatenate((np.zeros(min(i, len(codes)), np.int64), codes[: max(0, len(codes) - i)]))
        before.append(np.where(place < i, _START, shifted))
    found = evidence.look_up(sequence_keys(before))
    missing = np.flatnonzero(np.isnan(found))
    found[missing] = np.nan_to_num(evidence.look_up(sequence_keys([b[missing] for b in before[:-1]])))
    return np.add.reduceat(found, begins)[same]


def passage_evidence(words: np.ndarray, lengths: np.ndarray) -> list[float]:
    """Evidence per word of the most toxic passages of a text, and per letter
    of the whole text, from the evidence and the length of its words."""
    if not len(words):
        return [0.0] * (len(PASSAGE_WORDS) + 1)
    sums = np.concatenate(([0], np.cumsum(words)))
    sizes = [min(n, len(words)) for n in PASSAGE_WORDS]
    return [*((sums[n:] - sums[:-n]).max() / n for n in sizes), sums[-1] / lengths.sum()]


def text_evidence(texts: list[str], evidence: EvidenceTable) -> np.ndarray:
    """The passage evidence of each text; zeros for a text without letters."""
    parts = [np.frombuffer((t.lower() + "\n").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    codes = np.concatenate(parts).astype(np.int64)
    letter = _is_letter(codes)
    # Each word with the character after it, which stands for its end.
    keep = letter | np.concatenate(([False], letter[:-1]))
    codes, letter = np.where(letter, codes, _END)[keep], letter[keep]
    out = np.zeros((len(texts), len(PASSAGE_WORDS) + 1))
    if not len(codes):
        return out
    ends = np.flatnonzero(~letter)
    starts = np.concatenate(([0], ends[:-1] + 1))
    words = word_evidence(codes, starts, ends, evidence)
    lengths = (ends - starts + 1).astype(float)
    kept = np.cumsum(np.concatenate(([0], keep)))[np.cumsum([len(p) for p in parts])]
    last = np.searchsorted(ends, kept, "left")
    first = 0
    for row, end in enumerate(last.tolist()):
        out[row] = passage_evidence(words[first:end], lengths[first:end])
        first = end
    return out


def _measure(evidence: Broadcast) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [text_evidence(chunk, evidence.value) for _, chunk in in_chunks(texts)]
            yield pd.Series(np.concatenate([*found, np.zeros((0, len(PASSAGE_WORDS) + 1))]).tolist(), dtype=object)

    return measure


def _scorer(evidence: Broadcast, weights: np.ndarray) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [text_evidence(chunk, evidence.value) for _, chunk in in_chunks(texts)]
            yield pd.Series(logistic(np.concatenate([*found, np.zeros((0, len(PASSAGE_WORDS) + 1))]), weights))

    return score


def joined_evidence(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """text_key, features of each different text of `docs`, with the evidence
    joined to its words instead of held in memory."""
    texts = docs.select(_text_key().alias("text_key"), doc_text().alias("text")).dropDuplicates(["text_key"])
    parts = F.filter(F.split(F.lower("text"), _WORD_BREAKS), lambda w: w != "")
    placed = written(texts.select("text_key", F.posexplode_outer(parts).alias("at", "word")), "placed-words")
    letters = spelled_words(placed.where("word is not null").select("word").distinct(), "word")
    context = evidence.select(F.col("letters").alias("context"), F.col("evidence").alias("unseen"))
    known = (
        letters.join(evidence, "letters", "left")
        .withColumn("context", F.left("letters", F.lit(ORDER - 1)))
        .join(context, "context", "left")
        .groupBy("word")
        .agg(F.sum(F.coalesce("evidence", "unseen", F.lit(0.0))).alias("evidence"), F.count(F.lit(1)).cast("double").alias("length"))
    )

    def features(values: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([passage_evidence(np.asarray(v, float), np.asarray(n, float)) for v, n in zip(values, lengths)], dtype=object)

    # The one row of a text without letters has no evidence and is left out of the list.
    found = F.when(F.col("evidence").isNotNull(), F.struct("at", "evidence", "length"))
    in_order = F.sort_array(F.collect_list(found)).alias("words")
    rows = placed.join(known, "word", "left").groupBy("text_key").agg(in_order)
    return rows.select("text_key", F.pandas_udf(features, "array<double>")("words.evidence", "words.length").alias("features"))


def _text_key() -> Column:
    return F.md5(doc_text().cast("binary"))


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def fit_logistic(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Intercept and weights by Newton steps, lightly penalised so that classes
    that can be told apart without error keep finite weights."""
    x = np.column_stack((np.ones(len(features)), features))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(features, weights)
        slope = x.T @ (p - toxic) + penalty * weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the models on the rows of `docs` (doc_id, text) that `labels`
    (doc_id, toxic) covers, with shared counts from all rows. Rows with a null
    id or label are not labelled; of repeated labels the largest counts.
    Without labelled rows every text scores the same."""
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE))
    letters = written(letter_evidence(written(word_counts(docs, labels.where(part > 0)), "word-counts")), "letter-evidence")
    evidence = letters
    if letters.count() <= TABLE_ROWS:
        table = letters.toArrow()
        evidence = spark.sparkContext.broadcast(EvidenceTable.of(table["letters"].to_pylist(), table["evidence"].to_numpy()))
    rest = labels.where(part == 0)
    share = rest.count() // CALIBRATION_ROWS + 1
    sample = rest.where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")).bitwiseXOR(F.lit(91)), F.lit(share)) == 0).select(F.col("doc_id").cast("long").alias("labelled_id"), "toxic")
    texts = docs.join(F.broadcast(sample), F.col("doc_id").cast("long") == sample["labelled_id"])
    texts = texts.select(doc_text().alias("text"), F.col("toxic").alias("is_toxic"))
    if isinstance(evidence, DataFrame):
        measured = texts.withColumn("text_key", _text_key()).join(joined_evidence(texts, evidence), "text_key").select("features", "is_toxic")
    else:
        measured = texts.select(F.pandas_udf(_measure(evidence), "array<double>")("text").alias("features"), "is_toxic")
    rows = measured.toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(PASSAGE_WORDS) + 1)
    return ToxicityModel(evidence, fit_logistic(features, rows["is_toxic"].to_numpy(float)))


def with_score(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, Column]:
    """`docs` and the score of its column `text`, from 0 to 1; null texts are
    empty. If the evidence is not held in memory, docs get further columns."""
    if not isinstance(model.evidence, DataFrame):
        return docs, F.pandas_udf(_scorer(model.evidence, model.weights), "double")(doc_text())
    scores = joined_evidence(docs, model.evidence)
    weighted = F.lit(float(model.weights[0]))
    for i, weight in enumerate(model.weights[1:].tolist()):
        weighted = weighted + scores["features"][i] * weight
    return docs.join(scores, _text_key() == scores["text_key"]), 1 / (1 + F.exp(-weighted))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, on which a model can be tested."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, held_out, score,
    predicted (1 from a score of 0.3). The model learns from `labels` (doc_id,
    toxic) of documents that are not held out."""
    model = train(docs, labels.where(~held_out()))
    scored, score = with_score(docs, model)
    return scored.select(
        docs["doc_id"].cast("long").alias("doc_id"), held_out().alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are predicted to be ordinary."""
    scored, score = with_score(docs, train(docs, labels.where(~held_out())))
    return scored.where(score < THRESHOLD).select(*(docs[c] for c in docs.columns))
