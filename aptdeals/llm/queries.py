"""Every operator of this subpackage applied to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals.llm import (
    alignment, decontamination, exact_dedup, fill_in_middle, html_text, licences, line_dedup, near_duplicates, packing,
    substring_dedup, warc,
)
from aptdeals.llm import personal_data as personal
from aptdeals.llm import toxicity as toxicity_model
from aptdeals.llm.tables import table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licences.licence_notices(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in documents, as spans."""
    return personal.personal_data(table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of web pages."""
    return html_text.main_text(table(spark, data_dir, "pages"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, and its links."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    return toxicity_model.toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences, for the tokenizer in TOKENIZER_DIR."""
    return packing.packed_sequences(table(spark, data_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return decontamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives that store each payload once, read back."""
    return warc.archived(table(spark, data_dir, "pages"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests
    of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    digests = {"output_sha256": _sha256(F.col("output")), "restored_sha256": _sha256(fill_in_middle.restored())}
    return made.withColumns(digests).drop("output")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with a digest of the groups."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.aligned_tokens(
        table(spark, data_dir, "documents"), *files, groups_as=lambda groups: F.when(groups == "", "").otherwise(_sha256(groups))
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand anywhere else."""
    kept = substring_dedup.without_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
