"""Reading corpus tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals.session import fresh_folder

#: Rows of two or three numbers that may be broadcast: at most some 100 MB.
BROADCAST_ROWS = 3_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet below spark.checkpoint.dir and read again, so
    later steps neither repeat its work nor depend on the executors that did it."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a narrow, already written table for broadcast if it has at most
    `max_rows` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def doc_text(column: str = "text"):
    """A text column as string, null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused_names(df: DataFrame, count: int) -> list[str]:
    """Column names that `df` does not have, for columns of one's own beside any others."""
    taken = {c.lower() for c in df.columns}
    return list(itertools.islice((n for n in map("own_{}".format, itertools.count()) if n not in taken), count))
