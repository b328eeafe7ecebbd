"""Intermediate tables in the shared work folder, and joins with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.session import fresh_folder

#: Rows of a few numbers or flags that may be broadcast: at most some 100 MB.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet below spark.checkpoint.dir and read again. Its
    work runs once however many later steps use it, each step reads only the
    columns it needs, and none depends on the executors that did the work."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a narrow, already written table for broadcast if it has at most
    `max_rows` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
