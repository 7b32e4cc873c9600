"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, which cuts its lineage and its cost to one run."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 4_000_000) -> DataFrame:
    """``df``, sent to all executors if it is counted to hold at most ``max_rows``.

    Meant for stored tables of a few numbers a row, about 100 MB at this bound.  A larger
    table joins by a shuffle as usual; the result is the same.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
