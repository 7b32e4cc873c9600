"""Column profiles of small dimension tables and result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent value of each column on its own, compared as exact text.

    Nulls are ignored; ties go to the smallest text by code point; a column
    with no values gives a null mode and count 0.  All columns are counted
    in one aggregation over an unpivoted view.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("_v")) for c in columns]))
    long = df.select(pairs.alias("p")).select("p.*")
    counts = long.where(F.col("_v").isNotNull()).groupBy("column_name", "_v").count()
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("_v", "count"), F.struct(-F.col("count"), F.col("_v"))).alias("b"))
    names = long.select("column_name").distinct()
    return names.join(best, "column_name", "left").select(
        "column_name", F.col("b._v").alias("mode_value"),
        F.coalesce(F.col("b.count"), F.lit(0)).cast("bigint").alias("mode_count"))
