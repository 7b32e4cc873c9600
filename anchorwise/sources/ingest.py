"""Ingestion of the raw modality tables into typed, de-duplicated copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwise.sources.tables import (MODALITIES, RAW_TABLES, clean_table, distinct_rows,
                                       read_table, table_path, write_table)


def ingest_raw_tables(spark: SparkSession, root: str, out_root: str,
                      names=RAW_TABLES) -> DataFrame:
    """Read each raw table with its fixed schema and write a clean typed copy.

    Fails on a missing table or column before anything is written.  Each copy
    holds the distinct rows (NaN equal to NaN, null equal to null) with NaN
    turned into null; text is kept exactly.  Returns one row per table with
    rows read and distinct rows, the latter counted from the written copy.
    """
    raw = {n: read_table(spark, root, n) for n in names}
    for name, df in raw.items():
        write_table(clean_table(df, name), table_path(out_root, name))
    parts = []
    for name, df in raw.items():
        tag = F.lit(name).alias("table_name")
        read_n = df.groupBy(tag).agg(F.count(F.lit(1)).alias("rows_read"))
        written = (spark.read.parquet(table_path(out_root, name)).groupBy(tag)
                   .agg(F.count(F.lit(1)).alias("distinct_rows")))
        parts.append(read_n.join(written, "table_name", "full")
                     .select("table_name", F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                             F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows")))
    return reduce(DataFrame.unionByName, parts)


def modality_availability(tables: dict[str, DataFrame], entity: str = "participant_id",
                          modalities=MODALITIES, roster: str = "roster") -> DataFrame:
    """Which entity has which modality, with distinct-record counts.

    One union of ``(entity, modality)`` tags and one pivoted count: a single
    aggregation however many modalities, and a hot entity is combined
    map-side before the shuffle.  Entities missing from the roster are kept.
    """
    tagged = [tables[roster].select(entity, F.lit(roster).alias("_m"))]
    for m in modalities:
        tagged.append(distinct_rows(tables[m], m).select(entity, F.lit(m).alias("_m")))
    union = reduce(DataFrame.unionByName, tagged).where(F.col(entity).isNotNull())
    counts = union.groupBy(entity).pivot("_m", [roster, *modalities]).count()
    cols = [entity, (F.coalesce(F.col(roster), F.lit(0)) > 0).alias("in_roster")]
    for m in modalities:
        n = F.coalesce(F.col(m), F.lit(0)).cast("bigint")
        cols += [n.alias(f"n_{m}"), (n > 0).alias(f"has_{m}")]
    return counts.select(*cols)
