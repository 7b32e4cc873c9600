"""Documents with identical texts, found by 128-bit hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.llm.storage import small_side, stored


def _printed(docs: DataFrame, text_col: str) -> DataFrame:
    body = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("_print", F.struct(
        F.xxhash64(body).alias("h1"), F.xxhash64(F.lit("second half"), body).alias("h2"), F.sha2(body, 256).alias("sha")))


def copied_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text that several rows share: h1, h2, sha, keep_id, group_size.

    Only 128-bit hashes are shuffled to find the groups, and then the texts that are in one.
    Inside a group Spark groups by the text itself, so two texts with one hash are told apart; copies are merged before the
    shuffle, and a text with very many copies costs no more than one with few.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body"), F.xxhash64(body).alias("h1"),
                       F.xxhash64(F.lit("second half"), body).alias("h2"))
    shared = stored(rows.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "shared-hashes")
    return (rows.join(small_side(shared), ["h1", "h2"], "left_semi")
            .groupBy("h1", "h2", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1")
            .select("h1", "h2", F.sha2("body", 256).alias("sha"), "keep_id", "group_size"))


def exact_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id, keep_id, group_size, kept, text_sha256.

    The row with the largest id of each text stays.  A null text counts as empty.  Rows
    that repeat both id and text count towards group_size and share one answer.
    """
    prints = _printed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text").select("id", "_print.*")
    kept = F.coalesce("keep_id", "id")
    return (prints.join(copied_texts(docs, id_col, text_col), ["h1", "h2", "sha"], "left")
            .select(F.col("id").alias(id_col), kept.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("id").eqNullSafe(kept).alias("kept"), F.col("sha").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    The row with the largest id stays; of rows that repeat that id and text, one does.
    """
    copies = small_side(stored(copied_texts(docs, id_col, text_col), "copies"), 1_000_000).select(
        F.struct("h1", "h2", "sha").alias("_print"), F.col("keep_id").alias("_keep"), F.lit(True).alias("_shared"))
    marked = _printed(docs, text_col).join(copies, "_print", "left")
    single = marked.where("_shared is null").select(*docs.columns)
    chosen = marked.where(F.col("_shared") & F.col(id_col).eqNullSafe(F.col("_keep")))
    return single.unionByName(chosen.dropDuplicates(["_print"]).select(*docs.columns))
