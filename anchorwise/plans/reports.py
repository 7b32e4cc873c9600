"""Run reports: one summary record of a study, as item and value rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.operators import episodes as ep
from anchorwise.operators import selection as sl
from anchorwise.session import new_work_dir
from anchorwise.sources.tables import write_json

BEST_METRICS = ["ap_slow", "ap_success", "f1_slow_tuned", "top20_lift", "brier", "ece"]


def run_summary(labelled: DataFrame, valid: DataFrame, roster: DataFrame, comparison: DataFrame,
                champion: str, key: str = "experiment",
                out_dir: str | None = None) -> DataFrame:
    """Cohort counts, prevalence, winners and the recommendation as ``(item, value)`` text rows.

    The same facts are written as one JSON record, to a fresh folder unless ``out_dir`` names one.
    """
    overall = ep.class_summary(labelled, roster).where(F.col("scope") == "all")
    counts = overall.select(F.explode(F.array(
        F.struct(F.lit("valid_episodes").alias("item"), F.col("rows").cast("string").alias("value")),
        F.struct(F.lit("participants").alias("item"),
                 F.col("participants").cast("string").alias("value")))).alias("r")).select("r.*")
    prev = ep.threshold_prevalence(valid).select(
        F.concat(F.lit("slow_rate_"), F.col("cutoff_minutes").cast("string")).alias("item"),
        F.round("slow_rate", 6).cast("string").alias("value"))
    top = sl.composite_rank(comparison, key, sl.BENCHMARK_RECIPE).where(F.col("position") == 1)
    top = top.select(F.lit("top_experiment").alias("item"), F.col(key).alias("value"))
    best = sl.best_by_metric(comparison, key, BEST_METRICS).select(
        F.concat(F.lit("best_"), F.col("metric")).alias("item"), F.col("winner").alias("value"))
    rec = sl.champion_challenger(comparison, key, champion).select(
        F.lit("recommended").alias("item"), F.col("recommended").alias("value"))
    out = sl.summary_items([counts, prev, top, best, rec])
    out = out.checkpoint()  # a few rows, read twice
    record = out.agg(F.map_from_entries(F.collect_list(F.struct("item", "value"))).alias("summary"))
    write_json(record.coalesce(1), f"{out_dir or new_work_dir(out.sparkSession, 'summary')}/run_summary.json")
    return out
