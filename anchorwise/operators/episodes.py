"""Anchor (sleep-episode) table: validation, labels and prevalence profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.functions.expressions import safe_ratio

# Latency limits in seconds: the longest plausible latency, and the cut-off
# below which sleep onset counts as a success.
MAX_LATENCY_S = 14_400.0
SUCCESS_CUTOFF_S = 900.0
PREVALENCE_CUTOFFS_MIN = (10, 15, 20)

EPISODE_COLUMNS = ["episode_id", "participant_id", "bedtime_start_timestamp",
                   "onset_latency_minutes", "target_sleep_success_15",
                   "target_slow_onset_15"]


def valid_episodes(raw: DataFrame, max_latency_s: float = MAX_LATENCY_S) -> DataFrame:
    """One row per episode with a usable entity, anchor and latency.

    Repeats of an ``episode_id`` are copies, so one is kept.  Latency must lie
    in ``[0, max_latency_s]``; both ends are kept, null, NaN, negative and
    larger values are dropped.
    """
    lat = F.col("onset_latency_seconds")
    return (raw
            .filter(F.col("participant_id").isNotNull()
                    & F.col("bedtime_start_timestamp").isNotNull()
                    & lat.isNotNull() & ~F.isnan(lat)
                    & (lat >= 0) & (lat <= max_latency_s))
            .dropDuplicates(["episode_id"]))


def label_episodes(valid: DataFrame, cutoff_s: float = SUCCESS_CUTOFF_S) -> DataFrame:
    """Add latency in minutes and the two complementary labels.

    Success is latency strictly below ``cutoff_s``; exactly the cut-off is slow.
    """
    success = (F.col("onset_latency_seconds") < cutoff_s).cast("int")
    return valid.withColumns({
        "onset_latency_minutes": F.col("onset_latency_seconds") / 60.0,
        "target_sleep_success_15": success,
        "target_slow_onset_15": (1 - success).cast("int"),
    })


def build_episode_table(raw: DataFrame) -> DataFrame:
    """The labelled anchor table, one row per valid episode."""
    return label_episodes(valid_episodes(raw)).select(*EPISODE_COLUMNS)


def threshold_prevalence(valid: DataFrame, cutoffs_min=PREVALENCE_CUTOFFS_MIN,
                         latency_col: str = "onset_latency_seconds") -> DataFrame:
    """Slow, quick and total counts and rates at several latency cut-offs.

    One pass computes every cut-off's count (no row multiplication); the
    single result row is then unpivoted to one row per cut-off.
    """
    lat = F.col(latency_col)
    agg = valid.agg(F.count(F.lit(1)).alias("total_episodes"),
                    *[F.count_if(lat >= 60.0 * c).alias(f"slow_{c}") for c in cutoffs_min])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).cast("int").alias("cutoff_minutes"),
                 F.col(f"slow_{c}").alias("slow_count")) for c in cutoffs_min]))
    out = agg.select("total_episodes", rows.alias("r")).select(
        "r.cutoff_minutes", "total_episodes", "r.slow_count")
    total = F.col("total_episodes")
    return out.select(
        "cutoff_minutes", "total_episodes", "slow_count",
        (total - F.col("slow_count")).alias("quick_count"),
        safe_ratio(F.col("slow_count"), total).alias("slow_rate"),
        safe_ratio(total - F.col("slow_count"), total).alias("quick_rate"))


def class_summary(labelled: DataFrame, roster: DataFrame, group_col: str = "site",
                  entity: str = "participant_id",
                  label: str = "target_sleep_success_15") -> DataFrame:
    """Rows, distinct entities and class counts and rates per group and overall.

    A rollup computes the per-group rows and the overall row in one
    aggregation; ``grouping()`` tells the overall row apart from a group whose
    value is null.
    """
    groups = roster.select(entity, group_col).dropDuplicates([entity])
    df = labelled.join(groups, entity, "left")
    agg = (df.rollup(group_col)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct(entity).alias("participants"),
                F.sum(F.col(label)).cast("bigint").alias("success_count"),
                F.sum(1 - F.col(label)).cast("bigint").alias("slow_count"),
                F.grouping(group_col).alias("_g")))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit(group_col)).alias("scope"),
        F.col(group_col).alias("site") if group_col == "site" else F.col(group_col),
        "rows", "participants", "success_count", "slow_count",
        safe_ratio(F.col("success_count"), F.col("rows")).alias("success_rate"),
        safe_ratio(F.col("slow_count"), F.col("rows")).alias("slow_rate"))
