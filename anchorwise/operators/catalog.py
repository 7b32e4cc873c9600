"""The feature matrix, its catalog, the leakage audit and missingness profiles.

The catalog records each feature's name, group and whether models may use it,
in a fixed order (block by block, each block in its column order).  It is
derived from the blocks' output schemas, so it always matches the matrix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anchorwise.functions.expressions import epoch_micros
from anchorwise.operators import features as fx
from anchorwise.operators.ordering import distributed_row_number

ANCHOR_ID = fx.ANCHOR_ID

# Group names of the feature blocks, in catalog order.
GROUP_ORDER = ["temporal", "sleep_history", "daily", "hrv", "pedometer", "ema", "context"]
EXCLUDED_GROUP = "excluded"
# Identifier and outcome columns that are never features.
IDENTIFIER_COLUMNS = ["participant_id", "bedtime_start_timestamp"]
OUTCOME_COLUMNS = ["onset_latency_minutes", "target_sleep_success_15", "target_slow_onset_15"]
REPORT_ID = "record_id"


def feature_blocks(tables: dict[str, DataFrame], episodes: DataFrame,
                   keep_source: bool = False) -> dict[str, DataFrame]:
    """Every feature block keyed by group, each one row per episode.

    ``tables`` holds the raw modalities; ``episodes`` the labelled anchors.
    With ``keep_source`` each block carries ``_source_lead_us``: the time of
    the newest source record used minus the anchor time (negative when every
    record precedes the anchor).
    """
    hist = fx.history_features(episodes.withColumn("_a_us", epoch_micros(fx.ANCHOR_TS)))
    prev_lead = F.lag("_a_us").over(
        Window.partitionBy(fx.ENTITY).orderBy(F.col(fx.ANCHOR_TS), F.col(ANCHOR_ID))) - F.col("_a_us")
    history = hist.withColumn("_source_lead_us", prev_lead).select(
        ANCHOR_ID, *fx.LAG_COLUMNS, *fx.ROLLING_COLUMNS, "_source_lead_us")
    temporal = fx.calendar_features(episodes).select(
        ANCHOR_ID, *fx.CALENDAR_COLUMNS, F.lit(None).cast("bigint").alias("_source_lead_us"))
    daily = fx.lagged_daily_join(episodes, fx.daily_scores_upsert(tables["daily_scores"]),
                                 keep_source=True).drop("day")
    hrv = fx.lookback_stats(episodes, fx.clean_readings(tables["hrv_readings"]), keep_source=True)
    steps = fx.lookback_totals(episodes, tables["step_counts"], keep_source=True)
    ema = fx.asof_join(episodes, tables["mood_reports"], keep_source=True)
    context = fx.lookback_context(episodes, tables["context_log"], keep_source=True)
    blocks = {"temporal": temporal, "sleep_history": history, "daily": daily, "hrv": hrv,
              "pedometer": steps, "ema": ema, "context": context}
    if not keep_source:
        blocks = {g: b.drop("_source_lead_us") for g, b in blocks.items()}
    return blocks


def block_columns(blocks: dict[str, DataFrame]) -> dict[str, list[str]]:
    return {g: [c for c in b.columns if c not in (ANCHOR_ID, "day", "_source_lead_us")]
            for g, b in blocks.items()}


def catalog_rows(blocks: dict[str, DataFrame], with_excluded: bool = True) -> list[tuple]:
    """``(ordinal, feature_name, feature_group, is_allowed)`` in catalog order."""
    rows, seen = [], set()
    cols = block_columns(blocks)
    for g in GROUP_ORDER:
        for c in cols.get(g, []):
            if with_excluded and c == REPORT_ID:
                continue
            rows.append((c, g, True))
            seen.add(c)
    if with_excluded:
        for c in [*IDENTIFIER_COLUMNS, *OUTCOME_COLUMNS, REPORT_ID]:
            rows.append((c, EXCLUDED_GROUP, False))
    return [(i + 1, n, g, a) for i, (n, g, a) in enumerate(rows)]


def catalog_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = "ordinal int, feature_name string, feature_group string, is_allowed boolean"
    return spark.createDataFrame(rows, schema)


def build_feature_matrix(tables: dict[str, DataFrame], episodes: DataFrame,
                         keep_source: bool = False):
    """One row per episode with every block joined; returns ``(matrix, catalog)``.

    Blocks are aggregations keyed by episode id, so the joins line up on the
    same hash partitioning and add no shuffle of the episode side beyond the
    first.
    """
    blocks = feature_blocks(tables, episodes, keep_source=keep_source)
    matrix = episodes
    for g in GROUP_ORDER:
        b = blocks[g]
        if keep_source:
            b = b.withColumnRenamed("_source_lead_us", f"_lead_{g}")
        matrix = matrix.join(b, ANCHOR_ID, "left")
    spark = episodes.sparkSession
    return matrix, catalog_frame(spark, catalog_rows(blocks))


def leakage_audit(matrix: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog with a data check of each feature's sources.

    ``future_rows`` counts episodes whose feature value used a source record
    at or after the anchor time (0 for every allowed feature when the
    point-in-time joins are right), and for outcome columns the episodes
    whose own outcome they are.  ``matrix`` must come from
    :func:`build_feature_matrix` with ``keep_source=True``.
    """
    aggs = [F.count_if(F.col(f"_lead_{g}") >= 0).alias(g) for g in GROUP_ORDER]
    aggs.append(F.count(F.lit(1)).alias("_episodes"))
    counts = matrix.agg(*aggs)
    stacked = counts.select(F.explode(F.array(
        *[F.struct(F.lit(g).alias("feature_group"), F.col(g).alias("_n")) for g in GROUP_ORDER],
        *[F.struct(F.lit(o).alias("feature_group"), F.col("_episodes").alias("_n"))
          for o in OUTCOME_COLUMNS])).alias("s")).select("s.*")
    by_group = catalog.where(F.col("feature_group") != EXCLUDED_GROUP).join(
        stacked, "feature_group", "left")
    outcome = catalog.where(F.col("feature_group") == EXCLUDED_GROUP).join(
        stacked.withColumnRenamed("feature_group", "feature_name"), "feature_name", "left")
    out = by_group.unionByName(outcome)
    return out.select("ordinal", "feature_name", "feature_group", "is_allowed",
                      F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("future_rows"))


def select_feature_groups(catalog: DataFrame, groups, present_columns) -> DataFrame:
    """Allowed features of the requested groups that exist, in catalog order.

    The catalog has one row per feature (hundreds at most), so numbering it
    in one window is cheap.
    """
    present = list(present_columns)
    chosen = catalog.where(F.col("is_allowed") & F.col("feature_group").isin(list(groups))
                           & F.col("feature_name").isin(present))
    w = Window.orderBy("ordinal")
    return chosen.select(F.row_number().over(w).cast("int").alias("position"),
                         "feature_name", "feature_group")


def missingness_profile(matrix: DataFrame, catalog: DataFrame) -> DataFrame:
    """Missing rate of each catalog feature, with its group's mean rate.

    One wide aggregation computes every rate in a single pass over the matrix.
    """
    # The catalog lists features, not data rows: hundreds of names at most.
    names = [r.feature_name for r in catalog.select("feature_name").collect()]
    rates = matrix.agg(*[F.avg(F.col(n).isNull().cast("double")).alias(n) for n in names])
    stacked = rates.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature_name"), F.col(n).alias("missing_rate"))
        for n in names])).alias("s")).select("s.*")
    out = catalog.join(stacked, "feature_name")
    w = Window.partitionBy("feature_group")
    return out.select("feature_name", "feature_group", "missing_rate",
                      F.avg("missing_rate").over(w).alias("group_missing_rate"))


def missingness_matrix(stats: DataFrame, features, max_rows: int = 800,
                       key: str = ANCHOR_ID) -> DataFrame:
    """Null flags of ``features`` on at most ``max_rows`` evenly spaced rows.

    Rows are numbered in key order without a single-partition window; the
    chosen positions are ``floor(i (n - 1) / (max_rows - 1))``.
    """
    numbered = distributed_row_number(stats.select(key, *features), key, name="_rn")
    numbered = numbered.withColumn("position", F.col("_rn") - 1)
    n = stats.agg(F.count(F.lit(1)).alias("_n"))
    picks = (n.select("_n", F.explode(F.sequence(F.lit(0), F.lit(max_rows - 1))).alias("_i"))
             .select(F.floor(F.col("_i") * (F.col("_n") - 1) / (max_rows - 1))
                     .cast("bigint").alias("position")).distinct())
    chosen = numbered.join(F.broadcast(picks), "position", "left_semi")
    flags = F.explode(F.array(*[F.struct(F.lit(f).alias("feature_name"),
                                         F.col(f).isNull().cast("int").alias("is_missing"))
                                for f in features]))
    return chosen.select(F.col("position").cast("bigint"), key, flags.alias("s")).select(
        "position", key, "s.feature_name", "s.is_missing")


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
