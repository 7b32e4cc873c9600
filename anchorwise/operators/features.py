"""Point-in-time features of anchor events.

Every feature of an anchor uses only records strictly before the anchor time
(``[anchor - w, anchor)`` for look-back windows).  Anchors are the labelled
episodes from :mod:`anchorwise.operators.episodes`.

Range joins are the heart of this module.  Joining readings to anchors on the
entity alone would compare every anchor with every reading of that entity (a
hot entity would turn that into a near-cartesian product).  Instead time is
cut into buckets as wide as the widest window; each anchor is sent to its own
bucket and the one before it, and the join is an equi-join on
``(entity, bucket)`` with the exact range as an extra condition.  Narrower
windows are conditional aggregates over the same joined rows, so all widths
cost one join and one aggregation.  Because buckets follow time, a heavy
uploader's readings spread over many join keys instead of one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from anchorwise.functions.expressions import (MICROS_PER_DAY, MICROS_PER_HOUR,
                                              MICROS_PER_MINUTE, collapse_spaces,
                                              epoch_micros, nan_to_null, nan_to_null_all,
                                              parse_decimal_text, utc_date)

ENTITY = "participant_id"
ANCHOR_ID = "episode_id"
ANCHOR_TS = "bedtime_start_timestamp"

HRV_MEASURES = {"hr": "hr", "rmssd": "hrv_rmssd", "sdnn": "hrv_sdnn"}
HRV_HOURS = (1, 3, 6)
STEP_HOURS = (1, 3, 6)
CONTEXT_HOURS = (3, 6)
ASOF_TOLERANCE_HOURS = 24
ROLLING_SIZES = (3, 7)

CALENDAR_COLUMNS = ["bed_hour", "bed_hour_sin", "bed_hour_cos", "weekday",
                    "is_weekend", "month"]
LAG_COLUMNS = ["prev_latency_minutes", "prev_success", "hours_since_prev_bedtime"]
ROLLING_COLUMNS = [f"latency_{s}_{n}" for n in ROLLING_SIZES for s in ("mean", "std")]


# ---------------------------------------------------------------------------
# Anchor-only features
# ---------------------------------------------------------------------------

def calendar_features(episodes: DataFrame, anchor_ts: str = ANCHOR_TS) -> DataFrame:
    """Six timing features of each anchor, read in UTC whatever the session zone.

    ``bed_hour`` is hour + minute/60 + second/3600 (fractions of a second
    ignored) with its sine and cosine on a 24-hour circle; weekday runs from
    1 = Monday to 7 = Sunday.
    """
    us = epoch_micros(anchor_ts)
    day_s = F.pmod(F.floor(us / 1_000_000), 86_400)
    hour = F.floor(day_s / 3600)
    minute = F.floor(F.pmod(day_s, 3600) / 60)
    second = F.pmod(day_s, 60)
    bed_hour = hour + minute / 60.0 + second / 3600.0
    unix_day = F.floor(us / MICROS_PER_DAY)
    weekday = (F.pmod(unix_day + 3, 7) + 1).cast("int")  # 1970-01-01 was a Thursday
    angle = 2 * 3.141592653589793 * F.col("bed_hour") / 24.0
    return (episodes
            .withColumn("bed_hour", bed_hour.cast("double"))
            .withColumns({
                "bed_hour_sin": F.sin(angle),
                "bed_hour_cos": F.cos(angle),
                "weekday": weekday,
                "is_weekend": (weekday >= 6).cast("int"),
                "month": F.month(utc_date(anchor_ts)).cast("int"),
            }))


def history_features(episodes: DataFrame, entity: str = ENTITY,
                     anchor_ts: str = ANCHOR_TS, anchor_id: str = ANCHOR_ID,
                     value: str = "onset_latency_minutes",
                     label: str = "target_sleep_success_15",
                     sizes=ROLLING_SIZES) -> DataFrame:
    """Previous-episode values and rolling statistics of earlier episodes.

    One window pass per entity ordered by (anchor, id): the previous episode's
    latency, label and gap in hours, and mean and sample std of the last ``n``
    latencies before the current one (partial windows allowed).  An entity has
    at most one anchor per night, so a window partition stays small however
    many readings that entity uploads.
    """
    order = Window.partitionBy(entity).orderBy(F.col(anchor_ts), F.col(anchor_id))
    cols = {
        "prev_latency_minutes": F.lag(value).over(order),
        "prev_success": F.lag(label).over(order).cast("int"),
        "hours_since_prev_bedtime": (epoch_micros(anchor_ts)
                                     - F.lag(epoch_micros(anchor_ts)).over(order))
        / float(MICROS_PER_HOUR),
    }
    for n in sizes:
        frame = order.rowsBetween(-n, -1)
        cols[f"latency_mean_{n}"] = F.avg(value).over(frame)
        cols[f"latency_std_{n}"] = F.stddev_samp(value).over(frame)
    return episodes.withColumns(cols)


def history_before(anchors: DataFrame, episodes: DataFrame, sizes=ROLLING_SIZES) -> DataFrame:
    """The history columns of anchors that aren't episodes themselves, from the episodes before each.

    What an episode leaves behind is worked out once; an anchor takes that of the entity's
    last episode before it.  Anchors never count in anyone's history.
    """
    order = Window.partitionBy(ENTITY).orderBy(ANCHOR_TS, ANCHOR_ID)
    left = [F.col("onset_latency_minutes").alias("prev_latency_minutes"), F.col("target_sleep_success_15").alias("prev_success"), epoch_micros(ANCHOR_TS).alias("us")]
    for n in sizes:
        last = order.rowsBetween(1 - n, 0)
        left += [F.avg("onset_latency_minutes").over(last).alias(f"latency_mean_{n}"), F.stddev_samp("onset_latency_minutes").over(last).alias(f"latency_std_{n}")]
    past = episodes.select(ENTITY, ANCHOR_TS, ANCHOR_ID, F.struct(*left).alias("left"), F.lit(False).alias("is_anchor"))
    both = past.unionByName(anchors.select(ENTITY, ANCHOR_TS, ANCHOR_ID, F.lit(None).cast(past.schema["left"].dataType).alias("left"), F.lit(True).alias("is_anchor")))
    earlier = Window.partitionBy(ENTITY).orderBy(epoch_micros(ANCHOR_TS)).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("left", F.last("left", ignorenulls=True).over(earlier)).where("is_anchor")
    hours = (epoch_micros(ANCHOR_TS) - F.col("left.us")) / float(MICROS_PER_HOUR)
    values = {"hours_since_prev_bedtime": hours} | {c: F.col(f"left.{c}") for c in [*LAG_COLUMNS, *ROLLING_COLUMNS] if c != "hours_since_prev_bedtime"}
    return found.select(ANCHOR_ID, *[values[c].alias(c) for c in [*LAG_COLUMNS, *ROLLING_COLUMNS]])


def lag_features(episodes: DataFrame) -> DataFrame:
    return history_features(episodes).select(ANCHOR_ID, *LAG_COLUMNS)


def rolling_features(episodes: DataFrame) -> DataFrame:
    return history_features(episodes).select(ANCHOR_ID, *ROLLING_COLUMNS)


def core_feature_matrix(episodes: DataFrame) -> DataFrame:
    """Label, timing and sleep-history features, one row per episode."""
    df = history_features(calendar_features(episodes))
    return df.select(ANCHOR_ID, ENTITY, "target_sleep_success_15",
                     *CALENDAR_COLUMNS, *LAG_COLUMNS, *ROLLING_COLUMNS)


# ---------------------------------------------------------------------------
# Record cleaning
# ---------------------------------------------------------------------------

def clean_readings(hrv: DataFrame, entity: str = ENTITY, ts: str = "ts",
                   version: str = "ingested_at") -> DataFrame:
    """Sensor readings with NaN as null, exact repeats and superseded rows removed.

    Of rows sharing entity and time, the one ingested last wins (a re-synced
    correction).  Grouping on (entity, time) spreads a heavy uploader over
    many keys.
    """
    values = [c for c in hrv.columns if c not in (entity, ts, version)]
    df = nan_to_null_all(hrv.dropDuplicates())
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in values])).alias("_w")
    return (df.groupBy(entity, ts).agg(latest)
            .select(entity, ts, *[F.col(f"_w.{c}").alias(c) for c in values],
                    F.col(f"_w.{version}").alias(version)))


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normalize_labels(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: ``column`` trimmed, inner spaces collapsed, lower-cased, NFC.

    Spark has no Unicode normalization function, so the NFC step runs in an
    Arrow-batched pandas UDF over the distinct label values only; the mapping
    is joined back (small, so adaptive execution broadcasts it).
    """
    labels = df.select(column).where(F.col(column).isNotNull()).distinct()
    mapping = labels.withColumn(out, _nfc(F.lower(collapse_spaces(column))))
    return df.join(mapping, column, "left")


def daily_scores_upsert(daily: DataFrame, entity: str = ENTITY, day: str = "day",
                        version: str = "synced_at",
                        scores=("activity_score", "readiness_score")) -> DataFrame:
    """Latest sync of each entity-day with its text scores parsed to numbers.

    Idempotent: applied to its own output it returns the same rows.
    """
    latest = F.max(F.struct(F.col(version), *[F.col(s) for s in scores])).alias("_w")
    return (daily.groupBy(entity, day).agg(latest)
            .select(entity, day,
                    *[parse_decimal_text(F.col(f"_w.{s}").cast("string")).alias(s) for s in scores],
                    F.col(f"_w.{version}").alias(version)))


def coerce_numeric(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse text columns to doubles (``{source: target}``); bad text becomes null."""
    return df.withColumns({t: parse_decimal_text(s) for s, t in columns.items()})


# ---------------------------------------------------------------------------
# Range-join core
# ---------------------------------------------------------------------------

def anchor_keys(episodes: DataFrame, entity: str = ENTITY, anchor_id: str = ANCHOR_ID,
                anchor_ts: str = ANCHOR_TS) -> DataFrame:
    return episodes.select(anchor_id, entity, epoch_micros(anchor_ts).alias("_a_us"))


def lookback_pairs(anchors: DataFrame, records: DataFrame, max_hours: float,
                   entity: str = ENTITY, record_ts: str = "ts",
                   anchor_id: str = ANCHOR_ID) -> DataFrame:
    """Every (anchor, record) pair with the record in ``[anchor - max_hours, anchor)``.

    ``anchors`` holds ``anchor_id, entity, _a_us`` (see :func:`anchor_keys`).
    Anchors without records keep one row with null record columns, so a left
    join never loses an anchor.  The result carries ``_age_us`` = anchor time
    minus record time (positive, at most the window width).
    """
    width = int(max_hours * MICROS_PER_HOUR)
    a = anchors.withColumn("_b0", F.floor(F.col("_a_us") / width))
    a = a.withColumn("_bucket", F.explode(F.array(F.col("_b0"), F.col("_b0") - 1))).drop("_b0")
    r = (records.withColumn("_r_us", epoch_micros(record_ts))
         .withColumn("_bucket", F.floor(F.col("_r_us") / width))
         .withColumnRenamed(entity, "_r_entity").withColumnRenamed("_bucket", "_r_bucket"))
    cond = ((a[entity] == r["_r_entity"]) & (a["_bucket"] == r["_r_bucket"])
            & (r["_r_us"] < a["_a_us"]) & (r["_r_us"] >= a["_a_us"] - width))
    joined = a.join(r, cond, "left")
    return joined.withColumn("_age_us", F.col("_a_us") - F.col("_r_us"))


def _in_window(hours: float) -> Column:
    return F.col("_age_us").isNotNull() & (F.col("_age_us") <= int(hours * MICROS_PER_HOUR))


def lookback_stats(episodes: DataFrame, readings: DataFrame, hours=HRV_HOURS,
                   measures=None, prefix: str = "hrv", keep_source: bool = False) -> DataFrame:
    """Count, mean, sample std, min and max of sensor measures per look-back window.

    ``readings`` should come from :func:`clean_readings`.  Every anchor is kept;
    an empty window has count 0 and null statistics.
    """
    measures = measures or HRV_MEASURES
    pairs = lookback_pairs(anchor_keys(episodes), readings, max(hours))
    aggs = []
    for h in hours:
        inw = _in_window(h)
        aggs.append(F.count(F.when(inw, 1)).alias(f"{prefix}_{h}h_count"))
        for short, src in measures.items():
            v = F.when(inw, F.col(src))
            aggs += [F.avg(v).alias(f"{prefix}_{h}h_{short}_mean"),
                     F.stddev_samp(v).alias(f"{prefix}_{h}h_{short}_std"),
                     F.min(v).alias(f"{prefix}_{h}h_{short}_min"),
                     F.max(v).alias(f"{prefix}_{h}h_{short}_max")]
    aggs.append(F.max(F.col("_r_us") - F.col("_a_us")).alias("_source_lead_us"))
    out = pairs.groupBy(ANCHOR_ID).agg(*aggs)
    return out if keep_source else out.drop("_source_lead_us")


def lookback_totals(episodes: DataFrame, steps: DataFrame, hours=STEP_HOURS,
                    value: str = "steps", prefix: str = "steps",
                    keep_source: bool = False) -> DataFrame:
    """Activity totals per look-back window.

    Exact repeat records count once.  A null or negative value is a record but
    not a value.  Per window: records, sum (0 when empty), mean and max of
    valid values, records with a positive value, and minutes since the latest
    positive record (null if none).
    """
    recs = nan_to_null_all(steps.dropDuplicates())
    pairs = lookback_pairs(anchor_keys(episodes), recs, max(hours))
    v = F.col(value)
    valid = v.isNotNull() & (v >= 0)
    aggs = []
    for h in hours:
        inw = _in_window(h)
        vv = F.when(inw & valid, v)
        aggs += [F.count(F.when(inw, 1)).alias(f"{prefix}_{h}h_records"),
                 F.coalesce(F.sum(vv), F.lit(0.0)).alias(f"{prefix}_{h}h_sum"),
                 F.avg(vv).alias(f"{prefix}_{h}h_mean"),
                 F.max(vv).alias(f"{prefix}_{h}h_max"),
                 F.count(F.when(inw & (v > 0), 1)).alias(f"{prefix}_{h}h_active_records"),
                 (F.min(F.when(inw & (v > 0), F.col("_age_us"))) / float(MICROS_PER_MINUTE))
                 .alias(f"{prefix}_{h}h_minutes_since_active")]
    aggs.append(F.max(F.col("_r_us") - F.col("_a_us")).alias("_source_lead_us"))
    out = pairs.groupBy(ANCHOR_ID).agg(*aggs)
    return out if keep_source else out.drop("_source_lead_us")


def lookback_context(episodes: DataFrame, events: DataFrame, hours=CONTEXT_HOURS,
                     category: str = "category", prefix: str = "context",
                     keep_source: bool = False) -> DataFrame:
    """Event counts and distinct normalized categories per look-back window.

    Null categories count as records but not as categories; accents are kept.
    """
    recs = normalize_labels(events.dropDuplicates(), category, "_label")
    pairs = lookback_pairs(anchor_keys(episodes), recs, max(hours))
    aggs = []
    for h in hours:
        inw = _in_window(h)
        aggs += [F.count(F.when(inw, 1)).alias(f"{prefix}_{h}h_count"),
                 F.count_distinct(F.when(inw, F.col("_label"))).alias(f"{prefix}_{h}h_categories")]
    aggs.append(F.max(F.col("_r_us") - F.col("_a_us")).alias("_source_lead_us"))
    out = pairs.groupBy(ANCHOR_ID).agg(*aggs)
    return out if keep_source else out.drop("_source_lead_us")


def asof_join(episodes: DataFrame, reports: DataFrame,
              tolerance_hours: float = ASOF_TOLERANCE_HOURS,
              columns=("mood", "stress", "energy"), record_id: str = "record_id",
              keep_source: bool = False) -> DataFrame:
    """The latest report strictly before each anchor, at most ``tolerance_hours`` old.

    Ties on time go to the greatest record id; repeats of a record id are
    copies.  The bucketed range join bounds the candidates of an anchor to
    two tolerance-wide buckets of its entity.
    """
    recs = reports.dropDuplicates([record_id]).select(
        ENTITY, "ts", record_id, *[nan_to_null(c).alias(c) for c in columns])
    pairs = lookback_pairs(anchor_keys(episodes), recs, tolerance_hours)
    best = F.max(F.when(F.col("_r_us").isNotNull(),
                        F.struct(F.col("_r_us"), F.col(record_id),
                                 F.col("_age_us"), *[F.col(c) for c in columns])))
    out = pairs.groupBy(ANCHOR_ID).agg(best.alias("_best"))
    out = out.select(ANCHOR_ID, F.col(f"_best.{record_id}").alias(record_id),
                     *[F.col(f"_best.{c}").alias(c) for c in columns],
                     (F.col("_best._age_us") / float(MICROS_PER_MINUTE)).alias("age_minutes"),
                     (-F.col("_best._age_us")).alias("_source_lead_us"))
    return out if keep_source else out.drop("_source_lead_us")


def lagged_daily_join(episodes: DataFrame, daily: DataFrame, lag_days: int = 1,
                      scores=("activity_score", "readiness_score"),
                      keep_source: bool = False) -> DataFrame:
    """Scores of the day ``lag_days`` before each anchor's UTC calendar date.

    ``daily`` is the upserted daily table (one row per entity-day).  Only days
    strictly before the anchor's date can match, so the summary of the anchor
    day itself never leaks in.
    """
    if lag_days < 1:
        raise ValueError("lag_days must be at least 1 to stay before the anchor")
    a = episodes.select(ANCHOR_ID, ENTITY, epoch_micros(ANCHOR_TS).alias("_a_us"),
                        F.date_sub(utc_date(ANCHOR_TS), lag_days).alias("day"))
    d = daily.select(ENTITY, "day", *scores)
    out = a.join(d, [ENTITY, "day"], "left")
    lead = F.when(F.col(scores[0]).isNotNull() | F.col(scores[1]).isNotNull(),
                  F.unix_date(F.col("day")).cast("bigint") * MICROS_PER_DAY - F.col("_a_us"))
    out = out.select(ANCHOR_ID, "day", *scores, lead.alias("_source_lead_us"))
    return out if keep_source else out.drop("_source_lead_us")


# ---------------------------------------------------------------------------
# HRV selection and indicators
# ---------------------------------------------------------------------------

PREFERRED_HRV = ["hrv_3h_count", "hrv_3h_hr_mean", "hrv_3h_hr_std", "hrv_3h_hr_min",
                 "hrv_3h_hr_max", "hrv_3h_rmssd_mean", "hrv_3h_rmssd_std",
                 "hrv_3h_sdnn_mean", "hrv_3h_sdnn_std"]
FALLBACK_HRV = ["hrv_6h_count", "hrv_6h_hr_mean", "hrv_6h_rmssd_mean", "hrv_6h_sdnn_mean"]
MISSING_FLAG_FEATURES = ["hrv_3h_hr_mean", "hrv_3h_rmssd_mean", "hrv_3h_sdnn_mean",
                         "hrv_6h_hr_mean"]
MIN_COVERAGE = 0.20


def missing_indicators(stats: DataFrame, features=MISSING_FLAG_FEATURES,
                       key: str = ANCHOR_ID) -> DataFrame:
    """Presence flags per window and a missing flag per feature (counts excluded)."""
    cols = {
        "has_hrv_3h": (F.coalesce(F.col("hrv_3h_count"), F.lit(0)) > 0).cast("int"),
        "has_hrv_6h": (F.coalesce(F.col("hrv_6h_count"), F.lit(0)) > 0).cast("int"),
    }
    for f in features:
        if not f.endswith("_count"):
            cols[f"{f}_missing"] = F.col(f).isNull().cast("int")
    return stats.select(key, *[c.alias(n) for n, c in cols.items()])


def select_by_coverage(stats: DataFrame, preferred=PREFERRED_HRV, fallback=FALLBACK_HRV,
                       min_coverage: float = MIN_COVERAGE,
                       count_col: str = "hrv_3h_count") -> DataFrame:
    """The feature columns to use, preferred first, fallback added on poor coverage.

    Coverage is the share of anchors whose window holds at least one record.
    The fallback is also added when fewer than four preferred columns exist.
    Computed as one aggregate; the choice is an expression, not a driver branch.
    """
    present = [c for c in preferred if c in stats.columns]
    extra = [c for c in fallback if c in stats.columns]
    cov = stats.agg(F.avg((F.coalesce(F.col(count_col), F.lit(0)) > 0).cast("double"))
                    .alias("coverage_3h"))
    pref = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature_name"))
            for i, n in enumerate(present)]
    both = pref + [F.struct(F.lit(len(present) + i + 1).alias("position"),
                            F.lit(n).alias("feature_name")) for i, n in enumerate(extra)]
    poor = F.col("coverage_3h") < min_coverage
    if len(present) < 4:
        poor = F.lit(True)
    chosen = F.when(poor | F.col("coverage_3h").isNull(), F.array(*both)).otherwise(F.array(*pref))
    return (cov.select("coverage_3h", F.explode(chosen).alias("c"))
            .select(F.col("c.position").cast("int").alias("position"),
                    "c.feature_name", "coverage_3h"))


HRV_ENHANCED_COLUMNS = ["hrv_3h_count", "hrv_3h_hr_mean", "hrv_3h_rmssd_mean",
                        "hrv_3h_sdnn_mean", "has_hrv_3h", "has_hrv_6h",
                        "hrv_3h_hr_mean_missing", "hrv_3h_rmssd_mean_missing",
                        "hrv_3h_sdnn_mean_missing"]


def hrv_enhanced_features(stats: DataFrame) -> DataFrame:
    """3-hour HRV means and count with presence and missing flags (not imputed)."""
    flags = missing_indicators(stats, ["hrv_3h_hr_mean", "hrv_3h_rmssd_mean",
                                       "hrv_3h_sdnn_mean"])
    return stats.select(ANCHOR_ID, "hrv_3h_count", "hrv_3h_hr_mean", "hrv_3h_rmssd_mean",
                        "hrv_3h_sdnn_mean").join(flags, ANCHOR_ID).select(
        ANCHOR_ID, *HRV_ENHANCED_COLUMNS)
