"""Runnable jobs: each reads the raw tables under a root folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet table
per modality (``roster``, ``sleep_episodes``, ``hrv_readings``,
``step_counts``, ``context_log``, ``mood_reports``, ``daily_scores``).  The
work is done by the operators in :mod:`anchorwise.operators`; these functions
only wire tables to operators with the study's default settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwise.operators import catalog as cat
from anchorwise.operators import episodes as ep
from anchorwise.operators import features as fx
from anchorwise.operators import importance as imp
from anchorwise.operators import inference as inf
from anchorwise.operators import models as md
from anchorwise.operators import ordering as od
from anchorwise.operators import preprocess as pp
from anchorwise.operators import profile as pf
from anchorwise.operators import splits as sp
from anchorwise.operators import stacked as st
from anchorwise.session import new_work_dir
from anchorwise.sources import ingest
from anchorwise.sources.tables import RAW_TABLES, load_tables, read_table, table_path, write_table


def _episodes(spark: SparkSession, root: str) -> DataFrame:
    return ep.build_episode_table(read_table(spark, root, "sleep_episodes"))


def written(df: DataFrame, label: str, out_dir: str | None = None) -> DataFrame:
    """``df`` written as a table, to a fresh folder unless one is named, and read back."""
    path = table_path(out_dir or new_work_dir(df.sparkSession, label), label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_episode_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled episode table."""
    return written(_episodes(spark, root), "episodes", out_dir)


def threshold_prevalence(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the share of slow episodes at each cut-off."""
    return written(ep.threshold_prevalence(ep.valid_episodes(read_table(spark, root, "sleep_episodes"))), "threshold_prevalence", out_dir)


def class_summary(spark: SparkSession, root: str) -> DataFrame:
    return ep.class_summary(_episodes(spark, root), read_table(spark, root, "roster"))


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, root, new_work_dir(spark, "ingest"))


def modality_availability(spark: SparkSession, root: str) -> DataFrame:
    return ingest.modality_availability(load_tables(spark, root, RAW_TABLES))


def daily_scores_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest scores of every participant and day."""
    return written(fx.daily_scores_upsert(read_table(spark, root, "daily_scores")), "daily_scores", out_dir)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    daily = read_table(spark, root, "daily_scores")
    out = fx.coerce_numeric(daily, {"activity_score": "activity_value",
                                    "readiness_score": "readiness_value"})
    return out.select("participant_id", "day", "synced_at", "activity_value", "readiness_value")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return fx.calendar_features(_episodes(spark, root)).select(fx.ANCHOR_ID, *fx.CALENDAR_COLUMNS)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return fx.lag_features(_episodes(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return fx.rolling_features(_episodes(spark, root))


def core_feature_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the core feature matrix and, beside it, its catalog."""
    out_dir, matrix = out_dir or new_work_dir(spark, "core-features"), fx.core_feature_matrix(_episodes(spark, root))
    groups = {"temporal": fx.CALENDAR_COLUMNS, "sleep_history": fx.LAG_COLUMNS + fx.ROLLING_COLUMNS}
    written(cat.catalog_frame(spark, cat.catalog_rows({g: matrix.select(*c) for g, c in groups.items()}, with_excluded=False)), "feature_catalog", out_dir)
    return written(matrix, "feature_matrix", out_dir)


def lookback_stats(spark: SparkSession, root: str) -> DataFrame:
    return fx.lookback_stats(_episodes(spark, root),
                             fx.clean_readings(read_table(spark, root, "hrv_readings")))


def lookback_totals(spark: SparkSession, root: str) -> DataFrame:
    return fx.lookback_totals(_episodes(spark, root), read_table(spark, root, "step_counts"))


def lookback_context(spark: SparkSession, root: str) -> DataFrame:
    return fx.lookback_context(_episodes(spark, root), read_table(spark, root, "context_log"))


def asof_join(spark: SparkSession, root: str) -> DataFrame:
    return fx.asof_join(_episodes(spark, root), read_table(spark, root, "mood_reports"))


def lagged_daily_join(spark: SparkSession, root: str) -> DataFrame:
    daily = fx.daily_scores_upsert(read_table(spark, root, "daily_scores"))
    return fx.lagged_daily_join(_episodes(spark, root), daily)


def missing_indicators(spark: SparkSession, root: str) -> DataFrame:
    return fx.missing_indicators(lookback_stats(spark, root))


def select_by_coverage(spark: SparkSession, root: str) -> DataFrame:
    return fx.select_by_coverage(lookback_stats(spark, root))


def hrv_enhanced_features(spark: SparkSession, root: str) -> DataFrame:
    return fx.hrv_enhanced_features(lookback_stats(spark, root))


def build_feature_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the matrix of all features and, beside it, its catalog."""
    out_dir = out_dir or new_work_dir(spark, "features")
    matrix, catalog = cat.build_feature_matrix(load_tables(spark, root), _episodes(spark, root))
    written(catalog, "feature_catalog", out_dir)
    return written(matrix, "feature_matrix", out_dir)


def feature_catalog(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root)
    _, catalog = cat.build_feature_matrix(tables, _episodes(spark, root))
    return catalog


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root)
    matrix, catalog = cat.build_feature_matrix(tables, _episodes(spark, root), keep_source=True)
    return cat.leakage_audit(matrix, catalog)


def select_feature_groups(spark: SparkSession, root: str,
                          groups=("temporal", "sleep_history")) -> DataFrame:
    tables = load_tables(spark, root)
    matrix, catalog = cat.build_feature_matrix(tables, _episodes(spark, root), keep_source=True)
    return cat.select_feature_groups(cat.leakage_audit(matrix, catalog), groups, matrix.columns)


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root)
    episodes = _episodes(spark, root)
    blocks = cat.feature_blocks(tables, episodes)
    rows = cat.catalog_rows(blocks, with_excluded=False)
    matrix, _ = cat.build_feature_matrix(tables, episodes)
    return cat.missingness_profile(matrix, cat.catalog_frame(spark, rows))


def missingness_matrix(spark: SparkSession, root: str) -> DataFrame:
    stats = lookback_stats(spark, root)
    features = [c for c in stats.columns if c.startswith("hrv_3h_") and c != "hrv_3h_count"]
    return cat.missingness_matrix(stats, features)


def average_rank(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_scores_upsert(spark, root)
    ranked = od.average_rank(daily, "activity_score", by=["participant_id"], out="activity_rank")
    return ranked.select("participant_id", "day", "activity_score", "activity_rank")


def rank_within_group(spark: SparkSession, root: str) -> DataFrame:
    reports = read_table(spark, root, "mood_reports").dropDuplicates(["record_id"])
    ranked = od.ordinal_rank(reports.withColumn("stress", F.when(~F.isnan("stress"), F.col("stress"))),
                             "stress", "record_id", by=["participant_id"], out="stress_rank")
    return ranked.select("record_id", "participant_id", "stress", "stress_rank")


# ---------------------------------------------------------------------------
# Profiles, splits and preprocessing
# ---------------------------------------------------------------------------


HOLDOUT_FOLD = 1
STUDY_SEED = 42


def column_modes(spark: SparkSession, root: str) -> DataFrame:
    roster = read_table(spark, root, "roster")
    return pf.column_modes(roster, ["site", "device_model", "age_band", "cohort"])


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return pp.class_weights(_episodes(spark, root), "target_sleep_success_15")


def stratified_group_folds(spark: SparkSession, root: str) -> DataFrame:
    return sp.stratified_group_folds(_episodes(spark, root), k=5, seed=STUDY_SEED)


def _folded(spark: SparkSession, root: str) -> DataFrame:
    return sp.hash_folds(_episodes(spark, root), k=5, seed=STUDY_SEED)


def _training(spark: SparkSession, root: str) -> DataFrame:
    return _folded(spark, root).where(F.col("fold") != HOLDOUT_FOLD)


def group_holdout(spark: SparkSession, root: str) -> DataFrame:
    return sp.group_holdout(_training(spark, root), seed=STUDY_SEED + HOLDOUT_FOLD)


def oversample_minority(spark: SparkSession, root: str) -> DataFrame:
    return sp.oversample_plan(_training(spark, root), ratio=0.667, seed=STUDY_SEED)


def fold_balance(spark: SparkSession, root: str) -> DataFrame:
    return sp.fold_balance(_folded(spark, root), k=5, ratio=0.667)


HR_MEANS = ["hrv_3h_hr_mean", "hrv_6h_hr_mean"]


def _hr_means(spark: SparkSession, root: str) -> DataFrame:
    folds = _folded(spark, root).select(fx.ANCHOR_ID, "fold")
    return lookback_stats(spark, root).select(fx.ANCHOR_ID, *HR_MEANS).join(folds, fx.ANCHOR_ID)


def impute_median(spark: SparkSession, root: str, approximate: bool = False) -> DataFrame:
    df = _hr_means(spark, root)
    medians = pp.fit_medians(df.where(F.col("fold") != HOLDOUT_FOLD), HR_MEANS,
                             approximate=approximate)
    return pp.apply_medians(df, medians, HR_MEANS).select(fx.ANCHOR_ID, *HR_MEANS)


def approx_impute_median(spark: SparkSession, root: str) -> DataFrame:
    return impute_median(spark, root, approximate=True)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    df = _hr_means(spark, root)
    train = df.where(F.col("fold") != HOLDOUT_FOLD)
    filled = pp.apply_medians(df, pp.fit_medians(train, HR_MEANS), HR_MEANS)
    scaling = pp.fit_scaling_exact(filled.where(F.col("fold") != HOLDOUT_FOLD), HR_MEANS)
    out = pp.apply_scaling(filled, scaling, HR_MEANS, suffix="_z")
    return out.select(fx.ANCHOR_ID, *[c + "_z" for c in HR_MEANS])


def encode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    roster = read_table(spark, root, "roster").select("participant_id", "device_model")
    df = _folded(spark, root).join(roster.dropDuplicates(["participant_id"]), "participant_id",
                                   "left")
    levels = pp.fit_levels(df.where(F.col("fold") != HOLDOUT_FOLD), "device_model")
    return pp.one_hot_long(df, levels, "device_model", fx.ANCHOR_ID)


# ---------------------------------------------------------------------------
# Logistic models and inference on the core design
# ---------------------------------------------------------------------------

LOGIT_FEATURES = ["bed_hour", "is_weekend", "prev_latency_minutes", "latency_mean_3"]
LOGIT_GROUPS = {"bed_hour": "temporal", "is_weekend": "temporal",
                "prev_latency_minutes": "history", "latency_mean_3": "history"}
LABEL = "target_sleep_success_15"


def _core(spark: SparkSession, root: str) -> DataFrame:
    return fx.core_feature_matrix(_episodes(spark, root)).select(
        fx.ANCHOR_ID, "participant_id", LABEL, *LOGIT_FEATURES)


def logit_design(spark: SparkSession, root: str) -> DataFrame:
    """Core features median-filled and standardized over all valid episodes."""
    core = _core(spark, root)
    design = md.fit_design(core, LOGIT_FEATURES, standardize=True)
    return design.apply(core)


def _logit(spark: SparkSession, root: str):
    design = logit_design(spark, root).persist()
    fit, cov, ccov = inf.logit_summary(design, LOGIT_FEATURES, LABEL, "participant_id")
    return design, fit, cov, ccov


def logit_coefficients(spark: SparkSession, root: str) -> DataFrame:
    _, fit, cov, _ = _logit(spark, root)
    return inf.coefficient_table(spark, fit, cov, "model")


def cluster_robust_coefficients(spark: SparkSession, root: str) -> DataFrame:
    _, fit, _, ccov = _logit(spark, root)
    return inf.coefficient_table(spark, fit, ccov, "cluster")


def logit_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    design, fit, _, _ = _logit(spark, root)
    return inf.fit_statistics(spark, design, fit, LABEL)


def hosmer_lemeshow(spark: SparkSession, root: str) -> DataFrame:
    design, fit, _, _ = _logit(spark, root)
    return inf.hosmer_lemeshow(md.score_logistic(design, fit, "p"), LABEL, "p")


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    return inf.variance_inflation(spark, logit_design(spark, root), LOGIT_FEATURES)


def significant_effects(spark: SparkSession, root: str) -> DataFrame:
    design, fit, _, ccov = _logit(spark, root)
    coefs = inf.coefficient_table(spark, fit, ccov, "cluster")
    vif = inf.variance_inflation(spark, design, LOGIT_FEATURES)
    return inf.significant_effects(coefs, vif)


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    fit = md.fit_logistic(logit_design(spark, root), LOGIT_FEATURES, LABEL, l2=1.0)
    return spark.createDataFrame(fit.as_rows(), "feature string, coefficient double")


def _fold_fits(spark: SparkSession, root: str, folds) -> tuple[st.Design, list[st.Fit]]:
    """A logistic model for each fold, fitted on the rows outside it; all share their passes."""
    core = sp.hash_folds(_core(spark, root), k=5, seed=STUDY_SEED)
    design = st.prepare(st.study_rows(core, LOGIT_FEATURES, seed=STUDY_SEED).checkpoint(), LOGIT_FEATURES, [st.Part(f) for f in folds])
    fits = [st.Fit(p, list(range(len(LOGIT_FEATURES)))) for p in range(len(design.parts))]
    st.fit_logistics(design, fits)
    return design, fits


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    return st.score(*_fold_fits(spark, root, [HOLDOUT_FOLD])).select(F.col("key").alias(fx.ANCHOR_ID), F.col("p").alias("p_success"))


def mean_fold_importance(spark: SparkSession, root: str) -> DataFrame:
    core = sp.hash_folds(_core(spark, root), k=5, seed=STUDY_SEED)
    # The folds present are at most five numbers.
    folds = sorted(r.fold for r in core.select("fold").distinct().collect())
    _, fits = _fold_fits(spark, root, folds)
    rows = [(feature, fold, float(v)) for fold, fit in zip(folds, fits, strict=True) for feature, v in zip(LOGIT_FEATURES, fit.importances(), strict=True)]
    imps = spark.createDataFrame(rows, "feature string, fold int, importance double")
    return imps.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                       F.count(F.lit(1)).cast("int").alias("models"))


def group_importance(spark: SparkSession, root: str) -> DataFrame:
    coefs = fit_logistic(spark, root).where(F.col("feature") != md.INTERCEPT)
    groups = spark.createDataFrame(list(LOGIT_GROUPS.items()), "feature string, feature_group string")
    return imp.group_importance(coefs.select("feature", F.abs("coefficient").alias("importance")),
                                groups)
