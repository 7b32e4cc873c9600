"""The study jobs: ablations, imbalance sensitivity, model comparisons, tuning and reports.

Each job reads the raw tables under a root folder, builds the point-in-time
feature matrix once, assigns stratified grouped folds and runs its
experiments through :func:`anchorwise.plans.experiments.run_study`.  Outputs
are written under a fresh folder in the session's checkpoint directory.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anchorwise.operators import catalog as cat
from anchorwise.operators.common import attach_row
from anchorwise.operators import episodes as ep
from anchorwise.operators import features as fx
from anchorwise.operators import metrics as mt
from anchorwise.operators import stacked as st
from anchorwise.operators import selection as sl
from anchorwise.operators import splits as sp
from anchorwise.plans.experiments import EXPERIMENT_KEYS, MODELS, Experiment, StudyResult, run_study, with_settings
from anchorwise.session import new_work_dir
from anchorwise.sources.tables import load_tables, write_json, write_table

LABEL = "target_sleep_success_15"
SEED = 42
FOLDS = 5

CORE_GROUPS = ["temporal", "sleep_history"]
ALL_GROUPS = cat.GROUP_ORDER
# Nested feature sets of the incremental ablation, by feature group.
INCREMENTAL_SETS = {
    "temporal_only": ["temporal"],
    "temporal_sleep_history": CORE_GROUPS,
    "temporal_sleep_daily": [*CORE_GROUPS, "daily"],
    "temporal_sleep_hrv": [*CORE_GROUPS, "hrv"],
    "temporal_sleep_pedometer": [*CORE_GROUPS, "pedometer"],
    "temporal_sleep_ema": [*CORE_GROUPS, "ema"],
    "temporal_sleep_hrv_pedometer": [*CORE_GROUPS, "hrv", "pedometer"],
    "full_clean_multimodal": ALL_GROUPS,
}
STANDALONE_SETS = {**{f"{g}_only": [g] for g in ALL_GROUPS},
                   "temporal_previous_sleep_history": CORE_GROUPS,
                   "full_clean_multimodal": ALL_GROUPS}
LADDER_MODELS = ["logistic_regression", "random_forest", "boosting_long"]
BENCHMARK_MODELS = list(MODELS)
CHAMPION = "random_forest|core_behavioral"


class StudyData:
    """The feature matrix with folds, its catalog and per-feature missing rates."""

    def __init__(self, spark: SparkSession, root: str, folds: int = FOLDS, seed: int = SEED):
        tables = load_tables(spark, root)
        episodes = ep.build_episode_table(tables["sleep_episodes"])
        matrix, catalog = cat.build_feature_matrix(tables, episodes)
        stats = fx.lookback_stats(episodes, fx.clean_readings(tables["hrv_readings"]))
        flags = fx.missing_indicators(stats)
        matrix = matrix.join(flags, fx.ANCHOR_ID, "left")
        assign = sp.stratified_group_folds(episodes, k=folds, seed=seed).select(
            "participant_id", "fold")
        self.spark = spark
        # Write the matrix once and read it back: every experiment then plans
        # against a Parquet scan instead of the whole feature lineage.
        self.work_dir = new_work_dir(spark, "study")
        write_table(matrix.join(assign, "participant_id"), f"{self.work_dir}/matrix")
        self.matrix = spark.read.parquet(f"{self.work_dir}/matrix").persist()
        self.catalog_rows = cat.catalog_rows(cat.feature_blocks(tables, episodes))
        self.catalog = cat.catalog_frame(spark, self.catalog_rows)
        self.flags = [c for c in flags.columns if c != fx.ANCHOR_ID]
        self.tables = tables

    def features_of(self, groups) -> list[str]:
        return [n for _, n, g, allowed in self.catalog_rows if allowed and g in groups]

    def missing_rates(self) -> DataFrame:
        return cat.missingness_profile(self.matrix, self.catalog.where(F.col("is_allowed")))


def _experiments(sets: dict, data: StudyData, model: str = "logistic_regression",
                 strategy: str = "oversample", ratio: float = 0.667) -> list[Experiment]:
    return [Experiment(name, tuple(data.features_of(groups)), model, strategy, ratio)
            for name, groups in sets.items()]


def _set_profile(data: StudyData, sets: dict) -> DataFrame:
    """Feature count and mean missing rate (0 for an empty set) of each feature set."""
    rates = data.missing_rates()
    rows = [(name, f) for name, groups in sets.items() for f in data.features_of(groups)]
    members = data.spark.createDataFrame(rows, "feature_set string, feature_name string")
    prof = members.join(rates, "feature_name", "left").groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("feature_count"),
        F.coalesce(F.avg("missing_rate"), F.lit(0.0)).alias("missingness"))
    return prof


def _ablation(data: StudyData, sets: dict, out_dir: str) -> DataFrame:
    """Pooled out-of-fold metrics, size and missing rate of each feature set."""
    res = run_study(data.matrix, _experiments(sets, data), out_dir)
    return res.summary.join(_set_profile(data, sets), "feature_set", "left")


def _ranked_sets(table: DataFrame) -> DataFrame:
    """Feature sets by slow AP, slow F1, Brier score, missing rate and a quarter of their size."""
    ranked = sl.composite_rank(table, "feature_set", sl.FEATURE_SET_RECIPE,
                               score="selection_score", position="selection_rank")
    return ranked.withColumn("is_selected", F.col("selection_rank") == 1)


def incremental_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Logistic out-of-fold results of eight nested feature sets, ranked to pick one."""
    return _ranked_sets(_ablation(StudyData(spark, root), INCREMENTAL_SETS, new_work_dir(spark, "incremental")))


def standalone_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Single groups, core and all by slow AP, then slow F1, stacked with the incremental results.

    All feature sets are one study, so its fits share their passes.
    """
    table = _ablation(StudyData(spark, root), INCREMENTAL_SETS | STANDALONE_SETS, new_work_dir(spark, "standalone"))
    order = Window.orderBy(F.col("ap_slow").desc_nulls_last(), F.col("f1_slow_tuned").desc_nulls_last(), "feature_set")  # a row a feature set
    standalone = table.where(F.col("feature_set").isin(*STANDALONE_SETS)).withColumn("position", F.row_number().over(order).cast("int"))
    return sl.stack_results({"standalone": standalone, "incremental": _ranked_sets(table.where(F.col("feature_set").isin(*INCREMENTAL_SETS)))})


def imbalance_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Three models on the core features without resampling, oversampled to 40%
    and 50% of rows (ratios 0.667 and 1.0) and with balanced class weights."""
    data = StudyData(spark, root)
    feats = tuple(data.features_of(CORE_GROUPS))
    exps = []
    for model in LADDER_MODELS:
        exps += [Experiment("core_none", feats, model, "none"),
                 Experiment("core_oversample_40", feats, model, "oversample", 0.667),
                 Experiment("core_oversample_50", feats, model, "oversample", 1.0),
                 Experiment("core_balanced", feats, model, "balanced")]
    res = run_study(data.matrix, exps, new_work_dir(spark, "imbalance"))
    return res.summary


def _comparison(spark: SparkSession, root: str, models, label: str, enhanced: bool = True):
    data = StudyData(spark, root)
    core = tuple(data.features_of(CORE_GROUPS))
    sets = {"core_behavioral": core}
    if enhanced:
        hrv = select_hrv_columns(data)
        sets["hrv_enhanced"] = core + tuple(hrv) + tuple(
            f for f in data.flags if f == "has_hrv_3h" or f == "has_hrv_6h"
            or any(f == h + "_missing" for h in hrv))
    exps = [Experiment(name, feats, m) for m in models for name, feats in sets.items()]
    res = run_study(data.matrix, exps, new_work_dir(spark, label), tolerate_failures=True)
    params = spark.createDataFrame(
        [(m, json.dumps(MODELS[m][1], sort_keys=True)) for m in models],
        "model_name string, parameters string")
    table = (res.status.join(res.summary, EXPERIMENT_KEYS, "left").join(params, "model_name", "left"))
    return table, data, res


def select_hrv_columns(data: StudyData) -> list[str]:
    """Coverage-gated HRV columns (a one-row decision, read once)."""
    stats = fx.lookback_stats(ep.build_episode_table(data.tables["sleep_episodes"]),
                              fx.clean_readings(data.tables["hrv_readings"]))
    chosen = fx.select_by_coverage(stats).orderBy("position").collect()
    return [r.feature_name for r in chosen]


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The three-model ladder on core and HRV-enhanced features, with status."""
    table, _, _ = _comparison(spark, root, LADDER_MODELS, "comparison")
    return table


def hrv_enhanced_study(spark: SparkSession, root: str) -> DataFrame:
    """Core versus HRV-enhanced features for three models, with the paired
    recommendation (the forest guards calibration)."""
    table, _, _ = _comparison(spark, root, LADDER_MODELS, "hrv-study")
    rec = sl.compare_feature_sets(table.where(F.col("status") == "ok"), "model_name", "feature_set",
                                  "core_behavioral", "hrv_enhanced", guard_model="random_forest")
    return rec


def model_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every model family on both feature sets, ranked, with the champion decision."""
    table, _, _ = _comparison(spark, root, BENCHMARK_MODELS, "benchmark")
    ok = table.where(F.col("status") == "ok").withColumn(
        "experiment", F.concat_ws("|", "model_name", "feature_set"))
    ranked = sl.composite_rank(ok, "experiment", sl.BENCHMARK_RECIPE)
    known = F.col("model_name").isin(*LADDER_MODELS) & (F.col("experiment") != CHAMPION)  # only new models challenge it
    decision = sl.champion_challenger(ok.where(~known), "experiment", CHAMPION)
    return attach_row(ranked, decision.select("recommended", "replaced"))


# ---------------------------------------------------------------------------
# Nested forest search
# ---------------------------------------------------------------------------

FOREST_GRID = {
    "trees": [300, 500, 800],
    "depth": [3, 5, 8, 12, 30],
    "leaf": [3, 5, 10, 20],
    "split": [5, 10, 20],
    "features": ["sqrt", "log2", 0.5, "all"],
    "impurity": ["gini", "entropy"],
}


def forest_candidates(n: int = 18, seed: int = SEED) -> list[dict]:
    """``n`` settings drawn without replacement from the grid, by a seeded hash of their place."""
    grid = [dict(zip(FOREST_GRID, values, strict=True)) for values in itertools.product(*FOREST_GRID.values())]
    order = sorted(range(len(grid)), key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).digest())
    return [grid[i] for i in order[:n]]


def _inner_scores(rows: DataFrame, features: list[str], settings: list[dict], outer: int, inner_folds: int) -> DataFrame:
    """Metrics of each candidate on inner folds of one outer fold's training side: candidate_id and their means."""
    inner = sp.hash_folds(rows.where(F.col("fold") != outer), k=inner_folds, seed=100 + outer, entity="entity")
    design = st.prepare(inner.checkpoint(), features, [st.Part(f) for f in range(1, inner_folds + 1)])
    fits = [st.Fit(p, list(range(len(features))), "forest", {**own, "most_bins": 64}, seed=1000 + 100 * outer + c)
            for c, own in enumerate(settings) for p in range(inner_folds)]
    st.fit_blocks(design, fits)
    scores = st.score(design, fits).withColumn("candidate_id", (F.floor(F.col("fit") / inner_folds) + 1).cast("int")).checkpoint()
    by = ["candidate_id", "fold"]
    best = mt.choose_threshold(mt.threshold_curve(scores, "label", "p", by, keep_key=True), by)
    tuned = scores.join(F.broadcast(best), by).withColumn("decision", (F.col("p") >= F.col("threshold")).cast("int"))
    parts = [mt.average_precision(scores, "label", "p", by).where(F.col("class") == "slow").select(*by, F.col("average_precision").alias("ap")),
             mt.decision_metrics(tuned, "label", "decision", by).select(*by, "f1_slow"),
             mt.probability_losses(scores, "label", "p", by).select(*by, "brier")]
    return parts[0].join(parts[1], by, "full").join(parts[2], by, "full").groupBy("candidate_id").agg(
        F.avg("ap").alias("mean_inner_ap_slow"), F.avg("f1_slow").alias("mean_inner_f1_slow"), F.avg("brier").alias("mean_inner_brier")).withColumn("outer_fold", F.lit(outer))


def tune_forest(data: StudyData, candidates: int = 18, inner_folds: int = 2) -> tuple[DataFrame, StudyResult]:
    """Every candidate's inner scores, and the out-of-fold results of each fold's winner beside the usual forest.

    A fold's winner has the greatest mean slow AP, then slow F1, then the least Brier score.
    """
    features, settings = data.features_of(CORE_GROUPS), forest_candidates(candidates)
    rows = st.study_rows(data.matrix, features).checkpoint()
    folds = sorted(r[0] for r in rows.select("fold").distinct().collect())  # a handful of numbers
    with ThreadPoolExecutor(len(folds)) as pool:
        tried = reduce(DataFrame.unionByName, pool.map(lambda f: _inner_scores(rows, features, settings, f, inner_folds), folds))
    best = Window.partitionBy("outer_fold").orderBy(
        F.col("mean_inner_ap_slow").desc_nulls_last(), F.col("mean_inner_f1_slow").desc_nulls_last(), F.col("mean_inner_brier").asc_nulls_last(), "candidate_id")
    named = data.spark.createDataFrame([(i + 1, json.dumps(s, sort_keys=True)) for i, s in enumerate(settings)], "candidate_id int, parameters string")
    tried = tried.join(F.broadcast(named), "candidate_id").withColumn("rank", F.row_number().over(best).cast("int")).checkpoint()
    winners = {r["outer_fold"]: json.loads(r["parameters"]) for r in tried.where("rank = 1").collect()}
    usual = Experiment("core_behavioral", tuple(features), "random_forest")
    tuned = with_settings(Experiment("core_behavioral_tuned", tuple(features), "random_forest"), winners)
    return tried, run_study(data.matrix, [usual, tuned], new_work_dir(data.spark, "tuned-forest"))


def nested_search(spark: SparkSession, root: str, candidates: int = 18, inner_folds: int = 2) -> DataFrame:
    """Forest settings by outer fold: inner scores and rank, and how each fold's winner did on that fold.

    ``outer_ap_slow``, ``outer_brier`` and ``outer_rows`` are of the winner's predictions, which
    are written with all other outputs of the study.
    """
    tried, study = tune_forest(StudyData(spark, root), candidates, inner_folds)
    own = study.predictions.where("feature_set = 'core_behavioral_tuned'")
    ap = mt.average_precision(own, LABEL, "p_success", ["fold"]).where(F.col("class") == "slow").select(F.col("fold").alias("outer_fold"), F.col("average_precision").alias("outer_ap_slow"))
    losses = mt.probability_losses(own, LABEL, "p_success", ["fold"]).select(F.col("fold").alias("outer_fold"), F.col("brier").alias("outer_brier"), F.col("rows").alias("outer_rows"))
    outer = losses.join(ap, "outer_fold", "left").withColumn("rank", F.lit(1))
    return tried.join(F.broadcast(outer), ["outer_fold", "rank"], "left").select(
        "outer_fold", "candidate_id", "parameters", "mean_inner_ap_slow", "mean_inner_f1_slow", "mean_inner_brier", "rank",
        (F.col("rank") == 1).alias("is_selected"), "outer_ap_slow", "outer_brier", "outer_rows")


def _melted(df: DataFrame, table: str, name: str, columns: list[str]) -> DataFrame:
    """(table, feature, statistic, value) rows of the numeric columns; ``name`` becomes feature."""
    values = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.lit(table).alias("table"), F.col(name).cast("string").alias("feature"), F.explode(values).alias("s")).select("table", "feature", "s.*")


def forest_diagnostics(data: StudyData, candidates: int = 18) -> DataFrame:
    """The nested search's scores by fold and candidate, and whether its winners replace the usual forest."""
    tried, study = tune_forest(data, candidates)
    named = tried.withColumn("name", F.concat_ws("|", "outer_fold", "candidate_id", "parameters"))
    search = _melted(named, "forest_search", "name", ["mean_inner_ap_slow", "mean_inner_f1_slow", "mean_inner_brier", "rank"])
    gate = sl.tuning_gate(study.summary, "feature_set", "core_behavioral", "core_behavioral_tuned")
    return search.unionByName(_melted(gate.withColumn("name", F.lit("random_forest")), "forest_replacement", "name", gate.columns))


def model_diagnostics(spark: SparkSession, root: str, candidates: int = 18) -> DataFrame:
    """Logit inference, the nested forest search and its replacement gate, as (table, feature, statistic, value) rows."""
    from anchorwise.plans import jobs
    coefs = jobs.logit_coefficients(spark, root).unionByName(
        jobs.cluster_robust_coefficients(spark, root))
    long = coefs.select(F.concat(F.lit("coefficients_"), F.col("standard_error_type")).alias("table"),
                        "feature", F.explode(F.array(*[
                            F.struct(F.lit(c).alias("statistic"), F.col(c).alias("value"))
                            for c in ["coefficient", "standard_error", "z_value", "p_value",
                                      "odds_ratio"]])).alias("s")).select("table", "feature", "s.*")
    vif = jobs.variance_inflation(spark, root).select(F.lit("vif").alias("table"), "feature",
                                                      F.lit("vif").alias("statistic"),
                                                      F.col("vif").alias("value"))
    stats = jobs.logit_fit_statistics(spark, root)
    fit_long = stats.select(F.lit("fit").alias("table"), F.lit(None).cast("string").alias("feature"),
                            F.explode(F.array(*[F.struct(F.lit(c).alias("statistic"),
                                                         F.col(c).cast("double").alias("value"))
                                                for c in ["n", "log_likelihood", "null_log_likelihood",
                                                          "lr_statistic", "lr_p_value", "mcfadden_r2",
                                                          "aic", "bic"]])).alias("s")).select(
        "table", "feature", "s.*")
    return long.unionByName(vif).unionByName(fit_long).unionByName(forest_diagnostics(StudyData(spark, root), candidates))


def together(*steps: Callable[[], Any]) -> list:
    """Results of steps that don't need each other; while one waits for its last tasks, the others use the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def _importances(data: StudyData, features: list[str]) -> list[tuple[str, str, float]]:
    """Model, feature and importance, of the ladder's models fitted on all rows."""
    design = st.prepare(st.study_rows(data.matrix, features).checkpoint(), features, [st.Part(0, ratio=0.667)])  # no row is in fold 0
    fits = [st.Fit(0, list(range(len(features))), *MODELS[m]) for m in LADDER_MODELS]
    st.fit_logistics(design, fits[:1])
    st.fit_blocks(design, fits[1:])
    return [(m, f, float(v)) for m, fit in zip(LADDER_MODELS, fits, strict=True) if fit.models for f, v in zip(features, fit.importances(), strict=True)]


def sleep_onset_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The full analysis, as item rows: prevalence, a leakage audit, the feature sets and the
    chosen one, the models on it, what they rest on, and a recommendation.

    All tables behind the items are written under a fresh folder of the checkpoint root.
    """
    data, out = StudyData(spark, root), new_work_dir(spark, "analysis")
    episodes = ep.build_episode_table(data.tables["sleep_episodes"])
    sourced, catalog = cat.build_feature_matrix(data.tables, episodes, keep_source=True)
    together(lambda: write_table(cat.leakage_audit(sourced, catalog), f"{out}/leakage_audit"),
             lambda: write_table(_ranked_sets(_ablation(data, INCREMENTAL_SETS, f"{out}/ablation")), f"{out}/feature_sets"))
    winner = spark.read.parquet(f"{out}/feature_sets").where("is_selected").first()["feature_set"]
    feats = data.features_of(INCREMENTAL_SETS[winner])
    weights, ladder = together(
        lambda: _importances(data, feats),
        lambda: run_study(data.matrix, [Experiment(winner, tuple(feats), m) for m in LADDER_MODELS], f"{out}/ladder", tolerate_failures=True))
    write_table(sl.composite_rank(ladder.summary, "model_name", sl.FINAL_MODEL_RECIPE), f"{out}/models")
    models = spark.read.parquet(f"{out}/models")

    write_table(spark.createDataFrame(weights, "model_name string, feature_name string, importance double"), f"{out}/importances")
    top = spark.read.parquet(f"{out}/importances").groupBy("model_name").agg(F.max_by("feature_name", "importance").alias("value"))

    def item(df: DataFrame, name, value) -> DataFrame:
        return df.select((F.lit(name) if isinstance(name, str) else name).alias("item"), value.cast("string").alias("value"))

    base = sl.compare_to_baseline(ladder.summary, "model_name", "logistic_regression", ["ap_slow", "ap_success", "f1_slow_tuned"])
    audit = spark.read.parquet(f"{out}/leakage_audit").where("is_allowed")
    items = sl.summary_items([
        item(ep.threshold_prevalence(ep.valid_episodes(data.tables["sleep_episodes"])), F.concat(F.lit("slow_rate_"), F.col("cutoff_minutes").cast("string")), F.round("slow_rate", 6)),
        item(audit.agg(F.count_if(F.col("future_rows") > 0).alias("n")), "leaking_features", F.col("n")),
        item(spark.read.parquet(f"{out}/feature_sets").where("is_selected"), "selected_feature_set", F.col("feature_set")),
        item(models.where("position = 1"), "recommended_model", F.col("model_name")),
        item(base, F.concat(F.lit("beats_logistic_"), F.col("model_name")), F.col("improves")),
        item(top, F.concat(F.lit("top_feature_"), F.col("model_name")), F.col("value")),
    ])
    write_json(items.coalesce(1), f"{out}/summary")
    return spark.read.schema(items.schema).json(f"{out}/summary")


# ---------------------------------------------------------------------------
# Out-of-fold predictions and single-model fits on the core logistic design
# ---------------------------------------------------------------------------

def _core_folded(spark: SparkSession, root: str) -> DataFrame:
    """Core logistic design (raw, unfilled) with hashed participant folds."""
    from anchorwise.plans import jobs
    return sp.hash_folds(jobs._core(spark, root), k=FOLDS, seed=SEED)


def out_of_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold grouped out-of-fold logistic scores, threshold tuned per fold.

    Per fold the training side is split by grouped holdout, the fit part is
    oversampled (as copy weights) and fitted, the threshold of best balanced
    accuracy is chosen on the validation participants, and the model refitted
    on the whole oversampled training side scores the held-out fold.
    Predictions, thresholds, curves and fold balance are written under a
    fresh folder of the checkpoint root.
    """
    from anchorwise.plans import jobs
    matrix = _core_folded(spark, root)
    exp = Experiment("core_logit", tuple(jobs.LOGIT_FEATURES))
    res = run_study(matrix, [exp], new_work_dir(spark, "oof"), seed=SEED)
    return res.predictions.select(
        F.col("episode_id").cast("bigint"), "participant_id", F.col("fold").cast("int"),
        "p_success", "p_slow", F.col("predicted_success_default").cast("int"),
        F.col("predicted_success_tuned").cast("int"), "threshold")
