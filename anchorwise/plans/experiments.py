"""Grouped out-of-fold studies: many experiments over one table of rows.

An experiment is a feature list, a model family and a way to treat the rare class.  For each
fold a model is fitted without the fold's entities and without some that are kept for
validation; the latter choose the decision threshold.  The model is then fitted on the whole
training side and scores the fold.  All logistic fits of a study share their passes over the
data; the other families learn in tasks of their own (see :mod:`anchorwise.operators.stacked`).

Every experiment's scores are written as soon as they are there.  A study that is run again
with the same output folder reads them back and goes on with what is missing.  Each run writes
to a folder of its own below that one, and nothing is overwritten.
"""

from __future__ import annotations

import re
import traceback
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwise.operators import metrics as mt
from anchorwise.operators import splits as sp
from anchorwise.operators import stacked as st
from anchorwise.sources.tables import write_table

LABEL = "target_sleep_success_15"
ENTITY = "participant_id"
KEY = "episode_id"
EXPERIMENT_KEYS = ["feature_set", "model_name", "strategy"]

# Model families and their settings.
MODELS = {
    "logistic_regression": ("logistic", {}),
    "random_forest": ("forest", {"trees": 300, "depth": 5, "leaf": 5, "features": "sqrt"}),
    "randomized_trees": ("forest", {"trees": 500, "depth": 8, "leaf": 5, "features": "sqrt", "bootstrap": False, "random_cuts": True}),
    "boosting_shallow": ("boosted", {"rounds": 250, "depth": 2, "rate": 0.05, "rows": 0.8}),
    "boosting_histogram": ("boosted", {"rounds": 350, "depth": 4, "rate": 0.05, "leaf": 20}),
    "boosting_sampled": ("boosted", {"rounds": 350, "depth": 3, "rate": 0.05, "rows": 0.8, "features": 0.8}),
    "boosting_deep": ("boosted", {"rounds": 350, "depth": 5, "rate": 0.05, "rows": 0.8, "features": 0.8, "leaf": 20}),
    "boosting_long": ("boosted", {"rounds": 700, "depth": 4, "rate": 0.04, "l2": 3.0}),
    "additive_model": ("boosted", {"rounds": 200, "depth": 1, "rate": 0.03, "each_column": True}),
    "perceptron": ("perceptron", {"hidden": 32, "passes": 500}),
    "kernel_svm": ("kernel_machine", {"cost": 1.0}),
}


@dataclass(frozen=True)
class Experiment:
    """One cell of a study.

    ``strategy`` is ``"oversample"`` (the rare class counts ``ratio`` times the other),
    ``"none"`` or ``"balanced"`` (both classes weigh the same).  ``settings`` replace those of
    the model in :data:`MODELS`, for all folds or, as (fold, settings) pairs in ``by_fold``, for one.
    """
    feature_set: str
    features: tuple[str, ...]
    model_name: str = "logistic_regression"
    strategy: str = "oversample"
    ratio: float = 0.667
    by_fold: tuple[tuple[int, tuple], ...] = ()

    @property
    def cell(self) -> str:
        return re.sub(r"\W+", "_", "-".join((self.feature_set, self.model_name, self.strategy)))


@dataclass
class StudyResult:
    predictions: DataFrame
    thresholds: DataFrame
    curves: DataFrame
    balance: DataFrame
    status: DataFrame
    summary: DataFrame


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that a finished job has written, else nothing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _fits(exp: Experiment, parts: list[st.Part], features: list[str], seed: int) -> list[st.Fit]:
    family, params = MODELS[exp.model_name]
    ratio = exp.ratio if exp.strategy == "oversample" else None
    own = {fold: dict(settings) for fold, settings in exp.by_fold}
    return [st.Fit(p, [features.index(f) for f in exp.features], family, {**params, **own.get(part.fold, {})}, exp.strategy == "balanced", seed + part.fold)
            for p, part in enumerate(parts) if part.ratio == ratio]


def run_study(matrix: DataFrame, experiments: Sequence[Experiment], out_dir: str, *, fold_col: str = "fold", seed: int = 42,
              workers: int = 4, tolerate_failures: bool = False) -> StudyResult:
    """Run all experiments on the folds of ``matrix``, write what they give and summarize it.

    ``matrix`` has one row an episode: key, entity, label, fold and all features.  Predictions,
    thresholds, threshold curves, fold balance, status and summary are written under
    ``out_dir``, a fresh folder or that of a study to go on with.  An experiment whose fit fails has that in its status, with the whole reason;
    without ``tolerate_failures`` it ends the study, and what is done stays for the next run.
    """
    spark, study, out_dir = matrix.sparkSession, out_dir, f"{out_dir}/run-{uuid.uuid4().hex[:12]}"
    features = list(dict.fromkeys(f for e in experiments for f in e.features))
    write_table(matrix.select(KEY, ENTITY, LABEL, fold_col, *features), f"{out_dir}/matrix")
    matrix = spark.read.parquet(f"{out_dir}/matrix")
    folds = sorted(r[0] for r in matrix.select(fold_col).distinct().collect())  # a handful of numbers
    write_table(st.study_rows(matrix, features, folds=folds, seed=seed, fold=fold_col), f"{out_dir}/rows")
    ratios = dict.fromkeys(e.ratio if e.strategy == "oversample" else None for e in experiments)
    design = st.prepare(spark.read.parquet(f"{out_dir}/rows").persist(), features, [st.Part(f, inner, r) for r in ratios for f in folds for inner in (True, False)])

    done = {e: there.first()["path"] for e in experiments if (there := read_if_there(spark, f"{study}/done/{e.cell}"))}
    fits = {e: _fits(e, design.parts, features, seed) for e in experiments if e not in done}
    linear = [fit for own in fits.values() for fit in own if fit.family == "logistic"]
    if linear:
        st.fit_logistics(design, linear)

    def finish(exp: Experiment) -> str | None:
        """Fit and score one experiment; its failure, if any."""
        own = fits[exp]
        try:
            if own[0].family != "logistic":
                st.fit_blocks(design, own)
            if reasons := [fit.reason for fit in own if not fit.models]:
                return reasons[0]
            inner = F.element_at(F.array(*[F.lit(design.parts[fit.part].inner) for fit in own]), F.col("fit") + 1)
            scores = st.score(design, own).select(
                *[F.lit(getattr(exp, k)).alias(k) for k in EXPERIMENT_KEYS], inner.alias("inner"), F.col("fold"),
                F.col("key").alias(KEY), F.col("entity").alias(ENTITY), F.col("label").alias(LABEL), F.col("p").alias("p_success"))
            done[exp] = f"{out_dir}/scores/{exp.cell}"
            write_table(scores, done[exp])
            spark.createDataFrame([(done[exp],)], "path string").coalesce(1).write.mode("append").parquet(f"{study}/done/{exp.cell}")
        except Exception:
            return traceback.format_exc()
        return None

    with ThreadPoolExecutor(max_workers=workers) as pool:
        failures = dict(zip(fits, pool.map(finish, fits), strict=True))
    design.rows.unpersist()
    notes = {e: next((fit.reason for fit in own if fit.reason), None) for e, own in fits.items()}
    status = [(*[getattr(e, k) for k in EXPERIMENT_KEYS], "failed" if failures.get(e) else "ok", failures.get(e) or notes.get(e)) for e in experiments]
    write_table(spark.createDataFrame(status, ", ".join(f"{k} string" for k in EXPERIMENT_KEYS) + ", status string, reason string"), f"{out_dir}/status")
    failed = [e for e in experiments if failures.get(e)]
    if failed and (not tolerate_failures or len(failed) == len(experiments)):
        raise RuntimeError(f"{failed[0].cell} failed: {failures[failed[0]]}")

    scores = reduce(DataFrame.unionByName, [spark.read.parquet(done[e]) for e in experiments if e not in failed])
    by = [*EXPERIMENT_KEYS, "fold"]
    write_table(mt.threshold_curve(scores.where("inner"), LABEL, "p_success", by, keep_key=True), f"{out_dir}/curves")
    curves = spark.read.parquet(f"{out_dir}/curves")
    write_table(mt.choose_threshold(curves, by), f"{out_dir}/thresholds")
    thresholds = spark.read.parquet(f"{out_dir}/thresholds")
    p = F.col("p_success")
    tuned = scores.where("not inner").join(F.broadcast(thresholds.select(*by, "threshold")), by, "left")  # one row a fold
    write_table(tuned.select(*by, KEY, ENTITY, LABEL, "p_success", (1 - p).alias("p_slow"), (p >= 0.5).cast("int").alias("predicted_success_default"),
                             (p >= F.col("threshold")).cast("int").alias("predicted_success_tuned"), "threshold"), f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    write_table(sp.fold_balance(matrix, fold=fold_col, k=max(folds), entity=ENTITY, label=LABEL), f"{out_dir}/fold_balance")
    write_table(mt.prediction_summary(predictions, thresholds, by=EXPERIMENT_KEYS, score="p_success"), f"{out_dir}/summary")
    return StudyResult(predictions, thresholds, curves.drop("_ba_key"), *(spark.read.parquet(f"{out_dir}/{t}") for t in ("fold_balance", "status", "summary")))


def with_settings(exp: Experiment, settings: dict[int, dict]) -> Experiment:
    """``exp`` with own settings for some folds."""
    return replace(exp, by_fold=tuple((fold, tuple(sorted(own.items()))) for fold, own in sorted(settings.items())))
