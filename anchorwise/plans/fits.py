"""Single-model jobs on the core behavioural features of the episode table.

Each ``fit_*`` job fits one model family (or each preset of one) on the
episodes outside hashed fold 1 and scores the fold-1 episodes, so the output
is held-out probabilities that can be evaluated with the metric operators.
:func:`feature_importance` refits on every oversampled row and credits the
importance of encoded columns back to the feature they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwise.operators import episodes as ep
from anchorwise.operators import features as fx
from anchorwise.operators import importance as imp
from anchorwise.operators import preprocess as pp
from anchorwise.operators import splits as sp
from anchorwise.operators import stacked as st
from anchorwise.plans.experiments import MODELS
from anchorwise.sources.tables import read_table

LABEL = "target_sleep_success_15"
SEED = 42
HOLDOUT_FOLD = 1
# Core inputs: timing and sleep history (weekday is used one-hot encoded).
CORE_INPUTS = [c for c in fx.CALENDAR_COLUMNS if c != "weekday"] + fx.LAG_COLUMNS + fx.ROLLING_COLUMNS
BOOSTED_PRESETS = [name for name in MODELS if name.startswith("boosting_")]
WEEKDAYS = list(range(1, 8))


def core_design(spark: SparkSession, root: str) -> DataFrame:
    """Core feature matrix with hashed participant folds and weekday indicators."""
    episodes = ep.build_episode_table(read_table(spark, root, "sleep_episodes"))
    core = sp.hash_folds(fx.core_feature_matrix(episodes), k=5, seed=SEED)
    return pp.one_hot_wide(core, WEEKDAYS, 1, "weekday", "weekday_")


def design_columns() -> list[str]:
    return CORE_INPUTS + [f"weekday_{d}" for d in WEEKDAYS]


def fitted(spark: SparkSession, root: str, families, part: st.Part) -> tuple[st.Design, dict[str, st.Fit]]:
    """The named models of one part of the core design, all fitted at once.

    A model that can't be fitted is an error with the whole reason.
    """
    columns = design_columns()
    design = st.prepare(st.study_rows(core_design(spark, root), columns, seed=SEED).checkpoint(), columns, [part])
    fits = {name: st.Fit(0, list(range(len(columns))), *MODELS[name], seed=SEED) for name in families}
    for fit_all, linear in ((st.fit_logistics, True), (st.fit_blocks, False)):
        if some := [f for f in fits.values() if (f.family == "logistic") == linear]:
            fit_all(design, some)
    if bad := {name: f.reason for name, f in fits.items() if not f.models}:
        raise RuntimeError(f"no model: {bad}")
    return design, fits


def held_out_scores(spark: SparkSession, root: str, families) -> DataFrame:
    """Fit each family outside fold 1 and score fold 1: episode_id, model_name, p_success."""
    design, fits = fitted(spark, root, families, st.Part(HOLDOUT_FOLD))
    names = F.element_at(F.array(*[F.lit(name) for name in fits]), F.col("fit") + 1)
    return st.score(design, list(fits.values())).select(F.col("key").alias(fx.ANCHOR_ID), names.alias("model_name"), F.col("p").alias("p_success"))


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return held_out_scores(spark, root, ["random_forest"])


def fit_randomized_trees(spark: SparkSession, root: str) -> DataFrame:
    return held_out_scores(spark, root, ["randomized_trees"])


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return held_out_scores(spark, root, BOOSTED_PRESETS)


def fit_additive_model(spark: SparkSession, root: str) -> DataFrame:
    return held_out_scores(spark, root, ["additive_model"])


def fit_mlp(spark: SparkSession, root: str) -> DataFrame:
    return held_out_scores(spark, root, ["perceptron"])


def fit_kernel_svm(spark: SparkSession, root: str) -> DataFrame:
    return held_out_scores(spark, root, ["kernel_svm"])


def feature_importance(spark: SparkSession, root: str,
                       families=("logistic_regression", "random_forest", "boosting_long")) -> DataFrame:
    """Refit on all rows (the rare class repeated to 0.667 of the other) and sum
    each encoded column's importance to its source."""
    _, fits = fitted(spark, root, families, st.Part(0, ratio=0.667))  # no row is in fold 0
    rows = [(name, column, float(v)) for name, fit in fits.items() for column, v in zip(design_columns(), fit.importances(), strict=True)]
    importances = spark.createDataFrame(rows, "model string, column string, importance double")
    lineage = spark.createDataFrame([(f"weekday_{d}", "weekday") for d in WEEKDAYS],
                                    "column string, source_feature string")
    return imp.source_importance(importances, lineage)
