"""Selecting and reporting over comparison tables.

A comparison table has one row per experiment (a model, feature set or
segment) and one column per metric.  These tables are small (one row per
experiment, not per data row), so windows over a whole table or a ``by``
group are cheap here; the metrics themselves come from
:mod:`anchorwise.operators.metrics`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorwise.operators.common import attach_row
from anchorwise.operators.ordering import average_rank

# Ranking recipes: (metric, higher is better, weight).
BENCHMARK_RECIPE = [("ap_slow", True, 1.0), ("f1_slow_tuned", True, 1.0), ("brier", False, 1.0),
                    ("ece", False, 1.0), ("top20_lift", True, 1.0)]
FINAL_MODEL_RECIPE = [("ap_slow", True, 1.0), ("brier", False, 1.0), ("f1_slow_tuned", True, 1.0)]
CHALLENGER_RECIPE = [("f1_slow_tuned", True, 1.0), ("brier", False, 1.0), ("ap_slow", True, 1.0)]
FEATURE_SET_RECIPE = [("ap_slow", True, 1.0), ("f1_slow_tuned", True, 1.0), ("brier", False, 1.0),
                      ("missingness", False, 1.0), ("feature_count", False, 0.25)]
# Metrics where the highest value wins; for the others the lowest wins.
HIGHER_IS_BETTER = {"ap_slow": True, "ap_success": True, "f1_slow_tuned": True,
                    "top20_lift": True, "roc_auc": True, "recall_slow_tuned": True,
                    "brier": False, "ece": False, "log_loss": False}


def composite_rank(df: DataFrame, key: str, recipe=BENCHMARK_RECIPE, by: Sequence[str] = (),
                   score: str = "score", position: str = "position") -> DataFrame:
    """Weighted sum of average ranks (1 = best); a null metric adds 0.

    ``position`` orders experiments by score, then ``key``.
    """
    by = list(by)
    out = df
    parts = []
    for i, (metric, higher, weight) in enumerate(recipe):
        out = average_rank(out, metric, by=by, ascending=not higher, out=f"_r{i}")
        parts.append(F.coalesce(F.col(f"_r{i}"), F.lit(0.0)) * float(weight))
    out = out.withColumn(score, reduce(lambda a, b: a + b, parts))
    w = Window.partitionBy(*by).orderBy(F.col(score).asc(), F.col(key).asc())
    return (out.withColumn(position, F.row_number().over(w).cast("int"))
            .drop(*[f"_r{i}" for i in range(len(recipe))]))


def best_by_metric(df: DataFrame, key: str, metrics: Sequence[str], tiebreak: str = "brier",
                   by: Sequence[str] = ()) -> DataFrame:
    """The winning experiment and its value for each metric.

    Highest wins except for loss-type metrics (Brier, ECE, log loss); nulls
    never win; ties go to the smaller ``tiebreak`` metric, then the smaller
    key.
    """
    by = list(by)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 (F.col(m) if not HIGHER_IS_BETTER.get(m, True) else -F.col(m)).cast("double")
                 .alias("_signed")) for m in metrics]))
    long = df.select(*by, key, F.coalesce(F.col(tiebreak).cast("double"),
                                          F.lit(float("inf"))).alias("_tb"), rows.alias("r"))
    long = long.select(*by, key, "_tb", "r.*").where(F.col("value").isNotNull())
    best = long.groupBy(*by, "metric").agg(F.min_by(
        F.struct(F.col(key).alias("winner"), "value"),
        F.struct("_signed", "_tb", key)).alias("b"))
    return best.select(*by, "metric", "b.winner", "b.value")


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], key: str, k: int,
          position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` ((column, descending) pairs), nulls last, then key.

    Spark plans ``orderBy().limit()`` as a per-partition top-k plus a merge,
    so no full sort happens.
    """
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
    cols.append(F.col(key).asc())
    top = df.orderBy(*cols).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def stack_results(tables: dict[str, DataFrame], origin: str = "origin") -> DataFrame:
    """Union-all of result tables, each row tagged with the name of its table."""
    tagged = [df.select(F.lit(name).alias(origin), *df.columns) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def reshape_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Melt to one row per id and metric (null values stay as rows)."""
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(ids), list(metrics), "metric", "value")


def compare_to_baseline(df: DataFrame, key: str, baseline: str, metrics: Sequence[str]) -> DataFrame:
    """Each other experiment beside the baseline, flagged if any metric is strictly better.

    Null comparisons count as not better.  No rows when the baseline is absent.
    """
    base = df.where(F.col(key) == baseline).select(
        *[F.col(m).alias(f"baseline_{m}") for m in metrics]).limit(1)
    others = df.where(F.col(key) != baseline)
    joined = others.withColumn("_one", F.lit(1)).join(
        F.broadcast(base.withColumn("_one", F.lit(1))), "_one", "inner").drop("_one")
    better = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) > F.col(f"baseline_{m}"), F.lit(False))
                                         for m in metrics])
    cols = [key]
    for m in metrics:
        cols += [m, f"baseline_{m}"]
    return joined.select(*cols, better.alias("improves"))


DELTA_METRICS = ["ap_slow", "f1_slow_tuned", "recall_slow_tuned", "top20_lift", "brier", "ece"]


def compare_feature_sets(df: DataFrame, model: str, feature_set: str, core: str, enhanced: str,
                         guard_model: str | None, deltas=DELTA_METRICS,
                         improve_on=("ap_slow", "f1_slow_tuned", "top20_lift"),
                         gain_on=("f1_slow_tuned", "recall_slow_tuned", "top20_lift")) -> DataFrame:
    """Per model, enhanced minus core for each metric, with a recommendation.

    ``improves``: any of ``improve_on`` rose.  ``recommend_enhanced`` (same on
    every row): some model gains on any of ``gain_on``, unless the guard
    model got worse on both Brier and ECE.
    """
    c = df.where(F.col(feature_set) == core).select(model, *[F.col(m).alias(f"_c_{m}") for m in deltas])
    e = df.where(F.col(feature_set) == enhanced).select(model, *[F.col(m).alias(f"_e_{m}") for m in deltas])
    both = c.join(e, model)
    both = both.select(F.col(model).alias("model"),
                       *[(F.col(f"_e_{m}") - F.col(f"_c_{m}")).alias(f"delta_{m}") for m in deltas])
    improves = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"delta_{m}") > 0, F.lit(False))
                                           for m in improve_on])
    both = both.withColumn("improves", improves)
    gain = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"delta_{m}") > 0, F.lit(False))
                                       for m in gain_on])
    worse = (F.coalesce(F.col("delta_brier") > 0, F.lit(False))
             & F.coalesce(F.col("delta_ece") > 0, F.lit(False)))
    flags = both.agg(F.bool_or(gain).alias("_gain"),
                     F.bool_or(F.when(F.col("model") == F.lit(guard_model), worse)).alias("_veto"))
    out = attach_row(both, flags)
    rec = F.coalesce(F.col("_gain"), F.lit(False)) & ~F.coalesce(F.col("_veto"), F.lit(False))
    return out.select("model", *[f"delta_{m}" for m in deltas], "improves",
                      rec.alias("recommend_enhanced"))


def champion_challenger(df: DataFrame, key: str, champion: str, f1: str = "f1_slow_tuned",
                        brier: str = "brier", ece: str = "ece", brier_margin: float = 0.002,
                        ece_margin: float = 0.01, recipe=CHALLENGER_RECIPE) -> DataFrame:
    """Keep the champion unless a challenger matches its F1 without losing calibration.

    A challenger qualifies with F1 at least the champion's, Brier at most
    ``+brier_margin`` and ECE at most ``+ece_margin`` worse; qualifiers are
    ranked by :func:`composite_rank` among themselves, ties by key.
    """
    champ = df.where(F.col(key) == champion).select(
        F.col(f1).alias("_f1"), F.col(brier).alias("_brier"), F.col(ece).alias("_ece")).limit(1)
    cand = attach_row(df.where(F.col(key) != champion), champ)
    ok = ((F.col(f1) >= F.col("_f1")) & (F.col(brier) <= F.col("_brier") + brier_margin)
          & (F.col(ece) <= F.col("_ece") + ece_margin))
    qual = cand.where(F.coalesce(ok, F.lit(False))).drop("_f1", "_brier", "_ece")
    ranked = composite_rank(qual, key, recipe)
    best = ranked.agg(F.count(F.lit(1)).cast("int").alias("qualifiers"),
                      F.min_by(F.col(key), F.col("position")).alias("_winner"))
    return best.select(F.lit(champion).alias("champion"),
                       F.coalesce(F.col("_winner"), F.lit(champion)).alias("recommended"),
                       "qualifiers", F.col("_winner").isNotNull().alias("replaced"))


def tuning_gate(df: DataFrame, key: str, usual: str, tuned: str, ap: str = "ap_slow", f1: str = "f1_slow_tuned",
                brier: str = "brier", brier_factor: float = 1.05) -> DataFrame:
    """Whether tuned settings replace the usual ones: greater AP, no less F1, Brier at most ``brier_factor`` times.

    One row with both values of each metric; a null metric keeps the usual settings.
    """
    metrics = [ap, f1, brier]
    row = df.where(F.col(key).isin(usual, tuned)).agg(*[
        F.max(F.when(F.col(key) == name, F.col(m))).alias(f"{side}_{m}") for side, name in (("usual", usual), ("tuned", tuned)) for m in metrics])
    better = ((F.col(f"tuned_{ap}") > F.col(f"usual_{ap}")) & (F.col(f"tuned_{f1}") >= F.col(f"usual_{f1}"))
              & (F.col(f"tuned_{brier}") <= brier_factor * F.col(f"usual_{brier}")))
    return row.withColumn("replaces", F.coalesce(better, F.lit(False)))


def summary_items(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack ``(item, value)`` frames into one report, values as text."""
    return reduce(DataFrame.unionByName,
                  [p.select(F.col("item").cast("string"), F.col("value").cast("string")) for p in parts])
