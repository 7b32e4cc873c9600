"""Classifier evaluation as grouped aggregations.

Every operator takes ``by`` (experiment or segment columns) so one job scores
any number of experiments.  The positive class is *success* (label 1) with
score ``p`` = P(success); the *slow* class is label 0 with score ``1 - p``.
Curves and areas are computed from counts per distinct score and running
sums over them (:mod:`anchorwise.operators.ordering`), never by sorting all
rows in one task or by multiplying rows by thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorwise.functions.expressions import safe_ratio
from anchorwise.operators.ordering import (calibration_bins, distributed_row_number,
                                           running_totals, value_counts)

DECISION_METRICS = ["accuracy", "precision_success", "recall_success", "f1_success",
                    "precision_slow", "recall_slow", "f1_slow", "balanced_accuracy"]
CURVE_METRICS = DECISION_METRICS[1:]
LOG_LOSS_EPS = 1e-6


def _by(by) -> list[str]:
    return list(by or [])


def _with_group(df: DataFrame, by: list[str]):
    """Give an ungrouped frame a constant group key so every path is grouped."""
    if by:
        return df, by, False
    return df.withColumn("_all", F.lit(0)), ["_all"], True


def _finish(df: DataFrame, dropped: bool) -> DataFrame:
    return df.drop("_all") if dropped else df


def _rates_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Decision metrics for both classes; 0/0 gives 0."""
    z = 0.0
    return {
        "precision_success": safe_ratio(tp, tp + fp, z),
        "recall_success": safe_ratio(tp, tp + fn, z),
        "f1_success": safe_ratio(2 * tp, 2 * tp + fp + fn, z),
        "precision_slow": safe_ratio(tn, tn + fn, z),
        "recall_slow": safe_ratio(tn, tn + fp, z),
        "f1_slow": safe_ratio(2 * tn, 2 * tn + fn + fp, z),
        "balanced_accuracy": (safe_ratio(tp, tp + fn, z) + safe_ratio(tn, tn + fp, z)) / 2.0,
    }


def confusion_counts(df: DataFrame, label: str, pred: str, by=()) -> DataFrame:
    by = _by(by)
    y, d = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (d == 1)).alias("_tp"), F.count_if((y == 0) & (d == 1)).alias("_fp"),
        F.count_if((y == 1) & (d == 0)).alias("_fn"), F.count_if((y == 0) & (d == 0)).alias("_tn"))


def decision_metrics(df: DataFrame, label: str, pred: str, by=(), suffix: str = "") -> DataFrame:
    """Accuracy, balanced accuracy and per-class precision, recall and F1."""
    by = _by(by)
    c = confusion_counts(df, label, pred, by)
    tp, fp, fn, tn = (F.col(n) for n in ("_tp", "_fp", "_fn", "_tn"))
    cols = {"accuracy": safe_ratio(tp + tn, F.col("rows"), 0.0),
            **_rates_from_counts(tp, fp, fn, tn)}
    return c.select(*by, "rows", *[v.alias(k + suffix) for k, v in cols.items()])


def confusion_matrix(df: DataFrame, label: str, pred: str, by=()) -> DataFrame:
    """Actual x predicted counts for labels 0 and 1; empty cells give 0."""
    by = _by(by)
    c = confusion_counts(df, label, pred, by)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(n).alias("count"))
                      for a, p, n in ((0, 0, "_tn"), (0, 1, "_fp"), (1, 0, "_fn"), (1, 1, "_tp"))])
    return c.select(*by, F.explode(cells).alias("c")).select(
        *by, "c.actual", "c.predicted", "c.count")


def threshold_curve(df: DataFrame, label: str, score: str, by=(), first: int = 5,
                    last: int = 95, scale: int = 100, keep_key: bool = False) -> DataFrame:
    """Decision metrics at thresholds ``k / scale`` for k in ``first..last``.

    Each row is counted once in the grid cell of the largest threshold it
    reaches (``p >= k / scale``, compared exactly), so the work is one
    aggregation to at most ``scale + 1`` cells per group and label, then a
    suffix sum per group; rows are never multiplied by thresholds.
    """
    by = _by(by)
    df, by, dropped = _with_group(df, by)
    p = F.col(score)
    g = F.least(F.greatest(F.floor(p * scale), F.lit(0)), F.lit(scale))
    cell = (F.when(p >= (g + 1) / float(scale), g + 1)
            .when(p < g / float(scale), g - 1).otherwise(g))
    cell = F.when(p < 0, F.lit(-1)).otherwise(F.least(cell, F.lit(scale)))
    counts = (df.withColumn("_cell", cell.cast("int"))
              .groupBy(*by, "_cell").agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                         F.count_if(F.col(label) == 0).alias("_neg")))
    grid = (df.select(*by).distinct()
            .select(*by, F.explode(F.sequence(F.lit(-1), F.lit(scale))).alias("_cell")))
    full = grid.join(counts, [*by, "_cell"], "left").fillna(0, ["_pos", "_neg"])
    suffix = Window.partitionBy(*by).orderBy(F.col("_cell").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(*by)
    full = full.select(*by, "_cell",
                       F.sum("_pos").over(suffix).alias("_tp"),
                       F.sum("_neg").over(suffix).alias("_fp"),
                       F.sum("_pos").over(totals).alias("_P"),
                       F.sum("_neg").over(totals).alias("_N"))
    full = full.where(F.col("_cell").between(first, last))
    tp, fp = F.col("_tp"), F.col("_fp")
    fn, tn = F.col("_P") - tp, F.col("_N") - fp
    rates = _rates_from_counts(tp, fp, fn, tn)
    cols = [*by, (F.col("_cell") / float(scale)).alias("threshold"),
            *[v.alias(k) for k, v in rates.items()]]
    if keep_key:
        key = (tp.cast("decimal(38,0)") * F.col("_N") + tn.cast("decimal(38,0)") * F.col("_P"))
        cols.append(key.alias("_ba_key"))
    return _finish(full.select(*cols), dropped)


def choose_threshold(curve: DataFrame, by=()) -> DataFrame:
    """Per group the threshold of greatest balanced accuracy, ties to the lowest.

    Uses the exact integer key ``TP*N + TN*P`` when the curve carries it, so
    equal balanced accuracies compare equal whatever the rounding.
    """
    by = _by(by)
    metric = F.col("_ba_key") if "_ba_key" in curve.columns else F.col("balanced_accuracy")
    best = F.max_by(F.struct("threshold", "balanced_accuracy"),
                    F.struct(metric, -F.col("threshold")))
    return curve.groupBy(*by).agg(best.alias("b")).select(*by, "b.threshold",
                                                          "b.balanced_accuracy")


def mean_threshold_curve(curve: DataFrame, by=(), fold: str = "fold") -> DataFrame:
    """Unweighted mean over folds of the seven threshold metrics."""
    by = _by(by)
    return curve.groupBy(*by, "threshold").agg(*[F.avg(m).alias(m) for m in CURVE_METRICS])


def _score_counts(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    return value_counts(df, score, by, extra={
        "_pos": F.count_if(F.col(label) == 1), "_neg": F.count_if(F.col(label) == 0)})


def roc_curve(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """False- and true-positive rate at each distinct score (``score >= s``)."""
    by = _by(by)
    df, by, dropped = _with_group(df, by)
    counts = _score_counts(df, label, score, by)
    cum = running_totals(counts, score, {"pos": "_pos", "neg": "_neg"}, by=by, descending=True)
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_total_pos"),
                                     F.sum("_neg").alias("_total_neg"))
    out = cum.join(totals, by).select(
        *by, F.col(score).cast("double").alias("threshold"),
        safe_ratio(F.col("cum_neg"), F.col("_total_neg")).alias("fpr"),
        safe_ratio(F.col("cum_pos"), F.col("_total_pos")).alias("tpr"))
    return _finish(out, dropped)


def roc_auc(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Area under the ROC curve; tied pairs count one half; null with one class."""
    by = _by(by)
    df, by, dropped = _with_group(df, by)
    counts = _score_counts(df, label, score, by)
    cum = running_totals(counts, score, {"neg": "_neg"}, by=by)
    below = F.col("cum_neg") - F.col("_neg")
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("_pos").cast("double") * (below + F.col("_neg") / 2.0)).alias("_u"),
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    out = agg.select(*by, safe_ratio(F.col("_u"), F.col("_P").cast("double") * F.col("_N")).alias("roc_auc"))
    return _finish(out, dropped)


def _both_classes(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    classes = F.array(
        F.struct(F.lit("success").alias("class"), F.col(label).cast("int").alias("_y"),
                 F.col(score).cast("double").alias("_s")),
        F.struct(F.lit("slow").alias("class"), (1 - F.col(label)).cast("int").alias("_y"),
                 (1 - F.col(score)).cast("double").alias("_s")))
    return df.select(*by, F.explode(classes).alias("c")).select(*by, "c.class", "c._y", "c._s")


def pr_curve(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Precision and recall at each distinct score, for both classes."""
    by = _by(by)
    stacked = _both_classes(df, label, score, by)
    counts = _score_counts(stacked, "_y", "_s", [*by, "class"])
    cum = running_totals(counts, "_s", {"pos": "_pos", "rows": "_n"}, by=[*by, "class"],
                         descending=True)
    totals = counts.groupBy(*by, "class").agg(F.sum("_pos").alias("_total_pos"))
    return cum.join(totals, [*by, "class"]).select(
        *by, "class", F.col("_s").alias("threshold"),
        safe_ratio(F.col("cum_pos"), F.col("cum_rows")).alias("precision"),
        safe_ratio(F.col("cum_pos"), F.col("_total_pos")).alias("recall"))


def average_precision(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Step-wise average precision, ``sum(delta recall * precision)``, per class.

    Not the trapezoidal area; null when the class has no positives.
    """
    by = _by(by)
    stacked = _both_classes(df, label, score, by)
    counts = _score_counts(stacked, "_y", "_s", [*by, "class"])
    cum = running_totals(counts, "_s", {"pos": "_pos", "rows": "_n"}, by=[*by, "class"],
                         descending=True)
    agg = cum.groupBy(*by, "class").agg(
        F.sum(F.col("_pos").cast("double") * F.col("cum_pos") / F.col("cum_rows")).alias("_num"),
        F.sum("_pos").alias("_P"))
    return agg.select(*by, "class", safe_ratio(F.col("_num"), F.col("_P")).alias("average_precision"))


def probability_losses(df: DataFrame, label: str, score: str, by=(),
                       eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Brier score and log loss (probabilities clipped to ``[eps, 1 - eps]``)."""
    by = _by(by)
    y, p = F.col(label).cast("double"), F.col(score)
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    ll = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                               F.avg((p - y) * (p - y)).alias("brier"), F.avg(ll).alias("log_loss"))


def calibration_error(df: DataFrame, label: str, score: str, by=(), n_bins: int = 10) -> DataFrame:
    """Expected calibration error over equal-width bins; p = 1 joins the last bin."""
    by = _by(by)
    b = F.least(F.floor(F.col(score) * n_bins), F.lit(n_bins - 1))
    per_bin = df.groupBy(*by, b.alias("_bin")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col(label).cast("double")).alias("_y"),
        F.avg(score).alias("_p"))
    return per_bin.groupBy(*by).agg(
        (F.sum(F.col("_n") * F.abs(F.col("_y") - F.col("_p"))) / F.sum("_n")).alias("ece"))


def calibration_curve(df: DataFrame, label: str, score: str, by=(), n_bins: int = 10) -> DataFrame:
    """Mean score and observed rate in quantile bins (duplicate edges kept)."""
    by = _by(by)
    binned = calibration_bins(df, score, n_bins, by, out="bin")
    return binned.groupBy(*by, "bin").agg(
        F.avg(score).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("fraction_positive"),
        F.count(F.lit(1)).alias("rows"))


def score_histogram(df: DataFrame, label: str, score: str, by=(), n_bins: int = 22) -> DataFrame:
    """Counts in ``n_bins`` equal-width bins over each actual class's own range."""
    by = _by(by)
    cls = F.when(F.col(label) == 1, "success").otherwise("slow")
    d = df.select(*by, cls.alias("class"), F.col(score).cast("double").alias("_p"))
    rng = d.groupBy(*by, "class").agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / n_bins
    rng = rng.withColumn("_w", width)
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_p") - F.col("_lo")) / F.col("_w")) + 1, F.lit(n_bins)))
    counts = (d.join(rng, [*by, "class"]).withColumn("bin", b.cast("int"))
              .groupBy(*by, "class", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(*by, "class", "_lo", "_w",
                      F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    return (grid.join(counts, [*by, "class", "bin"], "left")
            .select(*by, "class", "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def top_risk_lift(df: DataFrame, label: str, score: str, key: str, by=(),
                  share: float = 0.2) -> DataFrame:
    """Precision, recall and lift of the slow class among the riskiest rows.

    ``k = max(1, ceil(share * n))`` rows with the highest risk ``1 - p``, ties
    to the smaller ``key``.  Recall divides by ``max(1, slow rows)``; lift is
    precision over the slow base rate (null when that rate is 0).
    """
    by = _by(by)
    df, by, dropped = _with_group(df, by)
    d = df.select(*by, key, (1 - F.col(score)).alias("_risk"),
                  (1 - F.col(label)).alias("_slow"))
    numbered = distributed_row_number(d, "_risk", tiebreak=[F.col(key).asc()], by=by,
                                      descending=True, name="_rn")
    n_rows = d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    k = F.greatest(F.lit(1), F.ceil(F.col("n") * share)).cast("bigint")
    n_rows = n_rows.withColumn("k", k)
    agg = numbered.join(n_rows, by).groupBy(*by, "n", "k").agg(
        F.count_if((F.col("_rn") <= F.col("k")) & (F.col("_slow") == 1)).alias("hits"),
        F.sum("_slow").alias("_slow_total"))
    precision = F.col("hits") / F.col("k")
    out = agg.select(*by, "n", "k", "hits", precision.alias("precision"),
                     (F.col("hits") / F.greatest(F.lit(1), F.col("_slow_total"))).alias("recall"),
                     F.try_divide(precision, F.col("_slow_total") / F.col("n")).alias("lift"))
    return _finish(out, dropped)


def apply_thresholds(df: DataFrame, score: str, thresholds: DataFrame, fold: str = "fold",
                     by=(), default: float = 0.5) -> DataFrame:
    """Add risk, the default decision and the decision at the row's own fold threshold.

    ``thresholds`` has one row per (``by``..., fold): a handful of rows, so it
    is broadcast.
    """
    by = _by(by)
    keys = [c for c in [*by, fold] if c in thresholds.columns]
    t = thresholds.select(*keys, F.col("threshold").alias("_t"))
    out = df.join(F.broadcast(t), keys, "left")
    p = F.col(score)
    return out.withColumns({
        "risk": 1 - p,
        "predicted_success_default": (p >= default).cast("int"),
        "predicted_success_tuned": (p >= F.col("_t")).cast("int"),
    }).drop("_t")


def prediction_summary(scored: DataFrame, thresholds: DataFrame, by: Sequence[str],
                       label: str = "target_sleep_success_15", score: str = "p",
                       entity: str = "participant_id", key: str = "episode_id",
                       fold: str = "fold") -> DataFrame:
    """One row of pooled metrics per experiment.

    ``scored`` carries the label, score, fold and both decisions (see
    :func:`apply_thresholds`); ``thresholds`` the fold thresholds.  Threshold
    mean and population std are over the folds present in the experiment.
    """
    by = _by(by)
    if not by:
        raise ValueError("prediction_summary needs at least one experiment column in `by`")
    base = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(entity).alias("participants"),
        F.sum(1 - F.col(label)).cast("bigint").alias("slow_count"))
    base = base.withColumn("slow_rate", safe_ratio(F.col("slow_count"), F.col("rows")))
    auc = roc_auc(scored, label, score, by)
    ap = (average_precision(scored, label, score, by).groupBy(*by)
          .pivot("class", ["success", "slow"]).agg(F.first("average_precision"))
          .withColumnsRenamed({"success": "ap_success", "slow": "ap_slow"}))
    losses = probability_losses(scored, label, score, by).drop("rows")
    ece = calibration_error(scored, label, score, by)
    top = top_risk_lift(scored, label, score, key, by).select(
        *by, F.col("precision").alias("top20_precision"), F.col("recall").alias("top20_recall"),
        F.col("lift").alias("top20_lift"))
    keys = [c for c in [*by, fold] if c in thresholds.columns]
    present = scored.select(*by, fold).distinct().join(
        thresholds.select(*keys, "threshold"), keys, "left")
    thr = present.groupBy(*by).agg(F.avg("threshold").alias("threshold_mean"),
                                   F.stddev_pop("threshold").alias("threshold_std"))
    dflt = decision_metrics(scored, label, "predicted_success_default", by, "_default").drop("rows")
    tuned = decision_metrics(scored, label, "predicted_success_tuned", by, "_tuned").drop("rows")
    out = base
    for part in (auc, ap, losses, ece, top, thr, dflt, tuned):
        out = out.join(part, by, "left")
    cols = ["rows", "participants", "slow_count", "slow_rate", "roc_auc", "ap_success", "ap_slow",
            "brier", "log_loss", "ece", "top20_precision", "top20_recall", "top20_lift",
            "threshold_mean", "threshold_std",
            *[m + "_default" for m in DECISION_METRICS], *[m + "_tuned" for m in DECISION_METRICS]]
    return out.select(*by, *cols)
