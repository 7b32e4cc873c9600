"""Feature importance: per-column values summed back to source features and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorwise.functions.expressions import safe_ratio


def source_importance(importances: DataFrame, lineage: DataFrame, by=("model",)) -> DataFrame:
    """Sum importances of encoded columns (``column``) to their ``source_feature``.

    ``lineage`` maps each model input column to the feature it came from, so
    a missing-value flag or an encoded level is credited to its source
    explicitly rather than by name prefix.
    """
    by = list(by)
    joined = importances.join(lineage, "column", "left").withColumn(
        "source_feature", F.coalesce("source_feature", "column"))
    return joined.groupBy(*by, "source_feature").agg(
        F.sum("importance").alias("importance"),
        F.abs(F.sum("signed_importance")).alias("abs_signed_importance")
        if "signed_importance" in importances.columns else F.sum("importance").alias("_dup")
    ).drop("_dup")


def group_importance(importances: DataFrame, groups: DataFrame, by=()) -> DataFrame:
    """Sum and share of importance per feature group (share null when the total is 0)."""
    by = list(by)
    per = importances.join(groups, "feature", "left").groupBy(*by, "feature_group").agg(
        F.sum("importance").alias("importance_sum"))
    # One row per group: a handful of rows per model.
    total = F.sum("importance_sum").over(Window.partitionBy(*by))
    return per.select(*by, "feature_group", "importance_sum",
                      safe_ratio(F.col("importance_sum"), total).alias("share"))


def mean_importance(importances: DataFrame, by=("feature",)) -> DataFrame:
    return importances.groupBy(*by).agg(F.avg("importance").alias("mean_importance"),
                                        F.count(F.lit(1)).cast("int").alias("models"))
