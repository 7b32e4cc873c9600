"""Training-side statistics and their application: impute, scale, encode, weight.

Each ``fit_*`` function computes statistics from training rows only and
returns them as a small DataFrame (one row, or one row per level); the
matching ``apply_*`` joins that frame to any rows, training or test, so test
rows never influence a fitted statistic.  Optional integer row weights (for
example oversampling copies) count a row that many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.operators.common import attach_row
from anchorwise.operators.ordering import approx_quantiles, exact_quantiles


def _long(df: DataFrame, columns: Sequence[str], weight: str | None) -> DataFrame:
    """Unpivot numeric columns to ``(_col, _x[, weight])`` for per-column statistics."""
    w = [F.col(weight).alias("_w")] if weight else []
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"),
                                         F.col(c).cast("double").alias("_x")) for c in columns]))
    return df.select(*w, pairs.alias("_p")).select(*(["_w"] if weight else []), "_p._col", "_p._x")


def _wide(long_stats: DataFrame, columns: Sequence[str], stat: str, prefix: str) -> DataFrame:
    """Pivot ``(_col, stat)`` rows into one row ``{prefix}{column}``."""
    row = long_stats.groupBy().pivot("_col", list(columns)).agg(F.first(stat))
    return row.select(*[F.col(c).alias(prefix + c) for c in columns])


def fit_medians(train: DataFrame, columns: Sequence[str], weight: str | None = None,
                approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Median of each column over non-null training values (0 when none).

    Exact medians average the two middle values for an even count and are
    found from running counts over distinct values; ``approximate`` uses a
    mergeable quantile sketch whose rank error is at most ``m / accuracy``.
    """
    long = _long(train, columns, weight)
    if approximate:
        if weight:
            raise ValueError("approximate medians take unweighted rows")
        q = approx_quantiles(long, "_x", [0.5], by=["_col"], accuracy=accuracy)
    else:
        q = exact_quantiles(long, "_x", [0.5], by=["_col"], weight="_w" if weight else None)
    row = _wide(q, columns, "quantile", "_median_")
    return row.select(*[F.coalesce(F.col("_median_" + c), F.lit(0.0)).alias("_median_" + c)
                        for c in columns])


def apply_medians(df: DataFrame, medians: DataFrame, columns: Sequence[str]) -> DataFrame:
    out = attach_row(df, medians)
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col("_median_" + c))
                            for c in columns}).drop(*["_median_" + c for c in columns])


def fit_scaling(train: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Mean and population std of each column (std 0 or undefined becomes 1)."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("_sw")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.sum(w * x).alias("_s1_" + c), F.sum(w * x * x).alias("_s2_" + c)]
    sums = train.agg(*aggs)
    cols = []
    for c in columns:
        mean = F.col("_s1_" + c) / F.col("_sw")
        var = F.greatest(F.col("_s2_" + c) / F.col("_sw") - mean * mean, F.lit(0.0))
        std = F.sqrt(var)
        cols += [mean.alias("_mean_" + c),
                 F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std).alias("_std_" + c)]
    return sums.select(*cols)


def fit_scaling_exact(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """As :func:`fit_scaling` for unweighted rows, with Spark's two-pass-stable aggregates."""
    aggs = []
    for c in columns:
        std = F.stddev_pop(F.col(c).cast("double"))
        aggs += [F.avg(F.col(c).cast("double")).alias("_mean_" + c),
                 F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std).alias("_std_" + c)]
    return train.agg(*aggs)


def apply_scaling(df: DataFrame, scaling: DataFrame, columns: Sequence[str],
                  suffix: str = "") -> DataFrame:
    out = attach_row(df, scaling)
    out = out.withColumns({c + suffix: (F.col(c) - F.col("_mean_" + c)) / F.col("_std_" + c)
                           for c in columns})
    return out.drop(*["_mean_" + c for c in columns], *["_std_" + c for c in columns])


def fit_levels(train: DataFrame, column: str) -> DataFrame:
    """Training vocabulary of a categorical column after filling nulls with the mode.

    The mode ignores nulls and breaks ties by the smallest text.  Returns one
    row per level with the fill value repeated (``level, _fill``).
    """
    counts = train.where(F.col(column).isNotNull()).groupBy(column).count()
    mode = counts.agg(F.min_by(F.col(column), F.struct(-F.col("count"), F.col(column)))
                      .alias("_fill"))
    filled = attach_row(train.select(column), mode).select(
        F.coalesce(F.col(column), F.col("_fill")).alias("level"), "_fill")
    return filled.where(F.col("level").isNotNull()).distinct()


def one_hot_long(df: DataFrame, levels: DataFrame, column: str, key: str) -> DataFrame:
    """``(key, level, indicator)`` for every row and training level; unseen values are all 0.

    The vocabulary is collected into one small row and broadcast; each row
    then explodes it, so the output has exactly rows x levels entries.
    """
    vocab = levels.agg(F.array_sort(F.collect_set("level")).alias("_levels"),
                       F.first("_fill").alias("_fill"))
    d = attach_row(df.select(key, column), vocab).select(
        key, F.coalesce(F.col(column), F.col("_fill")).alias("_v"),
        F.explode("_levels").alias("level"))
    return d.select(key, "level", F.coalesce((F.col("_v") == F.col("level")).cast("int"),
                                             F.lit(0)).alias("indicator"))


def one_hot_wide(df: DataFrame, levels_list: Sequence[str], fill_value, column: str,
                 prefix: str) -> DataFrame:
    """One indicator column per known level (names ``{prefix}{level}``)."""
    v = F.coalesce(F.col(column), F.lit(fill_value))
    return df.withColumns({f"{prefix}{lv}": (v == F.lit(lv)).cast("double") for lv in levels_list})


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (classes * count)`` for each label present."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).count()
    totals = counts.agg(F.sum("count").alias("_n"), F.count(F.lit(1)).alias("_c"))
    return attach_row(counts, totals).select(
        "label", F.col("count").cast("bigint"),
        (F.col("_n") / (F.col("_c") * F.col("count"))).alias("weight"))
