"""Order-dependent operators that scale past one task.

A window without ``partitionBy`` moves every row into a single task.  The
running sums here avoid that: the sort key is cut into value ranges (cut points
from an approximate quantile sketch, so they are literals and the plan is
deterministic on re-execution), each range is totalled, the small table of
range totals gives every range its offset, and the running sum is finished
inside each range.  Cut points only affect balance, never the result, because
equal keys always share a range.

On top of that sit exact quantiles (ranks found from running counts over the
distinct values, never holding a whole column in one buffer), equal-frequency
bins, average ranks and ordinal ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def range_cut_points(df: DataFrame, key: str, num_ranges: int = DEFAULT_RANGES,
                     relative_error: float = 0.01) -> list[float]:
    """Distinct, sorted cut points splitting ``key`` into about ``num_ranges`` ranges."""
    if num_ranges <= 1:
        return []
    probs = [i / num_ranges for i in range(1, num_ranges)]
    points = df.approxQuantile(key, probs, relative_error)
    return sorted({float(p) for p in points if p is not None})


def _range_id(key: Column, points: list[float]) -> Column:
    if not points:
        return F.lit(0)
    arr = F.array(*[F.lit(p) for p in points])
    return F.size(F.filter(arr, lambda b: b < key))


def running_totals(df: DataFrame, order_col: str, sums: dict[str, str | Column],
                   by: Sequence[str] = (), descending: bool = False,
                   tiebreak: Sequence[Column] = (), num_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``cum_<name>``: the inclusive running sum of each ``sums`` entry.

    Rows are ordered within each ``by`` group by ``order_col`` (numeric, not
    null; descending if asked) and then ``tiebreak``.  The order should be
    unique for row-level running sums; for sums over distinct values
    aggregate first.
    """
    by = list(by)
    key = F.col(order_col).cast("double")
    work = df.withColumn("_rk", -key if descending else key)
    work = work.withColumns({f"_s_{n}": (F.col(c) if isinstance(c, str) else c)
                             for n, c in sums.items()})
    points = range_cut_points(work.select("_rk").where(F.col("_rk").isNotNull()), "_rk",
                              num_ranges)
    work = work.withColumn("_range", _range_id(F.col("_rk"), points))
    totals = work.groupBy(*by, "_range").agg(*[F.sum(f"_s_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    work = work.join(offsets, [*by, "_range"], "left")
    within = (Window.partitionBy(*by, "_range").orderBy(F.col("_rk"), *tiebreak)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = work.withColumns({f"cum_{n}": F.sum(f"_s_{n}").over(within) + F.col(f"_o_{n}")
                            for n in sums})
    return out.drop("_rk", "_range", *[f"_s_{n}" for n in sums], *[f"_o_{n}" for n in sums])


def distributed_row_number(df: DataFrame, order_col: str, tiebreak: Sequence[Column] = (),
                           by: Sequence[str] = (), descending: bool = False,
                           name: str = "row_number") -> DataFrame:
    """Row numbers from 1 in a unique order, without a single-partition window."""
    out = running_totals(df, order_col, {"_one": F.lit(1)}, by=by, descending=descending,
                         tiebreak=tiebreak)
    return out.withColumnRenamed("cum__one", name)


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                 weight: str | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows (or summed weights) per distinct non-null value within each group."""
    w = F.col(weight) if weight else F.lit(1)
    aggs = [F.sum(w).alias("_n")] + [c.alias(n) for n, c in (extra or {}).items()]
    return (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
            .groupBy(*by, value).agg(*aggs))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    weight: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (the ``numpy`` default) per group.

    For ``n`` values the quantile ``q`` sits at 0-based rank ``q (n - 1)``
    between two order statistics.  Ranks are located with running counts
    over distinct values, so no task ever holds a whole column.  With
    ``weight`` each row counts that many times (integer weights).
    Returns ``by..., q_index, q, quantile``.
    """
    by = list(by)
    drop_key = not by
    if drop_key:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    counts = value_counts(df, value, by, weight)
    cum = running_totals(counts, value, {"_n": "_n"}, by=by)
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    cum = cum.join(totals, by, "inner")
    specs = []
    for i, q in enumerate(probs):
        # Whole numbers only: 0.7 * 170 as doubles would fall just short of rank 119.
        share = Fraction(q).limit_denominator(10_000)
        steps = F.lit(share.numerator) * (F.col("_total").cast("long") - 1)
        rest = steps % share.denominator
        lo = ((steps - rest) / share.denominator).cast("long")
        specs.append(F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"),
                              (rest / share.denominator).alias("frac"), lo.alias("lo"),
                              (lo + (rest > 0).cast("long")).alias("hi")))
    start = F.col("cum__n") - F.col("_n")
    hit = F.filter(F.array(*specs), lambda s: ((s["lo"] >= start) & (s["lo"] < F.col("cum__n")))
                   | ((s["hi"] >= start) & (s["hi"] < F.col("cum__n"))))
    rows = cum.select(*by, F.col(value).cast("double").alias("_v"), start.alias("_start"),
                      "cum__n", F.explode(hit).alias("s"))
    def in_rank(r):
        return (r >= F.col("_start")) & (r < F.col("cum__n"))

    agg = rows.groupBy(*by, "s.qi", "s.q", "s.frac", "s.lo").agg(
        F.max(F.when(in_rank(F.col("s.lo")), F.col("_v"))).alias("_vlo"),
        F.max(F.when(in_rank(F.col("s.hi")), F.col("_v"))).alias("_vhi"))
    frac = F.col("frac")
    value_at = F.when(frac == 0.5, (F.col("_vlo") + F.col("_vhi")) / 2).otherwise(
        F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    out = agg.select(*by, F.col("qi").cast("int").alias("q_index"), "q",
                     value_at.alias("quantile"))
    return out.drop("_all") if drop_key else out


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch; rank error at most ``n / accuracy``."""
    by = list(by)
    v = F.col(value).cast("double")
    agg = (df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*by)
           .agg(F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_qs")))
    return agg.select(*by, F.posexplode("_qs").alias("q_index", "quantile")).select(
        *by, F.col("q_index").cast("int"), F.element_at(
            F.array(*[F.lit(float(p)) for p in probs]), F.col("q_index") + 1).alias("q"),
        "quantile")


def quantile_edges(df: DataFrame, value: str, n_bins: int = 10, by: Sequence[str] = (),
                   approximate: bool = False, drop_duplicates: bool = True) -> DataFrame:
    """Bin edges at ``k / n_bins`` as one sorted array per group (``_edges``)."""
    by = list(by)
    probs = [k / n_bins for k in range(n_bins + 1)]
    qs = (approx_quantiles if approximate else exact_quantiles)(df, value, probs, by)
    edges = F.array_sort(F.collect_list(F.struct("q_index", "quantile")))
    out = qs.groupBy(*by).agg(edges.alias("_e")).select(
        *by, F.transform("_e", lambda s: s["quantile"]).alias("_edges"))
    if drop_duplicates:
        out = out.withColumn("_edges", F.array_distinct("_edges"))
    return out


def _attach_edges(df: DataFrame, edges: DataFrame, by: list[str]) -> DataFrame:
    # One small row per group, so adaptive execution broadcasts it.
    if by:
        return df.join(edges, by, "left")
    return (df.withColumn("_all", F.lit(0))
            .join(edges.withColumn("_all", F.lit(0)), "_all", "left").drop("_all"))


def quantile_bins(df: DataFrame, value: str, n_bins: int = 10, by: Sequence[str] = (),
                  approximate: bool = False, out: str = "bin") -> DataFrame:
    """Equal-frequency bins numbered from 1, duplicate edges dropped.

    Bins are right-closed and the minimum falls in bin 1: the bin is the
    smallest ``j >= 1`` whose edge ``E_j`` is at least the value.  Unlike
    ``ntile`` ties never straddle two bins.
    """
    by = list(by)
    edges = quantile_edges(df, value, n_bins, by, approximate)
    v = F.col(value)
    binned = _attach_edges(df, edges, by).withColumn(
        out, (1 + F.size(F.filter(F.slice("_edges", 2, n_bins + 1), lambda e: e < v))).cast("int"))
    return binned.withColumn(out, F.when(v.isNull(), None).otherwise(F.col(out))).drop("_edges")


def calibration_bins(df: DataFrame, value: str, n_bins: int = 10, by: Sequence[str] = (),
                     out: str = "bin") -> DataFrame:
    """Quantile bins that keep duplicate edges: 1 + inner edges strictly below."""
    by = list(by)
    edges = quantile_edges(df, value, n_bins, by, drop_duplicates=False)
    v = F.col(value)
    inner = F.slice("_edges", 2, n_bins - 1)
    return (_attach_edges(df, edges, by)
            .withColumn(out, (1 + F.size(F.filter(inner, lambda e: e < v))).cast("int"))
            .drop("_edges"))


def average_rank(df: DataFrame, value: str, by: Sequence[str] = (), ascending: bool = False,
                 out: str = "rank") -> DataFrame:
    """Rank 1 = best; ties share the mean of their positions; null stays null."""
    by = list(by)
    v = F.col(value)
    order = v.asc_nulls_last() if ascending else v.desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    ties = Window.partitionBy(*by, value)
    r = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return df.withColumn(out, F.when(v.isNull(), F.lit(None)).otherwise(r).cast("double"))


def ordinal_rank(df: DataFrame, value: str, tiebreak: str, by: Sequence[str] = (),
                 ascending: bool = False, out: str = "rank") -> DataFrame:
    """Ranks 1, 2, 3... by value then ``tiebreak`` ascending; null values get null."""
    by = list(by)
    v = F.col(value)
    order = v.asc_nulls_last() if ascending else v.desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order, F.col(tiebreak).asc())
    return df.withColumn(out, F.when(v.isNull(), F.lit(None))
                         .otherwise(F.row_number().over(w)).cast("int"))
