"""Entity-grouped splits and resampling.

Every entity lands on exactly one side of every split, so no person's
episodes are both trained on and tested on.  Randomness comes from
:func:`~anchorwise.functions.expressions.stable_hash` of a seed and a key,
never from ``rand()``, so the same split comes out on any cluster layout and
after any task retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.functions.expressions import safe_ratio, stable_hash
from anchorwise.operators.common import attach_row
from anchorwise.operators.ordering import distributed_row_number

ENTITY = "participant_id"
LABEL = "target_sleep_success_15"
KEY = "episode_id"
DEFAULT_SEED = 42
DEFAULT_RATIO = 0.667


def hash_folds(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, entity: str = ENTITY,
               out: str = "fold") -> DataFrame:
    """Fold ``1 + hash(seed, entity) mod k``: grouped folds with no shuffle at all."""
    return df.withColumn(out, (F.pmod(stable_hash(entity, seed), F.lit(k)) + 1).cast("int"))


def stratified_group_folds(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED,
                           entity: str = ENTITY, label: str = LABEL) -> DataFrame:
    """Deal entities into ``k`` folds with similar slow rates.

    Entities are ordered by slow count and size (both descending), then by a
    seeded hash and id, and dealt 1..k, k..1, 1..k...; neighbours in the order
    have similar class mixes, so each fold gets a similar share.  Returns one
    row per entity: ``entity, slow_count, episodes, fold``.
    """
    per = df.groupBy(entity).agg(F.sum(1 - F.col(label)).cast("bigint").alias("slow_count"),
                                 F.count(F.lit(1)).alias("episodes"))
    per = per.withColumn("_h", stable_hash(entity, seed))
    numbered = distributed_row_number(
        per, "slow_count", descending=True, name="_pos",
        tiebreak=[F.col("episodes").desc(), F.col("_h").asc(), F.col(entity).asc()])
    i = F.col("_pos") - 1
    r, j = F.floor(i / k), F.pmod(i, F.lit(k))
    fold = F.when(F.pmod(r, F.lit(2)) == 0, j + 1).otherwise(F.lit(k) - j)
    return numbered.select(entity, "slow_count", "episodes", fold.cast("int").alias("fold"))


def entity_classes(df: DataFrame, entity: str = ENTITY, label: str = LABEL) -> DataFrame:
    return df.groupBy(entity).agg(F.max((F.col(label) == 1).cast("int")).alias("_has_pos"),
                                  F.max((F.col(label) == 0).cast("int")).alias("_has_neg"))


def group_holdout(train: DataFrame, seed: int, attempts: int = 40, share: float = 0.25,
                  entity: str = ENTITY, label: str = LABEL) -> DataFrame:
    """Hold out ``ceil(share * m)`` of the ``m`` training entities.

    Attempt ``a`` ranks entities by ``hash(seed, f"{a}:{entity}")``; the first
    attempt whose fit and validation sides both hold both classes is used,
    else the last.  All attempts are evaluated in one entity-level job (no
    driver loop).  Returns ``entity, side ('fit' | 'validation'), attempt``.
    """
    ents = entity_classes(train, entity, label)
    m = ents.agg(F.count(F.lit(1)).alias("_m"))
    tries = ents.select("*", F.explode(F.sequence(F.lit(1), F.lit(attempts))).alias("attempt"))
    tries = tries.withColumn("_g", stable_hash(
        F.concat(F.col("attempt").cast("string"), F.lit(":"), F.col(entity)), seed))
    ranked = distributed_row_number(tries, "_g", tiebreak=[F.col(entity).asc()],
                                    by=["attempt"], name="_rank")
    ranked = attach_row(ranked, m)
    ranked = ranked.withColumn("_val", F.col("_rank") <= F.ceil(F.col("_m") * share))
    ok = ranked.groupBy("attempt").agg((
        (F.max(F.when(F.col("_val"), F.col("_has_pos"))) == 1)
        & (F.max(F.when(F.col("_val"), F.col("_has_neg"))) == 1)
        & (F.max(F.when(~F.col("_val"), F.col("_has_pos"))) == 1)
        & (F.max(F.when(~F.col("_val"), F.col("_has_neg"))) == 1)).alias("_ok"))
    chosen = ok.agg(F.coalesce(F.min(F.when(F.coalesce(F.col("_ok"), F.lit(False)),
                                            F.col("attempt"))),
                               F.lit(attempts)).alias("attempt"))
    picked = ranked.join(F.broadcast(chosen), "attempt")  # one row: the chosen attempt
    side = F.when(F.col("_val"), F.lit("validation")).otherwise(F.lit("fit"))
    return picked.select(entity, side.alias("side"), F.col("attempt").cast("int"))


def oversample_plan(train: DataFrame, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED,
                    label: str = LABEL, key: str = KEY) -> DataFrame:
    """How many times each training row appears after minority oversampling.

    The minority class (fewer rows; label 0 on a tie) grows to
    ``floor(ratio * majority)``: each minority row appears ``target div k``
    times and the ``target mod k`` rows with the smallest ``hash(seed, key)``
    once more.  Rows are never dropped.  Returns ``key, label, copies``;
    models use ``copies`` as a row weight instead of materializing copies.
    """
    counts = train.agg(F.count_if(F.col(label) == 1).alias("_n1"),
                       F.count_if(F.col(label) == 0).alias("_n0"))
    counts = counts.select(
        F.when(F.col("_n1") < F.col("_n0"), 1).otherwise(0).alias("_min_label"),
        F.least("_n1", "_n0").alias("_k"), F.greatest("_n1", "_n0").alias("_M"))
    counts = counts.withColumn("_target", F.floor(F.lit(ratio) * F.col("_M")).cast("bigint"))
    d = train.select(key, F.col(label).cast("int").alias("label"))
    d = attach_row(d, counts)
    minority = d.where(F.col("label") == F.col("_min_label")).withColumn(
        "_h", stable_hash(key, seed))
    minority = distributed_row_number(minority, "_h", tiebreak=[F.col(key).asc()], name="_r")
    grow = (F.col("_k") > 0) & (F.col("_k") < F.col("_target"))
    base = F.floor(F.col("_target") / F.col("_k"))
    extra = (F.col("_r") <= F.pmod(F.col("_target"), F.col("_k"))).cast("int")
    minority = minority.select(key, "label",
                               F.when(grow, base + extra).otherwise(1).cast("int").alias("copies"))
    majority = d.where(F.col("label") != F.col("_min_label")).select(
        key, "label", F.lit(1).alias("copies"))
    return minority.unionByName(majority)


def fold_balance(df: DataFrame, fold: str = "fold", k: int = 5, ratio: float = DEFAULT_RATIO,
                 entity: str = ENTITY, label: str = LABEL) -> DataFrame:
    """Per fold: test and train entities, rows and slow rates, before and after oversampling.

    Train figures are totals minus the fold's own, so the work is one
    aggregation per fold plus one distinct count per (fold, entity) pair.
    """
    per_fold = df.groupBy(fold).agg(
        F.count_distinct(entity).alias("test_participants"),
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(label) == 0).alias("_test_slow"))
    folds = df.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias(fold))
    totals = df.agg(F.count_distinct(entity).alias("_ents"), F.count(F.lit(1)).alias("_rows"),
                    F.count_if(F.col(label) == 0).alias("_slow"))
    # Entities sit in exactly one fold, so train entities = all entities - test entities.
    out = attach_row(folds.join(per_fold, fold, "left"), totals).fillna(
        0, ["test_participants", "test_rows", "_test_slow"])
    train_rows = F.col("_rows") - F.col("test_rows")
    train_slow = F.col("_slow") - F.col("_test_slow")
    train_succ = train_rows - train_slow
    minority = F.least(train_slow, train_succ)
    majority = F.greatest(train_slow, train_succ)
    resampled_min = F.greatest(minority, F.floor(F.lit(ratio) * majority))
    slow_is_min = train_slow <= train_succ
    resampled_slow = F.when(slow_is_min, resampled_min).otherwise(train_slow)
    return out.select(
        F.col(fold).cast("int").alias(fold), F.col("test_participants").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        safe_ratio(F.col("_test_slow"), F.col("test_rows")).alias("test_slow_rate"),
        (F.col("_ents") - F.col("test_participants")).cast("bigint").alias("train_participants"),
        train_rows.cast("bigint").alias("train_rows"),
        safe_ratio(train_slow, train_rows).alias("train_slow_rate"),
        (majority + resampled_min).cast("bigint").alias("train_rows_resampled"),
        safe_ratio(resampled_slow, majority + resampled_min).alias("train_slow_rate_resampled"))
