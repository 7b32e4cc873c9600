"""Fit all models of a study together, over one stored table of training rows.

A study trains the same families on many overlapping parts of one table: every fold, with and
without its validation entities, with the minority class repeated or not.  Rows are stored once.
Which parts a row belongs to, and how often it counts there, follows from its fold, its entity
and a hash, so no part is ever written.  Medians, scales and Newton steps of all parts and
models come from shared passes over the table; only their sums reach the Spark driver.
"""

from __future__ import annotations

import pickle
import traceback
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorwise.functions.expressions import stable_hash
from anchorwise.operators import learners
from anchorwise.operators import splits as sp

NUMBERS = ("key", "fold", "label", "held", "h")


@dataclass
class Part:
    """Training rows: all but ``fold``, without its validation entities if ``inner``; or all folds before it if ``past``.

    The minority class counts ``ratio`` times the majority if that is more than it has:
    each row ``base`` times, and those up to ``last`` (hash, key) once more.
    """
    fold: int
    inner: bool = False
    ratio: float | None = None
    past: bool = False
    minority: int = 1
    base: int = 1
    last: tuple[int, int] = (-1, 0)
    classes: np.ndarray = field(default_factory=lambda: np.ones(2))
    medians: np.ndarray | None = None
    means: np.ndarray | None = None
    scales: np.ndarray | None = None

    def copies(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        member = rows["fold"] < self.fold if self.past else rows["fold"] != self.fold
        if self.inner:
            member &= (rows["held"] >> self.fold) & 1 == 0
        more = (rows["h"] < self.last[0]) | (rows["h"] == self.last[0]) & (rows["key"] <= self.last[1])
        return member * np.where(rows["label"] == self.minority, self.base + more, 1)

    def filled(self, x: np.ndarray, features: Sequence[int], scaled: bool) -> np.ndarray:
        """The features with medians in their gaps, and in units of their spread if ``scaled``."""
        out = np.where(np.isnan(x[:, features]), self.medians[features], x[:, features])
        return (out - self.means[features]) / self.scales[features] if scaled else out


def _arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    rows = {n: batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in NUMBERS}
    if "x" in batch.schema.names:
        rows["x"] = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return rows


def _totals(rows: DataFrame, add: Callable[..., Iterable[tuple[int, np.ndarray]]], read: Callable = _arrays) -> dict[int, np.ndarray]:
    """Sums of the numbered vectors that ``add`` makes of each batch; each number is summed by itself."""
    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, vector in add(read(batch)):
                sums[k] = sums[k] + vector if k in sums else vector
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.astype(float) for v in sums.values()], pa.list_(pa.float64()))], names=["k", "v"])

    parts = rows.mapInArrow(partial, "k int, v array<double>")
    return {r["k"]: r["s"].toArray() for r in parts.groupBy("k").agg(Summarizer.sum(array_to_vector("v")).alias("s")).collect()}


def _at_ranks(rows: DataFrame, lists: Callable, ranks: dict[int, Sequence[int]], *, bits: int, read: Callable = _arrays) -> dict[int, list[tuple[int, int]]]:
    """The values at some ranks (from 0) of many lists of whole numbers, and the ranks among equal ones.

    ``lists`` gives (number, values, copies) of each batch.  A pass finds eight bits: it counts
    how the values that agree with what is known go on, so nothing is sorted or shuffled.
    """
    known, left = {k: [0] * len(r) for k, r in ranks.items()}, {k: [*r] for k, r in ranks.items()}
    for shift in range(bits - 8, -1, -8):
        def count(batch, shift=shift, known=known):
            for k, values, copies in lists(batch):
                if k in known:
                    top, low = values >> np.uint64(shift), []
                    for before in known[k]:
                        fits = (top >> np.uint64(8)) == np.uint64(before)
                        low.append(np.bincount((top[fits] & np.uint64(255)).astype(np.int64), copies[fits], 256))
                    yield k, np.concatenate(low)

        found = _totals(rows, count, read)
        for k, values in known.items():
            for i, sums in enumerate(np.split(np.cumsum(found[k].reshape(-1, 256), 1), len(values))):
                digit = int(np.searchsorted(sums[0], left[k][i], "right"))
                left[k][i] -= int(sums[0][digit - 1]) if digit else 0
                values[i] = (values[i] << 8) | digit
    return {k: [*zip(known[k], left[k], strict=True)] for k in known}


def _sortable(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the floating-point ones."""
    code = (x + 0.0).view(np.uint64)
    return np.where(code >> np.uint64(63), ~code, code | np.uint64(1 << 63))


def _from_sortable(code: int) -> float:
    code = code ^ (1 << 63) if code >> 63 else code ^ ((1 << 64) - 1)
    return float(np.array([code], np.uint64).view(np.float64)[0])


@dataclass
class Design:
    rows: DataFrame
    features: list[str]
    parts: list[Part]


def validation_entities(matrix: DataFrame, folds: Sequence[int], *, seed: int, share: float = 0.25, attempts: int = 40,
                        entity: str = sp.ENTITY, label: str = sp.LABEL, fold: str = "fold") -> dict[int, Column]:
    """For each fold, whether a row's entity is kept from training for validation.

    As :func:`~anchorwise.operators.splits.group_holdout` on the rows outside the fold, with
    ``seed`` plus the fold: the entities with the least hashes are kept, and hashes are drawn
    anew until both sides hold both classes.  All folds are drawn together.
    """
    y = F.col(label)
    entities = matrix.groupBy(entity).agg(F.min(fold).alias(fold), F.max((y == 1).cast("int")).alias("good"), F.max((y == 0).cast("int")).alias("slow")).checkpoint()
    counts = {r[0]: r[1] for r in entities.groupBy(fold).count().collect()}
    ranks = {f: [int(np.ceil(share * (sum(counts.values()) - counts.get(f, 0)))) - 1] for f in folds}
    kept, open_ = {}, [f for f in folds if ranks[f][0] >= 0]
    for attempt in range(1, attempts + 1):
        draws = {f: stable_hash(F.concat(F.lit(f"{attempt}:"), F.col(entity)), seed + f) for f in open_}
        values = entities.select(F.array(*[F.when(F.col(fold) != f, draws[f]).otherwise(-1) for f in open_]).alias("v"))

        def lists(v, order=tuple(open_)):
            return ((f, column[column >= 0].astype(np.uint64), np.ones((column >= 0).sum())) for f, column in zip(order, v.T, strict=True))

        ends = _at_ranks(values, lists, {f: ranks[f] for f in open_}, bits=32,
                         read=lambda b: b.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1))
        ties = [F.struct(F.lit(f).alias("f"), (draws[f] == ends[f][0][0]).alias("tied")) for f in open_]
        names = entities.select(entity, fold, F.explode(F.array(*ties)).alias("t")).where(F.col("t.tied") & (F.col(fold) != F.col("t.f"))).collect()
        for f in open_:
            last, place = ends[f][0]
            name = sorted(r[0] for r in names if r["t"]["f"] == f)[place]
            kept[f] = (F.col(fold) != f) & ((draws[f] < last) | (draws[f] == last) & (F.col(entity) <= name))
        sides = entities.agg(*[F.sum(F.when(F.col(fold) != f, side * F.col(c))).alias(f"{f}{c}{i}") for f in open_
                               for i, side in enumerate((kept[f].cast("int"), (~kept[f]).cast("int"))) for c in ("good", "slow")]).first()
        open_ = [f for f in open_ if not all(sides[f"{f}{c}{i}"] for i in (0, 1) for c in ("good", "slow"))]
        if not open_:
            break
    return kept


def study_rows(matrix: DataFrame, features: Sequence[str], *, folds: Sequence[int] = (), seed: int = 42, key: str = sp.KEY,
               entity: str = sp.ENTITY, label: str = sp.LABEL, fold: str = "fold") -> DataFrame:
    """One row for each of ``matrix``: key, entity, fold, label, features x, a hash h, and held.

    Bit f of ``held`` says that the entity is one of those that fold f's training side keeps
    for validation, drawn for each of ``folds``.  Missing features are NaN.  Rows are dealt evenly
    over the cluster, as every pass of a study does much work on each.
    """
    held = F.lit(0).cast("long")
    for f, kept in validation_entities(matrix, folds, seed=seed, entity=entity, label=label, fold=fold).items() if folds else ():
        held = held + F.when(kept, 1 << f).otherwise(0)
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features])
    return matrix.select(F.col(key).alias("key"), F.col(entity).alias("entity"), F.col(fold).cast("int").alias("fold"), F.col(label).cast("int").alias("label"),
                         held.alias("held"), stable_hash(key, seed).alias("h"), x.alias("x")).repartition(2 * matrix.sparkSession.sparkContext.defaultParallelism, "key")


def prepare(rows: DataFrame, features: Sequence[str], parts: list[Part]) -> Design:
    """Work out every part's repeats, medians, means and population standard deviations."""
    numbers, more = rows.select(*NUMBERS, "x"), {}
    counts = _totals(numbers, lambda b: ((p, np.bincount(b["label"], part.copies(b), 2)) for p, part in enumerate(parts)))
    for p, (part, sums) in enumerate(zip(parts, _ordered(counts, len(parts), 2), strict=True)):
        part.classes, part.minority = sums.copy(), int(sums[1] < sums[0])
        least, target = int(sums.min()), int(np.floor((part.ratio or 0) * sums.max()))
        if 0 < least < target:
            part.classes[part.minority] = target
            part.base, extra = divmod(target, least)
            more |= {p: [extra - 1]} if extra else {}

    def minority(batch, part):
        return (part.copies(batch) > 0) * (batch["label"] == part.minority)

    ends = _at_ranks(numbers, lambda b: ((p, b["h"].astype(np.uint64), minority(b, parts[p])) for p in more), more, bits=32) if more else {}
    if ends:  # rows with the last hash of a part: a handful, as hashes rarely meet
        tied = [_arrays(b) for b in rows.select(*NUMBERS).where(F.col("h").isin(sorted({e[0][0] for e in ends.values()}))).toArrow().to_batches()]
        for p, [(last, place)] in ends.items():
            keys = sorted(int(k) for b in tied for k in b["key"][(b["h"] == last) & (minority(b, parts[p]) > 0)])
            parts[p].last = (last, keys[place])
    wide = len(features)
    columns = range(wide)

    def counted(batch):
        for p, part in enumerate(parts):
            yield p, part.copies(batch) @ ~np.isnan(batch["x"])

    sizes = _ordered(_totals(numbers, counted), len(parts), wide)
    middle = {p * wide + c: [(int(n) - 1) // 2, int(n) // 2] for p, size in enumerate(sizes) for c, n in enumerate(size) if n}

    def values(batch):
        copies = [part.copies(batch) for part in parts]
        for c in columns:
            there = ~np.isnan(batch["x"][:, c])
            codes = _sortable(batch["x"][there, c])
            yield from ((p * wide + c, codes, own[there]) for p, own in enumerate(copies))

    found = _at_ranks(numbers, values, middle, bits=64) if middle else {}
    for p, part in enumerate(parts):
        part.medians = np.array([np.mean([_from_sortable(v) for v, _ in found[p * wide + c]]) if p * wide + c in found else 0.0 for c in columns])
        part.means, part.scales = np.zeros(wide), np.ones(wide)
    for power in (1, 2):  # the squares are those of what is left after the mean
        sums = _ordered(_totals(numbers, lambda b, power=power: ((p, part.copies(b) @ part.filled(b["x"], columns, True) ** power) for p, part in enumerate(parts))), len(parts), wide)
        for part, total in zip(parts, sums, strict=True):
            average = total / max(part.classes.sum(), 1)
            if power == 1:
                part.means = average
            else:
                part.scales = np.where(average > 0, np.sqrt(average), 1.0)
    return Design(rows, list(features), parts)


def _ordered(sums: dict[int, np.ndarray], many: int, width: int) -> list[np.ndarray]:
    return [sums.get(k, np.zeros(width)) for k in range(many)]


@dataclass
class Fit:
    """One model to fit: which features of which part, by which family."""
    part: int
    columns: list[int]
    family: str = "logistic"
    params: dict = field(default_factory=dict)
    balanced: bool = False  # both classes weigh the same
    seed: int = 42
    models: list = field(default_factory=list)  # predictions are averaged
    reason: str | None = None  # why there is no model

    def weights(self, part: Part) -> np.ndarray:
        """Of labels 0 and 1."""
        return part.classes.sum() / np.maximum(2 * part.classes, 1) if self.balanced else np.ones(2)

    def inputs(self, part: Part, x: np.ndarray) -> np.ndarray:
        return part.filled(x, self.columns, self.family in SCALED)

    def importances(self) -> np.ndarray:
        """For each column; for linear models the size of its coefficient."""
        return np.mean([m.importances(len(self.columns)) for m in self.models], 0)


@dataclass
class Logistic:
    beta: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return learners.logistic(x @ self.beta[1:] + self.beta[0])

    def importances(self, width: int) -> np.ndarray:
        return np.abs(self.beta[1:])


SCALED = ("logistic", "perceptron", "kernel_machine")
LEARNERS = {"forest": learners.fit_forest, "boosted": learners.fit_boosted, "perceptron": learners.fit_perceptron,
            "kernel_machine": learners.fit_kernel_machine}


def fit_logistics(design: Design, fits: Sequence[Fit], *, l2: float = 1.0, passes: int = 50, tolerance: float = 1e-9) -> None:
    """Newton's method for all ``fits`` at once: a pass takes every one a step further.

    Each minimizes log loss plus ``l2 / 2`` times the squared coefficients, but the intercept's.
    A fit whose steps don't end has that as its reason and no model.
    """
    parts = design.parts
    betas, open_ = {i: np.zeros(len(f.columns) + 1) for i, f in enumerate(fits)}, set(range(len(fits)))
    numbers = design.rows.select(*NUMBERS, "x")
    for _ in range(passes):
        now = {i: betas[i] for i in sorted(open_)}

        def slopes(batch, now=now):
            ready = {}
            for i, beta in now.items():
                fit, part = fits[i], parts[fits[i].part]
                if fit.part not in ready:
                    copies = part.copies(batch)
                    used = copies > 0
                    ready[fit.part] = copies[used], batch["label"][used], part.filled(batch["x"][used], range(batch["x"].shape[1]), True)
                copies, y, filled = ready[fit.part]
                x = np.column_stack([np.ones(len(y)), filled[:, fit.columns]])
                size, p = copies * fit.weights(part)[y], learners.logistic(x @ beta)
                yield i, np.concatenate([x.T @ (size * (y - p)), ((x.T * (size * p * (1 - p))) @ x).ravel()])

        for i, sums in _totals(numbers, slopes).items():
            k = len(betas[i])
            penalty = np.r_[0.0, np.full(k - 1, l2)]
            step = np.linalg.lstsq(sums[k:].reshape(k, k) + np.diag(penalty), sums[:k] - penalty * betas[i], rcond=None)[0]
            betas[i] = betas[i] + step
            if np.abs(step).max() < tolerance * max(1.0, np.abs(betas[i]).max()):
                open_.discard(i)
        if not open_:
            break
    for i, fit in enumerate(fits):
        fit.models, fit.reason = ([], f"no end after {passes} passes") if i in open_ else ([Logistic(betas[i])], None)


def fit_blocks(design: Design, fits: Sequence[Fit], *, block_rows: int = 100_000, most_blocks: int = 16) -> None:
    """Fit models of the families in ``LEARNERS``, each in a task of its own.

    A part of more than ``block_rows`` rows is dealt at random into blocks that are learned by
    themselves, and their predictions are averaged.  A task never holds more than a block.  Of a
    part with over ``most_blocks`` of them, a random sample of that many is used.
    """
    plans, parts, tasks = [], design.parts, 0
    for i, fit in enumerate(fits):
        blocks = max(1, int(np.ceil(parts[fit.part].classes.sum() / block_rows)))
        plans.append((i, fit.part, blocks, tasks))
        tasks += min(blocks, most_blocks)

    def deal(batches):
        for batch in batches:
            rows, out = _arrays(batch), []
            for part in {p[1] for p in plans}:
                used = np.flatnonzero(parts[part].copies(rows))
                for i, _, blocks, task in (p for p in plans if p[1] == part):
                    block = np.random.default_rng([fits[i].seed, i, int(rows["key"][0])]).integers(0, blocks, len(used))
                    out += [(task + b, i, b, used[block == b]) for b in range(min(blocks, most_blocks))]
            for *own, some in out:
                if len(some):
                    taken = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), v, np.int32)) for v in own] + taken.columns, names=["task", "fit", "block", *taken.schema.names])

    def learn(batches):
        if not (held := [*batches]):
            return
        table = pa.Table.from_batches(held)
        i, b = (table.column(c)[0].as_py() for c in ("fit", "block"))
        fit, model, reason = fits[i], None, None
        try:
            rows = _arrays(table.sort_by("key").select([*NUMBERS, "x"]).combine_chunks().to_batches()[0])
            part, y = parts[fit.part], rows["label"]
            if len(np.unique(y)) < 2:
                raise ValueError("training rows of one class only")
            model = pickle.dumps(LEARNERS[fit.family](fit.inputs(part, rows["x"]), y, part.copies(rows), fit.weights(part)[y], np.random.default_rng([fit.seed, b]), **fit.params))
        except Exception:
            reason = traceback.format_exc()
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([model], pa.binary()), pa.array([reason], pa.string())], names=["fit", "model", "reason"])

    numbers = design.rows.select(*NUMBERS, "x")
    shape = "task int, fit int, block int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbers.schema)
    made = numbers.mapInArrow(deal, shape).repartitionById(tasks, "task").mapInArrow(learn, "fit int, model binary, reason string").collect()
    for i, fit in enumerate(fits):
        own = [r for r in made if r["fit"] == i]
        reasons = [r["reason"] for r in own if r["reason"]] or ([] if own else ["no training rows"])
        fit.models, fit.reason = ([], reasons[0]) if reasons else ([pickle.loads(r["model"]) for r in own], None)


def score(design: Design, fits: Sequence[Fit]) -> DataFrame:
    """Each fit's chance of label 1 for the rows it is to be judged by: fit, key, entity, fold, label, p.

    These are the rows of its part's fold, or the validation entities of an inner part.  The
    column ``fold`` is that of the part.
    """
    parts = design.parts

    def predict(batches):
        for batch in batches:
            rows = _arrays(batch)
            for i, fit in enumerate(fits):
                part = parts[fit.part]
                own = rows["fold"] == part.fold
                some = np.flatnonzero(~own & ((rows["held"] >> part.fold) & 1 == 1) if part.inner else own)
                if len(some) and fit.models:
                    x = fit.inputs(part, rows["x"][some])
                    p, taken = np.mean([m.predict(x) for m in fit.models], 0), batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), i, np.int32)), taken.column("key"), taken.column("entity"),
                                                      pa.array(np.full(len(some), part.fold, np.int32)), taken.column("label"), pa.array(p)],
                                                     names=["fit", "key", "entity", "fold", "label", "p"])

    kinds = {f.name: f.dataType.simpleString() for f in design.rows.schema}
    return design.rows.select(*NUMBERS, "entity", "x").mapInArrow(
        predict, f"fit int, key {kinds['key']}, entity {kinds['entity']}, fold int, label int, p double")
