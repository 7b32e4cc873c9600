"""Small-memory learners that a task runs on one block of training rows.

Every learner takes complete features, labels 0 and 1, whole numbers of copies and row weights,
and returns a model with ``predict`` (the chance of label 1) and, for trees, ``importances``.
Trees of a forest grow together, level by level, from histograms over binned features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CELLS = 4_000_000  # histogram cells whose features are drawn at once
CLOSE = 100_000  # cells or paths worked on at once, few enough for a processor's cache
NEAR = 16_000  # rows whose sums for all features are taken before the next ones
FEW = 64  # nodes of a tree whose cuts are each compared with many rows
CHUNK = 8_000  # rows compared at once
SHIFT = float(1 << 26)  # two whole numbers below it are summed as one


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class Bins:
    """At most ``most`` bins a feature, cut halfway between neighbouring values."""

    def __init__(self, x: np.ndarray, most: int = 255):
        self.cuts = []
        for column in x.T:
            values = np.unique(column)
            if len(values) > most:
                values = np.unique(np.quantile(column, np.linspace(0, 1, most), method="nearest"))
            self.cuts.append((values[1:] + values[:-1]) / 2)
        self.width = max((len(c) for c in self.cuts), default=0) + 1
        self.table = np.full((x.shape[1], self.width), np.inf)
        for row, cuts in zip(self.table, self.cuts, strict=True):
            row[:len(cuts)] = cuts
        self.columns = np.array([np.searchsorted(c, v, "left") for c, v in zip(self.cuts, x.T, strict=True)], np.int64)
        self.small = self.columns.astype(np.min_scalar_type(self.width))
        first: dict[bytes, int] = {}
        self.same = np.array([first.setdefault(c.tobytes(), f) for f, c in enumerate(self.small)])  # the first feature that parts the rows alike
        self.sorted: dict[int, tuple[np.ndarray, ...]] = {}  # of features summed over all rows

    def sums(self, features: list[int], weights: np.ndarray) -> np.ndarray:
        """Sums of the weights of all rows by feature and bin.

        The rows' order by each feature is kept for the next call.
        """
        out, near = np.zeros((len(features), self.width), weights.dtype), np.empty_like(weights)
        for k, f in enumerate(features):
            if f not in self.sorted:
                held = np.bincount(self.small[f], minlength=self.width)
                there = np.flatnonzero(held)
                self.sorted[f] = self.small[f].argsort(kind="stable"), there, np.cumsum(held)[there] - held[there]
            order, there, starts = self.sorted[f]
            out[k, there] = np.add.reduceat(np.take(weights, order, out=near, mode="clip"), starts)
        return out


@dataclass
class Trees:
    """Nodes of all trees; a leaf is its own child, and no value is beyond its cut."""
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Value of each tree (a row) for each row of ``x`` (a column)."""
        out, values = np.empty((len(self.roots), len(x))), np.ascontiguousarray(x).ravel()
        step = max(1, CLOSE // max(1, len(x)))
        for low in range(0, len(out), step):
            some = out[low:low + step]
            at, row = np.repeat(self.roots[low:low + step], len(x)), np.tile(np.arange(len(x)) * x.shape[1], len(some))
            place, ends = np.arange(len(at)), np.empty(len(at))
            while len(at):
                below = self.child[at] + (values[row + self.feature[at]] > self.cut[at])
                moves = below != at
                at = below
                if 2 * np.count_nonzero(moves) < len(at):  # go on with those that aren't at a leaf
                    ends[place[~moves]] = self.value[at[~moves]]
                    at, row, place = at[moves], row[moves], place[moves]
            some[:] = ends.reshape(some.shape)
        return out

    def apart(self) -> list[tuple] | None:
        """Each tree's splits (node, feature, cut, left child; numbered from 0 in the tree) and values, if all are small."""
        if len(self.value) > FEW * len(self.roots):
            return None
        tree, front = np.zeros(len(self.child), np.int64), self.roots
        tree[front] = np.arange(len(front))
        while len(front := front[self.child[front] != front]):
            below = self.child[front]
            tree[below] = tree[below + 1] = tree[front]
            front = np.concatenate([below, below + 1])
        order, sizes = tree.argsort(kind="stable"), np.bincount(tree)
        if sizes.max() > FEW:
            return None
        own, edges = np.empty(len(order), np.int64), np.r_[0, np.cumsum(sizes)]
        own[order] = np.arange(len(order)) - np.repeat(edges[:-1], sizes)
        nodes = [order[i:j] for i, j in zip(edges[:-1], edges[1:], strict=True)]
        splits = [n[self.child[n] != n] for n in nodes]
        return [([*zip(*(v.tolist() for v in (own[s], self.feature[s], self.cut[s], own[self.child[s]])), strict=True)], self.value[n]) for s, n in zip(splits, nodes, strict=True)]

    def importances(self, width: int) -> np.ndarray:
        total = np.bincount(self.feature, self.gain, width)
        return total / max(total.sum(), 1e-300)


def summed(groups: list[Trees], x: np.ndarray) -> np.ndarray:
    """Sum of all trees' values for each row of ``x``.

    Small trees compare many rows with each cut in turn, so that rows needn't be followed one by one.
    """
    small = [g.apart() for g in groups] if len(x) > FEW else [None]
    if None in small:
        return sum(g.leaves(x).sum(0) for g in groups)
    total = np.zeros(len(x))
    for low in range(0, len(x), CHUNK):
        columns = np.ascontiguousarray(x[low:low + CHUNK].T)
        many = columns.shape[1]
        here, right, step, value = np.empty(many, bool), np.empty(many, bool), np.empty(many, np.uint8), np.empty(many)
        for trees in small:
            sums = np.zeros(many)
            for cuts, values in trees:
                place = np.zeros(many, np.uint8)
                for node, feature, cut, below in cuts:  # a node comes before those below it
                    np.equal(place, node, out=here)
                    np.greater(columns[feature], cut, out=right)
                    np.add(right.view(np.uint8), below - node, out=step)
                    np.multiply(step, here.view(np.uint8), out=step)
                    np.add(place, step, out=place)
                sums += np.take(values, place, out=value, mode="clip")
            total[low:low + CHUNK] += sums
    return total


def _gain(left: list[np.ndarray], whole: list[np.ndarray], leaf: int, l2: float = 0.0, entropy: bool = False) -> np.ndarray:
    """What each cut gains, from the sums on its left and in its whole node: labels, sizes and, if ``leaf`` is to be kept, rows."""
    def score(u: np.ndarray, s: np.ndarray) -> np.ndarray:
        s = np.maximum(s + l2, 1e-300)
        if entropy:
            share = np.clip(u / s, 1e-12, 1 - 1e-12)
            return s * (share * np.log(share) + (1 - share) * np.log(1 - share))
        return u * u / s

    (u, s), whole = left[:2], [v[:, None, None] for v in whole]
    gain = score(u, s) + score(whole[0] - u, whole[1] - s) - score(whole[0], whole[1])
    if len(left) > 2:
        gain[(left[2] < leaf) | (whole[2] - left[2] < leaf)] = 0
    return gain


def _unpacked(both: np.ndarray) -> list[np.ndarray]:
    """Labels, sizes and rows from sums that hold both numbers."""
    u = np.floor(both / SHIFT)
    s = both - SHIFT * u
    return [u, s, s]


def grow(bins: Bins, up: np.ndarray, size: np.ndarray, copies: np.ndarray, rng: np.random.Generator, *, depth: int, leaf: int, split: int = 2,
         pick: float = 1.0, per_tree: bool = False, entropy: bool = False, random_cuts: bool = False, l2: float = 0.0,
         landed: np.ndarray | None = None) -> Trees:
    """Trees whose leaves hold ``sum(up) / (sum(size) + l2)``; each row of the inputs is a tree's.

    A node of fewer than ``split`` rows isn't split, nor is one into fewer than ``leaf``.
    ``pick`` is the share of features tried at a node.  With ``random_cuts`` each of them is
    tried at one cut, drawn evenly between the node's least and greatest value.

    With ``per_tree`` there is a single tree, a Newton step: the share is drawn once for all of it,
    and ``landed`` receives the leaf of each row that has copies.
    """
    many, rows = up.shape
    wide, width = len(bins.cuts), bins.width
    tries = max(1, min(wide, round(pick * wide)))
    if per_tree:
        tree, ends = grow_step(bins, up[0], size[0], copies[0], rng.random(wide).argsort()[:tries], depth=depth, leaf=leaf, l2=l2)
        if landed is not None:
            np.copyto(landed, ends, where=copies[0] > 0)
        return tree
    codes = bins.columns.ravel()

    used = np.flatnonzero(copies.ravel() > 0)
    up, size, copies = (v.ravel()[used] for v in (up, size, copies))
    # Labels counted in whole rows: one sum holds both numbers, and pure nodes are done.
    counted = np.array_equal(size, copies) and bool(((up == 0) | (up == size)).all()) and copies.sum() < SHIFT
    weights = [size + SHIFT * up] if counted else [up, size, copies]
    # Rows of a node lie together, in their first order: ``nodes`` names the node of each stretch.
    nodes, sizes, row = np.arange(many), np.diff(np.searchsorted(used, np.arange(many + 1) * rows)), used % rows
    count, start, levels = many, 0, []

    def best_cuts(left: list[np.ndarray], whole: list[np.ndarray], tried: np.ndarray, drawn: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Gain, feature and cut of the best split of each node, from its histograms."""
        chosen = None
        if drawn is not None:
            held, cuts = left[-1] > 0, bins.table[tried]
            first, last = held.argmax(2), width - 2 - held[:, :, ::-1].argmax(2)
            least, most = (np.nan_to_num(np.take_along_axis(cuts, np.maximum(k, 0)[:, :, None], 2), posinf=0) for k in (first, last))
            chosen = np.minimum((cuts < least + drawn[:, :, None] * (most - least)).sum(2, keepdims=True), width - 1)
        left = [np.cumsum(v, 2) for v in left]
        if chosen is not None:
            left = [np.take_along_axis(v, chosen, 2) for v in left]
        gain = _gain(_unpacked(left[0]) if counted else left, whole, leaf, entropy=entropy)
        flat, every = gain.reshape(len(gain), -1), np.arange(len(gain))
        top = flat.argmax(1)
        which, cut = np.divmod(top, gain.shape[2])
        return flat[every, top], tried[every, which], cut if chosen is None else chosen[every, which, 0]

    for level in range(depth + 1):
        node = np.repeat(nodes, sizes)
        sums = [np.bincount(node, v, count) for v in weights]
        sums = _unpacked(sums[0]) if counted else sums
        best, feature, at = np.zeros(count), np.zeros(count, np.int64), np.zeros(count, np.int64)
        if level < depth:
            tried, drawn = [], []
            step = max(1, CELLS // (tries * width))
            for low in range(0, count, step):
                some = min(step, count - low)
                tried.append(rng.random((some, wide)).argsort(1)[:, :tries])
                drawn.append(rng.random((some, tries)) if random_cuts else None)
            tried, drawn = np.concatenate(tried), np.concatenate(drawn) if random_cuts else None
            open_ = sums[2] >= max(split, 2 * leaf)
            if counted:
                open_ &= (sums[0] > 0) & (sums[0] < sums[1])
            if not open_.all():
                goes_on = open_[nodes]
                stays = np.flatnonzero(np.repeat(goes_on, sizes))
                nodes, sizes, row, weights = nodes[goes_on], sizes[goes_on], row[stays], [v[stays] for v in weights]
            step, edges = max(1, CLOSE // (tries * width)), np.r_[0, np.cumsum(sizes)]
            for low in range(0, len(nodes), step):
                some, long = nodes[low:low + step], sizes[low:low + step]
                rows_here = slice(edges[low], edges[low + len(some)])
                own, here, base = tried[some], row[rows_here], np.repeat(np.arange(len(some)) * width, long)
                left = [np.empty((len(some), tries, width)) for _ in weights]
                for k in range(tries):
                    cell = np.repeat(own[:, k] * rows, long)
                    cell += here
                    cell = codes[cell]
                    cell += base
                    for sides, v in zip(left, weights, strict=True):
                        sides[:, k] = np.bincount(cell, v[rows_here], len(some) * width).reshape(-1, width)
                best[some], feature[some], at[some] = best_cuts(left, [v[some] for v in sums], own, None if drawn is None else drawn[some])
        splits = best > 1e-10
        below = 2 * (np.cumsum(splits) - 1)
        levels.append((np.where(splits, feature, 0), np.where(splits, bins.table[feature, at], np.inf), start + np.where(splits, count + below, np.arange(count)),
                       sums[0] / np.maximum(sums[1], 1e-300), np.where(splits, best, 0.0)))
        if not splits.any():
            break
        right = codes[row + np.repeat(feature[nodes] * rows, sizes)] > np.repeat(at[nodes], sizes)
        parted, edges = splits[nodes], np.r_[0, np.cumsum(sizes)]
        inside = np.repeat(parted, sizes)
        sides = [np.flatnonzero(inside & ~right), np.flatnonzero(inside & right)]
        sizes = np.concatenate([np.diff(np.searchsorted(side, edges))[parted] for side in sides])
        nodes = np.concatenate([below[nodes[parted]], below[nodes[parted]] + 1])
        order = np.concatenate(sides)
        row, weights = row[order], [v[order] for v in weights]
        start, count = start + count, 2 * int(splits.sum())
    return Trees(np.arange(many), *(np.concatenate(p) for p in zip(*levels, strict=True)))


def grow_step(bins: Bins, up: np.ndarray, size: np.ndarray, copies: np.ndarray, tried: np.ndarray, *, depth: int, leaf: int, l2: float) -> tuple[Trees, np.ndarray]:
    """One tree over the features ``tried``, as :func:`grow` makes it, and the leaf of each row.

    Rows without copies have no weight, but find their leaf too.  Of two sides of a node with many
    rows, only the one with fewer is summed: the other has the rest of the node's sums.
    """
    rows, width = len(up), bins.width
    pairs = np.empty(rows, complex)  # both numbers are summed at once
    pairs.real, pairs.imag = up, size
    weights = [pairs, copies.astype(float)] if leaf > 1 else [pairs]
    same = bins.same[tried]
    own = [*dict.fromkeys(same.tolist())]  # features that part the rows alike are summed once
    first = np.array([own.index(f) for f in same])
    landed, node, step = np.zeros(rows, np.int64), np.empty(rows, np.int64), np.empty(rows, np.int64)
    count, start, levels, before, parents = 1, 0, [], [], np.zeros(0, np.int64)

    def parts(sums: list[np.ndarray]) -> list[np.ndarray]:
        return [sums[0].real.copy(), sums[0].imag.copy(), *sums[1:]]

    for level in range(depth + 1):
        np.maximum(np.subtract(landed, start - 1, out=node), 0, out=node)  # 0 for rows that are at a leaf
        sums = [np.zeros(count + 1, v.dtype) for v in weights]
        for total, v in zip(sums, weights, strict=True):
            np.add.at(total, node, v)
        whole = parts([v[1:] for v in sums])
        best, feature, at = np.zeros(count), np.zeros(count, np.int64), np.full(count, width)
        if level < depth:
            if level == 0 and rows > NEAR:
                left = [bins.sums(own, v)[None] for v in weights]
            else:
                rest = np.zeros(0, np.int64)
                if level:
                    held = np.bincount(node, minlength=count + 1)[1:].reshape(-1, 2)
                    rest = (2 * np.arange(len(held)) + held.argmax(1))[held.sum(1) > NEAR]
                left = _histograms(bins, own, weights, np.where(copies > 0, node, 0), count, rest)
                for sides, whole_sides in zip(left, before, strict=False):
                    for n in rest:
                        np.subtract(whole_sides[parents[n // 2]], sides[n ^ 1], out=sides[n])
            before = left
            for n in range(count):
                gain = _gain(parts([np.cumsum(v[n], 1)[None] for v in left]), [v[n:n + 1] for v in whole], leaf, l2)[0][first]
                top = int(gain.argmax())
                best[n], feature[n], at[n] = gain.flat[top], tried[top // width], top % width
        splits = best > 1e-10
        below = np.where(splits, start + count + 2 * (np.cumsum(splits) - 1), start + np.arange(count))
        levels.append((np.where(splits, feature, 0), np.where(splits, bins.table[feature, np.minimum(at, width - 1)], np.inf), below,
                       whole[0] / np.maximum(whole[1] + l2, 1e-300), np.where(splits, best, 0.0)))
        if not splits.any():
            break
        landed += np.take(np.r_[0, below - start - np.arange(count)], node, out=step, mode="clip")
        place, right = node.astype(np.min_scalar_type(count)), np.zeros(rows, bool)
        parents = np.flatnonzero(splits)
        for n in parents:
            right |= (place == n + 1) & (bins.small[feature[n]] > at[n])
        landed += right
        start, count = start + count, 2 * len(parents)
    return Trees(np.zeros(1, np.int64), *(np.concatenate(p) for p in zip(*levels, strict=True))), landed


def _histograms(bins: Bins, features: list[int], weights: list[np.ndarray], node: np.ndarray, count: int, without: np.ndarray) -> list[np.ndarray]:
    """Sums of each weight by node, feature and bin; nodes are numbered from 1, and those in ``without`` stay empty."""
    wanted = np.r_[False, np.ones(count, bool)]
    wanted[without + 1] = False
    some, wide = np.flatnonzero(wanted[node]), len(features) * bins.width
    out = [np.zeros((count, len(features), bins.width), v.dtype) for v in weights]
    codes, cells = np.empty(NEAR, bins.small.dtype), np.empty(NEAR, np.int64)
    for low in range(0, len(some), NEAR):
        here = some[low:low + NEAR]
        base, near = (node[here] - 1) * wide, [v[here] for v in weights]
        for k, f in enumerate(features):
            np.take(bins.small[f], here, out=codes[:len(here)], mode="clip")
            np.add(base, codes[:len(here)], out=cells[:len(here)])
            for sums, v in zip(out, near, strict=True):
                np.add.at(sums.ravel()[k * bins.width:], cells[:len(here)], v)
    return out


@dataclass
class Forest:
    groups: list[Trees]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return summed(self.groups, x) / sum(len(g.roots) for g in self.groups)

    def importances(self, width: int) -> np.ndarray:
        return np.mean([t.importances(width) for t in self.groups], 0)


def fit_forest(x, y, copies, weights, rng, *, trees: int, depth: int = 30, leaf: int = 1, split: int = 2, features: str | float = "sqrt",
               impurity: str = "gini", bootstrap: bool = True, random_cuts: bool = False, most_bins: int = 255) -> Forest:
    """``trees`` classification trees; each draws as many rows as there are, unless ``bootstrap`` is off."""
    bins, wide = Bins(x, most_bins), x.shape[1]
    share = {"sqrt": math.sqrt(wide) / wide, "log2": math.log2(wide) / wide if wide > 1 else 1.0, "all": 1.0}.get(features, features)
    step, groups, total = max(1, CELLS // (len(x) * wide)), [], int(copies.sum())
    for low in range(0, trees, step):
        many = min(step, trees - low)
        drawn = rng.multinomial(total, copies / total, many) if bootstrap else np.repeat(copies[None, :], many, 0)
        size = drawn * weights
        groups.append(grow(bins, size * y, size, drawn, rng, depth=depth, leaf=leaf, split=split, pick=float(share),
                           entropy=impurity == "entropy", random_cuts=random_cuts))
    return Forest(groups)


@dataclass
class Boosted:
    start: float
    rate: float
    trees: Trees

    def predict(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.start + self.rate * summed([self.trees], x))

    def importances(self, width: int) -> np.ndarray:
        return self.trees.importances(width)


def fit_boosted(x, y, copies, weights, rng, *, rounds: int, depth: int, rate: float, leaf: int = 1, rows: float = 1.0,
                features: float = 1.0, l2: float = 1.0, each_column: bool = False) -> Boosted:
    """``rounds`` trees, each a Newton step down the log loss of a share of the rows.

    With ``each_column`` a round has a tree for every feature in turn, and no other is used
    in it, so the model is a sum of functions of one feature.
    """
    bins, size = Bins(x), copies * weights
    share = np.clip((size * y).sum() / size.sum(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    margin, made, shift, wide = np.full(len(x), start), [], 0, x.shape[1]
    for only in [*range(wide)] * rounds if each_column else [None] * rounds:
        p = logistic(margin)
        used = copies * (rng.random(len(x)) < rows) if rows < 1 else copies
        tried = np.array([only]) if each_column else rng.random(wide).argsort()[:max(1, min(wide, round(features * wide)))]
        tree, landed = grow_step(bins, weights * used * (y - p), weights * used * p * (1 - p), used, tried, depth=depth, leaf=leaf, l2=l2)
        margin += rate * tree.value[landed]
        made.append((shift, tree))
        shift += len(tree.value)
    return Boosted(start, rate, Trees(np.array([s for s, _ in made]), *(np.concatenate(p) for p in zip(*[
        (t.feature, t.cut, t.child + s, t.value, t.gain) for s, t in made], strict=True))))


@dataclass
class Perceptron:
    layers: list[np.ndarray]
    passes: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return logistic(np.maximum(x @ a + b, 0) @ c + d)


def fit_perceptron(x, y, copies, weights, rng, *, hidden: int = 32, l2: float = 1e-3, passes: int = 500, held: float = 0.1,
                   patience: int = 20, rate: float = 3e-3, batch: int = 200) -> Perceptron:
    """One hidden layer, by Adam; stops once the loss on ``held`` of the rows no longer falls."""
    size, wide = copies * weights, x.shape[1]
    order = rng.permutation(len(x))
    test, train = np.split(order, [max(1, int(held * len(x)))]) if len(x) > 1 else (order, order)
    bound = math.sqrt(6 / (wide + hidden))
    layers = [rng.uniform(-bound, bound, (wide, hidden)), np.zeros(hidden), rng.uniform(-bound, bound, hidden), np.zeros(1)]
    first, second, best, least, waited, step = [[np.zeros_like(v) for v in layers] for _ in range(2)] + [layers, np.inf, 0, 0]
    done = 0
    while done < passes and waited < patience:
        done += 1
        rng.shuffle(train)
        for low in range(0, len(train), batch):
            some = train[low:low + batch]
            a, b, c, d = layers
            middle = np.maximum(x[some] @ a + b, 0)
            error = size[some] * (logistic(middle @ c + d) - y[some]) / max(size[some].sum(), 1e-12)
            back = np.outer(error, c) * (middle > 0)
            slopes = [x[some].T @ back + l2 / len(x) * a, back.sum(0), middle.T @ error + l2 / len(x) * c, np.array([error.sum()])]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        p = np.clip(Perceptron(layers, done).predict(x[test]), 1e-12, 1 - 1e-12)
        loss = -(size[test] * (y[test] * np.log(p) + (1 - y[test]) * np.log(1 - p))).sum() / max(size[test].sum(), 1e-12)
        waited = 0 if loss < least - 1e-4 else waited + 1
        if loss < least:
            least, best = loss, [*layers]
    return Perceptron(best, done)


@dataclass
class KernelMachine:
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        z = np.cos(x @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return z @ self.weights[:-1] + self.weights[-1]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.margins(x) + self.offset)


def fit_kernel_machine(x, y, copies, weights, rng, *, cost: float = 1.0, parts: int = 300, folds: int = 5, corner: float = 0.05) -> KernelMachine:
    """A support vector machine with an RBF kernel, calibrated on the margins of rows left out.

    The kernel is the mean of ``parts`` random cosines, its width one over features times
    variance.  The hinge is rounded off over ``corner`` so that Newton's method applies.
    """
    gamma = 1 / max(x.shape[1] * x.var(), 1e-12)
    directions, phases = rng.normal(0, math.sqrt(2 * gamma), (x.shape[1], parts)), rng.uniform(0, 2 * math.pi, parts)
    z = np.column_stack([np.cos(x @ directions + phases) * math.sqrt(2 / parts), np.ones(len(x))])
    sign, size, keep = np.where(y > 0, 1.0, -1.0), copies * weights, np.r_[np.ones(parts), 1e-6]

    def solve(rows: np.ndarray) -> np.ndarray:
        w, a, s, c = np.zeros(parts + 1), z[rows], sign[rows], cost * size[rows]

        def loss(w):
            short = np.clip(1 + corner - s * (a @ w), 0, None)
            return 0.5 * keep @ (w * w) + c @ np.where(short < 2 * corner, short**2 / (4 * corner), short - corner)

        now = loss(w)
        for _ in range(100):
            short = np.clip(1 + corner - s * (a @ w), 0, None)
            bend = (short > 0) & (short < 2 * corner)
            slope = keep * w - a.T @ (c * s * np.minimum(short / (2 * corner), 1))
            step = np.linalg.solve((a[bend].T * (c[bend] / (2 * corner))) @ a[bend] + np.diag(keep), slope)
            length = 1.0
            while (after := loss(w - length * step)) > now - 1e-4 * length * (slope @ step) and length > 1e-10:
                length /= 2
            w, before, now = w - length * step, now, after
            if before - now < 1e-7 * max(1.0, now):
                break
        return w

    part, margins = rng.permutation(len(x)) % folds, np.zeros(len(x))
    for k in range(folds):
        margins[part == k] = z[part == k] @ solve(np.flatnonzero(part != k))
    model = KernelMachine(directions, phases, solve(np.arange(len(x))))
    design, beta = np.column_stack([margins, np.ones(len(x))]), np.zeros(2)
    good, bad = size @ y, size @ (1 - y)
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    for _ in range(100):
        p = logistic(design @ beta)
        step = np.linalg.solve((design.T * (size * p * (1 - p))) @ design + 1e-6 * np.eye(2), design.T @ (size * (target - p)))
        beta = beta + step * min(1.0, 5 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.offset = map(float, beta)
    return model
