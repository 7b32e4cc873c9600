"""Text quality scores from a naive Bayes support vector machine.

A text becomes the set of its n-grams: its words, and runs of one to four token shapes
(lower case, capitals, symbols, ..., and whether the token repeats one just before it).
Each n-gram counts as the log ratio of how often it occurs in good and in bad texts, and a
linear hinge-loss model is fitted to these values by dual coordinate descent
(Wang and Manning, 2012; Hsieh et al., 2008).
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
SHAPES, RUN, WORDS = 16, 4, 1 << 18
#: Where the runs of each length and the hashed words start among the features.
STARTS = [sum(SHAPES**k for k in range(1, n)) for n in range(1, RUN + 2)]
FEATURES = STARTS[-1] + WORDS


class _Memo(dict):
    """What ``make`` says of a key, kept; emptied when it holds a million keys."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= 1_000_000:
            self.clear()
        value = self[key] = self.make(key)
        return value


def _shape(token: str) -> int:
    if token.isalpha():
        return 0 if token.islower() else 1 if token[1:].islower() or len(token) == 1 else 2 if token.isupper() else 3
    return 4 if token[0].isdigit() else 5 if token in ".,;:?" else 6 if len(token) == 1 else 7


def _word(token: str) -> int:
    return STARTS[-1] + zlib.crc32(token.lower().encode("utf-8", "replace")) % WORDS


def _features(text: str | None, shapes: _Memo, words: _Memo) -> np.ndarray:
    """Sorted numbers of the n-grams that a text holds."""
    tokens = TOKEN.findall(text or "")
    if not tokens:
        return np.zeros(0, np.int64)
    runs = np.fromiter(map(shapes.__getitem__, tokens), np.int64, len(tokens))
    runs[1:] += 8 * np.fromiter(map(str.__eq__, tokens, tokens[1:]), bool, len(tokens) - 1)
    runs[2:] |= 8 * np.fromiter(map(str.__eq__, tokens, tokens[2:]), bool, max(len(tokens) - 2, 0))
    found, codes = [np.array(sorted({words[t] for t in set(tokens)}))], np.zeros_like(runs)
    for n in range(1, min(RUN, len(tokens)) + 1):
        codes = codes[: len(tokens) - n + 1] * SHAPES + runs[n - 1:]
        found.append(STARTS[n - 1] + np.flatnonzero(np.bincount(codes, minlength=1)))
    return np.concatenate([*found[1:], found[0]])


def _scaled(ratio: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The log ratios of a text's n-grams, as a vector of length one."""
    values = ratio[row]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row] @ _scaled(self.ratio, row)) + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        shapes, words = _Memo(_shape), _Memo(_word)
        margins = np.array([self.margin(_features(t, shapes, words)) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def _descend(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, *, cost: float, passes: int, tolerance: float = 0.01, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss; y is -1 or 1."""
    values = [_scaled(ratio, r) for r in rows]
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    most = cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))  # both classes weigh the same
    order, rng = np.arange(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        rng.shuffle(order)
        moved = 0.0
        for i in order:
            row, v = rows[i], values[i]
            gradient = y[i] * (weights[row] @ v + bias) - 1
            step = min(max(alpha[i] - gradient / (v @ v + 1), 0.0), most[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[row] += step * y[i] * v
                bias += step * y[i]
                moved = max(moved, abs(step))
        if moved < tolerance * cost:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins of unseen texts."""
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    share = len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-6 * np.eye(2), x.T @ (share * (target - p)))
        beta += step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], good: np.ndarray, *, cost: float = 1.0, passes: int = 50, folds: int = 3) -> QualityModel:
    """The model of texts given as n-gram numbers; the curve from margins to scores is fitted out of fold."""
    def part(chosen: np.ndarray) -> QualityModel:
        counts = np.ones((2, FEATURES))
        for i in chosen:
            counts[int(good[i]), rows[i]] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        texts = [rows[i] for i in chosen]
        return QualityModel(ratio, *_descend(texts, np.where(good[chosen], 1.0, -1.0), ratio, cost=cost, passes=passes))

    where = np.arange(len(rows)) % folds
    margins = np.zeros(len(rows))
    for k in range(folds):
        model = part(np.flatnonzero(where != k))
        margins[where == k] = [model.margin(rows[i]) for i in np.flatnonzero(where == k)]
    model = part(np.arange(len(rows)))
    model.slope, model.offset = _calibrate(margins, good)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_class: int = 3000) -> QualityModel:
    """A model from at most ``per_class`` texts of each label, picked by a hash of their ids.

    Labels other than 0 and 1 and null texts are left out.  Without texts of both labels every
    score is the share of good ones, or one half if there are none at all.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).dropDuplicates(["id"])
    picked = None
    for good in (True, False):
        some = marked.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def grams(batches):
        shapes, words = _Memo(_shape), _Memo(_word)
        for batch in batches:
            rows = [_features(t, shapes, words).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), pa.array(rows, pa.list_(pa.int32()))], names=["id", "good", "grams"])

    kind = labels.schema[id_col].dataType.simpleString()
    sample = (texts.join(F.broadcast(picked), "id").select("id", "good", "text")  # 2 x per_class rows at most
              .mapInArrow(grams, f"id {kind}, good boolean, grams array<int>").toArrow().sort_by("id"))
    good = np.array(sample.column("good").to_pylist(), bool)
    if min(good.sum(), (~good).sum()) < 3:
        share = (good.sum() + 1e-3) / (len(good) + 2e-3)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    column = sample.column("grams").combine_chunks()
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return fit([values[a:b] for a, b in zip(ends, ends[1:], strict=False)], good)


def quality(text: Column | str, model: QualityModel) -> Column:
    """Score from 0 to 1 of a whole text; null and empty texts hold no n-grams and score alike."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts.to_pylist())), "double")(text)
