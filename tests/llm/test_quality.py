"""Quality scores on made-up texts, and the solver against its optimality conditions."""

import numpy as np
from pyspark.sql import functions as F

from anchorwise.llm import quality_model as q


def text_of(i, good):
    rng = np.random.default_rng(i)
    words = rng.choice(["the", "of", "river", "stone", "light", "and", "harbour", "quiet"], 30)
    return " ".join(words).capitalize() + "." if good else " | ".join(words) if i % 3 else " ".join([words[0].upper() + "!!"] * 30)


def test_held_out_accuracy(spark):
    rows = [(i, text_of(i, i % 4 > 0), int(i % 4 > 0), 1) for i in range(400)]
    rows += [(400, None, 1, 1), (401, "", None, 1), (402, "The river. " * 50_000, None, 1)]
    docs = spark.createDataFrame([r[:2] + r[3:] for r in rows], "doc_id long, text string, id int")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(1, 1)] * 2, "doc_id long, quality int")
    model = q.learn_quality(docs, labels, per_class=200)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", q.quality("text", model).alias("s")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == good for i, _, good, _ in rows[:400] if i % 5 == 0)
    assert scores[400] == scores[401]


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(5)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert q.learn_quality(docs, labels).score(["x"])[0] > 0.99
    assert q.learn_quality(docs, labels.limit(0)).score(["x", None]).tolist() == [0.5, 0.5]
    assert docs.limit(0).select(q.quality("text", q.learn_quality(docs, labels))).count() == 0


def test_coordinate_descent_reaches_the_least_loss():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(30, 8, replace=False)) for _ in range(60)]
    y = np.where(rng.random(60) < 0.5, 1.0, -1.0)
    ratio = np.zeros(q.FEATURES)
    ratio[:30] = rng.normal(size=30)

    def loss(w, b):
        each = len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
        margins = np.array([w[r] @ q._scaled(ratio, r) + b for r in rows])
        return 0.5 * (w @ w + b * b) + (each * np.maximum(0, 1 - y * margins)).sum()

    w, b = q._descend(rows, y, ratio, cost=1.0, passes=5000, tolerance=1e-9)
    least = loss(w, b)
    for _ in range(200):
        step = np.zeros(q.FEATURES)
        step[:30] = rng.normal(size=30) * 10.0 ** rng.uniform(-4, 0)
        assert loss(w + step, b + rng.normal() * 0.01) > least - 1e-5
