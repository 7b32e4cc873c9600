"""Models fitted together equal single fits; learners find planted signals; studies go on where they stopped."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from anchorwise.operators import learners as ln
from anchorwise.operators import splits as sp
from anchorwise.operators import stacked as st
from anchorwise.plans import experiments as ex

LABEL = "target_sleep_success_15"
FEATURES = ["a", "b", "c", "none"]


def planted(rng, n, wide=6):
    x = rng.normal(size=(n, wide))
    return x, (rng.random(n) < ln.logistic(3 * x[:, 0] * (x[:, 1] > 0) + 2 * x[:, 2])).astype(float)


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(4)
    x, y = planted(rng, 400, 3)
    rows = [(i, f"p{i % 23}", int(y[i]) if i % 3 else 1, *[None if rng.random() < 0.1 else float(round(v, 1)) for v in x[i]], None) for i in range(400)]
    df = spark.createDataFrame(rows, f"episode_id long, participant_id string, {LABEL} int, a double, b double, c double, none double")
    return sp.hash_folds(df, k=3).checkpoint()


@pytest.fixture(scope="module")
def design(matrix):
    rows = st.study_rows(matrix, FEATURES, folds=(1, 2, 3)).checkpoint()
    return st.prepare(rows, FEATURES, [st.Part(f, inner, 0.8) for f in (1, 2, 3) for inner in (True, False)])


def training(matrix, part):
    train = matrix.where(F.col("fold") != part.fold)
    if part.inner:
        kept = sp.group_holdout(train, seed=42 + part.fold).where("side = 'fit'")
        train = train.join(kept.select("participant_id"), "participant_id")
    return train.join(sp.oversample_plan(train, ratio=0.8).select("episode_id", F.col("copies").alias("w")), "episode_id")


def test_every_row_is_judged_once_and_by_others(matrix, design):
    fits = [st.Fit(p, [0, 1, 2], "boosted", {"rounds": 5, "depth": 2, "rate": 0.1}) for p in range(6)]
    st.fit_blocks(design, fits, block_rows=60)
    assert all(len(f.models) > 2 for f in fits)
    scores = st.score(design, fits).toPandas()
    outer = scores[scores["fit"] % 2 == 1]
    assert sorted(outer["key"]) == list(range(400)) and scores["p"].between(0, 1).all()
    folds = {r["episode_id"]: r["fold"] for r in matrix.collect()}
    assert (outer["fold"] == outer["key"].map(folds)).all()
    assert (scores[scores["fit"] % 2 == 0]["fold"] != scores[scores["fit"] % 2 == 0]["key"].map(folds)).all()


def test_rows_of_a_study_are_dealt_over_the_cluster(spark, matrix):
    rows = st.study_rows(matrix.coalesce(1), FEATURES)
    assert rows.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism


def test_landed_rows_are_at_their_leaves():
    x, y = planted(np.random.default_rng(3), 500)
    used, landed = (np.arange(500) % 5 > 0).astype(int), np.full(500, -1)
    tree = ln.grow(ln.Bins(x), (used * (y - 0.5))[None], (used * 0.25)[None], used[None], np.random.default_rng(0), depth=4, leaf=3, per_tree=True, l2=1.0, landed=landed)
    assert ((landed < 0) == (used == 0)).all() and len(set(landed[used > 0])) > 8
    assert (tree.value[landed[used > 0]] == tree.leaves(x[used > 0])[0]).all()


def test_a_step_lands_left_out_rows_and_sums_equal_features_once():
    x, y = planted(np.random.default_rng(3), 500)
    x, used = np.column_stack([x, 2 * x[:, 0]]), (np.arange(500) % 5 > 0).astype(int)
    bins = ln.Bins(x)
    assert bins.same.tolist() == [*range(x.shape[1] - 1), 0]
    tree, landed = ln.grow_step(bins, used * (y - 0.5), used * 0.25, used, np.arange(x.shape[1])[::-1], depth=4, leaf=3, l2=1.0)
    assert (tree.value[landed] == tree.leaves(x)[0]).all()
    assert x.shape[1] - 1 in tree.feature and 0 not in tree.feature[tree.gain > 0]  # of equal features the first tried one


def test_only_the_smaller_side_of_a_large_node_is_summed(monkeypatch):
    x, y = planted(np.random.default_rng(3), 3000)
    bins, one, summed, plain = ln.Bins(x), np.ones(3000), [], ln._histograms
    grown = {}
    for near in (10_000, 100):
        monkeypatch.setattr(ln, "NEAR", near)
        monkeypatch.setattr(ln, "_histograms", lambda b, f, w, node, count, without: summed.append(np.count_nonzero((node > 0) & ~np.isin(node, without + 1))) or plain(b, f, w, node, count, without))
        summed.clear()
        grown[near] = *ln.grow_step(bins, y - 0.5, one / 4, one, np.arange(6), depth=4, leaf=3, l2=1.0), sum(summed)
    (whole, ends, many), (halved, same_ends, few) = grown.values()
    assert whole.cut.tolist() == halved.cut.tolist() and (ends == same_ends).all() and np.allclose(whole.value, halved.value)
    assert many > 11_000 and few < 6_000


@pytest.mark.parametrize("depth", [2, 5, 12])
def test_trees_summed_together_equal_their_leaves(depth):
    x, y = planted(np.random.default_rng(5), 900)
    forest = ln.fit_forest(x, y, np.ones(900, int), np.ones(900), np.random.default_rng(0), trees=7, depth=depth)
    boosted = ln.fit_boosted(x, y, np.ones(900, int), np.ones(900), np.random.default_rng(0), rounds=7, depth=depth, rate=0.1)
    for trees in (forest.groups, [boosted.trees]):
        assert (trees[0].apart() is None) == (depth == 12)
        assert (ln.summed(trees, x) == sum(g.leaves(x).sum(0) for g in trees)).all()


def test_later_rows_never_train_a_past_part(design):
    part = st.Part(2, past=True)
    st.prepare(design.rows, FEATURES, [part])
    assert part.classes.sum() == design.rows.where("fold < 2").count()


@pytest.mark.parametrize("name", [n for n in ex.MODELS if n != "logistic_regression"])
def test_families_find_a_planted_signal(name):
    rng = np.random.default_rng(2)
    x, y = planted(rng, 700)
    family, params = ex.MODELS[name]
    model = st.LEARNERS[family](x, y, np.ones(700, int), np.ones(700), np.random.default_rng(0), **params)
    test, truth = planted(rng, 3000)
    p = model.predict(test)
    rank = p.argsort().argsort() + 1
    auc = (rank[truth > 0].sum() - truth.sum() * (truth.sum() + 1) / 2) / (truth.sum() * (1 - truth).sum())
    assert auc > 0.78 and abs(p.mean() - truth.mean()) < 0.06
    if hasattr(model, "importances"):
        assert set(model.importances(6).argsort()[-3:]) == {0, 1, 2} or name == "additive_model"


def test_random_cuts_depend_on_the_seed_and_copies_count():
    x, y = planted(np.random.default_rng(1), 300)
    one, w = np.ones(300, int), np.ones(300)
    cuts = [ln.fit_forest(x, y, one, w, np.random.default_rng(s), trees=5, depth=3, bootstrap=False, random_cuts=True).groups[0].cut.tolist() for s in (1, 1, 2)]
    assert cuts[0] == cuts[1] != cuts[2]
    twice = ln.fit_forest(np.repeat(x, 2, 0), np.repeat(y, 2), np.ones(600, int), np.ones(600), np.random.default_rng(1), trees=1, depth=4, bootstrap=False, features="all", leaf=4)
    copied = ln.fit_forest(x, y, 2 * one, w, np.random.default_rng(1), trees=1, depth=4, bootstrap=False, features="all", leaf=4)
    assert np.allclose(twice.predict(x), copied.predict(x))


def test_perceptron_stops_early_and_its_penalty_shrinks_weights():
    x, y = planted(np.random.default_rng(1), 400)
    few, many = (ln.fit_perceptron(x, y, np.ones(400, int), np.ones(400), np.random.default_rng(3), l2=l2) for l2 in (1e-3, 100.0))
    assert few.passes < 500
    assert np.abs(many.layers[0]).sum() < np.abs(few.layers[0]).sum()


def test_a_study_records_failures_and_goes_on(matrix, tmp_path, monkeypatch):
    good = ex.Experiment("abc", ("a", "b", "c"))
    forest = ex.Experiment("abc", ("a", "b", "c"), "random_forest", "balanced")
    monkeypatch.setitem(ex.MODELS, "random_forest", ("forest", {"trees": 20, "depth": 3, "unknown": 1}))
    out = str(tmp_path / "study")
    first = ex.run_study(matrix, [good, forest], out, tolerate_failures=True)
    status = {r["model_name"]: r for r in first.status.collect()}
    assert status["logistic_regression"]["status"] == "ok" and status["random_forest"]["status"] == "failed"
    assert "unexpected keyword argument 'unknown'" in status["random_forest"]["reason"]
    assert [r["rows"] for r in first.summary.collect()] == [400]
    with pytest.raises(RuntimeError, match="unknown"):
        ex.run_study(matrix, [good, forest], out)

    monkeypatch.setitem(ex.MODELS, "random_forest", ("forest", {"trees": 20, "depth": 3}))
    monkeypatch.setattr(st, "fit_logistics", None)  # what is done isn't fitted again
    second = ex.run_study(matrix, [good, forest], out)
    assert {r["status"] for r in second.status.collect()} == {"ok"}
    assert second.summary.count() == 2 and second.predictions.count() == 800
    assert {r["threshold"] for r in second.predictions.where("threshold is null").collect()} == set()
