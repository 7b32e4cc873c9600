"""Out-of-fold predictions and single-model fits: structure and leakage invariants."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from anchorwise.operators import episodes as ep
from anchorwise.operators import splits as sp
from anchorwise.plans import fits, studies
from anchorwise.sources.tables import read_table


@pytest.fixture(scope="module")
def oof(spark, sf001):
    return studies.out_of_fold_predictions(spark, sf001).toPandas()


def test_one_prediction_per_valid_episode(spark, sf001, oof):
    valid = ep.build_episode_table(read_table(spark, sf001, "sleep_episodes"))
    ids = {r[0] for r in valid.select("episode_id").collect()}
    assert len(oof) == len(ids)
    assert set(oof["episode_id"]) == ids


def test_folds_are_whole_participants(oof):
    assert (oof.groupby("participant_id")["fold"].nunique() == 1).all()


def test_decisions_follow_scores_and_fold_threshold(oof):
    assert ((oof["p_success"] + oof["p_slow"] - 1).abs() < 1e-12).all()
    assert (oof.groupby("fold")["threshold"].nunique() == 1).all()
    assert oof["threshold"].between(0.05, 0.95).all()
    assert (oof["predicted_success_default"] == (oof["p_success"] >= 0.5).astype(int)).all()
    assert (oof["predicted_success_tuned"] == (oof["p_success"] >= oof["threshold"]).astype(int)).all()


def test_holdout_sides_never_share_a_participant(spark, sf001):
    eps = sp.hash_folds(ep.build_episode_table(read_table(spark, sf001, "sleep_episodes")), k=5,
                        seed=42)
    for f in range(1, 6):
        sides = sp.group_holdout(eps.where(F.col("fold") != f), seed=42 + f)
        per = sides.groupBy("participant_id").agg(F.count_distinct("side").alias("n"))
        assert per.where(F.col("n") > 1).count() == 0


def test_fit_scores_only_the_held_out_fold(spark, sf001):
    got = fits.fit_random_forest(spark, sf001).toPandas()
    core = fits.core_design(spark, sf001).where(F.col("fold") == fits.HOLDOUT_FOLD)
    assert set(got["episode_id"]) == {r[0] for r in core.select("episode_id").collect()}
    assert got["p_success"].between(0, 1).all()


def test_importance_credits_encoded_columns_to_their_source(spark, sf001):
    got = fits.feature_importance(spark, sf001, families=("logistic_regression",)).toPandas()
    assert "weekday" in set(got["source_feature"])
    assert not any(s.startswith("weekday_") for s in got["source_feature"])
    assert len(got) == len(fits.CORE_INPUTS) + 1


def test_kernel_svm_scores_are_calibrated_probabilities(spark, sf001):
    got = fits.fit_kernel_svm(spark, sf001).toPandas()
    core = fits.core_design(spark, sf001).where(F.col("fold") == fits.HOLDOUT_FOLD)
    assert len(got) == core.count()
    assert got["p_success"].between(0, 1).all()
    assert got["p_success"].nunique() > 1


def test_steps_run_at_the_same_time_and_keep_their_order():
    both = Barrier(2, timeout=20)
    assert studies.together(lambda: (both.wait(), "a")[1], lambda: (both.wait(), "b")[1]) == ["a", "b"]
    with pytest.raises(ValueError, match="second"):
        studies.together(lambda: 1, lambda: int("second"))
