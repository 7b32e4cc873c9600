"""Operators checked against brute-force Python on small rows built here.

The rows include the awkward cases: tied scores, a single-class group,
readings exactly at the anchor or exactly at the window start, NaN gaps and
repeated record ids.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from anchorwise.operators import features as fx
from anchorwise.operators import metrics as mt

T0 = dt.datetime(2024, 1, 10, 22, 0, 0)


def _scored(spark, n=300, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = rng.random() < 0.4
        # Scores on a coarse grid so that many rows tie.
        p = round(min(1.0, max(0.0, rng.gauss(0.55 if y else 0.4, 0.2))), 1)
        rows.append((i, "a" if i % 3 else "b", int(y), p))
    rows.append((n, "c", 1, 0.3))  # group c has one class only
    return spark.createDataFrame(rows, "id long, g string, y int, p double"), rows


def _brute_auc(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return won / (len(pos) * len(neg))


def _brute_ap(pairs):
    pos_total = sum(y for y, _ in pairs)
    if pos_total == 0:
        return None
    ap, prev_recall = 0.0, 0.0
    for t in sorted({p for _, p in pairs}, reverse=True):
        sel = [y for y, p in pairs if p >= t]
        tp = sum(sel)
        recall = tp / pos_total
        ap += (recall - prev_recall) * (tp / len(sel))
        prev_recall = recall
    return ap


def test_roc_auc_matches_pair_counting(spark):
    df, rows = _scored(spark)
    got = {r["g"]: r["roc_auc"] for r in mt.roc_auc(df, "y", "p", by=["g"]).collect()}
    for g in ("a", "b", "c"):
        want = _brute_auc([(y, p) for _, gg, y, p in rows if gg == g])
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_average_precision_matches_step_sum(spark):
    df, rows = _scored(spark)
    got = {r["class"]: r["average_precision"] for r in mt.average_precision(df, "y", "p").collect()}
    assert got["success"] == pytest.approx(_brute_ap([(y, p) for *_, y, p in rows]), abs=1e-12)
    assert got["slow"] == pytest.approx(_brute_ap([(1 - y, 1 - p) for *_, y, p in rows]),
                                        abs=1e-12)


def test_threshold_curve_and_choice(spark):
    df, rows = _scored(spark)
    curve = mt.threshold_curve(df, "y", "p", keep_key=True)
    got = {round(r["threshold"], 2): r for r in curve.collect()}
    assert len(got) == 91
    P = sum(r[2] for r in rows)
    N = len(rows) - P
    best = None
    for k in range(5, 96):
        t = k / 100
        tp = sum(1 for *_, y, p in rows if y == 1 and p >= t)
        tn = sum(1 for *_, y, p in rows if y == 0 and p < t)
        assert got[t]["recall_success"] == pytest.approx(tp / P)
        ba = (tp / P + tn / N) / 2
        assert got[t]["balanced_accuracy"] == pytest.approx(ba)
        if best is None or ba > best[1] + 1e-15:
            best = (t, ba)
    chosen = mt.choose_threshold(curve).first()
    assert chosen["threshold"] == pytest.approx(best[0])


def test_probability_losses(spark):
    df, rows = _scored(spark)
    out = mt.probability_losses(df, "y", "p").first()
    brier = sum((p - y) ** 2 for *_, y, p in rows) / len(rows)
    eps = mt.LOG_LOSS_EPS
    ll = -sum(y * math.log(min(max(p, eps), 1 - eps)) + (1 - y) * math.log(1 - min(max(p, eps), 1 - eps))
              for *_, y, p in rows) / len(rows)
    assert out["brier"] == pytest.approx(brier)
    assert out["log_loss"] == pytest.approx(ll)


def _newton_numpy(x, y, l2):
    z = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(z.shape[1])
    pen = np.eye(z.shape[1]) * l2
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        g = z.T @ (y - p) - pen @ beta
        h = (z * (p * (1 - p))[:, None]).T @ z + pen
        step = np.linalg.solve(h, g)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_lookback_stats_window_edges(spark):
    episodes = spark.createDataFrame(
        [(1, "p1", T0), (2, "p1", _at(24 * 60)), (3, "p2", T0)],
        "episode_id long, participant_id string, bedtime_start_timestamp timestamp")
    nan = float("nan")
    late = _at(3 * 24 * 60)
    readings = spark.createDataFrame([
        ("p1", _at(0), 99.0, 10.0, late),     # exactly at bedtime: excluded
        ("p1", _at(-60), 60.0, 20.0, late),   # exactly one hour before: inside the 1 h window
        ("p1", _at(-60), 65.0, 20.0, T0),     # superseded by the later ingestion above
        ("p1", _at(-61), 70.0, nan, late),    # gap in rmssd
        ("p1", _at(-61), 70.0, nan, late),    # exact repeat
        ("p1", _at(-360), 80.0, 40.0, late),  # exactly six hours before: inside 6 h only
        ("p1", _at(-361), 90.0, 50.0, late),  # outside every window
        ("p2", _at(-30), None, 5.0, late),
    ], "participant_id string, ts timestamp, hr double, hrv_rmssd double, ingested_at timestamp")
    out = {r["episode_id"]: r for r in fx.lookback_stats(
        episodes, fx.clean_readings(readings), hours=(1, 6),
        measures={"hr": "hr", "rmssd": "hrv_rmssd"}).collect()}
    assert out[1]["hrv_1h_count"] == 1 and out[1]["hrv_1h_hr_mean"] == 60.0
    assert out[1]["hrv_6h_count"] == 3
    assert out[1]["hrv_6h_hr_mean"] == pytest.approx(70.0)
    # NaN gaps count as missing, so only 20 and 40 remain.
    assert out[1]["hrv_6h_rmssd_mean"] == pytest.approx(30.0)
    assert out[2]["hrv_6h_count"] == 0 and out[2]["hrv_6h_hr_mean"] is None
    assert out[3]["hrv_1h_hr_mean"] is None and out[3]["hrv_1h_rmssd_mean"] == 5.0


def test_asof_join_strictly_before_with_ties(spark):
    episodes = spark.createDataFrame(
        [(1, "p1", T0), (2, "p2", T0), (3, "p3", T0)],
        "episode_id long, participant_id string, bedtime_start_timestamp timestamp")
    reports = spark.createDataFrame([
        (10, "p1", _at(0), 7.0, 1.0, 1.0),    # at bedtime: not before it
        (11, "p1", _at(-5), 3.0, 2.0, 2.0),
        (12, "p1", _at(-5), 4.0, 3.0, 3.0),   # same time, larger id wins
        (12, "p1", _at(-5), 4.0, 3.0, 3.0),   # repeated copy
        (13, "p1", _at(-50), 5.0, 4.0, 4.0),
        (20, "p2", _at(-25 * 60), 1.0, 1.0, 1.0),  # older than the tolerance
    ], "record_id long, participant_id string, ts timestamp, mood double, stress double, "
       "energy double")
    out = {r["episode_id"]: r for r in fx.asof_join(episodes, reports).collect()}
    assert out[1]["record_id"] == 12 and out[1]["mood"] == 4.0
    assert out[1]["age_minutes"] == pytest.approx(5.0)
    assert out[2]["record_id"] is None
    assert out[3]["record_id"] is None
