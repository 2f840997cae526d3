"""Metrics on small scored tables with known answers, and ROC invariants."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import charts, evaluation

SCORED = [(0.0, 0.0, 0.1), (0.0, 0.0, 0.2), (0.0, 0.0, 0.4), (1.0, 0.0, 0.4), (0.0, 1.0, 0.6), (0.0, 1.0, 0.7), (1.0, 1.0, 0.8)]


def scored(spark, rows=SCORED):
    return spark.createDataFrame(rows, "label double, prediction double, score double")


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    r = evaluation.regression_metrics(df).first()
    assert (r.rows, round(r.rmse, 6), round(r.mae, 6), round(r.r2, 6)) == (4, 1.224745, 1.0, 0.571429)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, prediction double")
    assert evaluation.regression_metrics(const).first().r2 is None


def test_classification_metrics_and_auc(spark):
    m = evaluation.classification_metrics(scored(spark)).first()
    assert [round(x, 6) for x in (m.accuracy, m.precision, m.recall, m.f1)] == [0.571429, 0.630952, 0.571429, 0.590476]
    assert evaluation.roc_auc(scored(spark), F.col("score")).first().auc == pytest.approx(0.75)
    never = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    m = evaluation.classification_metrics(never).first()
    assert (round(m.precision, 6), round(m.f1, 6)) == (0.444444, 0.533333)


def test_auc_with_one_class_is_null(spark):
    df = scored(spark, [(1.0, 1.0, 0.3), (1.0, 1.0, 0.5)])
    assert evaluation.roc_auc(df, F.col("score")).first().auc is None


def test_roc_curve_and_auc_agree_with_pair_counting(spark):
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.4), 0.0, round(rng.random(), 2)) for _ in range(3000)]
    df = scored(spark, rows)
    pos = [s for y, _, s in rows if y == 1.0]
    neg = [s for y, _, s in rows if y == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert evaluation.roc_auc(df, F.col("score")).first().auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    curve = sorted(evaluation.roc_curve(df, F.col("score")).collect(), key=lambda r: r.point)
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(curve, curve[1:]))
    assert len(curve) == len({s for _, _, s in rows}) + 1
    trapezoid = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(curve, curve[1:]))
    assert trapezoid == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-9)


def test_confusion_matrix_is_dense(spark):
    df = scored(spark, [(1.0, 1.0, 0.9), (1.0, 1.0, 0.8)])
    cells = {r.actual: (r.predicted_0, r.predicted_1) for r in evaluation.confusion_matrix(df).collect()}
    assert cells == {0: (0, 0), 1: (0, 2)}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (5.0,), (None,), (float("nan"),)], "v double")
    h = charts.equal_width_histogram(df, F.col("v"), 4).orderBy("bin").collect()
    assert [r.rows for r in h] == [1, 2, 0, 1]
    assert (h[0].bin_start, h[-1].bin_end) == (1.0, 5.0)
    same = charts.equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), F.col("v"), 10).collect()
    assert sum(r.rows for r in same) == 2 and min(r.bin_start for r in same) == 1.5
    empty = charts.equal_width_histogram(spark.createDataFrame([(None,)], "v double"), F.col("v"), 10)
    assert empty.count() == 0


def test_box_stats_interpolate(spark):
    df = spark.createDataFrame([("c", 2.0), ("c", 3.0), ("c", 4.0), ("c", 5.0), ("c", 100.0), ("d", float("nan"))], "category string, price double")
    r = charts.box_stats(df).collect()
    assert len(r) == 1
    box = r[0]
    assert (box.rows, box.q1, box.median, box.q3) == (5, 3.0, 4.0, 5.0)
    assert (box.whisker_low, box.whisker_high, box.outliers) == (2.0, 5.0, 1)


def test_approx_quartiles_rank_error(spark):
    rng = random.Random(3)
    values = [round(rng.lognormvariate(4, 1), 2) for _ in range(20000)]
    df = spark.createDataFrame([("c", v) for v in values], "category string, price double")
    r = charts.approx_quartiles(df).first()
    ordered = sorted(values)
    n = len(ordered)
    for p, got in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        lo = sum(1 for v in ordered if v < got)
        hi = sum(1 for v in ordered if v <= got)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    assert r.q1 <= r.median <= r.q3
