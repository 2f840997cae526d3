"""Bootstrap intervals against resamples drawn row by row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import evaluation
from cartwheel.plans.evaluation import metric_error_bars
from tests.conftest import data_dir


def _auc(y, s):
    pos, neg = s[y == 1], np.sort(s[y == 0])
    below, upto = np.searchsorted(neg, pos, "left"), np.searchsorted(neg, pos, "right")
    return (below + upto).sum() / (2 * len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_intervals_equal_drawn_resamples(spark, scale):
    folder, rng = data_dir(scale), np.random.default_rng(3)
    bars = {r.metric: r for r in metric_error_bars(spark, folder).collect()}
    assert list(bars) == ["rmse", "mae", "r2", "accuracy", "precision", "recall", "f1", "auc"]
    prices = spark.read.parquet(f"{folder}/price_predictions.parquet").select("label", "prediction").toPandas().to_numpy(float)
    scores = spark.read.parquet(f"{folder}/purchase_scores.parquet").select("label", "prediction", F.col("probability")[1]).toPandas().to_numpy(float)
    drawn = {"rmse": [], "mae": [], "r2": [], "accuracy": [], "auc": []}
    for _ in range(4000):
        y, p = prices[rng.integers(0, len(prices), len(prices))].T
        drawn["rmse"].append(np.sqrt(((y - p) ** 2).mean()))
        drawn["mae"].append(np.abs(y - p).mean())
        drawn["r2"].append(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
        y, p, s = scores[rng.integers(0, len(scores), len(scores))].T
        drawn["accuracy"].append((y == p).mean())
        drawn["auc"].append(_auc(y, s))
    for metric, values in drawn.items():
        low, high = np.percentile(values, [2.5, 97.5])
        assert abs(bars[metric].low - low) < 0.15 * (high - low), metric
        assert abs(bars[metric].high - high) < 0.15 * (high - low), metric


def test_same_rows_in_any_order_give_the_same_intervals(spark):
    rows = [(float(i % 7), float(i % 5)) for i in range(300)]
    a, b = (evaluation.regression_error_bars(spark.createDataFrame(r, "label double, prediction double").repartition(n)) for r, n in ((rows, 1), (rows[::-1], 5)))
    assert all(a[m] == pytest.approx(b[m], rel=1e-9) for m in a)


def test_undefined_metrics_have_no_interval(spark):
    one_class = spark.createDataFrame([(1.0, 1.0, 0.7), (1.0, 0.0, 0.2)], "label double, prediction double, score double")
    assert evaluation.classification_error_bars(one_class, F.col("score"))["auc"] == (None, None)
    assert set(evaluation.classification_error_bars(one_class.limit(0), F.col("score")).values()) == {(None, None)}
    assert evaluation.regression_error_bars(one_class)["r2"] == (None, None)
    assert set(evaluation.regression_error_bars(one_class.limit(0)).values()) == {(None, None)}
