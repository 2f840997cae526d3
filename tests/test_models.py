"""Feature encoding, and both models against NumPy solves of their objectives.

The model tests plant a known signal in generated rows: price depends on
brand, category and hour; purchase against cart depends on price and brand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cartwheel.operators import evaluation
from cartwheel.operators import features as feature_ops
from cartwheel.operators import models as model_ops
from cartwheel.plans import models as plans
from cartwheel.schemas import CLEAN_SCHEMA


def test_index_order_and_unseen_values(spark):
    train = spark.createDataFrame([(v, 1.0) for v in "bbaaczzz"], "x string, n double").withColumn("split", F.lit("train"))
    fm = feature_ops.fit_features(train, ["x"], [])
    assert fm.labels == {"x": ["z", "a", "b", "c"]}
    assert fm.slot_names == ["x=z", "x=a", "x=b", "x=c"]
    probe = spark.createDataFrame([("z",), ("q",), (None,)], "x string")
    vectors = [r.f for r in fm.transform(probe).select(vector_to_array("features").alias("f")).collect()]
    assert [len(v) for v in vectors] == [4, 4, 4]
    assert vectors[1] == [0.0] * 4 and vectors[2] == [0.0] * 4 and vectors[0][0] > 0


def test_scaling_divides_by_sample_deviation(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    fm = feature_ops.fit_features(train, [], ["a", "b"])
    got = [r.f for r in fm.transform(train).select(vector_to_array("features").alias("f")).collect()]
    assert got == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_empty_brand_is_a_value(spark):
    train = spark.createDataFrame([("",), ("",), ("x",)], "brand string")
    fm = feature_ops.fit_features(train, ["brand"], [])
    assert fm.labels == {"brand": ["", "x"]}


def planted_events(spark, n=4000, seed=11):
    rng = np.random.default_rng(seed)
    brands = np.array(["acme", "Acme", "zed", "", "north", "vela"])
    brand_effect = np.array([40.0, -10.0, 25.0, 0.0, -30.0, 60.0])
    cats = np.array(["electronics", "furniture", "kids", "sport"])
    cat_effect = np.array([100.0, 60.0, -20.0, 5.0])
    b = rng.integers(0, len(brands), n)
    c = rng.integers(0, len(cats), n)
    hour = rng.integers(0, 24, n)
    day = rng.integers(1, 8, n)
    month = rng.integers(9, 12, n)
    price = np.round(150 + brand_effect[b] + cat_effect[c] + 2.0 * hour + rng.normal(0, 5, n), 2)
    logit = -1.0 + 0.004 * price + np.where(b == 2, 1.0, 0.0)
    bought = rng.random(n) < 1 / (1 + np.exp(-logit))
    kinds = np.where(bought, "purchase", "cart")
    rows = [
        (str(kinds[i]), str(1000 + i), str(brands[b[i]]), float(price[i]), "u", f"session-{i}", "p", str(cats[c[i]]),
         int(hour[i]), int(day[i]), int(month[i]), 2025)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def train_matrix(prepared):
    rows = prepared.train.select(vector_to_array("features").alias("x"), "label").collect()
    return np.array([r.x for r in rows]), np.array([r.label for r in rows])


def test_ridge_matches_normal_equations(spark):
    prepared = plans.prepare_price(planted_events(spark))
    model = model_ops.fit_price_model(prepared.train, 0.1)
    x, y = train_matrix(prepared)
    n = len(y)
    s = x.std(axis=0)
    lam = 0.1 / y.std()
    live = s > 0
    xc = x[:, live] - x[:, live].mean(axis=0)
    a = xc.T @ xc / n + lam * np.diag(s[live] ** 2)
    w_live = np.linalg.solve(a, xc.T @ (y - y.mean()) / n)
    w = np.zeros(x.shape[1])
    w[live] = w_live
    b = y.mean() - x.mean(axis=0) @ w
    table = {r.feature: r.coefficient for r in model.coefficients().collect()}
    assert np.allclose([table[name] for name in prepared.features.slot_names], w, rtol=1e-6, atol=1e-8)
    assert table["(intercept)"] == pytest.approx(b, rel=1e-6) and len(table) == len(w) + 1
    test_metrics = evaluation.regression_metrics(model_ops.predict_price(model, prepared.test)).first()
    assert test_metrics.r2 > 0.9


def test_ridge_is_exact_with_thousands_of_brands(spark):
    """Most rows of a brand fall in one category, which iterative solvers find hard."""
    rng = np.random.default_rng(5)
    n, brands = 30_000, 5_000
    b = np.concatenate([np.arange(brands), rng.integers(0, brands, n - brands)])
    c = np.where(rng.random(n) < 0.95, b % 6, rng.integers(0, 6, n))
    z = np.column_stack([rng.integers(0, 24, n), rng.integers(1, 8, n), rng.integers(9, 12, n)]).astype(float)
    y = 100 + 30 * rng.normal(size=brands)[b] + 20.0 * c + z[:, 0] + rng.normal(0, 5, n)
    rows = pd.DataFrame({"brand": b.astype(str), "category": c.astype(str), "hour": z[:, 0], "day": z[:, 1], "month": z[:, 2], "label": y})
    model = model_ops.fit_price_model(spark.createDataFrame(rows))
    # At the minimum the gradient is zero.
    slots = [(b == v).astype(float) for v in range(0, brands, 50)] + [(c == v).astype(float) for v in range(6)] + list(z.T)
    places = [*range(0, brands, 50), *range(brands, brands + 9)]
    deviation = np.concatenate([indicator_deviation(b), indicator_deviation(c), z.std(axis=0)])
    table = {r.feature: r.coefficient for r in model.coefficients().collect()}
    names = [*(f"brand={v}" for v in range(brands)), *(f"category={v}" for v in range(6)), "hour", "day", "month"]
    w = np.array([table[name] for name in names]) / deviation * np.sqrt((n - 1) / n)
    error = y - model.intercept - w[b] - w[brands + c] - z @ w[-3:]
    assert abs(error.mean()) < 1e-9
    for slot, place in zip(slots, places):
        assert slot @ error / n == pytest.approx(0.1 / y.std() * deviation[place] ** 2 * w[place], rel=1e-6, abs=1e-9)


def indicator_deviation(values):
    share = np.bincount(values) / len(values)
    return np.sqrt(share * (1 - share))


def newton_logistic(x, y, reg, iters=50):
    live = x.std(axis=0) > 0
    z = np.hstack([np.ones((len(y), 1)), x[:, live]])
    penalty = np.diag([0.0] + [reg] * int(live.sum()))
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(z @ w)))
        grad = z.T @ (p - y) / len(y) + penalty @ w
        hess = (z * (p * (1 - p))[:, None]).T @ z / len(y) + penalty
        w -= np.linalg.solve(hess, grad)
    coef = np.zeros(x.shape[1])
    coef[live] = w[1:]
    return w[0], coef


def test_logistic_matches_newton_solution(spark):
    prepared = plans.prepare_purchase(planted_events(spark))
    model = model_ops.fit_purchase_model(prepared.train, 0.1, 0.0, plans.CONVERGED_MAX_ITER, plans.CONVERGED_TOL)
    x, y = train_matrix(prepared)
    b, w = newton_logistic(x, y, 0.1)
    assert model.intercept == pytest.approx(b, rel=1e-3, abs=1e-6)
    assert np.allclose(model.coefficients.toArray(), w, rtol=1e-3, atol=1e-6)
    preds = model_ops.predict_purchase(model, prepared.test)
    row = preds.first()
    assert row.probability[1] == pytest.approx(1 / (1 + np.exp(-row.raw_margin)))
    assert row.prediction == (1.0 if row.probability[1] > 0.5 else 0.0)


def test_coefficient_table_names_every_slot(spark):
    prepared = plans.prepare_purchase(planted_events(spark, n=600))
    model = model_ops.fit_purchase_model(prepared.train, max_iter=100)
    table = model_ops.coefficient_table(spark, model, prepared.features.slot_names).collect()
    names = [r.feature for r in table]
    assert names[-1] == "(intercept)" and "hour" in names and "brand=" in names
    assert len(names) == len(model.coefficients) + 1


def test_split_is_disjoint_and_stable(spark):
    events = planted_events(spark, n=2000)
    a = feature_ops.with_split(events)
    b = feature_ops.with_split(events.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter(F.col("split") == "train").count() / a.count()
    assert 0.75 < share < 0.85


def test_added_model_reports_agree_with_the_job_metrics(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    per_category = plans.price_error_by_category(spark, folder).collect()
    prepared, model = plans._price_fit(spark, folder)
    overall = evaluation.regression_metrics(model_ops.predict_price(model, prepared.test)).first()
    assert sum(r.test_rows for r in per_category) == overall.rows
    sse = sum(r.rmse ** 2 * r.test_rows for r in per_category)
    assert np.sqrt(sse / overall.rows) == pytest.approx(overall.rmse, rel=1e-9)
    curve = sorted(plans.training_roc_curve(spark, folder).collect(), key=lambda r: r.point)
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(plans.purchase_model_summary(spark, folder).first().train_auc, rel=1e-9)
