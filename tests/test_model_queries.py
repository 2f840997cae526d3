"""The feature-matrix and model queries against a pandas and NumPy rebuild from the clean table."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from cartwheel.plans import models as plans
from tests.conftest import data_dir

MODEL_COLUMNS = ["event_type", "price", "brand", "category", "hour", "day", "month"]


def split_of(row) -> str:
    text = "42:split:" + "|".join("" if v is None else str(v) for v in (row.user_session, row.product_id, row.event_type))
    u = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 2**32
    return "train" if u < 0.8 else "test"


def rebuild(folder: str, purchase: bool):
    clean = pd.read_parquet(os.path.join(folder, "clean_event_log.parquet"))
    rows = clean[clean[MODEL_COLUMNS].notna().all(axis=1) & ~np.isnan(clean["price"].astype(float))].copy()
    if purchase:
        rows = rows[rows["event_type"].isin(["purchase", "cart"])].copy()
        rows["label"] = (rows["event_type"] == "purchase").astype(float)
        numeric = ["price", "hour", "day", "month"]
    else:
        rows["label"] = rows["price"].astype(float)
        numeric = ["hour", "day", "month"]
    rows["split"] = [split_of(r) for r in rows.itertuples()]
    train = rows[rows["split"] == "train"]
    slots, names = [], []
    for col in ["brand", "category"]:
        counts = train[col].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        for value in order:
            slots.append((rows[col] == value).astype(float).to_numpy())
            names.append(f"{col}={value}")
    for col in numeric:
        slots.append(rows[col].astype(float).to_numpy())
        names.append(col)
    raw = np.column_stack(slots)
    is_train = (rows["split"] == "train").to_numpy()
    std = raw[is_train].std(axis=0, ddof=1)
    scaled = np.where(std > 0, raw / np.where(std > 0, std, 1.0), 0.0)
    return rows["split"].to_numpy(), rows["label"].to_numpy(), scaled, names


def as_bag(splits, labels, matrix):
    return sorted((s, round(float(y), 9), tuple(np.round(x, 9))) for s, y, x in zip(splits, labels, matrix))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("purchase", [False, True])
def test_feature_matrix_equals_rebuild(spark, scale, purchase):
    folder = data_dir(scale)
    query = plans.purchase_feature_matrix if purchase else plans.price_feature_matrix
    got = query(spark, folder).collect()
    splits, labels, matrix, _ = rebuild(folder, purchase)
    assert as_bag([r.split for r in got], [r.label for r in got], [np.array(r.features) for r in got]) == as_bag(
        splits, labels, matrix
    )


def test_price_model_queries_equal_normal_equations(spark):
    folder = data_dir("sf0.001")
    splits, y_all, x_all, names = rebuild(folder, purchase=False)
    train = splits == "train"
    x, y = x_all[train], y_all[train]
    n = len(y)
    s = x.std(axis=0)
    live = s > 0
    xc = x[:, live] - x[:, live].mean(axis=0)
    w = np.zeros(x.shape[1])
    w[live] = np.linalg.solve(xc.T @ xc / n + (0.1 / y.std()) * np.diag(s[live] ** 2), xc.T @ (y - y.mean()) / n)
    b = y.mean() - x.mean(axis=0) @ w
    table = {r.feature: r.coefficient for r in plans.fit_price_model(spark, folder).collect()}
    assert set(table) == set(names) | {"(intercept)"}
    for name, value in zip(names, w):
        assert table[name] == pytest.approx(value, rel=1e-6, abs=1e-7)
    assert table["(intercept)"] == pytest.approx(b, rel=1e-6)
    predicted = sorted(r.prediction for r in plans.predict_price(spark, folder).collect())
    assert np.allclose(predicted, sorted(b + x_all[~train] @ w), rtol=1e-6, atol=1e-6)
    summary = plans.price_model_summary(spark, folder).first()
    assert summary.train_rows == n
    assert summary.train_rmse == pytest.approx(np.sqrt(np.mean((y - b - x @ w) ** 2)), rel=1e-6)


def test_purchase_model_queries_equal_newton_solution(spark):
    folder = data_dir("sf0.001")
    splits, y_all, x_all, names = rebuild(folder, purchase=True)
    train = splits == "train"
    x, y = x_all[train], y_all[train]
    live = x.std(axis=0) > 0
    z = np.hstack([np.ones((len(y), 1)), x[:, live]])
    penalty = np.diag([0.0] + [0.1] * int(live.sum()))
    theta = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-(z @ theta)))
        theta -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + penalty, z.T @ (p - y) / len(y) + penalty @ theta)
    w = np.zeros(x.shape[1])
    w[live] = theta[1:]
    table = {r.feature: r.coefficient for r in plans.fit_purchase_model(spark, folder).collect()}
    for name, value in zip(names, w):
        assert table[name] == pytest.approx(value, rel=1e-3, abs=1e-5)
    assert table["(intercept)"] == pytest.approx(theta[0], rel=1e-3, abs=1e-5)
    margins = sorted(r.raw_margin for r in plans.predict_purchase(spark, folder).collect())
    assert np.allclose(margins, sorted(theta[0] + x_all[~train] @ w), rtol=1e-3, atol=1e-4)
