"""Choosing a penalty, limits on iterations, and scoring with a stored model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.functions.hashing import unit_hash
from cartwheel.operators import features as feature_ops
from cartwheel.operators import models as model_ops
from cartwheel.plans import models as plans
from tests.conftest import data_dir
from tests.test_models import planted_events


def test_penalties_equal_separate_fits(spark):
    """Twenty fits by the normal equations, each on the rows of four folds, give the errors that one pass gives."""
    folder = data_dir("sf0.001")
    train = feature_ops.with_split(plans.clean_log(spark, folder), keep=feature_ops.SPLIT_KEY).filter("split = 'train'")
    key = [F.col(c) for c in feature_ops.SPLIT_KEY]
    rows = train.select("brand", "category", "hour", "day", "month", "price", F.floor(unit_hash(*key, purpose="fold") * 5).alias("fold")).toPandas()
    want = {}
    for penalty in (0.1, 1.0, 10.0, 100.0):
        errors = []
        for fold in sorted(set(rows.fold)):
            own, held = rows[rows.fold != fold], rows[rows.fold == fold]

            def slots(some):
                return np.column_stack([*[(some[c] == v) * 1.0 for c in ("brand", "category") for v in sorted(set(own[c]))], some[["hour", "day", "month"]].astype(float)])

            x, y = slots(own), own.price.to_numpy()
            live = x.std(axis=0) > 0
            centred = x[:, live] - x[:, live].mean(axis=0)
            w = np.linalg.solve(centred.T @ centred / len(y) + penalty / y.std() * np.diag(x[:, live].var(axis=0)), centred.T @ (y - y.mean()) / len(y))
            predicted = y.mean() + (slots(held)[:, live] - x[:, live].mean(axis=0)) @ w
            errors.append(np.sqrt(np.mean((held.price - predicted) ** 2)))
        want[penalty] = np.mean(errors)
    found = {r.penalty: (r.rmse, r.best) for r in plans.price_penalty_selection(spark, folder).collect()}
    assert {p: rmse for p, (rmse, _) in found.items()} == pytest.approx(want, rel=1e-8)
    assert [p for p, (_, best) in found.items() if best] == [min(want, key=want.get)]


def test_iteration_limit(spark):
    """A model asked to converge fails when it cannot; a budgeted one is returned as it stands."""
    train = plans.prepare_purchase(planted_events(spark, n=600)).train
    with pytest.raises(RuntimeError, match="did not converge"):
        model_ops.fit_purchase_model(train, max_iter=2)
    assert model_ops.fit_purchase_model(train, max_iter=2, must_converge=False).summary.totalIterations == 2


def test_stored_model_scores_alike_in_another_session(spark, scratch_dir):
    prepared = plans.prepare_purchase(planted_events(spark, n=1500))
    model = model_ops.fit_purchase_model(prepared.train, max_iter=100)
    model_ops.save_purchase_model(prepared.features, model, f"{scratch_dir}/model")
    rows = prepared.test.select("brand", "category", "price", "hour", "day", "month").limit(50).toPandas()
    rows.loc[0, "brand"] = rows.loc[1, "category"] = "never seen"
    other = spark.newSession()
    scored = model_ops.score_purchases(f"{scratch_dir}/model", other.createDataFrame(rows)).toPandas()
    table = {r.feature: r.coefficient for r in model_ops.coefficient_table(spark, model, prepared.features.slot_names).collect()}
    scale = dict(zip(prepared.features.slot_names, prepared.features.pipeline.stages[-1].std.toArray()))
    for r in scored.itertuples():
        slots = {f"brand={r.brand}": 1, f"category={r.category}": 1, "price": r.price, "hour": r.hour, "day": r.day, "month": r.month}
        margin = table["(intercept)"] + sum(table[s] * v / scale[s] for s, v in slots.items() if scale.get(s))
        assert r.purchase_probability == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-9)


def test_carts_of_the_raw_log_are_all_scored(spark):
    folder = data_dir("odd")
    scored = plans.score_new_carts(spark, folder).collect()
    carts = plans.clean_events(plans.raw_log(spark, folder)).filter("event_type = 'cart' AND NOT isnan(price)").dropna(subset=["price", "brand", "category", "hour", "day", "month"])
    assert sorted((r.user_id, r.user_session, r.product_id, r.price) for r in scored) == sorted(map(tuple, carts.select("user_id", "user_session", "product_id", "price").collect()))
    assert all(0 < r.purchase_probability < 1 for r in scored)
