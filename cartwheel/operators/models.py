"""Ridge regression of price and logistic regression of purchase against cart.

Ridge is solved exactly from grouped sums, at every number of brands. Logistic
regression is MLlib's L-BFGS on the scaled feature vectors, one distributed
gradient aggregation per iteration. Both penalize standardized coefficients, so
with a penalty of 0.1: ridge minimizes (1/2n) sum (y - b - w.x)^2 + (L/2) sum (s_j w_j)^2 with
L = 0.1 / stddev_pop(y), and logistic regression minimizes mean log-loss +
(0.1/2) sum w_j^2 (the slots already have unit sample deviation). Slots with
zero deviation get coefficient 0, and intercepts are not penalized.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.features import FeatureModel
from cartwheel.operators.ridge import RidgeModel, fit_ridge


def fit_price_model(train: DataFrame, reg_param: float = 0.1) -> RidgeModel:
    """Ridge regression of `label` on brand, category, hour, day and month, with intercept."""
    return fit_ridge(train, "brand", "category", ["hour", "day", "month"], reg_param)


def fit_purchase_model(
    train: DataFrame,
    reg_param: float = 0.1,
    elastic_net: float = 0.0,
    max_iter: int = 20,
    tol: float = 1e-6,
    threshold: float = 0.5,
    must_converge: bool = True,
) -> LogisticRegressionModel:
    """L2-penalised binary logistic regression of `label` on `features`, no class weights.

    With must_converge, a fit that is still moving after max_iter steps is an
    error; without it, the model as it stands then.
    """
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="binomial",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        threshold=threshold,
    ).fit(train)
    if must_converge and model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the logistic regression did not converge in {max_iter} iterations")
    return model


def coefficient_table(spark: SparkSession, model, slot_names: list[str]) -> DataFrame:
    """feature, coefficient for every slot, plus '(intercept)'.

    One row per feature slot: the table is as wide as the model, built from the
    fitted model's coefficient vector.
    """
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = [(name, value) for name, value in zip(slot_names, coefs)] + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def save_purchase_model(features: FeatureModel, model: LogisticRegressionModel, path: str) -> None:
    """Store encodings, scales and coefficients in `path`, a folder that does not exist yet."""
    PipelineModel([features.pipeline, model]).save(path)


def score_purchases(path: str, rows: DataFrame) -> DataFrame:
    """Add `purchase_probability` to rows with the model's columns, by the model stored in `path`.

    A brand or category that training did not see adds nothing.
    """
    scored = PipelineModel.load(path).transform(rows)
    return scored.select(*[scored[c] for c in rows.columns], vector_to_array(F.col("probability"))[1].alias("purchase_probability"))


def predict_price(model: RidgeModel, rows: DataFrame) -> DataFrame:
    """label, prediction."""
    return model.transform(rows).select("label", "prediction")


def predict_purchase(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """label, raw_margin, probability [1 - p, p], prediction."""
    scored = model.transform(rows)
    return scored.select(
        "label",
        vector_to_array(F.col("rawPrediction"))[1].alias("raw_margin"),
        vector_to_array(F.col("probability")).alias("probability"),
        "prediction",
    )
