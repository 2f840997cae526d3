"""Price regression and purchase classification jobs, and their parts as queries.

Both jobs read the clean table, keep rows complete in the seven model columns,
split them 80/20 by a content hash of (session, product, event type), learn
encodings and scales on the training rows only, fit, and evaluate on the
held-out rows. The price model uses brand, category, hour, day and month; the
purchase model (purchase = 1 against cart = 0) adds price.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.hashing import unit_hash
from cartwheel.operators import evaluation as eval_ops
from cartwheel.operators import features as feature_ops
from cartwheel.operators import models as model_ops
from cartwheel.operators.cleaning import clean_events, filter_events
from cartwheel.operators.partitioning import spread_for_iteration
from cartwheel.operators.ridge import cross_validate
from cartwheel.plans.common import clean_log, raw_log
from cartwheel.plans.sql_text import unit_hash_sql
from cartwheel.sources.events import write_events
from cartwheel.sources.exports import CLASSIFICATION_HEADER, REGRESSION_HEADER, export_model_metrics
from cartwheel.sources.workspace import materialize, run_folder

CATEGORICAL = ["brand", "category"]
PRICE_NUMERIC = ["hour", "day", "month"]
PURCHASE_NUMERIC = ["price", "hour", "day", "month"]
REG_PARAM = 0.1
JOB_MAX_ITER = 20
# Iteration budget and tolerance for reporting the logistic minimiser itself.
CONVERGED_MAX_ITER, CONVERGED_TOL = 200, 1e-12


@dataclass
class SplitRows:
    """Labelled rows with their split."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


@dataclass
class Prepared(SplitRows):
    """Labelled, split, featurized rows and the fitted feature pipeline."""

    features: feature_ops.FeatureModel


def _prepare(labelled: DataFrame, numeric: list[str]) -> Prepared:
    labelled = materialize(spread_for_iteration(labelled))
    features = feature_ops.fit_features(labelled.filter(F.col("split") == "train"), CATEGORICAL, numeric)
    rows = materialize(features.transform(labelled))
    return Prepared(rows, features)


def price_rows(clean: DataFrame) -> DataFrame:
    """Model-input rows with split and label = price."""
    return feature_ops.with_split(clean).withColumn("label", F.col("price"))


def purchase_rows(clean: DataFrame) -> DataFrame:
    """Cart and purchase model-input rows with split and label (purchase = 1)."""
    return feature_ops.binary_labels(feature_ops.with_split(clean))


def prepare_price(clean: DataFrame) -> Prepared:
    """Price-model rows with features learned on their training part."""
    return _prepare(price_rows(clean), PRICE_NUMERIC)


def prepare_purchase(clean: DataFrame) -> Prepared:
    """Purchase-model rows with features learned on their training part."""
    return _prepare(purchase_rows(clean), PURCHASE_NUMERIC)


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model columns of rows with no null and no NaN in them."""
    return feature_ops.model_input(clean_log(spark, data_dir))


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase model-input rows, labelled purchase 1.0 and cart 0.0."""
    return feature_ops.binary_labels(feature_ops.model_input(clean_log(spark, data_dir)))


def purchase_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the purchase model per label: purchases (1.0) and carts (0.0)."""
    train = purchase_rows(clean_log(spark, data_dir)).filter(F.col("split") == "train")
    return train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-frequency index of brand, category and event_type, with the unseen bucket."""
    train = feature_ops.with_split(clean_log(spark, data_dir)).filter(F.col("split") == "train")
    train = materialize(spread_for_iteration(train))
    columns = ["brand", "category", "event_type"]
    return feature_ops.category_index(feature_ops.fit_indexer(train, columns), train)


def price_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """split, label (price), scaled feature vector of every model-input row."""
    prepared = prepare_price(clean_log(spark, data_dir))
    return feature_ops.feature_matrix(prepared.rows, "label")


def purchase_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """split, label (purchase 1, cart 0), scaled feature vector of every cart or purchase row."""
    prepared = prepare_purchase(clean_log(spark, data_dir))
    return feature_ops.feature_matrix(prepared.rows, "label")


def _price_fit(spark: SparkSession, data_dir: str):
    prepared = SplitRows(price_rows(clean_log(spark, data_dir)))
    return prepared, model_ops.fit_price_model(prepared.train, REG_PARAM)


def _purchase_fit(spark: SparkSession, data_dir: str, max_iter: int, tol: float, must_converge: bool = True):
    prepared = prepare_purchase(clean_log(spark, data_dir))
    return prepared, model_ops.fit_purchase_model(prepared.train, REG_PARAM, 0.0, max_iter, tol, must_converge=must_converge)


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficient of every slot of the ridge price model."""
    _, model = _price_fit(spark, data_dir)
    return model.coefficients()


def price_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, RMSE, R squared and intercept of the price model."""
    prepared, model = _price_fit(spark, data_dir)
    fit = eval_ops.regression_metrics(model_ops.predict_price(model, prepared.train))
    return fit.select(
        F.col("rows").alias("train_rows"),
        F.col("rmse").alias("train_rmse"),
        F.col("r2").alias("train_r2"),
        F.lit(float(model.intercept)).alias("intercept"),
    )


def price_penalty_selection(spark: SparkSession, data_dir: str, penalties: list[float] | None = None, folds: int = 5) -> DataFrame:
    """penalty, rmse, best: the ridge penalties compared by cross-validation on the training rows.

    rmse is the mean of the folds' errors, and the lowest is best (of equal ones,
    the smallest penalty). A row's fold depends on its session, product and event
    type, so identical rows share a fold.
    """
    train = feature_ops.with_split(clean_log(spark, data_dir), keep=feature_ops.SPLIT_KEY).filter(F.col("split") == "train")
    fold = F.floor(unit_hash(*[F.col(c) for c in feature_ops.SPLIT_KEY], purpose="fold") * folds)
    errors = cross_validate(train, fold, folds, "brand", "category", PRICE_NUMERIC, penalties or [0.1, 1.0, 10.0, 100.0], label="price")
    means = errors.groupBy("penalty").agg(F.avg("rmse").alias("rmse"))
    return means.withColumn("best", F.row_number().over(Window.orderBy("rmse", "penalty")) == 1)  # one row per penalty


def score_new_carts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance of purchase of every cart event in the raw log, by the purchase model of the clean table.

    The fitted model is stored (in `out_dir`, which must not exist yet) and loaded
    again for scoring. Repeated clean rows are all scored; carts without one of the
    model's columns are not.
    """
    path = out_dir or run_folder(spark, "purchase_model")
    prepared, model = _purchase_fit(spark, data_dir, CONVERGED_MAX_ITER, CONVERGED_TOL)
    model_ops.save_purchase_model(prepared.features, model, path)
    carts = filter_events(clean_events(raw_log(spark, data_dir)), include="cart")
    rows = feature_ops.model_input(carts, keep=["user_id", "user_session", "product_id"])
    return model_ops.score_purchases(path, rows).select("user_id", "user_session", "product_id", "price", "purchase_probability")


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """label and predicted price of every test row."""
    prepared, model = _price_fit(spark, data_dir)
    return model_ops.predict_price(model, prepared.test)


def fit_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficient of every slot of the converged logistic purchase model."""
    prepared, model = _purchase_fit(spark, data_dir, CONVERGED_MAX_ITER, CONVERGED_TOL)
    return model_ops.coefficient_table(spark, model, prepared.features.slot_names)


def purchase_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, accuracy and ROC area of the purchase model."""
    prepared, model = _purchase_fit(spark, data_dir, CONVERGED_MAX_ITER, CONVERGED_TOL)
    scored = materialize(model_ops.predict_purchase(model, prepared.train))
    auc = eval_ops.roc_auc(scored, F.col("probability")[1]).first()["auc"]
    acc = eval_ops.classification_metrics(scored)
    return acc.select(
        F.lit(scored.count()).cast("bigint").alias("train_rows"),
        F.col("accuracy").alias("train_accuracy"),
        F.lit(auc).cast("double").alias("train_auc"),
    )


def predict_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, margin, probabilities and predicted class of every test row."""
    prepared, model = _purchase_fit(spark, data_dir, CONVERGED_MAX_ITER, CONVERGED_TOL)
    return model_ops.predict_purchase(model, prepared.test)


def _settled(spark: SparkSession, report: DataFrame) -> DataFrame:
    """The one-row report as plain values."""
    return spark.createDataFrame(report.collect(), report.schema)


def price_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole price job: split, featurize, fit ridge, evaluate on test rows, write results.

    Writes `regression_results` (Model,RMSE,MAE,R2) and the test predictions
    (label, prediction) under `out_dir`, and returns the job's one-row report.
    """
    out = out_dir or run_folder(spark, "price_regression")
    prepared, model = _price_fit(spark, data_dir)
    preds = model_ops.predict_price(model, prepared.test)
    write_events(preds, f"{out}/test_predictions")
    preds = spark.read.parquet(f"{out}/test_predictions")
    metrics = materialize(eval_ops.regression_metrics(preds))
    export_model_metrics(
        metrics.select(
            F.lit("Linear Regression").alias("Model"),
            F.col("rmse").alias("RMSE"),
            F.col("mae").alias("MAE"),
            F.col("r2").alias("R2"),
        ),
        f"{out}/regression_results",
        REGRESSION_HEADER,
    )
    report = metrics.select(
        F.lit("Linear Regression").alias("model"),
        F.lit(prepared.train.count()).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "rmse",
        "mae",
        "r2",
    )
    return _settled(spark, report)


def purchase_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole classifier job: cart and purchase rows, split, featurize, fit, evaluate, write.

    Writes `classification_results` (Model,Accuracy,Precision,Recall,F1,AUC-ROC)
    and the test predictions with probabilities under `out_dir`, and returns the
    job's one-row report.
    """
    out = out_dir or run_folder(spark, "purchase_classifier")
    prepared, model = _purchase_fit(spark, data_dir, JOB_MAX_ITER, 1e-6, must_converge=False)
    write_events(model_ops.predict_purchase(model, prepared.test), f"{out}/test_predictions")
    preds = spark.read.parquet(f"{out}/test_predictions")
    auc = eval_ops.roc_auc(preds, F.col("probability")[1]).first()["auc"]
    report = materialize(
        eval_ops.classification_metrics(preds)
        .withColumn("auc", F.lit(auc).cast("double"))
        .withColumn("test_rows", F.lit(preds.count()).cast("bigint"))
    )
    export_model_metrics(
        report.select(
            F.lit("Logistic Regression").alias("Model"),
            F.col("accuracy").alias("Accuracy"),
            F.col("precision").alias("Precision"),
            F.col("recall").alias("Recall"),
            F.col("f1").alias("F1"),
            F.col("auc").alias("AUC-ROC"),
        ),
        f"{out}/classification_results",
        CLASSIFICATION_HEADER,
    )
    final = report.select(
        F.lit("Logistic Regression").alias("model"),
        F.lit(prepared.train.count()).cast("bigint").alias("train_rows"),
        "test_rows",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
    )
    return _settled(spark, final)


# Equivalent DuckDB SQL: what each query above returns, stated as SQL over the same tables.

_MODEL_INPUT_FILTER_SQL = (
    "event_type IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND brand IS NOT NULL "
    "AND category IS NOT NULL AND hour IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL"
)

MODEL_INPUT_ROWS_SQL = (
    f"SELECT event_type, price, brand, category, hour, day, month FROM clean_event_log WHERE {_MODEL_INPUT_FILTER_SQL}"
)

BINARY_LABELS_SQL = f"""
SELECT *, CASE WHEN event_type = 'purchase' THEN 1.0 ELSE 0.0 END AS label
FROM ({MODEL_INPUT_ROWS_SQL}) WHERE event_type IN ('purchase', 'cart')"""

_TRAIN_ROWS_SQL = (
    f"SELECT * FROM clean_event_log WHERE {_MODEL_INPUT_FILTER_SQL} "
    f"AND {unit_hash_sql('split', ['user_session', 'product_id', 'event_type'])} < 0.8"
)

CATEGORY_INDEXES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS INTEGER) AS index
FROM train GROUP BY {c}
UNION ALL
SELECT '{c}', NULL, 0, CAST(count(DISTINCT {c}) AS INTEGER) FROM train"""
    for c in ["brand", "category", "event_type"]
)
CATEGORY_INDEXES_SQL = f"WITH train AS ({_TRAIN_ROWS_SQL})\n" + CATEGORY_INDEXES_SQL


PURCHASE_CLASS_BALANCE_SQL = f"""
SELECT CASE WHEN event_type = 'purchase' THEN 1.0 ELSE 0.0 END AS label, count(*) AS rows
FROM ({_TRAIN_ROWS_SQL}) WHERE event_type IN ('purchase', 'cart') GROUP BY 1"""


def training_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC points of the purchase model on its own training rows.

    The curve a model's training summary draws, beside the held-out area of
    the whole job; comparing the two shows over-fitting.
    """
    prepared, model = _purchase_fit(spark, data_dir, CONVERGED_MAX_ITER, CONVERGED_TOL)
    scored = model_ops.predict_purchase(model, prepared.train)
    return eval_ops.roc_curve(scored, F.col("probability")[1])


def price_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, RMSE, MAE and mean residual of the price model per category.

    Shows where the ridge model is weak; one aggregation over the scored test
    rows, grouped by category (partial sums are combined before the shuffle).
    """
    prepared, model = _price_fit(spark, data_dir)
    scored = model.transform(prepared.test)
    err = F.col("label") - F.col("prediction")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_residual"),
    )
