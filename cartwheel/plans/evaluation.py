"""Metrics of scored predictions, and the model result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import evaluation as ops
from cartwheel.plans.common import price_predictions, purchase_scores
from cartwheel.sources.exports import CLASSIFICATION_HEADER, REGRESSION_HEADER, export_model_metrics
from cartwheel.sources.workspace import materialize, run_folder


def purchase_probability():
    """Score of the purchase class: probability[1]."""
    return F.col("probability")[1]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, RMSE, MAE and R squared of the scored price predictions."""
    return ops.regression_metrics(price_predictions(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of the purchase predictions."""
    return ops.classification_metrics(purchase_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the purchase probability, ties counted half."""
    return ops.roc_auc(purchase_scores(spark, data_dir), purchase_probability())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the exact ROC curve of the purchase probability, by falling threshold."""
    return ops.roc_curve(purchase_scores(spark, data_dir), purchase_probability())


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed (label, prediction) pair."""
    return ops.confusion_counts(purchase_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense two-by-two confusion matrix, actual classes as rows."""
    return ops.confusion_matrix(purchase_scores(spark, data_dir))


def classifier_scores(scored: DataFrame, score) -> DataFrame:
    """One row: accuracy, precision, recall, f1 and auc of scored rows.

    The area is a single number from its own aggregation, attached as a literal.
    """
    auc = ops.roc_auc(scored, score).first()["auc"]
    return ops.classification_metrics(scored).withColumn("auc", F.lit(auc).cast("double"))


def metric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five classifier scores as (metric, score) chart rows."""
    one = classifier_scores(purchase_scores(spark, data_dir), purchase_probability())
    names = [("Accuracy", "accuracy"), ("Precision", "precision"), ("Recall", "recall"), ("F1", "f1"), ("AUC-ROC", "auc")]
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(c).alias("score")) for n, c in names]))
    )


def metric_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """metric, value, low, high: every model score with its 95% bootstrap interval.

    Scores whose intervals overlap widely may differ by chance alone.
    """
    prices, scores = price_predictions(spark, data_dir), purchase_scores(spark, data_dir)
    values = ops.regression_metrics(prices).first().asDict() | classifier_scores(scores, purchase_probability()).first().asDict()
    bars = ops.regression_error_bars(prices) | ops.classification_error_bars(scores, purchase_probability())
    rows = [(name, values[name], *(ends if values[name] is not None else (None, None))) for name, ends in bars.items()]
    return spark.createDataFrame(rows, "metric string, value double, low double, high double")


def _long_metrics(model: str, one: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(model).alias("model"), F.lit(n).alias("metric"), F.col(c).cast("double").alias("value"))
                    for n, c in names
                ]
            )
        )
    )


def export_model_metrics_job(
    spark: SparkSession,
    data_dir: str,
    regression_path: str | None = None,
    classification_path: str | None = None,
) -> DataFrame:
    """Write the regression and classification result files and return their values.

    Regression file: Model,RMSE,MAE,R2. Classification file:
    Model,Accuracy,Precision,Recall,F1,AUC-ROC. One row each.
    """
    reg = materialize(ops.regression_metrics(price_predictions(spark, data_dir)))
    clf = materialize(classifier_scores(purchase_scores(spark, data_dir), purchase_probability()))
    reg_row = reg.select(
        F.lit("Linear Regression").alias("Model"),
        F.col("rmse").alias("RMSE"),
        F.col("mae").alias("MAE"),
        F.col("r2").alias("R2"),
    )
    clf_row = clf.select(
        F.lit("Logistic Regression").alias("Model"),
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1"),
        F.col("auc").alias("AUC-ROC"),
    )
    export_model_metrics(reg_row, regression_path or run_folder(spark, "regression_results"), REGRESSION_HEADER)
    export_model_metrics(clf_row, classification_path or run_folder(spark, "classification_results"), CLASSIFICATION_HEADER)
    return _long_metrics("Linear Regression", reg, [("RMSE", "rmse"), ("MAE", "mae"), ("R2", "r2")]).unionByName(
        _long_metrics(
            "Logistic Regression",
            clf,
            [("Accuracy", "accuracy"), ("Precision", "precision"), ("Recall", "recall"), ("F1", "f1"), ("AUC-ROC", "auc")],
        )
    )


# Equivalent DuckDB SQL: what each query above returns, stated as SQL over the same tables.

REGRESSION_METRICS_SQL = """
SELECT count(*) AS rows,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg(abs(label - prediction)) AS mae,
       CASE WHEN var_pop(label) > 0
            THEN 1 - sum((label - prediction) * (label - prediction)) / (var_pop(label) * count(label)) END AS r2
FROM price_predictions"""

_CLASS_METRICS_CTES_SQL = """
per_class AS (
    SELECT 0.0 AS cls, count(*) FILTER (WHERE label = 0.0) AS actual, count(*) FILTER (WHERE prediction = 0.0) AS pred,
           count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tp
    FROM purchase_scores
    UNION ALL
    SELECT 1.0, count(*) FILTER (WHERE label = 1.0), count(*) FILTER (WHERE prediction = 1.0),
           count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0)
    FROM purchase_scores
),
rates AS (
    SELECT cls, actual, tp,
           CASE WHEN pred > 0 THEN CAST(tp AS DOUBLE) / pred ELSE 0.0 END AS p,
           CASE WHEN actual > 0 THEN CAST(tp AS DOUBLE) / actual ELSE 0.0 END AS r
    FROM per_class
),
total AS (SELECT count(*) AS n FROM purchase_scores),
class_metrics AS (
    SELECT CAST(sum(tp) AS DOUBLE) / n AS accuracy,
           sum(CAST(actual AS DOUBLE) / n * p) AS precision,
           sum(CAST(actual AS DOUBLE) / n * r) AS recall,
           sum(CAST(actual AS DOUBLE) / n * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) AS f1
    FROM rates, total GROUP BY n
),
scores AS (
    SELECT probability[2] AS s, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label <> 1.0) AS neg
    FROM purchase_scores GROUP BY 1
),
below AS (
    SELECT s, pos, neg,
           coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM scores
),
area AS (
    SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN (sum(pos * neg_below) + 0.5 * sum(pos * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
    FROM below
)"""

CLASSIFICATION_METRICS_SQL = f"WITH {_CLASS_METRICS_CTES_SQL}\nSELECT accuracy, precision, recall, f1 FROM class_metrics"

ROC_AREA_SQL = f"WITH {_CLASS_METRICS_CTES_SQL}\nSELECT auc FROM area"

ROC_POINTS_SQL = """
WITH scores AS (
    SELECT probability[2] AS s, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label <> 1.0) AS neg
    FROM purchase_scores GROUP BY 1
),
totals AS (SELECT sum(pos) AS p, sum(neg) AS n FROM scores),
cum AS (
    SELECT s, CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER) AS point,
           sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
           sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp
    FROM scores
)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr
FROM totals
UNION ALL
SELECT point, s, CASE WHEN n > 0 THEN fp / n END, CASE WHEN p > 0 THEN tp / p END FROM cum, totals"""

CONFUSION_COUNTS_SQL = "SELECT label, prediction, count(*) AS rows FROM purchase_scores GROUP BY label, prediction"

CONFUSION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT {a} AS actual, count(*) FILTER (WHERE label = {a}.0 AND prediction = 0.0) AS predicted_0, "
    f"count(*) FILTER (WHERE label = {a}.0 AND prediction = 1.0) AS predicted_1 FROM purchase_scores"
    for a in (0, 1)
)

METRIC_SCORES_SQL = f"""
WITH {_CLASS_METRICS_CTES_SQL}
SELECT 'Accuracy' AS metric, accuracy AS score FROM class_metrics
UNION ALL SELECT 'Precision', precision FROM class_metrics
UNION ALL SELECT 'Recall', recall FROM class_metrics
UNION ALL SELECT 'F1', f1 FROM class_metrics
UNION ALL SELECT 'AUC-ROC', auc FROM area"""

MODEL_METRICS_SQL = f"""
WITH {_CLASS_METRICS_CTES_SQL},
reg AS ({REGRESSION_METRICS_SQL})
SELECT 'Linear Regression' AS model, 'RMSE' AS metric, rmse AS value FROM reg
UNION ALL SELECT 'Linear Regression', 'MAE', mae FROM reg
UNION ALL SELECT 'Linear Regression', 'R2', r2 FROM reg
UNION ALL SELECT 'Logistic Regression', 'Accuracy', accuracy FROM class_metrics
UNION ALL SELECT 'Logistic Regression', 'Precision', precision FROM class_metrics
UNION ALL SELECT 'Logistic Regression', 'Recall', recall FROM class_metrics
UNION ALL SELECT 'Logistic Regression', 'F1', f1 FROM class_metrics
UNION ALL SELECT 'Logistic Regression', 'AUC-ROC', auc FROM area"""
