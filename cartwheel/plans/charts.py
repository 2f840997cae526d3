"""Chart tables of the clean event table and of the scored price predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import residual
from cartwheel.operators import charts as ops
from cartwheel.plans.common import clean_log, price_predictions
from cartwheel.plans.sql_text import unit_hash_sql


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of clean event prices, empty bins kept."""
    return ops.equal_width_histogram(clean_log(spark, data_dir), F.col("price"), 10)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null category."""
    return ops.group_counts_non_null(clean_log(spark, data_dir), "category")


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of price per category."""
    return ops.box_stats(clean_log(spark, data_dir), "price", "category")


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per category from mergeable sketches."""
    return ops.approx_quartiles(clean_log(spark, data_dir), "price", "category")


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent non-null brands."""
    return ops.top_non_null(clean_log(spark, data_dir), "brand", 5)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent non-null product names."""
    return ops.top_non_null(clean_log(spark, data_dir), "product_name", 5)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored price prediction with its residual, actual minus predicted."""
    preds = price_predictions(spark, data_dir)
    return preds.select("pred_id", "label", "prediction", residual(F.col("label"), F.col("prediction")).alias("residual"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty equal-width bins of price residuals over all scored predictions."""
    preds = price_predictions(spark, data_dir)
    return ops.equal_width_histogram(preds, residual(F.col("label"), F.col("prediction")), 60)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 30% sample of scored prices, with the identity line's axis end."""
    return ops.actual_vs_predicted(price_predictions(spark, data_dir), "pred_id", 0.3)


# Equivalent DuckDB SQL: what each query above returns, stated as SQL over the same tables.


def _histogram_sql(values: str, bins: int) -> str:
    return f"""
WITH v AS ({values}),
r AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
w AS (
    SELECT lo, (hi - lo) / {bins} AS w FROM (
        SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
        FROM r WHERE lo0 IS NOT NULL
    )
),
b AS (SELECT CAST(least({bins}, floor((v - lo) / w) + 1) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1}))
SELECT g.bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end, CAST(coalesce(b.n, 0) AS BIGINT) AS rows
FROM g CROSS JOIN w LEFT JOIN b ON b.bin = g.bin"""


PRICE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT price AS v FROM clean_event_log WHERE price IS NOT NULL AND NOT isnan(price)", 10
)

CATEGORY_COUNTS_SQL = (
    "SELECT category, count(*) AS rows FROM clean_event_log WHERE category IS NOT NULL GROUP BY category"
)

PRICE_BOX_STATS_SQL = """
WITH v AS (
    SELECT category, price FROM clean_event_log
    WHERE category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
q AS (
    SELECT category, count(*) AS rows, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3
    FROM v GROUP BY category
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.category, f.rows, f.q1, f.median, f.q3,
       min(v.price) FILTER (WHERE v.price >= f.lf) AS whisker_low,
       max(v.price) FILTER (WHERE v.price <= f.hf) AS whisker_high,
       count(*) FILTER (WHERE v.price < f.lf OR v.price > f.hf) AS outliers
FROM f JOIN v ON v.category = f.category
GROUP BY f.category, f.rows, f.q1, f.median, f.q3"""


def _top_non_null_sql(column: str, k: int) -> str:
    return f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank, {column}, count(*) AS rows
    FROM clean_event_log WHERE {column} IS NOT NULL GROUP BY {column}
) WHERE rank <= {k}"""


TOP_BRANDS_SQL = _top_non_null_sql("brand", 5)

TOP_PRODUCTS_SQL = _top_non_null_sql("product_name", 5)

RESIDUALS_SQL = "SELECT pred_id, label, prediction, label - prediction AS residual FROM price_predictions"

RESIDUAL_HISTOGRAM_SQL = _histogram_sql("SELECT label - prediction AS v FROM price_predictions", 60)

SAMPLED_PREDICTIONS_SQL = f"""
WITH s AS (SELECT pred_id, label, prediction FROM price_predictions WHERE {unit_hash_sql('chart', ['pred_id'])} < 0.3)
SELECT pred_id, label, prediction, (SELECT max(greatest(label, prediction)) FROM s) AS axis_max FROM s"""
