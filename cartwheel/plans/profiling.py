"""Profiles and previews of the clean event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import profiling as ops
from cartwheel.operators.cleaning import filter_events
from cartwheel.operators.sampling import train_test_split as split_rows
from cartwheel.plans.common import clean_log
from cartwheel.plans.sql_text import unit_hash_sql
from cartwheel.schemas import CLEAN_COLUMNS

ENTITY_COLUMNS = ["user_id", "user_session", "product_id", "brand", "category"]
NUMERIC_COLUMNS = ["price", "hour", "day", "month"]
SPLIT_KEY = ["user_session", "product_id", "event_type"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of price, hour, day and month."""
    return ops.describe_numeric(clean_log(spark, data_dir), NUMERIC_COLUMNS)


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact event_type text."""
    return ops.value_counts(clean_log(spark, data_dir), "event_type")


def cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, sessions, products, brands and categories (null counts as a value)."""
    return ops.cardinalities(clean_log(spark, data_dir), ENTITY_COLUMNS)


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null users, sessions, products, brands and categories."""
    return ops.approx_cardinalities(clean_log(spark, data_dir), ENTITY_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent categories and brands, null counted as a group."""
    return ops.top_values(clean_log(spark, data_dir), ["category", "brand"], 10)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most expensive clean events (NaN first, null last), ties by the other columns."""
    clean = clean_log(spark, data_dir)
    order = [F.col("price").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS if c != "price"
    ]
    return ops.preview(clean, order, 20)


def non_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose type is not exactly 'view' (other letter cases stay)."""
    return filter_events(clean_log(spark, data_dir), exclude="view")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with a repeatable 80/20 'train'/'test' label."""
    return split_rows(clean_log(spark, data_dir), SPLIT_KEY, 0.8)


# Equivalent DuckDB SQL: what each query above returns, stated as SQL over the same tables.

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM clean_event_log"
    for c in NUMERIC_COLUMNS
)

EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS rows FROM clean_event_log GROUP BY event_type"

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_count FROM clean_event_log"
    for c in ENTITY_COLUMNS
)

TOP_CATEGORY_AND_BRAND_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS attribute, rank, value, rows FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS FIRST) AS INTEGER) AS rank,
           {c} AS value, count(*) AS rows
    FROM clean_event_log GROUP BY {c}
) WHERE rank <= 10"""
    for c in ["category", "brand"]
)

MOST_EXPENSIVE_EVENTS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (
               ORDER BY price DESC NULLS LAST, {', '.join(f'{c} ASC NULLS FIRST' for c in CLEAN_COLUMNS if c != 'price')}
           ) AS INTEGER) AS rank, *
    FROM clean_event_log
) WHERE rank <= 20"""

NON_VIEW_EVENTS_SQL = "SELECT * FROM clean_event_log WHERE event_type IS NOT NULL AND event_type <> 'view'"

SPLIT_LABEL_SQL = f"CASE WHEN {unit_hash_sql('split', SPLIT_KEY)} < 0.8 THEN 'train' ELSE 'test' END"

TRAIN_TEST_SPLIT_SQL = f"SELECT *, {SPLIT_LABEL_SQL} AS split FROM clean_event_log"
