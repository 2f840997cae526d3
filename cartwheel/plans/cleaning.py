"""Cleaning jobs over the raw event log, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import carts, category_codes
from cartwheel.operators import cleaning as ops
from cartwheel.operators.profiling import null_profile
from cartwheel.operators.quarantine import split_by_problems
from cartwheel.plans.common import clean_log, raw_log
from cartwheel.plans.sql_text import (
    CLEAN_FROM_RAW_SQL,
    EVENT_TIME_SQL,
    PRICE_SQL,
    RAW_COLUMNS_SQL,
    RAW_COMPLETE_SQL,
    RAW_KEEP_SQL,
    clean_select_sql,
)
from cartwheel.schemas import RAW_COLUMNS
from cartwheel.sources.events import read_clean_events, table_path, write_events
from cartwheel.sources.workspace import run_folder


def clean_raw_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fmt: str = "parquet",
    single_file: bool = False,
) -> DataFrame:
    """Clean the raw log into the 12-column clean table, write it, and return it.

    Steps: drop repeated rows, drop rows with any null, keep 20% of views by a
    content hash, parse price, category path and UTC calendar parts. The table
    is written to `out_dir` (replacing it; by default a fresh folder of this
    run) and the returned DataFrame reads the written table, so later steps do
    not recompute the cleaning.
    """
    target = out_dir or run_folder(spark, "clean_events")
    write_events(ops.clean_events(raw_log(spark, data_dir)), target, fmt=fmt, single_file=single_file)
    return read_clean_events(spark, target, fmt=fmt)


def clean_events_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shop and seller events written as one headered CSV file, and the rows read back from it.

    For exchange with tools that read no Parquet. One file means one writing
    task; it reads the tables themselves, which are a fraction of the same rows
    in a shuffle. The file is read back in many tasks.
    """
    target = out_dir or run_folder(spark, "clean_events_csv")
    events = clean_log(spark, data_dir).unionByName(read_clean_events(spark, table_path(data_dir, "seller_events")))
    write_events(events.coalesce(1), target, fmt="csv")
    return read_clean_events(spark, target, fmt="csv")


def raw_event_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct raw event that is incomplete or unreadable, with its `problems`, so that the export can be repaired.

    These events and the usable ones are written to two folders under `out_dir`,
    which must not exist yet.
    """
    return split_by_problems(raw_log(spark, data_dir), out_dir or run_folder(spark, "raw_event_quarantine"))[0]


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every raw row, comparing all nine text columns exactly."""
    return ops.deduplicate(raw_log(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with no null in any of the nine columns."""
    return ops.drop_incomplete(raw_log(spark, data_dir), RAW_COLUMNS)


def downsample_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with views thinned to about 20% by content hash; other types kept whole."""
    return ops.downsample_class(raw_log(spark, data_dir), 0.2)


def raw_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every raw column and the total row count, in one pass."""
    return null_profile(raw_log(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after repeat removal, after the null drop and after view thinning."""
    return ops.cleaning_audit(raw_log(spark, data_dir))


def view_downsampling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event type before and after view thinning, on distinct complete raw rows."""
    distinct_complete = ops.deduplicate(ops.drop_incomplete(raw_log(spark, data_dir), RAW_COLUMNS))
    return ops.thinning_mix(distinct_complete)


# Equivalent DuckDB SQL: what each query above returns, stated as SQL over the same tables.

CLEAN_EVENTS_SQL = CLEAN_FROM_RAW_SQL

DISTINCT_RAW_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

COMPLETE_RAW_EVENTS_SQL = f"SELECT * FROM shop_events WHERE {RAW_COMPLETE_SQL}"

THINNED_RAW_EVENTS_SQL = f"SELECT * FROM shop_events WHERE {RAW_KEEP_SQL}"

_PROBLEMS_SQL = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN '{c} is null' END" for c in RAW_COLUMNS]
    + [
        f"CASE WHEN event_time IS NOT NULL AND ({EVENT_TIME_SQL}) IS NULL THEN 'event_time is unreadable' END",
        f"CASE WHEN price = 'NaN' OR (price IS NOT NULL AND ({PRICE_SQL}) IS NULL) THEN 'price is unreadable' END",
    ]
)

RAW_EVENT_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT *, list_sort(list_filter([{_PROBLEMS_SQL}], lambda p: p IS NOT NULL)) AS problems FROM (SELECT DISTINCT * FROM shop_events)
) WHERE len(problems) > 0"""

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count "
    f"FROM shop_events"
    for c in RAW_COLUMNS
)

CLEANING_AUDIT_SQL = f"""
WITH g AS (SELECT {RAW_COLUMNS_SQL}, count(*) AS copies FROM shop_events GROUP BY ALL)
SELECT CAST(sum(copies) AS BIGINT) AS raw_rows,
       count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicates_removed,
       count(*) FILTER (WHERE {RAW_COMPLETE_SQL}) AS complete_rows,
       count(*) - count(*) FILTER (WHERE {RAW_COMPLETE_SQL}) AS incomplete_removed,
       count(*) FILTER (WHERE {RAW_COMPLETE_SQL} AND {RAW_KEEP_SQL}) AS clean_rows
FROM g"""

VIEW_THINNING_MIX_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_events WHERE {RAW_COMPLETE_SQL})
SELECT event_type, count(*) AS rows_before, count(*) FILTER (WHERE {RAW_KEEP_SQL}) AS rows_after
FROM d GROUP BY event_type"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, removals and purchases per category, with cart and purchase rates.

    Counted on the raw log after repeat removal and the null drop but without
    view thinning: the clean table keeps only a fifth of views, so rates read
    from it would overstate conversion. cart_rate = carts / views and
    purchase_rate = purchases / carts (null when the denominator is 0).
    """
    clean = ops.clean_events(raw_log(spark, data_dir), view_fraction=1.0)
    kind = F.lower(F.trim("event_type"))
    counts = clean.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if(kind == "view").cast("bigint").alias("views"),
        F.count_if(kind == "cart").cast("bigint").alias("carts"),
        F.count_if(kind == "remove_from_cart").cast("bigint").alias("removals"),
        F.count_if(kind == "purchase").cast("bigint").alias("purchases"),
    )
    return counts.select(
        "category",
        "views",
        "carts",
        "removals",
        "purchases",
        F.try_divide(F.col("carts").cast("double"), F.col("views")).alias("cart_rate"),
        F.try_divide(F.col("purchases").cast("double"), F.col("carts")).alias("purchase_rate"),
    )


CONVERSION_FUNNEL_SQL = f"""
WITH c AS ({clean_select_sql(f"(SELECT DISTINCT * FROM shop_events WHERE {RAW_COMPLETE_SQL})")}),
f AS (
    SELECT category,
           count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
           count(*) FILTER (WHERE lower(trim(event_type)) = 'remove_from_cart') AS removals,
           count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases
    FROM c WHERE category IS NOT NULL GROUP BY category
)
SELECT *, CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / views END AS cart_rate,
       CASE WHEN carts > 0 THEN CAST(purchases AS DOUBLE) / carts END AS purchase_rate
FROM f"""


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every product put into a cart: purchased, removed or abandoned, and how long buying took."""
    return carts.cart_outcomes(raw_log(spark, data_dir))


CART_OUTCOMES_SQL = f"""
WITH e AS (
    SELECT user_session, product_id, event_type, {EVENT_TIME_SQL} AS ts FROM shop_events
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL
),
c AS (
    SELECT user_session, product_id, min(ts) AS carted_at, max(ts) AS last_carted_at
    FROM e WHERE event_type = 'cart' AND ts IS NOT NULL GROUP BY ALL
)
SELECT c.user_session, c.product_id, carted_at,
       CASE WHEN count(*) FILTER (WHERE event_type = 'purchase' AND ts >= carted_at) > 0 THEN 'purchased'
            WHEN count(*) FILTER (WHERE event_type = 'remove_from_cart' AND ts >= last_carted_at) > 0 THEN 'removed'
            ELSE 'abandoned' END AS outcome,
       date_diff('second', carted_at, min(ts) FILTER (WHERE event_type = 'purchase' AND ts >= carted_at)) AS seconds_to_purchase
FROM c JOIN e ON e.user_session = c.user_session AND e.product_id = c.product_id
GROUP BY c.user_session, c.product_id, carted_at, last_carted_at"""


def fill_category_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw event, with missing category codes taken from other events of the same category number.

    Cleaning drops events without a code, about a quarter of the log. The
    repaired log is written to `out_dir`, which must not exist yet, with the
    nine raw columns, so that the cleaning job can read it in place of the raw
    one. The returned rows also tell which codes were `filled`.
    """
    repaired = category_codes.fill_category_codes(raw_log(spark, data_dir))
    repaired.select(*RAW_COLUMNS).write.parquet(out_dir or run_folder(spark, "category_codes"))
    return repaired


FILLED_CATEGORY_CODES_SQL = """
WITH coded AS (SELECT *, trim(lower(category_code), ' ') AS code FROM shop_events),
counts AS (SELECT category_id, code, count(*) AS n FROM coded WHERE code <> '' GROUP BY ALL),
usual AS (
    SELECT category_id, code AS usual_code FROM counts
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY n DESC, code) = 1
)
SELECT event_time, event_type, product_id, coded.category_id,
       CASE WHEN coalesce(code, '') = '' AND usual_code IS NOT NULL THEN usual_code ELSE category_code END AS category_code,
       brand, price, user_id, user_session, coalesce(code, '') = '' AND usual_code IS NOT NULL AS filled
FROM coded LEFT JOIN usual ON coded.category_id = usual.category_id"""
