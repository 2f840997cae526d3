"""Cleaning the raw event log into the typed clean table.

Order of the steps, as the cleaning job defines it: drop repeated rows, drop
rows with any null, thin views to a fraction, then parse price, category path
and calendar parts and drop the raw-only columns.

At scale the only shuffle is repeat removal: a hash of every row, and the whole
text of only those whose hash occurs again. Both filters are deterministic
functions of the row's text, so they give the same result before or after
repeat removal; `clean_events` applies them first, which keeps most views
(the bulk of a tracker's rows) out of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import calendar_parts, parse_event_time, parse_price, split_category
from cartwheel.functions.hashing import unit_hash
from cartwheel.operators.joins import mark_known
from cartwheel.operators.partitioning import spread_for_grouping
from cartwheel.schemas import CLEAN_COLUMNS, RAW_COLUMNS


def filter_events(
    df: DataFrame,
    include: str | list[str] | None = None,
    exclude: str | list[str] | None = None,
    column: str = "event_type",
) -> DataFrame:
    """Rows whose event type is (one of) `include` and not (one of) `exclude`.

    Exact, case-sensitive text. With neither argument every row is kept; with
    either, a null type passes neither test and is dropped.
    """
    kind = F.col(column)
    out = df
    if include is not None:
        out = out.filter(kind.isin(*([include] if isinstance(include, str) else include)))
    if exclude is not None:
        values = [exclude] if isinstance(exclude, str) else exclude
        out = out.filter(kind.isNotNull() & ~kind.isin(*values))
    return out


def mark_repeats(df: DataFrame) -> DataFrame:
    """`df` with `_may_repeat`: false only where no other row is equal to this one.

    Only a hash of each row is shuffled. `df` is read again for it, so it has to
    give the same rows each time, as files do.
    """
    hashed = df.withColumn("_repeat_hash", F.xxhash64(*df.columns))
    repeated = spread_for_grouping(hashed.select("_repeat_hash")).groupBy("_repeat_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return mark_known(hashed, repeated, "_repeat_hash", "_may_repeat").drop("_repeat_hash")


def deduplicate(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One copy of each row that is identical in every column (or in `columns`).

    Compares exact text: nulls equal nulls, case and white space matter. Without
    `columns`, only rows that may have an equal are shuffled (`mark_repeats`).
    """
    if columns:
        return df.dropDuplicates(columns)
    marked = mark_repeats(df)
    alone, others = (marked.where(F.col("_may_repeat") == repeats).drop("_may_repeat") for repeats in (False, True))
    return alone.union(spread_for_grouping(others).dropDuplicates())


def complete(columns: list[str]) -> Column:
    """True when none of the columns is null (empty text is a value)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in any column (or in `subset`); NaN and empty text stay."""
    return df.filter(complete(subset or df.columns))


def keep_after_thinning(
    fraction: float,
    key: list[str],
    column: str = "event_type",
    value: str = "view",
    seed: int = 42,
    purpose: str = "downsample",
) -> Column:
    """Keep every non-null value other than `value`, and `value` rows with hash u < fraction."""
    u = unit_hash(*[F.col(c) for c in key], seed=seed, purpose=purpose)
    kind = F.col(column)
    return kind.isNotNull() & ((kind != F.lit(value)) | (u < F.lit(fraction)))


def downsample_class(
    df: DataFrame,
    fraction: float = 0.2,
    key: list[str] | None = None,
    column: str = "event_type",
    value: str = "view",
    seed: int = 42,
) -> DataFrame:
    """Thin one event class to about `fraction`, keeping every other class whole.

    The hash covers the key columns (by default all raw columns), so identical
    rows are kept or dropped together and the choice does not depend on row
    order or partitioning. Rows with a null class are dropped.
    """
    return df.filter(keep_after_thinning(fraction, key or RAW_COLUMNS, column, value, seed))


def derive_clean_columns(df: DataFrame) -> DataFrame:
    """Raw text columns to the 12 typed clean columns."""
    category, product_name = split_category(F.col("category_code"))
    parts = calendar_parts(parse_event_time(F.col("event_time")))
    derived = {
        "event_type": F.col("event_type"),
        "product_id": F.col("product_id"),
        "brand": F.col("brand"),
        "price": parse_price(F.col("price")),
        "user_id": F.col("user_id"),
        "user_session": F.col("user_session"),
        "product_name": product_name,
        "category": category,
        **parts,
    }
    return df.select(*[derived[c].alias(c) for c in CLEAN_COLUMNS])


def clean_events(raw: DataFrame, view_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The whole cleaning step: raw nine-column text log to the clean table.

    Equivalent to repeat removal, then the null drop, then view thinning with
    the hash over the nine raw texts, then parsing; the filters run first
    because they commute with repeat removal and shrink the shuffle.
    """
    kept = raw.select(*RAW_COLUMNS).filter(
        complete(RAW_COLUMNS) & keep_after_thinning(view_fraction, RAW_COLUMNS, seed=seed)
    )
    return derive_clean_columns(deduplicate(kept))


def cleaning_audit(raw: DataFrame, view_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Row counts through the cleaning steps: of all rows, and of those that repeat removal leaves."""
    rows = raw.select(*RAW_COLUMNS)
    is_complete = complete(RAW_COLUMNS)
    kept = is_complete & keep_after_thinning(view_fraction, RAW_COLUMNS, seed=seed)
    left = deduplicate(rows).agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(is_complete).cast("bigint").alias("complete_rows"),
        F.count_if(kept).cast("bigint").alias("clean_rows"),
    )
    totals = rows.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows")).crossJoin(left)
    return totals.select(
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicates_removed"),
        "complete_rows",
        (F.col("distinct_rows") - F.col("complete_rows")).alias("incomplete_removed"),
        "clean_rows",
    )


def thinning_mix(complete_distinct: DataFrame, view_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows per event type before and after view thinning, in one aggregation."""
    kept = keep_after_thinning(view_fraction, RAW_COLUMNS, seed=seed)
    return complete_distinct.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        F.count_if(kept).cast("bigint").alias("rows_after"),
    )
