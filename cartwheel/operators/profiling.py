"""Profiling: counts, null profiles, summary statistics, distinct counts.

Every profile is one aggregation pass over the table (partial aggregates are
combined map-side), and its per-column results are turned into rows only
after aggregation, on a single small row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import top_k
from cartwheel.sources.workspace import materialize


def row_count(df: DataFrame) -> DataFrame:
    """One row: rows."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_count, row_count (all rows), in one pass."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("bigint").alias("null_count"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count (non-null; NaN counts), mean, sample stddev, min, max as doubles.

    Follows Spark's NaN ordering: a NaN makes mean and stddev NaN and is the max.
    stddev is null with fewer than two values.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_c{i}").cast("bigint").alias("count"),
                        F.col(f"_m{i}").alias("mean"),
                        F.col(f"_s{i}").alias("stddev"),
                        F.col(f"_lo{i}").alias("min"),
                        F.col(f"_hi{i}").alias("max"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per exact value of `column`; null is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def cardinalities(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct count per column, null counted as one more value when present."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count_distinct(F.col(c)).alias(f"_d{i}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"_z{i}"),
        ]
    one = df.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col(f"_d{i}") + F.coalesce(F.col(f"_z{i}"), F.lit(0))).cast("bigint").alias("distinct_count"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def approx_cardinalities(df: DataFrame, columns: list[str], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct count of non-null values per column.

    Each column keeps one DataSketches HLL sketch of 2^lg_config_k registers,
    merged map-side; its size does not grow with the data, and sketches of
    different partitions or days can be unioned later. lg_config_k=14 gives a
    relative standard error near 0.8%. The estimate is deterministic for a
    given input.
    """
    # The sketch ignores empty strings; a prefix keeps empty text a counted value (null stays null).
    one = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_config_k)).alias(f"_a{i}")
            for i, c in enumerate(columns)
        ]
    )
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("bigint").alias("estimate"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """Per column, the k most frequent values (null is a group), ties by value with null first.

    One scan counts every column: each row becomes one (attribute, value)
    pair per column, and a single aggregation counts the pairs. The counts
    (one row per distinct value) are kept and each attribute's top k
    reads them, so the table is read once however many columns are ranked.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.attribute", "p.value")
    counts = pairs.groupBy("attribute", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    counts = materialize(counts)
    parts = [
        top_k(counts.filter(F.col("attribute") == F.lit(c)), [F.col("rows").desc(), F.col("value").asc_nulls_first()], k)
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts).select("attribute", "rank", "value", "rows")


def preview(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first n rows under `order`, numbered in a leading rank column."""
    ranked = top_k(df, order, n)
    return ranked.select("rank", *df.columns)
