"""The aggregates behind the descriptive and model-report charts.

Charts aggregate every row on the cluster and return small tables; nothing
samples rows to make plotting cheap, except the scatter of actual against
predicted prices, whose points are the chart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.joins import broadcast_if_small
from cartwheel.operators.ranking import top_k
from cartwheel.operators.running import running_totals
from cartwheel.operators.sampling import sample_rows
from cartwheel.sources.workspace import materialize

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType(), True),
        T.StructField("bin_start", T.DoubleType(), True),
        T.StructField("bin_end", T.DoubleType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def _valid_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def equal_width_histogram(df: DataFrame, value: Column, bins: int = 10) -> DataFrame:
    """bin, bin_start, bin_end, rows over non-null, non-NaN values; empty bins kept.

    Bins run from the minimum to the maximum (widened by 0.5 each side when
    they are equal); the last bin is closed. The range is one small aggregate
    read back as two numbers, then every value is binned in parallel.
    """
    values = df.select(value.cast("double").alias("v")).filter(_valid_number(F.col("v")))
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = stats["lo"], stats["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = values.select(
        F.least(F.lit(bins).cast("bigint"), F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    # Both sides have at most `bins` rows.
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def group_counts_non_null(df: DataFrame, column: str) -> DataFrame:
    """column, rows per non-null value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def top_non_null(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """rank, value, rows: the k most frequent non-null values, ties by value."""
    counts = group_counts_non_null(df, column)
    return top_k(counts, [F.col("rows").desc(), F.col(column).asc()], k).select("rank", column, "rows")


def box_stats(df: DataFrame, value: str = "price", by: str = "category", whisker: float = 1.5) -> DataFrame:
    """Per group: rows, interpolated quartiles, whiskers and outlier count.

    Quartiles sit at positions (n - 1)p of the sorted values. Whiskers are the
    furthest values within `whisker` interquartile ranges of the box; values
    beyond them are outliers. Rows are counted per group and value first, and
    the running counts that give the quartiles are taken range by range, so no
    task holds all values of a group.
    """
    valid = df.select(by, value).filter(F.col(by).isNotNull() & _valid_number(F.col(value)))
    counts = valid.groupBy(by, value).agg(F.count(F.lit(1)).alias("_count"))
    ranked = materialize(running_totals(counts, value, ["_count"], by=[by]))
    sizes = broadcast_if_small(ranked.groupBy(by).agg(F.sum("_count").cast("bigint").alias("rows")))
    v, upto = F.col(value), F.col("cum__count")

    def at(place: Column) -> Column:
        """The value at a place, from 0, of the group's sorted rows."""
        return F.max(F.when((upto - F.col("_count") <= place) & (place < upto), v))

    places = {name: (F.col("rows") - 1) * F.lit(p) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    ends = ranked.join(sizes, by).groupBy(by, "rows").agg(
        *[at(F.floor(x)).alias(f"_{name}_low") for name, x in places.items()],
        *[at(F.ceil(x)).alias(f"_{name}_high") for name, x in places.items()],
    )
    quartiles = ends.select(
        by,
        "rows",
        *[
            (F.col(f"_{name}_low") + (x - F.floor(x)) * (F.col(f"_{name}_high") - F.col(f"_{name}_low"))).alias(name)
            for name, x in places.items()
        ],
    )
    reach = F.lit(whisker) * (F.col("q3") - F.col("q1"))
    fences = broadcast_if_small(
        quartiles.withColumns({"_low_fence": F.col("q1") - reach, "_high_fence": F.col("q3") + reach})
    )
    outside = (v < F.col("_low_fence")) | (v > F.col("_high_fence"))
    inner = ranked.join(fences.select(by, "_low_fence", "_high_fence"), by).groupBy(by).agg(
        F.min(F.when(v >= F.col("_low_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_high_fence"), v)).alias("whisker_high"),
        F.sum(F.when(outside, F.col("_count")).otherwise(F.lit(0))).cast("bigint").alias("outliers"),
    )
    return fences.join(inner, by).select(by, "rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def approx_quartiles(
    df: DataFrame, value: str = "price", by: str = "category", accuracy: int = 10000
) -> DataFrame:
    """Per group: rows and approximate q1, median, q3 (observed values).

    Each group keeps a mergeable quantile sketch whose size depends on
    `accuracy`, not on the group's rows, so a group holding a third of the
    table costs no more memory than a small one. Rank error is about 1/accuracy.
    """
    valid = df.select(by, value).filter(F.col(by).isNotNull() & _valid_number(F.col(value)))
    agg = valid.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        by,
        "rows",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def actual_vs_predicted(
    preds: DataFrame, key: str = "pred_id", fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """A repeatable sample of (label, prediction) points and the axis end of the identity line."""
    points = sample_rows(preds, fraction, [key], seed=seed, purpose="chart").select(key, "label", "prediction")
    axis = points.agg(F.max(F.greatest(F.col("label"), F.col("prediction")))).first()[0]
    return points.withColumn("axis_max", F.lit(axis).cast("double"))
