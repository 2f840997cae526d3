"""Running totals over an ordered numeric key, computed in parallel.

A window ordered over the whole table (`Window.orderBy(key)` with no
partition) pulls every row into one task. Instead the keys are cut into
ranges at approximate quantiles, each range takes its running sums in its own
task, and each range then adds the total of all earlier ranges. Only the range
boundaries (a fixed, small number) and per-range totals reach the driver or a
broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from cartwheel.sources.workspace import materialize

_RANGE = "_range"


def running_totals(
    df: DataFrame, key: str, values: list[str], ranges: int | None = None, prefix: str = "cum_", by: list[str] | None = None
) -> DataFrame:
    """Add `cum_<v>` = sum of v over all rows whose key is <= this row's key.

    With `by`, totals run within each group of those columns; a large group is
    still spread over all ranges. `df` must hold one row per distinct key
    (and group): aggregate first. NaN keys sort
    last, as in Spark's ordering. There are as many ranges as shuffle partitions
    unless `ranges` is given. `df` is materialized: it is read once for the
    range boundaries and once for the sums.
    """
    df = materialize(df)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / ranges for i in range(1, ranges)]
    bounds_row = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, max(10_000, 10 * ranges)).alias("b")).first()
    bounds = sorted(
        {b for b in (bounds_row["b"] or []) if b is not None and not math.isnan(b) and not math.isinf(b)}
    )
    splits = [-math.inf, *(bounds or [0.0]), math.inf]  # two ranges at least, also for no rows
    keyed = df.withColumn("_key_double", F.col(key).cast("double"))
    bucketed = (
        Bucketizer(splits=splits, inputCol="_key_double", outputCol=_RANGE, handleInvalid="keep")
        .transform(keyed)
        .drop("_key_double")
    )
    by = by or []
    # One row per range and group.
    before = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*by, _RANGE)
        .agg(*[F.sum(v).alias(v) for v in values])
        .select(
            *by,
            _RANGE,
            *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_offset_{v}") for v in values],
        )
    )
    within = Window.partitionBy(*by, _RANGE).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    # Without groups the offsets are at most len(splits) rows; else Spark decides by their size.
    joined = bucketed.join(offsets if by else F.broadcast(offsets), [*by, _RANGE])
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset_{v}") + F.sum(v).over(within)).alias(f"{prefix}{v}") for v in values],
    )
