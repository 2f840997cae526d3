"""Partition counts for iterative work and for large groupings.

Model fitting reads its training rows once per pass (value counts, variances,
every optimizer iteration). When the input arrives in fewer partitions than
the cluster has cores (a small table stored as one file, say), every pass
would run on a few cores; spreading the rows once, before they are
persisted, lets every pass use the whole cluster. Inputs that already have
enough partitions, as any large table does, pass through untouched, so no
shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_for_iteration(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """`df` round-robin repartitioned when it has fewer than min_partitions partitions.

    Meant for scan-side inputs (scan, filter, project), whose partition count
    is known from planning alone; on an input that ends in a shuffle, reading
    the partition count makes adaptive execution run that shuffle first.
    Round-robin (not hashing on the row) keeps a large group of identical
    rows from landing in one partition.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def spread_for_grouping(df: DataFrame) -> DataFrame:
    """`df` dealt evenly over the tasks of a shuffle, equal rows apart.

    Before a shuffle, Spark groups what each task has read. With nearly as many
    groups as rows that takes memory in proportion to the task's input, and one
    row group of a Parquet file, however large, is one task's. Dealt first, a
    task groups no more than a shuffle partition, and copies of one row are
    still counted in many tasks.
    """
    return df.repartition(F.monotonically_increasing_id())
