"""Bootstrap resamples of weighted sums, all in one pass over the rows.

A resample takes every row a Poisson(1) number of times, which for a table of
many rows is the same as drawing that many rows with replacement. n equal rows
are taken Poisson(n) times together, so equal rows can be counted first. The
draws follow from a row's own values: neither order nor partitions matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 500
#: Rows whose draws are held at a time.
_ROWS = 2048


def resampled_sums(rows: DataFrame, values: list[str], copies: str = "copies") -> DataFrame:
    """(resample, *values): the sum of every value over each of the resamples.

    rows: distinct rows, without nulls in `values`, and how many `copies` of each there are.
    """

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((RESAMPLES, len(values)))
        for frame in frames:
            for start in range(0, len(frame), _ROWS):
                part = frame.iloc[start : start + _ROWS]
                draws = [np.random.Generator(np.random.Philox(key=seed)).poisson(n, RESAMPLES) for seed, n in zip(part["seed"].to_numpy().view(np.uint64), part[copies], strict=True)]
                total += np.array(draws, float).T @ part[values].to_numpy(float)
        yield pd.DataFrame(total, columns=values).assign(resample=np.arange(RESAMPLES))

    seeded = rows.select(copies, F.xxhash64(*rows.columns).alias("seed"), *[F.col(v).cast("double").alias(v) for v in values])
    parts = seeded.mapInPandas(add, ", ".join(f"{v} double" for v in values) + ", resample long")
    return parts.groupBy("resample").agg(*[F.sum(v).alias(v) for v in values])


def intervals(resampled: DataFrame, metrics: list[str], level: float = 0.95) -> dict[str, tuple[float | None, float | None]]:
    """The middle `level` of each metric's values over the resamples in which it is defined."""
    ends = [(1 - level) / 2, (1 + level) / 2]
    row = resampled.agg(*[F.percentile(m, F.array(*map(F.lit, ends))).alias(m) for m in metrics]).first()
    return {m: tuple(row[m] or (None, None)) for m in metrics}
