"""Repeatable sampling and splitting by content hash.

Decisions depend only on the row's own key text, never on partitioning or
row order, so reruns on a different cluster pick exactly the same rows, and
identical rows are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.hashing import unit_hash


def sample_rows(
    df: DataFrame, fraction: float, key: list[str], seed: int = 42, purpose: str = "sample"
) -> DataFrame:
    """Rows whose hash u of the key columns is below `fraction` (a Bernoulli-like sample)."""
    return df.filter(unit_hash(*[F.col(c) for c in key], seed=seed, purpose=purpose) < F.lit(fraction))


def split_column(
    key: list[str],
    train_fraction: float = 0.8,
    seed: int = 42,
    purpose: str = "split",
) -> Column:
    """'train' when the key's hash u < train_fraction, else 'test'."""
    u = unit_hash(*[F.col(c) for c in key], seed=seed, purpose=purpose)
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame,
    key: list[str],
    train_fraction: float = 0.8,
    seed: int = 42,
    purpose: str = "split",
    column: str = "split",
) -> DataFrame:
    """Add a 'train'/'test' column; the parts are disjoint and cover every row."""
    return df.withColumn(column, split_column(key, train_fraction, seed, purpose))
