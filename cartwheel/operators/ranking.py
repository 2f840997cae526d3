"""Top-k with a total order and an explicit rank column.

`orderBy(...).limit(k)` plans as TakeOrderedAndProject: each partition keeps
its own k best rows and only those meet in the final merge, so no partition
ever holds the whole input. The rank is numbered on the k surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_column: str = "rank") -> DataFrame:
    """The first k rows under `order` (which should be total), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
