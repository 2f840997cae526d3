"""Session baskets: the set of distinct items each session touched.

collect_set is merged map-side (partial aggregation), so a hot session, such
as an automated account that emits a large share of all rows, reaches the
shuffle as one small set per partition rather than as its raw rows. A
basket's size is bounded by the item catalogue, not by the session's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import complete, filter_events


def build_baskets(
    events: DataFrame,
    item: str = "product_name",
    event: str | None = "purchase",
    session: str = "user_session",
    min_size: int = 2,
    also_required: list[str] | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """One row per session: session, items (sorted distinct items), keeping sets of min_size or more.

    `event` keeps rows whose event_type is exactly that text (None keeps all
    types). Rows null in the session, the item or any `also_required` column
    are left out. With `by` (year and month, say) a session has one basket for
    each value of those columns, which are kept. Items compare as exact, case-sensitive text.
    """
    rows = filter_events(events, include=event) if event is not None else events
    rows = rows.filter(complete([session, item, *(also_required or []), *(by or [])]))
    return (
        rows.groupBy(*(by or []), session)
        .agg(F.sort_array(F.collect_set(F.col(item))).alias("items"))
        .filter(F.size("items") >= F.lit(min_size))
    )


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """basket_size, baskets: how many baskets have each size."""
    return baskets.groupBy(F.size("items").alias("basket_size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets")
    )


def basket_size_stats(baskets: DataFrame) -> DataFrame:
    """baskets, min_size, max_size, mean_size, median_size (an observed size).

    The median is the smallest size s with at least half of the baskets of size
    <= s. It is read off the size distribution, which has one row per distinct
    size (bounded by the largest basket), so its running count is cheap.
    """
    dist = basket_size_distribution(baskets)
    upto = Window.orderBy("basket_size").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = dist.select(
        "basket_size",
        "baskets",
        F.sum("baskets").over(upto).alias("at_most"),
        F.sum("baskets").over(everything).alias("total"),
    )
    one = cum.agg(
        F.sum("baskets").cast("bigint").alias("baskets"),
        F.min("basket_size").cast("int").alias("min_size"),
        F.max("basket_size").cast("int").alias("max_size"),
        (F.sum(F.col("basket_size") * F.col("baskets")) / F.sum("baskets")).alias("mean_size"),
        F.min(F.when(F.col("at_most") * 2 >= F.col("total"), F.col("basket_size"))).cast("int").alias("median_size"),
    )
    return one.select(
        F.coalesce(F.col("baskets"), F.lit(0)).cast("bigint").alias("baskets"),
        "min_size",
        "max_size",
        F.col("mean_size").cast("double").alias("mean_size"),
        "median_size",
    )
