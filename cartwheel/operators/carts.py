"""What became of the products that were put into carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import parse_event_time
from cartwheel.operators.cleaning import complete, filter_events

_CARTED = ["user_session", "product_id"]


def cart_outcomes(raw: DataFrame) -> DataFrame:
    """user_session, product_id, carted_at, outcome, seconds_to_purchase: one row per session and carted product.

    carted_at is the first time the session put the product into its cart.
    'purchased': the session bought it then or later; otherwise 'removed': it
    was taken out and not put back later; otherwise 'abandoned'. Event times
    decide, so late and repeated rows change nothing. Rows without a session, a
    product or a readable time are left out.

    Each product's times are combined before they are shuffled. Only purchases
    are then looked at row by row, once per second.
    """
    # The explicit zone keeps the instant independent of the session's time zone.
    at = F.concat(parse_event_time(F.col("event_time")).cast("string"), F.lit("Z")).cast("timestamp")
    events = filter_events(raw, include=["cart", "purchase", "remove_from_cart"]).select(*_CARTED, "event_type", at.alias("at")).filter(complete([*_CARTED, "at"]))

    def time_of(kind: str) -> Column:
        return F.when(F.col("event_type") == kind, F.col("at"))

    carted = (
        events.filter(F.col("event_type") != "purchase")
        .groupBy(*_CARTED)
        .agg(F.min(time_of("cart")).alias("carted_at"), F.max(time_of("cart")).alias("last_carted_at"), F.max(time_of("remove_from_cart")).alias("removed_at"))
        .filter("carted_at IS NOT NULL")
    )
    purchases = events.filter(F.col("event_type") == "purchase").select(*_CARTED, "at").distinct()
    bought = purchases.join(carted.select(*_CARTED, "carted_at"), _CARTED).filter("at >= carted_at").groupBy(*_CARTED).agg(F.min("at").alias("bought_at"))
    return carted.join(bought, _CARTED, "left").select(
        *_CARTED,
        "carted_at",
        F.when(F.col("bought_at").isNotNull(), "purchased").when(F.col("removed_at") >= F.col("last_carted_at"), "removed").otherwise("abandoned").alias("outcome"),
        (F.unix_seconds("bought_at") - F.unix_seconds("carted_at")).alias("seconds_to_purchase"),
    )
