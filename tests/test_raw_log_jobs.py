"""Outcomes of carted products, and filled-in category codes, on small hand-made logs."""

from __future__ import annotations

from datetime import datetime, timezone

from cartwheel.operators.carts import cart_outcomes
from cartwheel.operators.category_codes import fill_category_codes
from cartwheel.plans import cleaning
from cartwheel.schemas import RAW_COLUMNS, RAW_SCHEMA
from cartwheel.sources.events import read_raw_events
from tests.conftest import as_bag, data_dir


def raw_rows(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_every_carted_product_has_one_outcome(spark):
    # Made up: (product, event type, minute), in arrival order.
    events = [
        ("bought", "purchase", 9), ("bought", "purchase", 5), ("bought", "cart", 3), ("bought", "purchase", 1), ("bought", "remove_from_cart", 4),
        ("removed", "remove_from_cart", 7), ("removed", "cart", 7), ("removed", "purchase", 2),
        ("put back", "cart", 1), ("put back", "cart", 8), ("put back", "remove_from_cart", 5),
        ("never carted", "purchase", 3), ("wrong case", "CART", 3), (None, "cart", 3),
    ]
    rows = [{"user_session": "s", "product_id": p, "event_type": t, "event_time": f"2025-10-26 01:{m:02}:00 UTC"} for p, t, m in events]
    rows += [{"user_session": "s", "product_id": "no time", "event_type": "cart", "event_time": "2025-09-31 25:61:00 UTC"}]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = {r.product_id: (r.carted, r.outcome, r.seconds_to_purchase) for r in cart_outcomes(raw_rows(spark, rows * 2)).selectExpr("*", "unix_seconds(carted_at) AS carted").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

    def minute(m: int) -> int:
        return int(datetime(2025, 10, 26, 1, m, tzinfo=timezone.utc).timestamp())

    assert got == {"bought": (minute(3), "purchased", 120), "removed": (minute(7), "removed", None), "put back": (minute(1), "abandoned", None)}


def test_missing_codes_take_the_usual_one(spark):
    codes = [("1", "b.x"), ("1", " B.X "), ("1", "a.y"), ("1", None), ("1", " "), ("2", "d"), ("2", "c"), ("2", ""), ("3", None), (None, "e"), (None, None)]
    rows = raw_rows(spark, [{"category_id": i, "category_code": c} for i, c in codes])
    got = as_bag(fill_category_codes(rows).select("category_id", "category_code", "filled").collect())
    want = [(i, c, False) for i, c in codes if c and c.strip()] + [("1", "b.x", True)] * 2 + [("2", "c", True), ("3", None, False), (None, None, False)]
    assert got == as_bag(want)


def test_repaired_log_needs_no_more_filling(spark, scratch_dir):
    filled = cleaning.fill_category_codes(spark, data_dir("sf0.001"), f"{scratch_dir}/log")
    assert filled.filter("filled").count() > 0
    repaired = read_raw_events(spark, f"{scratch_dir}/log")
    assert repaired.count() == filled.count()
    assert fill_category_codes(repaired).filter("filled").count() == 0
