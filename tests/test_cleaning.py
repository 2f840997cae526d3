"""Cleaning rules on a small dirty log, and CSV round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartwheel.operators import cleaning
from cartwheel.operators.baskets import build_baskets
from cartwheel.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cartwheel.plans.cleaning import clean_events_csv_round_trip
from cartwheel.sources.events import read_clean_events, read_raw_events, write_events
from tests.conftest import data_dir

# A made-up tracker export: a repeated row, a price that differs only by a trailing zero,
# padded and upper-case category codes, empty fields, and an unparseable time and price.
DIRTY_LOG_CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-03-03 23:30:00 UTC,purchase,1,10,electronics.smartphone,acme,100.50,u1,s1
2024-03-03 23:30:00 UTC,purchase,1,10,electronics.smartphone,acme,100.50,u1,s1
2024-03-03 23:30:00 UTC,purchase,1,10,electronics.smartphone,acme,100.5,u1,s1
2024-03-04 00:05:00 UTC,purchase,2,11," Electronics.Audio.Headphone ",Acme,9.99,u1,s1
2024-03-04 08:00:00 UTC,cart,3,12,furniture,zed,250,u2,s2
2024-03-04 09:00:00 UTC,cart,4,13,,zed,5,u2,s2
2024-03-04 10:00:00 UTC,purchase,5,14,kids.toys,,7,u3,s3
bad-time,cart,6,15,kids.toys,zed,n/a,u3,s3
2024-12-31 12:00:00 UTC,view,1,10,electronics.smartphone,acme,100.5,u4,s4
"""


def dirty_log(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(DIRTY_LOG_CSV)
    return read_raw_events(spark, path, fmt="csv")


def test_counts_through_cleaning(spark, scratch_dir):
    raw = dirty_log(spark, scratch_dir)
    assert raw.count() == 9
    distinct = cleaning.deduplicate(raw)
    assert distinct.count() == 8
    assert cleaning.drop_incomplete(distinct).count() == 6
    audit = cleaning.cleaning_audit(raw, view_fraction=1.0).first().asDict()
    assert audit == {
        "raw_rows": 9,
        "distinct_rows": 8,
        "duplicates_removed": 1,
        "complete_rows": 6,
        "incomplete_removed": 2,
        "clean_rows": 6,
    }


def test_only_rows_that_may_repeat_are_shuffled_whole(spark):
    # Made-up rows: many single ones, some with a copy, and nulls in different places.
    rows = [(str(i), f"text {i}") for i in range(20_000)] + [(str(i), f"text {i}") for i in range(50)] + [(None, "a"), ("a", None), (None, "a")]
    log = spark.createDataFrame(rows, "a string, b string").repartition(5)
    marked = cleaning.mark_repeats(log).where("_may_repeat")
    assert {(r.a, r.b) for r in marked.collect()} >= set(rows[:50]) | {(None, "a")}
    assert marked.count() < 200
    assert sorted(cleaning.deduplicate(log).collect(), key=repr) == sorted(log.distinct().collect(), key=repr)


def test_clean_values(spark, scratch_dir):
    clean = cleaning.clean_events(dirty_log(spark, scratch_dir), view_fraction=1.0)
    assert clean.columns == CLEAN_COLUMNS
    rows = clean.collect()
    assert len(rows) == 6
    by_key = {(r.event_type, r.product_id, r.price): r for r in rows}
    first = by_key[("purchase", "1", 100.5)]
    assert (first.hour, first.day, first.month, first.year) == (23, 1, 3, 2024)
    headphone = by_key[("purchase", "2", 9.99)]
    assert (headphone.category, headphone.product_name, headphone.brand) == ("electronics", "audio", "Acme")
    assert by_key[("cart", "3", 250.0)].product_name is None
    bad = by_key[("cart", "6", None)]
    assert bad.price is None and (bad.hour, bad.day, bad.month, bad.year) == (None, None, None, None)
    view = by_key[("view", "1", 100.5)]
    assert (view.day, view.month) == (3, 12)


def test_baskets_of_the_dirty_log(spark, scratch_dir):
    clean = cleaning.clean_events(dirty_log(spark, scratch_dir), view_fraction=1.0)
    products = build_baskets(clean, "product_name", "purchase").collect()
    assert [(b.user_session, b.items) for b in products] == [("s1", ["audio", "smartphone"])]
    categories = build_baskets(clean, "category", "purchase", also_required=["product_name"]).collect()
    assert categories == []


def test_price_and_time_parsing(spark):
    from cartwheel.functions.columns import parse_event_time, parse_price

    df = spark.createDataFrame(
        [("12.5", "2025-09-01T07:27:44Z"), ("NaN", "2025-09-31 25:61:00 UTC"), ("1,299.00", "2025-09-01 00:00:60 UTC"),
         ("n/a", "2025-09-01 10:00:00"), ("", None), ("0", "2025-11-30 23:59:59 UTC")],
        "price string, t string",
    )
    got = df.select(parse_price(F.col("price")).alias("p"), F.hour(parse_event_time(F.col("t"))).alias("h")).collect()
    prices = [r.p for r in got]
    assert prices[0] == 12.5 and prices[1] != prices[1] and prices[2:5] == [None, None, None] and prices[5] == 0.0
    assert [r.h for r in got] == [7, None, None, None, None, 23]


def test_thinning_is_repeatable_and_keeps_other_types(spark):
    rows = [(f"2025-09-01 00:00:{i % 60:02d} UTC", t, str(i), "1", "a.b", "x", "1.0", "u", "s")
            for i in range(400) for t in ("view", "cart", "VIEW")]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = cleaning.downsample_class(df, 0.2)
    again = cleaning.downsample_class(df.repartition(7), 0.2)
    assert sorted(kept.collect()) == sorted(again.collect())
    counts = {r.event_type: r["count"] for r in kept.groupBy("event_type").count().collect()}
    assert counts["cart"] == 400 and counts["VIEW"] == 400
    assert 40 <= counts["view"] <= 120


def test_clean_table_round_trips_through_csv(spark, scratch_dir):
    clean = cleaning.clean_events(dirty_log(spark, scratch_dir), view_fraction=1.0)
    clean = clean.union(
        spark.createDataFrame([("cart", "9", "", 1.0, "u9", "s9", " padded ", "", 1, 2, 3, 2025)], clean.schema)
    )
    target = os.path.join(scratch_dir, "clean_csv")
    write_events(clean, target, fmt="csv", single_file=True)
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 1
    back = read_clean_events(spark, target, fmt="csv")
    assert sorted(back.collect(), key=repr) == sorted(clean.collect(), key=repr)


def test_raw_reader_rejects_missing_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(RAW_COLUMNS[:-1]) + "\n" + ",".join(["x"] * 8) + "\n")
    try:
        read_raw_events(spark, path, fmt="csv")
    except ValueError as err:
        assert "user_session" in str(err)
    else:
        raise AssertionError("a log without user_session must be rejected")


def test_filter_events_by_exact_type(spark):
    df = spark.createDataFrame([("view",), ("VIEW",), ("cart",), (None,), ("purchase",)], "event_type string")
    def kinds(d):
        return sorted(r.event_type for r in d.collect())

    assert kinds(cleaning.filter_events(df, exclude="view")) == ["VIEW", "cart", "purchase"]
    assert kinds(cleaning.filter_events(df, include=["cart", "purchase"])) == ["cart", "purchase"]
    assert cleaning.filter_events(df).count() == 5


def test_calendar_parts_ignore_the_session_time_zone(spark, scratch_dir):
    raw = dirty_log(spark, scratch_dir)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = cleaning.clean_events(raw, view_fraction=1.0).select("product_id", "hour", "day", "month", "year")
            results.append(sorted(rows.collect(), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_partitioned_clean_table_round_trips(spark, scratch_dir):
    clean = cleaning.clean_events(dirty_log(spark, scratch_dir), view_fraction=1.0)
    target = os.path.join(scratch_dir, "clean_by_month")
    write_events(clean, target, partition_by=["year", "month"])
    back = read_clean_events(spark, target)
    assert back.columns == CLEAN_COLUMNS
    assert sorted(back.collect(), key=repr) == sorted(clean.collect(), key=repr)
    march = back.filter("year = 2024 AND month = 3")
    assert "PartitionFilters: [isnotnull(year" in march._jdf.queryExecution().executedPlan().toString()


def test_raw_parquet_reader_checks_columns_and_reads_folders(spark, scratch_dir):
    raw = dirty_log(spark, scratch_dir)
    short = os.path.join(scratch_dir, "short_parquet")
    raw.drop("brand").write.parquet(short)
    try:
        read_raw_events(spark, short)
    except ValueError as err:
        assert "brand" in str(err)
    else:
        raise AssertionError("a log without brand must be rejected")
    folder = os.path.join(scratch_dir, "raw_parts")
    raw.repartition(3).write.parquet(folder)
    back = read_raw_events(spark, folder)
    assert back.schema == RAW_SCHEMA
    assert sorted(back.collect(), key=repr) == sorted(raw.collect(), key=repr)


def test_clean_csv_round_trip_keeps_every_value(spark, scratch_dir):
    """Names and texts are made up to hold what CSV files tend to lose."""
    texts = [None, "", " ", "null", "NaN", "0012", 'the "best", ltd', "\ttabs\t", "two\nlines", "a\r\nb", "c\rd", "back\\slash\\", '\\"', "\\N", "gr\u00fc\u00df \U0001f600", "#x", '"']
    rows = [(t, "1", t, p, "u", t, t, t, 1, None, 3, 2025) for t in texts for p in (None, float("nan"), 0.1 + 0.2, -0.0, 1e300)]
    for name in ("clean_event_log", "seller_events"):
        spark.createDataFrame(rows, CLEAN_SCHEMA).write.parquet(f"{scratch_dir}/{name}.parquet")
    back = clean_events_csv_round_trip(spark, scratch_dir, out_dir=f"{scratch_dir}/csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, (spark.createDataFrame(rows + rows, CLEAN_SCHEMA).collect())))


def test_one_csv_file_is_read_in_many_tasks(spark, scratch_dir):
    """Made-up texts with line breaks and quotes, some longer than a task's share of the file."""
    texts = ['a\n"b"\n\n,c', "plain", 'say "', "\n", "long\n" * 2000, None, ""]
    rows = [(t, str(i), t, 1.5, "u", "s", t, "c", i, None, 3, 2025) for i in range(60) for t in texts]
    events = spark.createDataFrame(rows, CLEAN_SCHEMA)
    write_events(events.coalesce(1), f"{scratch_dir}/csv", fmt="csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        back = read_clean_events(spark, f"{scratch_dir}/csv", fmt="csv")
        scanned = spark.read.text(f"{scratch_dir}/csv").rdd.getNumPartitions()
        assert scanned > 3 and "Scan text" in back._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(repr, back.collect())) == sorted(map(repr, events.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_monthly_baskets_keep_years_apart(spark):
    events = [("purchase", "s", item, year, 9) for item in "ab" for year in (2025, 2026)] + [("purchase", "s", "c", None, 9)]
    events = spark.createDataFrame(events, "event_type string, user_session string, product_name string, year int, month int")
    baskets = build_baskets(events, by=["year", "month"]).collect()
    assert sorted((r.year, r.month, r.items) for r in baskets) == [(2025, 9, ["a", "b"]), (2026, 9, ["a", "b"])]


def test_quarantined_and_usable_events_are_all_distinct_ones(spark, scratch_dir):
    from cartwheel.operators.quarantine import split_by_problems

    raw = read_raw_events(spark, f"{data_dir('odd')}/shop_events.parquet")
    bad, good = split_by_problems(raw, f"{scratch_dir}/events")
    assert bad.count() > 0 and good.count() > 0
    both = bad.drop("problems").union(good)
    assert both.count() == raw.distinct().count() and both.exceptAll(raw.distinct()).count() == 0


def test_quarantine_writes_no_events_by_partition(spark, scratch_dir, monkeypatch):
    """A write by partition sorts all it writes, only to tell two kinds apart."""
    from cartwheel.operators.quarantine import split_by_problems

    by_partition = DataFrameWriter.partitionBy

    def of_nothing(writer, *columns):
        assert writer._df.isEmpty()
        return by_partition(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", of_nothing)
    raw = spark.createDataFrame([(str(i % 5), "view", *["x"] * 7) for i in range(10)], RAW_SCHEMA)
    bad, good = split_by_problems(raw, f"{scratch_dir}/events")
    assert (bad.count(), good.count()) == (5, 0)
    with pytest.raises(AnalysisException):
        split_by_problems(raw, f"{scratch_dir}/events")
