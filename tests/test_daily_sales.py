"""Daily sales as a stream: corrected by late rows, right after restarts, equal to the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.sources.events import read_raw_events
from cartwheel.streaming import daily_sales
from cartwheel.streaming.raw_stream import raw_stream
from tests.conftest import as_bag, data_dir, duck, sql_bag


def sale(day, user, price, session="s"):
    return (f"2025-09-{day:02d} 10:00:00 UTC", "purchase", "1", "2", "a.b", "x", price, user, session)


def test_late_and_repeated_sales_correct_their_day(spark, scratch_dir):
    source, reports, checkpoint = (f"{scratch_dir}/{name}" for name in ("raw", "reports", "checkpoint"))
    schema = "event_time string, event_type string, product_id string, category_id string, category_code string, brand string, price string, user_id string, user_session string"

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        found = daily_sales.run_daily_sales(spark, source, reports, checkpoint)
        return {r.day.day: (r.purchases, r.buyers, r.revenue) for r in found.collect()}

    assert arrive(sale(1, "u", "10"), sale(1, "u", "10"), sale(2, "u", "n/a")) == {1: (1, 1, 10.0), 2: (1, 1, 0.0)}
    # A repeat of the first day, the same buyer once more, and a new one.
    assert arrive(sale(1, "u", "10"), sale(1, "u", "10.0"), sale(1, "v", "5"), sale(3, "w", "NaN")) == {1: (3, 2, 25.0), 2: (1, 1, 0.0), 3: (1, 1, 0.0)}
    # Rows that belong to no day change nothing.
    assert arrive(("2025-09-31 25:61:00 UTC", *sale(1, "z", "1")[1:]), (None, *sale(1, "z", "1")[1:])) == {1: (3, 2, 25.0), 2: (1, 1, 0.0), 3: (1, 1, 0.0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_many_small_batches_equal_the_batch_result(spark, scratch_dir, scale):
    folder = data_dir(scale)
    spark.read.parquet(f"{folder}/shop_events.parquet").repartition(4, F.rand(7)).write.parquet(f"{scratch_dir}/raw")
    found = daily_sales.run_daily_sales(spark, f"{scratch_dir}/raw", f"{scratch_dir}/reports", f"{scratch_dir}/checkpoint", max_files_per_trigger=1)
    assert as_bag(found.collect()) == sql_bag(duck(folder), daily_sales.DAILY_SALES_SQL)[1]


def test_a_file_without_a_column_is_an_error(spark, scratch_dir):
    raw = spark.createDataFrame([sale(1, "u", "10")], "event_time string, event_type string, product_id string, category_id string, category_code string, brand string, price string, user_id string, user_session string")
    raw.write.parquet(f"{scratch_dir}/raw")
    raw.drop("brand").write.mode("append").parquet(f"{scratch_dir}/raw")
    with pytest.raises(ValueError, match="brand"):
        read_raw_events(spark, f"{scratch_dir}/raw")
    stream = raw_stream(spark, f"{scratch_dir}/raw").writeStream.format("noop").trigger(availableNow=True)
    with pytest.raises(Exception, match="lacks the column brand"):
        stream.option("checkpointLocation", f"{scratch_dir}/checkpoint").start().awaitTermination()
