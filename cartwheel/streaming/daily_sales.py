"""Sales per day, kept up to date while the raw log keeps arriving.

Every purchase becomes two records: the sale, known by the digest of its whole
row, and its buyer, known by day and user. One `dropDuplicates` over both then
removes copies of a row, however late they come, and leaves each buyer of a day
once. What is left are plain sums per day. The state holds one small key per
distinct sale and per buyer and day, spread over the cluster, and never the set
of a whole day's buyers in one place.

There is no watermark: a late sale corrects its day even after weeks. Each
micro-batch reports the days that it changed, with their new totals. A batch
that is run again after a failure reports the same totals under the same number,
so the latest report of each day is always right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import parse_event_time, parse_price
from cartwheel.plans.sql_text import EVENT_TIME_SQL, PRICE_SQL
from cartwheel.schemas import RAW_COLUMNS
from cartwheel.sources.events import table_path
from cartwheel.sources.workspace import stable_folder
from cartwheel.streaming.raw_stream import raw_stream

_REPORT_SCHEMA = "day date, purchases bigint, buyers bigint, revenue double, batch bigint"


def daily_totals(raw: DataFrame) -> DataFrame:
    """day, purchases, buyers, revenue of raw events, streaming or not.

    Rows equal in all nine texts count once. A sale without a readable time
    belongs to no day; one without a plain decimal price adds nothing to revenue.
    """
    price = F.nanvl(F.coalesce(parse_price(F.col("price")), F.lit(0.0)), F.lit(0.0))
    row = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))
    sales = raw.filter(F.col("event_type") == "purchase").select(
        parse_event_time(F.col("event_time")).cast("date").alias("day"), row.alias("row"), F.col("user_id").cast("binary").alias("user"), price.alias("price")
    )
    sale = F.struct(F.col("row").alias("key"), F.lit(1).alias("purchases"), F.lit(0).alias("buyers"), F.col("price").alias("revenue"))
    buyer = F.struct(F.col("user").alias("key"), F.lit(0).alias("purchases"), F.lit(1).alias("buyers"), F.lit(0.0).alias("revenue"))
    records = sales.filter("day IS NOT NULL").select("day", F.explode(F.array(sale, buyer)).alias("r")).select("day", "r.*").filter("key IS NOT NULL")
    once = records.dropDuplicates(["day", "purchases", "key"])
    return once.groupBy("day").agg(F.sum("purchases").alias("purchases"), F.sum("buyers").alias("buyers"), F.sum("revenue").alias("revenue"))


def run_daily_sales(spark: SparkSession, source: str, reports: str, checkpoint: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Process every raw file that has arrived, resuming from `checkpoint`, and return the sales of all days so far."""
    spark.createDataFrame([], _REPORT_SCHEMA).write.mode("append").parquet(reports)

    def report(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("bigint")).coalesce(1).write.mode("append").parquet(reports)

    totals = daily_totals(raw_stream(spark, source, max_files_per_trigger, fmt))
    query = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(report).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_daily_sales(spark, reports)


def read_daily_sales(spark: SparkSession, reports: str) -> DataFrame:
    """day, purchases, buyers, revenue: the latest report of every day."""
    latest = F.max_by(F.struct("purchases", "buyers", "revenue"), "batch")
    return spark.read.schema(_REPORT_SCHEMA).parquet(reports).groupBy("day").agg(latest.alias("latest")).select("day", "latest.*")


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per UTC day of shop_events, read as a stream.

    Reports and progress sit in a folder fixed by the source path, so running
    again takes in only what is new.
    """
    source = table_path(data_dir, "shop_events")
    home = stable_folder(spark, "daily_sales", source)
    return run_daily_sales(spark, source, f"{home}/reports", f"{home}/checkpoint")


DAILY_SALES_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(CASE WHEN price = 'NaN' THEN 0 ELSE coalesce({PRICE_SQL}, 0) END) AS revenue
FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM (SELECT DISTINCT * FROM shop_events) WHERE event_type = 'purchase')
WHERE ts IS NOT NULL GROUP BY 1"""
