"""Raw events that cannot be used as they are, with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import parse_event_time, parse_price
from cartwheel.operators.cleaning import deduplicate
from cartwheel.schemas import RAW_COLUMNS

QUARANTINED, USABLE = "quarantined", "usable"


def event_problems() -> Column:
    """Everything wrong with a raw event, sorted: columns that are null, and a time or price that cannot be read."""
    time, price = F.col("event_time"), F.col("price")
    value = parse_price(price)
    found = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in RAW_COLUMNS]
    found.append(F.when(time.isNotNull() & parse_event_time(time).isNull(), F.lit("event_time is unreadable")))
    found.append(F.when(price.isNotNull() & (value.isNull() | F.isnan(value)), F.lit("price is unreadable")))
    return F.array_sort(F.array_compact(F.array(*found)))


def split_by_problems(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(quarantined, usable): the distinct raw events with and without problems, each in a folder of its own under `path`.

    An existing `path` is an error. Equal events have equal problems, so each
    kind is freed of repeats and written by itself. Written together, all events
    would have to be sorted by kind first.
    """
    bad = F.size(event_problems()) > 0
    kinds = {QUARANTINED: deduplicate(raw.where(bad)), USABLE: deduplicate(raw.where(~bad))}
    kinds = {state: rows.withColumn("problems", event_problems()) for state, rows in kinds.items()}
    schema = kinds[USABLE].withColumn("state", F.lit(USABLE)).schema
    raw.sparkSession.createDataFrame([], schema).write.partitionBy("state").parquet(path)  # takes the folder
    for state, rows in kinds.items():
        rows.write.parquet(f"{path}/state={state}")
    written = raw.sparkSession.read.schema(schema).parquet(path)
    quarantined, usable = (written.where(F.col("state") == state).drop("state") for state in (QUARANTINED, USABLE))
    return quarantined, usable.drop("problems")
