"""Category codes that the tracker left out, taken from other events of the same category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import normalize_text
from cartwheel.operators.joins import broadcast_if_small


def usual_codes(raw: DataFrame) -> DataFrame:
    """category_id, usual_code: the code on most rows of each category number, of equally frequent ones the first by code point."""
    code = normalize_text(F.col("category_code"))
    counts = raw.select("category_id", code.alias("code")).filter("category_id IS NOT NULL AND code != ''").groupBy("category_id", "code").agg(F.count("*").alias("n"))
    return counts.groupBy("category_id").agg(F.min(F.struct(-F.col("n"), "code"))["code"].alias("usual_code"))


def fill_category_codes(raw: DataFrame) -> DataFrame:
    """`raw` with missing category codes filled in where their category number has one elsewhere, and `filled`.

    A null, empty or all-space code is missing. Other codes stay as they are
    written, and so does a missing one whose category number is null or never
    has a code. No row is added or lost. The table of usual codes has a row
    per category; it is broadcast only when it is small.
    """
    code = normalize_text(F.col("category_code"))
    filled = (code.isNull() | (code == "")) & F.col("usual_code").isNotNull()
    found = raw.join(broadcast_if_small(usual_codes(raw)), "category_id", "left").withColumn("filled", filled)
    return found.withColumn("category_code", F.when(F.col("filled"), F.col("usual_code")).otherwise(F.col("category_code"))).select(*raw.columns, "filled")
