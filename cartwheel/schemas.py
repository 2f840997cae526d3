"""Declared schemas of the event tables.

The raw log arrives as a text export, so every raw column is a nullable string.
The clean table carries typed columns; it is what the modelling, mining and
chart jobs read.
"""

from pyspark.sql import types as T

RAW_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("user_session", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Columns the two models read; rows null (or NaN) in any of them are not model input.
MODEL_COLUMNS = ["event_type", "price", "brand", "category", "hour", "day", "month"]
