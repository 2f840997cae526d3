"""Event tables: raw log in, clean table out.

The raw log is read with a declared all-text schema, never inferred, so a
malformed value can never change a column's type and a scan costs no extra
pass. Parquet is the default storage (column pruning and filter pushdown reach
the scan); headered CSV is supported for exchange with other tools.
"""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


#: Quotes within a field are doubled, and white space at its edges belongs to it. Null is nothing, empty text is "".
STANDARD_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


#: Stands in every row of a raw column that the row's file lacks. It sorts after all other text, so a search for it reads no data.
ABSENT = "\U0010ffff absent column"

#: The raw columns; where a Parquet file lacks one, its rows hold ABSENT there instead of null.
RAW_SCHEMA_OR_ABSENT = T.StructType([T.StructField(c, T.StringType(), True, {"EXISTS_DEFAULT": f"'{ABSENT}'"}) for c in RAW_COLUMNS])


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder, with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _check_columns(found: list[str], required: list[str], source: str) -> None:
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"{source} lacks raw columns {missing}; found {found}")


def is_absent(columns: list[str]) -> Column:
    """Whether the row's file lacks one of `columns`."""
    return reduce(Column.__or__, [F.col(c) == F.lit(ABSENT) for c in columns])


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw event log with the declared nine-column text schema.

    The columns of every file are checked first: with a declared schema Spark would
    silently fill a missing column with nulls, which cleaning would then count
    as incomplete rows. For Parquet files this takes a look at their footers.
    """
    if fmt == "csv":
        # Columns go by name; a file whose header differs from the first one's is an error.
        files = spark.read.options(header=True, enforceSchema=False, multiLine=True, **STANDARD_CSV)
        header = files.csv(path).columns
        _check_columns(header, RAW_COLUMNS, path)
        return files.schema(", ".join(f"`{c}` string" for c in header)).csv(path).select(*RAW_COLUMNS)
    lacking = spark.read.schema(RAW_SCHEMA_OR_ABSENT).parquet(path).filter(is_absent(RAW_COLUMNS)).select("_metadata.file_path", *RAW_COLUMNS).first()
    if lacking:
        _check_columns([c for c in RAW_COLUMNS if lacking[c] != ABSENT], RAW_COLUMNS, lacking["file_path"])
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def _csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """(record): the text of every CSV record under `path`, headers left out; a file with other columns is an error.

    Spark reads a CSV file in one task when texts in it may hold line breaks.
    Lines are read in many. A line with an odd number of quotes begins or ends
    a record of several lines, so the number of such lines before it tells
    which record a line belongs to.
    """
    value = F.col("value")
    quotes = F.char_length(value) - F.char_length(F.replace(value, F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        value, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), (quotes % 2).alias("odd")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("n")).select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("odd_before"))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    placed = lines.withColumn("line", F.row_number().over(in_block)).withColumn("n", F.sum("odd").over(in_block) - F.col("odd"))
    placed = placed.join(F.broadcast(blocks), ["file", "block"]).withColumn("n", F.col("n") + F.col("odd_before"))

    is_header = F.lower(value) == ",".join(columns).lower()
    other = F.raise_error(F.concat(F.lit(f"expected the columns {', '.join(columns)} in "), "file")).cast("boolean")
    placed = placed.where(F.when((F.col("block") > 0) | (F.col("line") > 1), True).when(is_header, False).otherwise(other))
    is_whole = (F.col("n") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = placed.where(~is_whole).groupBy("file", F.floor(F.col("n") / 2)).agg(F.array_join(parts["value"], "\n").alias("record"))
    return placed.where(is_whole).select(value.alias("record")).union(joined.select("record"))


def read_clean_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The clean 12-column event table with its declared types, in declared column order.

    A table written partitioned by year and month returns its partition columns
    last; the final projection restores the declared order (and costs nothing).
    """
    if fmt == "csv":
        # An absent value reads as this marker, which no text equals, and so stays apart from empty text.
        absent = uuid.uuid4().hex
        options = {"nullValue": absent, "multiLine": "true", "lineSep": "\n", **{k: str(v).lower() for k, v in STANDARD_CSV.items()}}
        row = F.from_csv("record", CLEAN_SCHEMA.toDDL(), options)
        return _csv_records(spark, path, CLEAN_COLUMNS).select(row.alias("row")).select("row.*")
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def write_events(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Write an event table, replacing the target folder.

    single_file=True gathers the rows into one part file (one headered CSV for
    spreadsheet users). It funnels the last step through a single task, so it is
    meant for small outputs; the upstream stages still run in parallel because
    the rows are repartitioned rather than coalesced.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(header=True, **STANDARD_CSV).csv(path)
    else:
        writer.parquet(path)
