"""The raw log as a stream of files in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import RAW_COLUMNS, RAW_SCHEMA
from cartwheel.sources.events import ABSENT, RAW_SCHEMA_OR_ABSENT, STANDARD_CSV


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The nine raw columns of files (Parquet, or headered CSV) arriving under `source`.

    `source` is a folder that receives new files; a single file is streamed as
    the one file of its folder that matches its name. A file that lacks a column
    stops the stream with an error.
    """
    reader = spark.readStream.schema(RAW_SCHEMA if fmt == "csv" else RAW_SCHEMA_OR_ABSENT)
    if fmt == "csv":
        # A file whose header is not the nine columns in order stops the stream; by position, values would change columns.
        reader = reader.options(header=True, enforceSchema=False, multiLine=True, **STANDARD_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = source.rstrip("/")
    if not _is_directory(spark, folder):
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if fmt == "csv":
        return reader.csv(folder).select(*RAW_COLUMNS)
    present = [F.when(F.col(c) == F.lit(ABSENT), F.raise_error(F.lit(f"a raw file lacks the column {c}"))).otherwise(F.col(c)).alias(c) for c in RAW_COLUMNS]
    return reader.parquet(folder).select(*present)
