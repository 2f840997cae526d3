"""Structured Streaming version of the cleaning step.

New raw files are picked up as they land, in arrival order, and every
micro-batch appends its clean rows to a Parquet table. The final table equals,
as a bag, the batch cleaning of everything that arrived:

* The null drop and view thinning are per-row functions of the raw text, so
  they run before repeat removal and keep thinned views out of the state.
* Repeats are dropped with streaming `dropDuplicates` and no watermark: a
  copy that arrives days later is still recognized, and no row is discarded
  for being late. The state grows with the number of distinct kept rows; on
  a cluster use the RocksDB state store provider
  (`spark.sql.streaming.stateStore.providerClass`) so it lives on local disk
  with checkpointed changelogs instead of in executor memory. By default the
  state is keyed on the nine raw texts themselves; repeat_key="digest" keys it
  on the 32-byte SHA-256 digest of the row's JSON encoding instead, several
  times smaller than the text, and exact unless SHA-256 collides.
* Progress (source offsets), the repeat-detection state and the sink's commit
  log live under the checkpoint folder, so a stopped job restarts where it
  left off with neither lost nor doubled rows (the file sink is exactly-once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.cleaning import complete, derive_clean_columns, keep_after_thinning
from cartwheel.schemas import RAW_COLUMNS
from cartwheel.sources.events import read_clean_events, table_path
from cartwheel.sources.workspace import stable_folder
from cartwheel.streaming.raw_stream import raw_stream


def clean_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    view_fraction: float = 0.2,
    seed: int = 42,
    repeat_key: str = "columns",
    fmt: str = "parquet",
) -> DataFrame:
    """The streaming clean table over raw files (Parquet, or headered CSV) arriving under `source`.

    `source` is read as in `raw_stream`.
    """
    raw = raw_stream(spark, source, max_files_per_trigger, fmt)
    kept = raw.filter(complete(RAW_COLUMNS) & keep_after_thinning(view_fraction, RAW_COLUMNS, seed=seed))
    if repeat_key == "digest":
        digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))
        distinct = kept.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")
    elif repeat_key == "columns":
        distinct = kept.dropDuplicates(RAW_COLUMNS)
    else:
        raise ValueError(f"repeat_key must be 'columns' or 'digest', not {repeat_key!r}")
    return derive_clean_columns(distinct)


def start_clean_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    repeat_key: str = "columns",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start appending clean rows to the Parquet table `sink`.

    available_now=True processes everything present and stops (a restartable
    batch); otherwise the query keeps running on `processing_time` triggers.
    """
    writer = (
        clean_stream(spark, source, max_files_per_trigger, repeat_key=repeat_key, fmt=fmt)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink)


def run_clean_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    repeat_key: str = "columns",
    fmt: str = "parquet",
) -> DataFrame:
    """Process every raw file present (resuming from the checkpoint) and return the clean table."""
    query = start_clean_stream(
        spark, source, sink, checkpoint, max_files_per_trigger, available_now=True, repeat_key=repeat_key, fmt=fmt
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_clean_events(spark, sink)


def streaming_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shop_events as a stream into a restartable table and return that table.

    Sink and checkpoint sit in a folder fixed by the source path, so running
    again resumes from the saved progress instead of starting over.
    """
    source = table_path(data_dir, "shop_events")
    home = stable_folder(spark, "clean_stream", source)
    return run_clean_stream(spark, source, f"{home}/table", f"{home}/checkpoint")
