"""Sharding by extendible hashing: as many hash bits per bucket as its bytes need.

All documents start in one bucket, and a bucket over the byte limit is split
on the next bit of its documents' hashes. Only oversized buckets split, so
shards keep their place when others grow. The splits follow from byte sums per
hash prefix, which Spark adds up before any shuffle; documents are looked up in
the resulting directory by their prefixes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.workspace import run_folder, work_root

#: Bits that one pass looks ahead beyond the expected depth.
_AHEAD = 4


def _prefix(bits: Column) -> Column:
    """The first `bits` bits of `hash`; 0 for none."""
    return F.when(bits > 0, F.expr("shiftrightunsigned(hash, cast(64 - bits AS int))")).otherwise(F.lit(0).cast("long"))


def _sums(rows: DataFrame, start: int, stop: int) -> DataFrame:
    """(bits, prefix, n_bytes, n_rows) of every bucket from `start` to `stop` bits deep."""
    finest = rows.withColumn("bits", F.lit(stop)).groupBy("bits", _prefix(F.col("bits")).alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
    levels = finest.select(F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("depth"), "prefix", "n_bytes", "n_rows")
    return (
        levels.groupBy(F.col("depth").alias("bits"), F.expr(f"shiftrightunsigned(prefix, {stop} - depth)").alias("prefix"))
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
        .checkpoint()
    )


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """(bits, prefix, n_bytes, n_rows) of the buckets that remain, for rows of (hash, n_bytes, n_rows).

    A bucket of one document is never split, nor one whose hashes are all
    equal; these alone may be over the limit.
    """
    work_root(rows.sparkSession)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    fits = (F.col("n_bytes") <= limit) | (F.col("n_rows") == 1)
    start, stop = 0, min(64, max(0, math.ceil(math.log2(max(1, total / limit)))) + _AHEAD)
    found = []
    while True:
        sums = _sums(rows, start, stop)
        parents = sums.where(~fits).select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        inner = sums.where(fits | (F.col("bits") == 64)).withColumn("parent", F.expr("shiftrightunsigned(prefix, 1)"))
        # At the start of a later pass every bucket comes from one that did not fit.
        found += [sums.where((fits | (F.col("bits") == 64)) & (F.col("bits") == start)), inner.join(parents, ["bits", "parent"]).drop("parent").select(sums.columns)]
        over = sums.where(~fits & (F.col("bits") == stop)).select("prefix")
        if stop == 64 or over.isEmpty():
            return reduce(DataFrame.unionByName, found)
        rows = rows.withColumn("bits", F.lit(stop)).withColumn("prefix", _prefix(F.col("bits"))).join(over, "prefix").select("hash", "n_bytes", "n_rows")
        start, stop = stop + 1, min(64, stop + 12)


def place_rows(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, n_bytes, shard, shard_bytes) for every row of `docs`, which is whole in `row`.

    The directory has a row per shard and goes to every task, so that no text is
    shuffled to find its shard.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("hash"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    directory = shard_directory(rows.select("hash", "n_bytes", F.lit(1).cast("long").alias("n_rows")), limit).withColumnRenamed("n_bytes", "shard_bytes").drop("n_rows").checkpoint()
    depths = sorted(row[0] for row in directory.select("bits").distinct().collect())  # 65 at most
    if not depths:
        return rows.drop("hash").select("*", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    tried = rows.withColumn("bits", F.explode(F.array(*map(F.lit, depths)))).withColumn("prefix", _prefix(F.col("bits")))
    name = F.when(F.col("bits") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0")))
    return tried.join(F.broadcast(directory), ["bits", "prefix"]).select("row", "doc_id", "n_bytes", name.alias("shard"), "shard_bytes")


def assign_shards(docs: DataFrame, limit: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes) for every row: which shard of at most `limit` text bytes it belongs to.

    shard: the hash bits of the bucket, as text (empty when all fits in one).
    Rows of equal id and text share a hash and stay together. A single document
    over the limit has a shard of its own. A null text has no bytes; a null id
    counts as an id.
    """
    return place_rows(docs, limit, id_col, text_col).drop("row")


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every row of `docs` to `path`, with one folder `shard=b<hash bits>` per shard.

    Null and repeated ids are kept. A column of `docs` named shard is replaced.
    """
    columns = [F.col("row")[c].alias(c) for c in docs.drop("shard").columns]
    rows = place_rows(docs, limit, id_col, text_col).select(*columns, F.concat(F.lit("b"), "shard").alias("shard"))
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of written shards, with the hash bits of each as `shard`. schema: that of the documents."""
    fields = [field for field in schema.fields if field.name != "shard"]
    rows = spark.read.schema(T.StructType([*fields, T.StructField("shard", T.StringType())])).parquet(path)
    return rows.withColumn("shard", F.substring("shard", 2, 64))


def document_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write `documents` in shards of 64 MB of text, and tell from the files where each document is.

    out_dir must not exist yet.
    """
    docs, path = spark.read.parquet(f"{data_dir}/documents.parquet"), out_dir or run_folder(spark, "shards")
    write_shards(docs, path)
    rows = read_shards(spark, path, docs.schema).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    return rows.join(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
