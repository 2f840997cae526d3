"""Near copies found by circulant MinHash, confirmed on whole n-gram sets.

A document's signature is made from two permutations of all n-grams only. The
first one scatters the set; the second one, shifted by k places, gives the k-th
coordinate, the least value of any n-gram in it. Coordinates are grouped in
bands, and documents that agree in a whole band meet in a bucket.

A bucket never becomes all its pairs. Its members are first compared with one
of them, which connects most near copies. Only members that are still outside
the bucket's largest component are then compared with the others, in blocks of
bounded size, and a comparison ends when two documents are connected.

At a similarity of 85 % two documents miss each other in all 30 bands of 6 with
a chance of 7 in 10 million, and the chance falls as they grow more alike. Equal
sets are always found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.shingles import mix, shingle_sets
from cartwheel.sources.workspace import run_folder


@dataclass(frozen=True)
class MinHashSettings:
    """What counts as a near copy, and the shape of the signatures.

    words: words per n-gram. percent: least Jaccard similarity, in whole per cent.
    bands, rows: bands of a signature, and coordinates in each.
    slack: pairs whose signatures agree in so many per cent less than `percent`
        are not confirmed; 13 is almost five standard deviations of 180 coordinates.
    block: members of a bucket that one task compares with as many others.
    """

    words: int = 5
    percent: int = 85
    bands: int = 30
    rows: int = 6
    slack: int = 13
    block: int = 512


#: Shifts and odd factors of the two permutations of all 32-bit numbers.
_SCATTER = (16, 0x7FEB352D, 15, 0x846CA68B, 16)
_CIRCULANT = (16, 0x21F0AAAD, 15, 0xD35A2D97, 15)
#: n-grams whose signatures are computed together, so that they stay in the processor's cache.
_TOGETHER = 1 << 16


def _permute(x: np.ndarray, permutation: tuple[int, ...]) -> np.ndarray:
    """Each number's place in a permutation of all 32-bit numbers: every step can be undone."""
    a, first, b, second, c = map(np.uint32, permutation)
    x = x ^ (x >> a)
    x *= first
    x ^= x >> b
    x *= second
    x ^= x >> c
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of `coordinates` 32-bit values per set of n-gram hashes; no set may be empty."""
    out = np.empty((len(sets), coordinates), np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    scattered = _permute(np.concatenate(sets).astype(np.uint32), _SCATTER)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(_permute(scattered - np.uint32(k), _CIRCULANT), starts)
    return out


def _band_hashes(found: np.ndarray, settings: MinHashSettings) -> np.ndarray:
    """A 64-bit hash of every band, its number included."""
    parts = found.reshape(len(found), settings.bands, settings.rows).astype(np.uint64)
    hashes = np.broadcast_to(np.arange(settings.bands, dtype=np.uint64), parts.shape[:2])
    for row in range(settings.rows):
        hashes = mix(hashes + parts[:, :, row])
    return hashes.astype(np.int64)


_SKETCH_SCHEMA = "doc_id long, n_shingles long, content binary, bands array<long>, sketch binary"


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, settings: MinHashSettings) -> DataFrame:
    """One row per document: n_shingles, `content` (digest of the set), band hashes and `sketch` (a byte of each coordinate).

    Of equal sets that follow each other in a task, the first alone has bands and sketch.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            sizes, contents, bands, sketches = [], [], [None] * len(batch), [None] * len(batch)
            waiting: list[tuple[int, np.ndarray]] = []

            def flush() -> None:
                if waiting:
                    found = signatures([grams for _, grams in waiting], settings.bands * settings.rows)
                    for (i, _), own, coordinates in zip(waiting, _band_hashes(found, settings), found.astype(np.uint8), strict=True):
                        bands[i], sketches[i] = own.tolist(), coordinates.tobytes()
                    waiting.clear()

            held = 0
            for i, grams in shingle_sets(batch.column(1), settings.words):
                content = hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None
                sizes.append(len(grams))
                contents.append(content)
                if content and content not in seen:
                    seen.add(content)
                    waiting.append((i, grams))
                    held += len(grams)
                if held >= _TOGETHER:
                    flush()
                    held = 0
            flush()
            if len(seen) > 1 << 20:
                seen.clear()
            columns = [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "content", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(describe, _SKETCH_SCHEMA)


def _whole_sets(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, grams): the n-gram sets of the documents `wanted`, as sorted 64-bit hashes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, grams in shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([grams.tobytes()], pa.binary())], ["doc_id", "grams"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(gather, "doc_id long, grams binary")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes have a Jaccard similarity of `percent` or more."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (small + large - both)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(k).to_pylist() for k in (2, 3))
            linked = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(left, right, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
    with_b = with_a.join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b")
    return with_b.select("a", "b", "grams_a", "grams_b").mapInArrow(check, "a long, b long")


class _Groups:
    """Which documents of a block are connected."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def top(self, x: int) -> int:
        while (above := self.parents.get(x, x)) != x:
            self.parents[x] = x = self.parents.get(above, above)
        return x

    def join(self, x: int, y: int) -> None:
        self.parents[self.top(x)] = self.top(y)


def _link_outsiders(members: DataFrame, described: DataFrame, settings: MinHashSettings) -> DataFrame:
    """(a, b): links between members of a bucket that are not in one component yet.

    members: (bucket, doc_id, component). Members outside the bucket's largest
    component meet all its members, block by block. A pair that shares several
    buckets is compared in the first of them.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = F.max_by("component", F.struct("n", "component"))
    open_buckets = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.max("n").alias("most"), largest.alias("main"), F.count("*").alias("parts")).where("parts > 1")
    sides = open_buckets.select("bucket", "main", F.ceil(F.col("n") / settings.block).alias("all_blocks"), F.ceil((F.col("n") - F.col("most")) / settings.block).alias("outside_blocks"))
    placed = members.join(sides, "bucket")

    def side(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        block, against = F.pmod(F.xxhash64("doc_id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        spread = rows.select("bucket", "doc_id", "component", block.alias("own"), against.alias("other"), F.lit(outside).alias("outside"))
        return spread.withColumnsRenamed({"own": "i", "other": "j"} if outside else {"own": "j", "other": "i"}).select("bucket", "i", "j", "doc_id", "component", "outside")

    blocks = side(placed.where("component != main"), "outside_blocks", "all_blocks", True).union(side(placed, "all_blocks", "outside_blocks", False))
    least = (settings.percent - settings.slack) / 100

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket, table = key[0].as_py(), table.combine_chunks()
        ids, components, outside = (table.column(c).to_numpy() for c in ("doc_id", "component", "outside"))
        sketches = np.array([np.frombuffer(x, np.uint8) for x in table.column("sketch").to_pylist()])
        bands = np.array(table.column("bands").to_pylist())
        grams = table.column("grams")
        inside, groups, links = np.flatnonzero(~outside), _Groups(), []
        for o in np.flatnonzero(outside):
            others = inside[components[inside] != components[o]]
            alike = (sketches[others] == sketches[o]).mean(1)
            others, alike = others[alike >= least], alike[alike >= least]
            shared = bands[others] == bands[o]
            here = bands[o][shared.argmax(1)] == bucket
            for m in others[here][np.argsort(-alike[here], kind="stable")].tolist():
                x, y = int(components[o]), int(components[m])
                if groups.top(x) != groups.top(y) and _similar(*(np.frombuffer(grams[i].as_py(), np.uint64) for i in (o, m)), settings.percent):
                    groups.join(x, y)
                    links.append((int(ids[o]), int(ids[m])))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.join(described, "doc_id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", settings: MinHashSettings = MinHashSettings()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    component_id is the smallest id that links reach, the document's own
    included; that document alone is kept. A text of fewer words than an n-gram
    is one n-gram. A null or blank text has none, links with nothing and is
    kept. Ids should be unique: rows of one id form one document. A row without
    an id is a copy of documents with the same set; where there is none, its
    component_id is null and it is kept. An empty table gives an empty result.
    Other columns are not read.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "minhash")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = stored(sketch_documents(docs, id_col, text_col, settings), "sketches")
    firsts = [F.min("doc_id").alias("doc_id"), F.max("bands").alias("bands"), F.max("sketch").alias("sketch")]
    distinct = stored(sketched.where("content IS NOT NULL").groupBy("content").agg(*firsts), "distinct")
    banded = distinct.where("doc_id IS NOT NULL").select("doc_id", F.explode("bands").alias("bucket"))
    centre = F.min_by("doc_id", F.struct(F.xxhash64("doc_id"), "doc_id"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), centre.alias("centre")).where("n > 1").select("bucket", "centre")
    members = stored(banded.join(buckets, "bucket"), "members")
    sets = stored(_whole_sets(docs, id_col, text_col, members.select("doc_id").distinct(), settings.words), "sets")

    spokes = members.where("doc_id != centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    linked = stored(_confirm(spokes, sets, settings.percent), "links-to-centres")
    joined = connected_components(linked).withColumnsRenamed({"node": "doc_id"})
    labelled = members.join(joined, "doc_id", "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    described = distinct.select("doc_id", "bands", "sketch").join(sets, "doc_id")
    more = stored(_link_outsiders(stored(labelled, "labelled"), described, settings), "links-of-others")

    components = connected_components(linked.union(more)).select(F.col("node").alias("doc_id"), "component")
    groups = distinct.join(components, "doc_id", "left").select("content", F.coalesce("component", "doc_id").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "content").join(groups, "content", "left")
    component = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    kept = F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", kept)


def deduplicated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among `documents`, by five-word shingles at a similarity of 0.85 or more."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
