"""Token ids of a corpus in Parquet files made for selective reads.

Documents are laid out in ascending id order, one range of ids per file. Each
row holds a document's token ids as a list column, beside its id and token
count. The files use

- delta encoding for ids and counts, and dictionary encoding for the token
  lists, whose values repeat far more than they grow;
- row groups of a set size, so that a reader can load one slice of a file;
- page statistics (Parquet's column and offset indexes), so that a filter on
  `doc_id` reads only matching pages, and metadata queries never touch tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.segments import Ragged, SegmentEncoder, can_join
from cartwheel.sources.workspace import run_folder


@dataclass(frozen=True)
class FileLayout:
    """Sizes in bytes: a row group, a page, and the largest dictionary of a column chunk."""

    row_group: int = 64 << 20
    page: int = 256 << 10
    dictionary: int = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _LibraryEncoder:
    """Token ids of text stretches, from the tokenizers library."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # a special token's name within a text is text
        # In a byte-level vocabulary each character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token)

    def __call__(self, stretches: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Stretches that can follow each other are encoded as one text, whose ids are cut by their widths."""
        plain = list(map(can_join, stretches))
        ids, lengths = [], np.zeros(len(stretches), np.int64)
        joined = np.flatnonzero(plain)
        order = [joined]
        for k in range(0, len(joined), 1 << 14):
            part = [stretches[i] for i in joined[k : k + (1 << 14)].tolist()]
            own = np.array(self.tokenizer.encode_batch_fast([b"".join(part).decode()], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.searchsorted(np.cumsum(self.widths[own]), np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))) + 1
            lengths[joined[k : k + (1 << 14)]] = np.diff(cuts, prepend=0)
            ids.append(own)
        alone = np.flatnonzero(~np.array(plain, bool))
        order.append(alone)
        for i, found in zip(alone.tolist(), self.tokenizer.encode_batch_fast([stretches[i].decode() for i in alone.tolist()], add_special_tokens=False), strict=True):
            ids.append(np.array(found.ids, np.uint32))
            lengths[i] = len(found.ids)
        made = Ragged(np.uint32)
        order = np.concatenate(order)
        made.extend(lengths[order], np.concatenate(ids))
        return [(lengths, made.take(np.argsort(order))[0])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> SegmentEncoder:
    """One encoder per worker process, so that its tasks share what it remembers."""
    return SegmentEncoder(_LibraryEncoder(definition), (np.uint32,))


def write_token_files(
    docs: DataFrame, path: str, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", layout: FileLayout = FileLayout()
) -> None:
    """Encode every whole text and write the ids to `path`, a folder that does not exist yet.

    definition: a byte-level tokenizer's definition (the text of its JSON file).
    end_id closes every document; a null text is that id alone. Files hold
    ascending ranges of ids (null ids first), rows within them ascend too.
    Columns: the id, `n_tokens` with the end id, `file` and `file_start` (the
    file's number and the tokens before the document in it), `tokens`.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, before = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, stretches, first in encoder.documents(batch.column(1)):
                ids, ends = encoder.columns[0].take(stretches)
                ends = ends[first]
                tokens = np.insert(ids.astype(np.int32), ends[1:], end_id)
                starts = ends + np.arange(len(ends))
                lengths = np.diff(starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(lengths)), pa.array(lengths), pa.array(np.full(len(lengths), file, np.int32)), pa.array(before + starts[:-1]), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(tokens))],
                    ["doc_id", "n_tokens", "file", "file_start", "tokens"],
                )
                before += int(starts[-1])

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, n_tokens long, file int, file_start long, tokens array<int>")
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .option("parquet.enable.dictionary#file_start", "false")
        .option("parquet.block.size", layout.row_group)
        .option("parquet.page.size", layout.page)
        .option("parquet.dictionary.page.size", layout.dictionary)
        .parquet(path)
    )


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """(file, start): tokens in all files before each file, from the metadata columns alone."""
    files = spark.read.parquet(path).groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    start: tokens of all documents before it. ids_crc32: unsigned CRC-32 of its
    ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(4)
            data = tokens.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            cuts = (4 * tokens.offsets.to_numpy()).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "file_start", "ids_crc32"])

    rows = spark.read.parquet(path).select("doc_id", "n_tokens", "file", "file_start", "tokens")
    rows = rows.mapInArrow(digest, "doc_id long, n_tokens long, file int, file_start long, ids_crc32 long")
    return rows.join(F.broadcast(token_starts(spark, path)), "file").select(
        "doc_id", (F.col("start") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode `documents` into token files in the session's shared folder and read their digests back."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f:
        definition = f.read()
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, definition)
    return read_token_digests(spark, path)
