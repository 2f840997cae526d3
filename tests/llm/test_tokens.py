"""Token files and byte pairs against the libraries' own results."""

from __future__ import annotations

import base64
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from tokenizers import Tokenizer

from cartwheel.llm import byte_pairs, token_files
from cartwheel.llm.segments import SpanMemory


def test_token_files(spark, odd_docs, scratch_dir):
    path = token_files.tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        token_files.write_token_files(odd_docs, f"{scratch_dir}/ids", f.read())
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start, expected = 0, {}
    for r in sorted(odd_docs.collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected[r.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.read_token_digests(spark, f"{scratch_dir}/ids").collect()} == expected


def test_token_files_are_encoded_for_selective_reads(spark, odd_docs, scratch_dir):
    with open(token_files.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        token_files.write_token_files(odd_docs, f"{scratch_dir}/ids", f.read())
    group = next(pq.ParquetFile(p).metadata for p in Path(scratch_dir, "ids").glob("*.parquet") if pq.ParquetFile(p).metadata.num_rows).row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert all(c.has_offset_index for c in columns.values())


def test_byte_pairs_equal_the_library_and_come_back(odd_docs):
    ranks = byte_pairs.read_ranks()
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    encoded = byte_pairs.encode_documents(odd_docs, ranks)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert dict(byte_pairs.decode_documents(encoded, ranks).collect()) == texts
    assert byte_pairs.digest_round_trip(odd_docs.limit(0), ranks).count() == 0


def test_workers_keep_no_database_between_tasks(odd_docs):
    ranks = byte_pairs.read_ranks()

    def still_open(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(["db" in vars(byte_pairs.byte_pairs(ranks))] * len(batch))], ["open"])

    encoded = byte_pairs.encode_documents(odd_docs, ranks)
    for job in (encoded, byte_pairs.decode_documents(encoded, ranks), byte_pairs.digest_round_trip(odd_docs, ranks)):
        assert job.count() == odd_docs.count()
        assert not any(r.open for r in odd_docs.select("doc_id").mapInArrow(still_open, "open boolean").collect())


def test_remembered_spans_take_room_as_they_come():
    memory = SpanMemory(lambda spans: [(np.ones(len(spans), np.int64), np.array([int(s) for s in spans], np.int32))], (np.int32,))
    for count in (10, 50_000, 70_000):
        data = np.frombuffer(b"".join(b"%06d" % i for i in range(count)), np.uint8)
        starts = np.arange(count) * 6
        rows = memory.rows(data, starts, starts + 6)
        assert memory.columns[0].take(rows)[0].tolist() == list(range(count))
        assert memory.index.keys.nbytes + memory.index.rows.nbytes <= max(1 << 16, 50 * count)
