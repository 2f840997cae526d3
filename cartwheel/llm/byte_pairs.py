"""Byte-level BPE encoding and decoding as recursive SQL in each task.

A text is split by the vocabulary's pattern. The distinct pieces of a task
become rows of (word, place, token), one per byte, in an in-process DuckDB
that only the task sees. A recursive query joins neighbouring rows with the
merge table and contracts each word's leftmost pair of least rank, until no
pair of the word is in the table. Ordered aggregation turns ids back into
bytes. Spark deals out the documents and gathers the results.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.segments import Ragged, SegmentEncoder, SpanMemory
from cartwheel.llm.token_files import tokenizer_file

if TYPE_CHECKING:
    import duckdb

#: How the rank files' texts are split before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Every way to make a token of two others. `calm`: no merge of the result comes before the merge itself.
_MERGES_SQL = """
CREATE TABLE merges AS
WITH cut AS (SELECT id, bytes, unnest(range(1, octet_length(bytes))) AS k FROM vocabulary),
halves AS (SELECT id, array_slice(bytes, 1, k) AS head, array_slice(bytes, k + 1, octet_length(bytes)) AS tail FROM cut),
pairs AS (
  SELECT l.id AS l, r.id AS r, h.id AS merged
  FROM halves h JOIN vocabulary l ON l.bytes = h.head JOIN vocabulary r ON r.bytes = h.tail
),
follow AS (SELECT part, min(merged) AS first FROM (SELECT l AS part, merged FROM pairs UNION ALL SELECT r, merged FROM pairs) GROUP BY part)
SELECT l, r, merged, coalesce(first > merged, true) AS calm FROM pairs LEFT JOIN follow ON part = merged
"""

_ENCODE_SQL = """
WITH RECURSIVE parts(word, place, token, done) AS (
  SELECT word, place, token, false FROM letters
  UNION ALL
  (
    WITH neighbours AS MATERIALIZED (
      SELECT word, place, token, lag(place) OVER o AS before, CASE WHEN lead(word) OVER o = word THEN lead(token) OVER o END AS next
      FROM parts WHERE NOT done WINDOW o AS (ORDER BY place)
    ),
    least AS (
      SELECT word, min(merged::BIGINT * 4294967296 + place) AS best
      FROM neighbours JOIN merges ON l = token AND r = next GROUP BY word
    )
    SELECT word, place, CASE WHEN place = best % 4294967296 THEN (best // 4294967296)::INT ELSE token END, best IS NULL
    FROM neighbours LEFT JOIN least USING (word)
    WHERE before IS NULL OR best IS NULL OR before != best % 4294967296
  )
)
SELECT word, place, token FROM parts WHERE done ORDER BY place
"""

#: The same for long words: where the order of merges allows it, all places of the pair of least rank at once.
_ENCODE_LONG_SQL = """
WITH RECURSIVE parts(word, place, token, done) AS (
  SELECT word, place, token, false FROM letters
  UNION ALL
  SELECT word, place, CASE WHEN taken THEN best ELSE token END, best IS NULL
  FROM (
    SELECT *, lag(taken) OVER o AS gone
    FROM (
      SELECT *, hit AND CASE WHEN calm THEN (nth - coalesce(max(CASE WHEN NOT hit THEN nth END) OVER o, 0)) % 2 = 1
                             ELSE nth = min(CASE WHEN hit THEN nth END) OVER (PARTITION BY word) END AS taken
      FROM (
        SELECT word, place, token, nth, best, coalesce(merged = best, false) AS hit, bool_and(calm) FILTER (merged = best) OVER (PARTITION BY word) AS calm
        FROM (
          SELECT word, place, token, nth, merged, calm, min(merged) OVER (PARTITION BY word) AS best
          FROM (SELECT *, lead(token) OVER o AS next, row_number() OVER o AS nth FROM parts WHERE NOT done WINDOW o AS (PARTITION BY word ORDER BY place))
          LEFT JOIN merges ON l = token AND r = next
        )
      )
      WINDOW o AS (PARTITION BY word ORDER BY place)
    )
    WINDOW o AS (PARTITION BY word ORDER BY place)
  )
  WHERE NOT coalesce(gone, false)
)
SELECT word, place, token FROM parts WHERE done ORDER BY word, place
"""

_DECODE_SQL = """
SELECT word, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM codes JOIN vocabulary ON id = token GROUP BY word ORDER BY word
"""

#: Bytes from which a word counts as long, and words encoded by one query.
_LONG, _AT_ONCE = 64, 20_000


def _letters(lengths: np.ndarray, tokens: np.ndarray) -> pa.Table:
    """A row for each token; places count on from word to word."""
    word, place = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), np.arange(len(tokens), dtype=np.int32)
    return pa.table({"word": word, "place": place, "token": tokens.astype(np.int32)})


class BytePairs:
    """Encoder and decoder of one rank file: a base64 token and its rank on each line."""

    def __init__(self, ranks: bytes) -> None:
        import regex

        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        tokens, ids = [base64.b64decode(a) for a, _ in pairs], [int(b) for _, b in pairs]
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.tables = {"given": pa.table({"bytes": pa.array(tokens, pa.binary()), "id": pa.array(ids, pa.int32())})}
        self.db.execute("CREATE TABLE vocabulary AS SELECT id, bytes, hex(bytes) AS hex FROM given")
        self.db.execute(_MERGES_SQL)
        self.tables = {name: self.db.sql(f"FROM {name}").to_arrow_table() for name in ("vocabulary", "merges")}
        self.release()
        single = {t[0]: i for t, i in zip(tokens, ids, strict=True) if len(t) == 1}
        self.byte_ids = np.array([single[b] for b in range(256)], np.int32)
        self.pieces = SpanMemory(self.merge, (np.int32,))

    @cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        """A database with a copy of `tables`, open until the next `release`."""
        import duckdb

        db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        for name, table in self.tables.items():
            db.register("source", table)
            db.execute(f"CREATE TABLE {name} AS FROM source")
            db.unregister("source")
        return db

    def release(self) -> None:
        """Give back the memory that the database and Arrow keep for later queries; what is remembered stays."""
        if "db" in vars(self):
            self.db.close()
            del self.db
        pa.default_memory_pool().release_unused()

    @cached_property
    def stretches(self) -> SegmentEncoder:
        """Remembers the ids of every stretch."""
        return SegmentEncoder(lambda stretches: [self._encode_stretches(stretches)], (np.int32,))

    @cached_property
    def round_trips(self) -> SegmentEncoder:
        """Remembers the ids of every stretch, these in decimal and the bytes that they decode to."""
        return SegmentEncoder(self._encode_and_decode, (np.int32, np.uint8, np.uint8))

    def _ask(self, sql: str, name: str, table: pa.Table) -> dict[str, np.ndarray]:
        self.db.register(name, table)
        found = self.db.execute(sql).fetchnumpy()
        self.db.unregister(name)
        return found

    def merge(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids per word, all ids) of words that the pattern has split off."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        lengths, made, order = np.zeros(len(words), np.int64), Ragged(np.int32), []
        for sql, chosen in ((_ENCODE_SQL, np.flatnonzero(size < _LONG)), (_ENCODE_LONG_SQL, np.flatnonzero(size >= _LONG))):
            for k in range(0, len(chosen), _AT_ONCE):
                part = chosen[k : k + _AT_ONCE]
                data = np.frombuffer(b"".join([words[i] for i in part.tolist()]), np.uint8)
                found = self._ask(sql, "letters", _letters(size[part], self.byte_ids[data]))
                own = np.bincount(found["word"], minlength=len(part))
                lengths[part] = own
                made.extend(own, np.asarray(found["token"], np.int32))
                order.append(part)
        return [(lengths, made.take(np.argsort(np.concatenate(order)))[0])]

    def decode(self, lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """The bytes of lists of ids, given their lengths and all ids in a row."""
        out = [b""] * len(lengths)
        self.db.register("codes", _letters(lengths, ids))
        for word, data in self.db.execute(_DECODE_SQL).fetchall():
            out[word] = data
        self.db.unregister("codes")
        return out

    def _encode_stretches(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids per stretch, all ids)."""
        split = [self.find(s.decode()) for s in stretches]
        words = [w.encode() for s in split for w in s]
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        rows = self.pieces.rows(data, np.concatenate([[0], ends[:-1]]), ends)
        ids, starts = self.pieces.columns[0].take(rows)
        return np.diff(starts[np.concatenate([[0], np.cumsum(list(map(len, split)))])]), ids

    def _encode_and_decode(self, stretches: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each stretch: its ids, these in decimal with a comma after each, and the bytes they decode to."""
        lengths, ids = self._encode_stretches(stretches)
        decoded = self.decode(lengths, ids)
        cuts = np.cumsum(lengths)
        texts = list(map(str, ids.tolist()))
        decimal = [(",".join(texts[a:b]) + ",").encode() for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]
        return [(lengths, ids), _packed(decimal), _packed(decoded)]


def _packed(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(len, values), np.int64, len(values)), np.frombuffer(b"".join(values), np.uint8)


@lru_cache(maxsize=1)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One encoder per worker process, so that its tasks share what it remembers."""
    return BytePairs(ranks)


@contextmanager
def _coder(ranks: bytes) -> Iterator[BytePairs]:
    """The worker's encoder for one task. The process outlives it and goes on to other work, which needs the memory."""
    coder = byte_pairs(ranks)
    try:
        yield coder
    finally:
        coder.release()


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, tokens): ids of every whole text; none for a null or empty one."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coder(ranks) as coder:
            for batch in batches:
                for row, stretches, first in coder.stretches.documents(batch.column(1)):
                    ids, ends = coder.stretches.columns[0].take(stretches)
                    starts = ends[first]
                    tokens = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(tokens)), pa.array(np.diff(starts)), tokens], ["doc_id", "n_tokens", "tokens"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, text): the texts of lists of ids, as `encode_documents` makes them; null ids give an empty text.

    Bytes that are not valid UTF-8, from ids cut within a character, become U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coder(ranks) as coder:
            for batch in batches:
                for k in range(0, batch.num_rows, 200):
                    part = batch.slice(k, 200)
                    lengths = part.column(1).value_lengths().fill_null(0).to_numpy().astype(np.int64)
                    texts = [x.decode(errors="replace") for x in coder.decode(lengths, part.column(1).flatten().to_numpy())]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts)], ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, text string")


def digest_round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text, encoded and decoded again.

    ids_sha256: digest of the decimal ids joined by commas; decoded_sha256:
    digest of the bytes that the ids decode to. Null text is empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coder(ranks) as coder:
            for batch in batches:
                for row, stretches, first in coder.round_trips.documents(batch.column(1)):
                    tokens, decimal, decoded = coder.round_trips.columns
                    counts = np.concatenate([[0], np.cumsum(tokens.lengths.room[stretches])])[first]
                    text, text_ends = decimal.take(stretches)
                    back, back_ends = decoded.take(stretches)
                    text_at, back_at = text_ends[first].tolist(), back_ends[first].tolist()
                    ids = [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(text_at, text_at[1:])]
                    bytes_ = [hashlib.sha256(back[a:b]).hexdigest() for a, b in zip(back_at, back_at[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), pa.array(np.diff(counts)), pa.array(ids), pa.array(bytes_)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(digest, schema)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The multilingual rank file of a tokenizer folder."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir), "rb") as f:
        return f.read()


def document_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every text of `documents` through the multilingual vocabulary."""
    return digest_round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(tokenizer_dir))
