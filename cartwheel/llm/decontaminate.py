"""Find benchmark items in a corpus, copied or paraphrased.

Retrieval is latent semantic: passages of the whole corpus, as TF-IDF vectors
over the benchmark's words, are reduced by a randomised SVD whose products
Spark sums over all documents. Stretches of documents are compared with
stretches of items by cosine in that space. What comes close is checked word by
word: the longest common subsequence must hold most of the item, or a good part
of it together with its answer, the last sentence. All steps read the documents
as numbers of benchmark words, written once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.shingles import LOWER_VALUES, span_hashes, text_chunks, word_spans
from cartwheel.sources.workspace import run_folder


@dataclass(frozen=True)
class LeakSettings:
    """How close is close.

    dimensions: of the latent space. passage: words per TF-IDF passage.
    cosine: least similarity of two stretches that are checked further.
    share: least part of an item's words, in order, that make a leak.
    paraphrase, answer: the same for an item whose answer is there as well,
        and the least part of the answer.
    """

    dimensions: int = 24
    passage: int = 32
    cosine: float = 0.85
    share: float = 0.75
    paraphrase: float = 0.5
    answer: float = 0.9


#: Words between the wide stretches of a document that are compared; words of the shortest item searched for.
_STEP, _SHORTEST = 4, 4
#: Words of a wide stretch. Every item of _STEP - 1 more words has one that lines up with one of the document's.
_WIDE = 12
#: Stretches of documents, and of items, that are compared at a time.
_BLOCK = 4096
#: Words handled at a time; a longer document is handled alone.
_CHUNK_WORDS = 1 << 18
#: Pairs of stretches whose words are compared at a time.
_PAIRS = 1 << 14
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()[]{}*#%&$|-_")] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in small letters without punctuation at its end, and each document's first word."""
    starts, ends, first = word_spans(data, offsets)
    for _ in range(3):
        ends = ends - (_PUNCTUATION[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    return span_hashes(data, starts, ends, LOWER_VALUES), first


def _shared_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, how many words of `b` occur in `a`, in any order."""
    shared = np.zeros(len(a), np.int64)
    for k in range(b.shape[1]):
        shared += (a == b[:, k, None]).any(1)
    return shared


def _common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit per word of `a`."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for y in b:
        hit = row & where.get(y, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


class _Items:
    """The benchmark's words: a number for each, and every item as a list of them."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids, self.words, self.answers = [], [], []
        column = pa.array(texts, pa.string())
        hashes = {}
        for row, data, offsets in text_chunks(column):
            words, first = _words(data, offsets)
            for i in range(len(offsets) - 1):
                hashes[row + i] = words[first[i] : first[i + 1]]
        self.vocabulary = np.unique(np.concatenate([*hashes.values(), np.empty(0, np.uint64)]))
        for i, own in hashes.items():
            if len(own) >= _SHORTEST:
                self.ids.append(ids[i])
                own = self.number(own)
                self.words.append(own)
                sentences = [s for s in texts[i].replace("\n", ".").split(".") if s.strip()]
                self.answers.append(own[-max(1, len(sentences[-1].split())) :] if sentences else own[-1:])

    def number(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, -1 for other words."""
        at = np.searchsorted(self.vocabulary, words)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == words, at, -1)


class _Stretches:
    """Stretches of items, all of one width, to look for in documents at every `step` words.

    places: (item, first word) of each. need: how many of its words must be there.
    known: for each word number whether any stretch has it; the last place is for -1, other words.
    """

    def __init__(self, items: _Items, latent: np.ndarray, width: int, step: int, found: list[tuple[int, int, int]]) -> None:
        self.width, self.step = width, step
        rows = np.array(found, np.int64).reshape(-1, 3)
        self.places, self.need = rows[:, :2], rows[:, 2]
        self.patterns = np.array([items.words[i][k : k + width] for i, k, _ in found], np.int32).reshape(-1, width)
        self.targets = _unit(latent[self.patterns].sum(1)).T.copy()
        self.known = np.zeros(len(latent), bool)
        self.known[self.patterns] = True


def _item_stretches(items: _Items, latent: np.ndarray) -> list[_Stretches]:
    """What to look for; the stretches of an item depend on that item alone.

    Wide stretches find long items with a few words changed. Narrow ones find
    short items, and the answers of long ones whose other words may have changed
    too much: of an answer that is there, one in four consecutive words is whole.
    """
    wide, narrow = [], []
    for i, (words, answer) in enumerate(zip(items.words, items.answers, strict=True)):
        if len(words) >= _WIDE + _STEP - 1:
            wide += [(i, k, _WIDE // 3 + 1) for k in range(len(words) - _WIDE + 1)]
            begin = len(words) - len(answer)
            narrow += [(i, k, _SHORTEST) for k in range(begin, len(words) - _SHORTEST + 1, _SHORTEST)]
        else:
            narrow += [(i, k, _SHORTEST - 1) for k in range(len(words) - _SHORTEST + 1)]
    return [_Stretches(items, latent, width, step, found) for width, step, found in ((_WIDE, _STEP, wide), (_SHORTEST, 1, narrow)) if found]


def _write_numbers(docs: DataFrame, items: _Items, path: str) -> DataFrame:
    """(doc_id, words): each document's words as benchmark word numbers of four bytes, written to `path` and read back."""
    known = docs.sparkSession.sparkContext.broadcast(items)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                words, first = _words(data, offsets)
                own = known.value.number(words).astype(np.int32)
                column = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64) * 4), pa.py_buffer(own)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(column)), column.cast(pa.binary())], ["doc_id", "words"])

    docs.mapInArrow(number, "doc_id long, words binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _number_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word numbers, each document's first word) for runs of rows of about _CHUNK_WORDS."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 4 * _CHUNK_WORDS, "right")) - 1)
        size = int(offsets[stop] - offsets[row])
        numbers = np.frombuffer(data, np.int32, size // 4, int(offsets[row])) if size else np.empty(0, np.int32)
        yield row, numbers, (offsets[row : stop + 1] - offsets[row]) // 4
        row = stop


def _corpus_sum(numbered: DataFrame, rows: int, columns: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The sum over all documents of what `add(total, number, first)` adds to a (rows, columns) array.

    Each task adds up its own documents; Spark then sums blocks of rows. Only
    the final array, whose size the benchmark sets, comes to the driver.
    """
    block = max(1, (1 << 16) // columns)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            for _, number, first in _number_chunks(batch.column(0)):
                add(total, number, first)
        for k in range(0, rows, block):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([total[k : k + block].astype(np.float32).tobytes()])], ["row", "part"])

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for batch in parts for x in batch.column("part"))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()])], ["row", "part"])

    schema = "row long, part binary"
    out = np.zeros((rows, columns))
    for row in numbered.select("words").mapInArrow(partial, schema).groupBy("row").applyInArrow(merge, schema).collect():
        part = np.frombuffer(row["part"]).reshape(-1, columns)
        out[row["row"] : row["row"] + len(part)] = part
    return out


def _latent_words(numbered: DataFrame, items: _Items, settings: LeakSettings) -> np.ndarray:
    """A latent vector for every benchmark word, weighted by its inverse document frequency."""
    n = len(items.vocabulary)

    def passages(first: np.ndarray, count: int) -> np.ndarray:
        """Passage number of every word."""
        lengths = np.diff(first)
        place = np.arange(count) - np.repeat(first[:-1], lengths)
        per = -(-lengths // settings.passage)
        return np.repeat(np.cumsum(per) - per, lengths) + place // settings.passage

    def count_words(total: np.ndarray, number: np.ndarray, first: np.ndarray) -> None:
        total[n, 0] += len(number)
        total[:n, 0] += np.bincount(number[number >= 0], minlength=n)

    counts = _corpus_sum(numbered, n + 1, 1, count_words)[:, 0]
    # A word hardly occurs twice in a passage, so its count stands for its passages.
    idf = np.log1p(counts[n] / settings.passage / (counts[:n] + 1))
    k = min(settings.dimensions, n)
    probe = np.random.default_rng(7).standard_normal((n, k))
    weighted = (probe * idf[:, None]).astype(np.float32)

    def multiply(total: np.ndarray, number: np.ndarray, first: np.ndarray) -> None:
        """total += A'A probe, for the passages-by-words matrix A with rows of length 1."""
        known = np.flatnonzero(number >= 0)
        if len(known) == 0:
            return
        own, number = passages(first, len(number))[known], number[known]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        sizes = np.diff(np.append(starts, len(own)))
        scale = 1 / np.add.reduceat(idf[number] ** 2, starts)
        product = np.repeat((np.add.reduceat(weighted[number], starts) * scale[:, None]).astype(np.float32), sizes, 0)
        order = np.argsort(number, kind="stable")
        number = number[order]
        groups = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        total[number[groups]] += np.add.reduceat(product[order], groups) * idf[number[groups], None]

    sketch = _corpus_sum(numbered, n, k, multiply)
    # Randomised SVD from one product with the passages: A'A is near sketch (probe' sketch)^-1 sketch'.
    basis, triangle = np.linalg.qr(sketch)
    inner = triangle @ np.linalg.pinv(probe.T @ sketch, hermitian=False) @ triangle.T
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    # Damped by the square root of the singular values, or a few frequent words would decide.
    strength = np.maximum(values, values.max(initial=0) * 1e-6) ** -0.25 if values.max(initial=0) > 0 else np.ones(k)
    return (idf[:, None] * (basis @ vectors) * strength).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-12)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", settings: LeakSettings = LeakSettings()) -> DataFrame:
    """(doc_id, item_id, share, answer_share): every benchmark item that a document holds.

    share: the part of the item's words that the document has in one place, in
    order. Each pair comes once, with its best place. Null and empty texts leak
    nothing, nor do items of fewer than four words. The benchmark is held by
    every worker, so it should be of a benchmark's size, not a corpus'.
    """
    schema = "doc_id long, item_id long, share double, answer_share double"
    rows = benchmark.select(F.col(item_col).cast("long"), item_text_col).where(f"`{item_text_col}` IS NOT NULL").distinct().orderBy(item_col, item_text_col).collect()
    items = _Items([r[0] for r in rows], [r[1] for r in rows])
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    path = run_folder(docs.sparkSession, "benchmark-leaks")
    numbered = _write_numbers(docs.select(F.col(id_col).cast("long"), text_col), items, path)
    latent = _latent_words(numbered, items, settings)
    latent = np.concatenate([latent, np.zeros_like(latent[:1])])  # for -1, other words
    known = docs.sparkSession.sparkContext.broadcast((items, latent, _item_stretches(items, latent)))

    def check(words: np.ndarray, places: np.ndarray, found: np.ndarray, items: _Items) -> dict[int, tuple[float, float]]:
        """Share of the item and of its answer at the best of its places; `found` has the item and its word at each place."""
        best: dict[int, tuple[float, float]] = {}
        item_of, offsets = found.T
        begins = places - offsets
        # Stretches that put the item at about the same place are one try.
        tries = np.unique(item_of * (len(words) + 1) + np.maximum(0, begins - _STEP) // _STEP, return_index=True)[1]
        for item, begin in zip(item_of[tries].tolist(), begins[tries].tolist(), strict=True):
            if best.get(item, (0.0,))[0] == 1.0:
                continue
            own = items.words[item]
            near = words[max(0, begin - _STEP) : begin + len(own) + len(own) // 4 + _STEP].tolist()
            answer = items.answers[item].tolist()
            score = (_common_length(own.tolist(), near) / len(own), _common_length(answer, near) / len(answer))
            if score[0] >= settings.share or (score[0] >= settings.paraphrase and score[1] >= settings.answer and len(answer) >= _SHORTEST):
                best[item] = max(best.get(item, score), score)
        return best

    def compare(number: np.ndarray, first: np.ndarray, latent: np.ndarray, sought: _Stretches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places in `number`, stretches of items) that are alike, a block at a time."""
        inside = np.concatenate([[0], np.cumsum(sought.known[number])])
        width = sought.width
        start = np.arange(0, max(0, len(number) - width + 1), sought.step)
        doc = np.searchsorted(first, start, "right") - 1
        # A stretch can only match when most of its words occur in what is sought.
        start = start[(start + width <= first[doc + 1]) & (inside[start + width] - inside[start] >= max(settings.share * width, sought.need.min()))]
        for k in range(0, len(start), _BLOCK):
            at = start[k : k + _BLOCK]
            vectors = np.zeros((len(at), latent.shape[1]), np.float32)
            for step in range(width):
                vectors += latent[number[at + step]]
            vectors = _unit(vectors)
            for t in range(0, len(sought.need), _BLOCK):
                targets = sought.targets[:, t : t + _BLOCK]
                i, j = np.divmod(np.flatnonzero(vectors @ targets >= settings.cosine), targets.shape[1])
                for s in range(0, len(i), _PAIRS):
                    place, stretch = at[i[s : s + _PAIRS]], t + j[s : s + _PAIRS]
                    near = _shared_words(number[place[:, None] + np.arange(width)], sought.patterns[stretch]) >= sought.need[stretch]
                    yield place[near], stretch[near]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, latent, kinds = known.value
        for batch in batches:
            out = []
            for row, number, first in _number_chunks(batch.column(1)):
                for sought in kinds:
                    for place, stretch in compare(number, first, latent, sought):
                        doc = np.searchsorted(first, place, "right") - 1
                        for d in np.unique(doc):
                            mine = doc == d
                            text = number[first[d] : first[d + 1]]
                            for item, score in check(text, place[mine] - first[d], sought.places[stretch[mine]], items).items():
                                out.append((row + int(d), items.ids[item], *score))
            at, *columns = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *map(pa.array, columns, (pa.int64(), pa.float64(), pa.float64()))], ["doc_id", "item_id", "share", "answer_share"])

    found = numbered.mapInArrow(search, schema)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("answer_share").alias("answer_share"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of `benchmark` that `documents` hold."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
