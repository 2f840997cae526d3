"""Quality and toxicity classifier trained on weak labels.

Several rough labellers vote on each document: rules about capitals, symbols,
repeats and variety, a list of insults, and reviewers where there are any. They
overlap and err. Expectation-maximisation over the votes of the whole corpus
estimates how far each can be trusted, and so how likely a document with given
votes is bad. These posterior labels train linear scorers of hashed word
parts, which then also judge documents on which no labeller has a say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.shingles import LOWER_VALUES, SpanHashes, mix, span_hashes, text_chunks, word_spans

#: Insults that mark a text as probably toxic.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Votes: the labeller finds the document bad, finds it good, or has no say.
BAD, GOOD, SILENT = 1, 0, -1
#: The rule-based labellers of each scorer; reviewers come last in both.
QUALITY_VOTES = ("capitals", "symbols", "repeats", "variety")
TOXIC_VOTES = ("insult", "insults")


@dataclass(frozen=True)
class ClassifierSettings:
    """Sizes and limits.

    training_rows: documents at most, about, that train the scorers; they are
        reviewed ones of least hash. bits: of the feature hash. reject: least
        probability of being bad, of either kind, that rejects a document.
    """

    training_rows: int = 12_000
    bits: int = 18
    reject: float = 0.5


_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|!<>{}=~^")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True
_EDGES = np.zeros(256, bool)
_EDGES[list(b".,;:!?\"'()")] = True


def _word_hash(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return span_hashes(data, ends - np.diff(ends, prepend=0), ends, LOWER_VALUES)


def _votes_and_features(column: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, votes per document, features, first feature per document) of whole texts.

    Features are the distinct hashes of word beginnings of four to six bytes
    and of word ends, and one for the share of words that repeat the last one.
    With 0 bits there are none, only votes.
    """
    insults = np.sort(_word_hash(INSULTS))
    for row, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        count = np.diff(first)
        docs = np.repeat(np.arange(len(count)), count)

        def per_doc(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

        upper, lower, symbols = (per_doc(kind[data]) for kind in (_UPPER, _LOWER, _SYMBOL))
        hashes = SpanHashes(data, LOWER_VALUES)
        words = hashes(starts, ends)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (docs[1:] == docs[:-1])
        repeats = per_doc(again, first) / np.maximum(count, 1)
        bare = ends - (_EDGES[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
        plain = hashes(starts, bare)
        insulting = per_doc(insults[np.searchsorted(insults, plain) % len(insults)] == plain, first)

        features, first_feature = np.empty(0, np.int32), np.zeros(len(count) + 1, np.int64)
        if bits:
            parts = [mix(hashes(starts, np.minimum(starts + n, bare)) + np.uint64(n)) for n in (4, 5, 6)]
            parts.append(mix(span_hashes(data, np.maximum(starts, ends - 2), ends)))
            level = np.minimum((repeats * 10).astype(np.uint64), np.uint64(5))
            parts.append(mix(level + np.uint64(977)))
            owner = np.concatenate([*[docs] * 4, np.arange(len(count))])
            keys = np.unique(owner.astype(np.int64) << bits | (np.concatenate(parts) >> np.uint64(64 - bits)).astype(np.int64))
            features = (keys & ((1 << bits) - 1)).astype(np.int32)
            first_feature = np.searchsorted(keys >> bits, np.arange(len(count) + 1))

        distinct = np.bincount(np.unique(docs.astype(np.uint64) << np.uint64(44) | words >> np.uint64(20)) >> np.uint64(44), minlength=len(count)) if len(words) else count
        letters = np.maximum(upper + lower, 1)
        size = np.maximum(np.diff(offsets), 1)
        votes = np.stack(
            [
                np.where(letters < 20, SILENT, upper > 0.4 * letters),
                np.where(size < 20, SILENT, symbols > 0.03 * size),
                np.where(count < 10, SILENT, repeats > 0.2),
                np.where(count < 40, SILENT, distinct < 0.25 * count),
                np.where(insulting > 0, BAD, SILENT),
                np.where(insulting > 1, BAD, np.where(count > 20, GOOD, SILENT)),
            ],
            1,
        ).astype(np.int8)
        yield row, votes, features, first_feature


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, trusted: int = -1, rounds: int = 100) -> np.ndarray:
    """Probability of being bad for each pattern of votes, by expectation-maximisation.

    Labellers are taken to err independently, each with its own rates for good
    and for bad documents. The start trusts every vote, that of labeller number
    `trusted` the most.
    """
    weight = counts.astype(float)
    lean = np.where(patterns == BAD, 1.5, np.where(patterns == GOOD, -0.5, 0.0))
    lean[:, trusted] *= 6
    bad = 1 / (1 + np.exp(-np.clip(lean.sum(1), -30, 30)))
    for _ in range(rounds):
        odds = np.full(len(patterns), np.log((weight @ bad + 1) / (weight @ (1 - bad) + 1)))
        for k in range(patterns.shape[1]):
            for vote in (BAD, GOOD):
                voted = patterns[:, k] == vote
                said = patterns[:, k] != SILENT
                in_bad = (weight[voted] @ bad[voted] + 0.1) / (weight[said] @ bad[said] + 0.2)
                in_good = (weight[voted] @ (1 - bad[voted]) + 0.1) / (weight[said] @ (1 - bad[said]) + 0.2)
                odds[voted] += np.log(in_bad / in_good)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - bad).max() < 1e-6:
            break
        bad = new
    return bad


def fit_scorer(features: np.ndarray, first: np.ndarray, target: np.ndarray, size: int, epochs: int = 8, least: int = 3) -> np.ndarray:
    """Weights of a logistic regression on sets of hashed features; the last one is the intercept.

    Features seen in fewer than `least` documents keep weight 0, so chance
    does not add up over the rare words of a long text.
    """
    # In blocks of documents, so that the driver holds the features once and little besides.
    blocks = [slice(k, k + 512) for k in range(0, len(target), 512)]
    seen = np.zeros(size, np.int64)
    for block in blocks:
        seen += np.bincount(features[first[block.start] : first[min(block.stop, len(target))]], minlength=size)
    frequent = seen >= least
    names = (np.cumsum(frequent) - 1).astype(np.int32)
    count = int(frequent.sum())
    parts, lengths, in_bad, in_good = [], [], np.ones(count), np.ones(count)
    for block in blocks:
        stop = min(block.stop, len(target))
        own = features[first[block.start] : first[stop]]
        owner = np.repeat(np.arange(stop - block.start), np.diff(first[block.start : stop + 1]))[frequent[own]]
        own = names[own[frequent[own]]]
        parts.append(own)
        lengths.append(np.bincount(owner, minlength=stop - block.start))
        in_bad += np.bincount(own, target[block][owner], count)
        in_good += np.bincount(own, 1 - target[block][owner], count)
    features, first = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    del parts
    # Each feature counts by the square of its log ratio of frequencies, so those that tell the classes apart learn fast.
    ratio = np.log(in_bad / (target.sum() + 2) / (in_good / ((1 - target).sum() + 2)))
    scale = np.append(ratio * np.abs(ratio), 1.0)
    weights, squares = np.zeros(count + 1), np.full(count + 1, 1e-2)
    rng = np.random.default_rng(3)
    for _ in range(epochs):
        order = rng.permutation(len(target))
        for k in range(0, len(order), 64):
            rows = order[k : k + 64]
            lengths = first[rows + 1] - first[rows]
            flat = features[np.repeat(first[rows] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            owner = np.repeat(np.arange(len(rows)), lengths)
            scaled = weights * scale
            margin = np.bincount(owner, scaled[flat], len(rows)) + weights[-1]
            miss = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target[rows]
            slope = np.append(np.bincount(flat, miss[owner], count), miss.sum()) * scale
            squares += slope**2
            weights -= 0.05 * slope / np.sqrt(squares)
    out = np.zeros(size + 1)
    weights = weights * scale
    out[np.flatnonzero(frequent)], out[-1] = weights[:-1], weights[-1]
    return out


@dataclass(frozen=True)
class Scorers:
    """Weights of the two linear scorers."""

    quality: np.ndarray
    toxicity: np.ndarray
    bits: int


def _patterns(votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes on quality and on toxicity; the columns are those of the rules, then the reviewers' two."""
    return votes[:, [0, 1, 2, 3, 6]], votes[:, [4, 5, 7]]


def fit_scorers(docs: DataFrame, reviews: DataFrame, settings: ClassifierSettings = ClassifierSettings(), id_col: str = "doc_id", text_col: str = "text") -> Scorers:
    """Learn from the votes on all documents and from the texts of a bounded sample of reviewed ones.

    reviews: (doc_id, quality 0/1, toxic 0/1), one row per reviewed document;
    nulls abstain. Without a reviewed document no scorer finds anything bad.
    """
    bits = settings.bits
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    votes = [*QUALITY_VOTES, *TOXIC_VOTES]
    reviewed = reviews.groupBy("doc_id").agg((1 - F.min("quality")).alias("reviewed_bad"), F.max("toxic").alias("reviewed_toxic"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own, _, _ in _votes_and_features(batch.column(1), 0):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)), *(pa.array(own[:, k].astype(np.int32)) for k in range(len(votes)))], ["doc_id", *votes])

    every = [*votes, "reviewed_bad", "reviewed_toxic"]
    voted = texts.mapInArrow(vote, ", ".join(["doc_id long", *(f"{v} int" for v in votes)])).join(reviewed, "doc_id", "left")
    counted = voted.select(*(F.coalesce(F.col(v).cast("int"), F.lit(SILENT)).alias(v) for v in every)).groupBy(*every).count().collect()  # 3^8 patterns at most
    if not counted:
        return Scorers(np.full(1 + (1 << bits), 0.0), np.full(1 + (1 << bits), 0.0), bits)
    table = np.array([row[:-1] for row in counted])
    posteriors = []
    for own in _patterns(table):
        kinds, place = np.unique(own, axis=0, return_inverse=True)
        chance = estimate_posteriors(kinds, np.bincount(place.ravel(), [row[-1] for row in counted]))
        posteriors.append({tuple(k): p for k, p in zip(kinds.tolist(), chance, strict=True)})

    share = min(1.0, settings.training_rows / max(1, reviewed.count()))
    chosen = reviewed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).join(chosen, "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = np.stack([c.cast(pa.int32()).fill_null(SILENT).to_numpy() for c in batch.columns[1:]], 1)
            for row, own, features, first in _votes_and_features(batch.column(0), bits):
                own = np.concatenate([own, said[row : row + len(own)]], 1).astype(np.int8)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (own, features, np.diff(first))], ["votes", "features", "lengths"])

    parts = sample.select("text", "reviewed_bad", "reviewed_toxic").mapInArrow(describe, "votes binary, features binary, lengths binary").collect()  # bounded by training_rows
    if not parts:
        return Scorers(np.zeros(1 + (1 << bits)), np.zeros(1 + (1 << bits)), bits)
    own = np.concatenate([np.frombuffer(p["votes"], np.int8).reshape(-1, len(every)) for p in parts])
    features = np.concatenate([np.frombuffer(p["features"], np.int32) for p in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.frombuffer(p["lengths"], np.int64) for p in parts]))])
    del parts
    # The same order whatever the partitions were.
    sums = [int(features[a:b].sum(dtype=np.int64)) for a, b in zip(first, first[1:])]
    order = np.lexsort((sums, np.diff(first)))
    features, first, own = np.concatenate([features[first[i] : first[i + 1]] for i in order]), np.concatenate([[0], np.cumsum(np.diff(first)[order])]), own[order]
    targets = [np.array([known.get(tuple(v), 0.5) for v in kind.tolist()]) for kind, known in zip(_patterns(own), posteriors, strict=True)]
    return Scorers(*(fit_scorer(features, first, t, 1 << bits) for t in targets), bits)


def _chances(texts: pa.Array, scorers: Scorers) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, probability of poor quality, probability of being toxic) for runs of texts."""
    for row, _, features, first in _votes_and_features(texts, scorers.bits):
        sums = ((np.diff(np.concatenate([[0], np.cumsum(w[features])])[first]) + w[-1]) for w in (scorers.quality, scorers.toxicity))
        yield row, *(1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in sums)


def score_documents(docs: DataFrame, scorers: Scorers, settings: ClassifierSettings = ClassifierSettings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, quality, toxicity, keep) for every row, from its whole text.

    quality: probability of good quality; toxicity: of being toxic; keep: both
    are on the right side of the limit. A null or empty text says nothing
    against itself: it is judged by the intercepts.
    """
    known = docs.sparkSession.sparkContext.broadcast(scorers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bad, toxic in _chances(batch.column(1), known.value):
                keep = (bad <= settings.reject) & (toxic <= settings.reject)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(keep)), pa.array(1 - bad), pa.array(toxic), pa.array(keep)], ["doc_id", "quality", "toxicity", "keep"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "doc_id long, quality double, toxicity double, keep boolean")


def keep_good_documents(docs: DataFrame, scorers: Scorers, settings: ClassifierSettings = ClassifierSettings(), text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `score_documents` would keep, whole and without a join."""
    known = docs.sparkSession.sparkContext.broadcast(scorers)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bad, toxic in _chances(batch.column(place), known.value):
                good = (bad <= settings.reject) & (toxic <= settings.reject)
                yield batch.slice(row, len(good)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality, toxicity and decision for every document, learned from `documents` and `labels`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, fit_scorers(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
