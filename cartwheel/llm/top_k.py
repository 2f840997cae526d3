"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are dealt into shards of bounded size, queries into bounded blocks,
and every shard meets every block. Within a shard, a ball tree gives each node
an upper bound for the inner product with a query. Each query visits leaves by
falling bound and stops when no bound can reach its current k-th score. A
first round visits only each shard's best leaf; the k-th best score found so
far anywhere is then shared with all shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors per shard and queries per block, about; vectors per leaf at most.
SHARD, BLOCK, LEAF = 1 << 15, 1 << 11, 256

_FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Balls around nested groups of points; points are ordered so that each leaf is a slice."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        centres, radii, paths, self.leaves = [], [], [], []
        todo = [(order, ())]
        while todo:
            own, path = todo.pop()
            x = points[own]
            centre = x.mean(0)
            apart = np.sqrt(((x - centre) ** 2).sum(1))
            path = (*path, len(centres))
            centres.append(centre)
            radii.append(apart.max())
            if len(own) <= LEAF:
                self.leaves.append(own)
                paths.append(path)
                continue
            # Halve along the line through two far points; equal points stay in id order.
            far = x[apart.argmax()]
            along = x @ (x[((x - far) ** 2).sum(1).argmax()] - far)
            half = np.argsort(along, kind="stable")
            todo += [(own[np.sort(half[: len(own) // 2])], path), (own[np.sort(half[len(own) // 2 :])], path)]
        self.centres, self.radii, self.paths = np.array(centres), np.array(radii), paths
        self.least_ids = np.array([ids[own].min() for own in self.leaves])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's inner product with each leaf: the least along the path to it."""
        length = np.sqrt((queries**2).sum(1, keepdims=True))
        nodes = queries @ self.centres.T + length * self.radii
        nodes += 1e-9 * (np.abs(nodes) + length * np.abs(self.centres).max(initial=1.0)) + 1e-6  # rounding
        return np.stack([nodes[:, path].min(1) for path in self.paths], 1)


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, visits: int | None) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of the k best points of each query among scores from its `floor` on.

    visits: leaves that a query visits at most, for a first lower bound.
    """
    tree = BallTree(ids, points)
    bounds = np.floor(tree.bounds(queries))
    ranking = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(min(visits or len(tree.leaves), len(tree.leaves))):
        leaf = ranking[active, turn]
        bound = bounds[active, leaf]
        active, leaf, bound = (x[bound >= np.maximum(floor[active], scores[active, -1])] for x in (active, leaf, bound))
        if len(active) == 0:
            break
        useful = (bound > scores[active, -1]) | (tree.least_ids[leaf] < best[active, -1])
        for n in np.unique(leaf[useful]):
            who, own = active[useful & (leaf == n)], tree.leaves[n]
            found = queries[who] @ points[own].T
            found[(query_ids[who, None] == ids[None, own]) | (found < floor[who, None])] = -np.inf
            better = (found >= scores[who, -1:]).any(1)
            who, found = who[better], found[better]
            all_scores = np.concatenate([scores[who], found], 1)
            all_ids = np.concatenate([best[who], np.broadcast_to(ids[own], found.shape)], 1)
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[who], best[who] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    row, column = np.nonzero(scores > -np.inf)
    return query_ids[row], best[row, column], scores[row, column].astype(np.int64)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1).astype(np.float64)


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and the rows they stand in; of rows that share an id, the one of least vector."""
    ids, points = table["id"].to_numpy(), _matrix(table, "v")
    rows = np.arange(len(ids))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*points.T[::-1], ids))
        rows = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return ids[rows], points[rows], rows


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with other ids' vectors.

    Components are whole numbers whose products and sums stay below 2^53, as
    arrays of double. Equal scores go by smaller id. Queries meet vectors of
    their own length only; rows with a null id, a null vector, or a null or
    non-finite component take no part. A query with fewer than k others gets
    them all. Rows that repeat an id count once; if their vectors differ, the
    least one counts, compared component by component.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.size(vector_col).alias("dim")).where(F.col("id").isNotNull() & F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, math.ceil(vectors.count() / SHARD), vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, math.ceil(queries.count() / BLOCK))

    def place(column: str, n: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = vectors.select("*", place("id", shards).alias("shard")).select("*", every(blocks).alias("block"))

    def meet(asked: DataFrame, visits: int | None) -> DataFrame:
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            out = (np.empty(0, np.int64),) * 3
            if len(left) and len(right):
                ids, points, _ = _rows(left)
                query_ids, asked_points, rows = _rows(right)
                out = search(ids, points, query_ids, asked_points, right["floor"].to_numpy()[rows], k, visits)
            return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

        asked = asked.select("*", place("id", blocks).alias("block")).select("*", every(shards).alias("shard"))
        key = ["dim", "shard", "block"]
        found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(run, _FOUND)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = meet(queries.withColumn("floor", F.lit(-math.inf)), 1)
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    asked = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
    return meet(asked, None).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, on components scaled to whole numbers."""
    # A NaN is larger than infinity here, so it becomes null as well.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * 1024).cast("double")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", whole.alias("embedding"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
