"""A Merkle manifest of a dataset: one digest that stands for every row, and a short proof for each.

Every row becomes a leaf. The leaves of a group, in order of id, form a tree:
each run of `fan` neighbouring nodes is hashed into one parent, level by level,
until one node is left. The groups' tops form a last tree in the same way, and
its top is the root. A row's proof is its siblings at every level: whoever has
the root can tell from the row and its proof alone whether the row was changed.

Parents come from one self-join per level. The first node of each run computes
the places of its siblings and looks them up, so every level is an equi-join on
(tree, place), spread over the cluster however large one group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartwheel.sources.workspace import materialize, run_folder

#: The columns of a document that its leaf covers, in this order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


@dataclass
class Manifest:
    """`root`, the digest of the whole dataset (None if it is empty), and `proofs`.

    proofs: id, leaf, subroot (the top of the row's group) and path, the
    siblings left and right of the row's way up to the root.
    """

    root: str | None
    proofs: DataFrame
    fields: tuple[str, ...]
    id_col: str


def row_digest(fields: tuple[str, ...]) -> Column:
    """SHA-256 of a row's fields. Each is '-' if null, else its length in bytes, ':' and its text, so no two rows write alike."""

    def written(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _number(nodes: DataFrame, *order: str) -> DataFrame:
    """(tree, at, n, ...): each node's place in its tree, from 0 in the given order, and the tree's number of nodes.

    The nodes are sorted by range over the cluster, and each range adds the
    rows of the ranges before it, so that one large tree is no single task's work.
    """
    by = ["tree", *order]
    row = F.monotonically_increasing_id()
    ranged = materialize(nodes.repartitionByRange(*by).sortWithinPartitions(*by).select("*", F.shiftright(row, 33).alias("range"), row.bitwiseAND((1 << 33) - 1).alias("row")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranged.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    placed = ranged.join(F.broadcast(starts), "range").withColumn("at", F.col("start") + F.col("row")).drop("range", "row", "start")
    trees = placed.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    return materialize(placed.join(trees, "tree").withColumn("at", F.col("at") - F.col("first")).drop("first"))


def _grow(leaves: DataFrame, fan: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs (tree, run, n, digests) of every level, lowest first, and the top (tree, digest) of every tree."""
    spark = leaves.sparkSession
    nodes, levels = leaves.select("tree", "at", "n", "digest"), []
    tops = nodes.where("n = 1").select("tree", "digest")
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        first = nodes.where((F.col("n") > 1) & (F.col("at") % fan == 0))
        last = F.least(F.col("at") + fan, F.col("n")) - 1
        wanted = first.select("tree", (F.col("at") / fan).cast("long").alias("run"), "n", F.explode(F.sequence("at", last)).alias("at"))
        found = wanted.join(nodes.select("tree", "at", "digest"), ["tree", "at"])
        run = F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"]  # `fan` at most
        path = f"{folder}/level-{len(levels)}"
        found.groupBy("tree", "run").agg(F.first("n").alias("n"), run.alias("digests")).write.parquet(path)
        levels.append(spark.read.parquet(path))
        nodes = levels[-1].select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / fan).alias("n"), F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        tops = tops.union(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // fan)
    return levels, tops


def _prove(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, fan: int) -> DataFrame:
    """`leaves` with the path from each to the root. above: (tree, subroot, path) of every tree's top."""

    def climb(below: DataFrame, at: str, upper: DataFrame) -> DataFrame:
        """Join nodes with the run they stand in, and add their siblings there to that run's path."""
        slot = (F.col(at) % fan).cast("int")
        siblings = F.struct(F.array_join(F.slice("run_digests", F.lit(1), slot), "").alias("left"), F.array_join(F.slice("run_digests", slot + 2, F.lit(fan)), "").alias("right"))
        return (
            below.withColumn("upper_run", (F.col(at) / fan).cast("long"))
            .join(upper.select("tree", F.col("run").alias("upper_run"), F.col("digests").alias("run_digests"), "subroot", "path"), ["tree", "upper_run"])
            .withColumn("path", F.concat(F.array(siblings), "path"))
            .select(*below.columns, "subroot", "path")
        )

    upper = None
    for runs in reversed(levels):
        proved = runs.where(F.col("n") <= fan).join(above, "tree").select(*runs.columns, "subroot", "path")
        upper = proved if upper is None else proved.union(climb(runs.where(F.col("n") > fan), "run", upper))
    alone = leaves.where("n = 1").join(above, "tree").select(*leaves.columns, "subroot", "path")
    return alone if upper is None else alone.union(climb(leaves.where("n > 1"), "at", upper))


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS, group_by: str = "lang", id_col: str = "doc_id", fan: int = 8) -> Manifest:
    """The manifest of `docs`, whose leaves cover `fields`.

    Groups are ordered by the bytes of their name, rows without one first;
    rows of a group by id (null first), and those of one id by leaf. Repeated
    rows are leaves of their own. A group of one row has that leaf as its top.
    An empty table has no root. Columns besides `fields`, the group and the id
    are not read.
    """
    if fan < 2:
        raise ValueError("a parent needs room for two nodes or more")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_by).cast("string")), F.lit(""))
    leaves = _number(materialize(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(fields).alias("digest"))), "id", "digest")
    levels, tops = _grow(leaves, fan, f"{folder}/rows")
    groups = _number(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    group_levels, top = _grow(groups, fan, f"{folder}/groups")
    found = top.first()
    root = found["digest"] if found else None
    over = spark.range(1).select(F.lit("").alias("tree"), F.lit(root).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path"))
    above = materialize(_prove(groups, group_levels, over, fan).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path"))
    proofs = _prove(leaves, levels, above, fan).select("id", F.col("digest").alias("leaf"), "subroot", "path")
    return Manifest(root, proofs, fields, id_col)


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Check the rows of `copy` against the manifest: one row for every row of the manifest.

    leaf, subroot, root and proof_sha256 (the digest of all siblings in a row)
    are those of the manifest. folded_root is the root that the copy's row leads
    to, and verified whether it is the manifest's. A row that the copy lacks
    has a null folded_root and is not verified; nor is one without an id. Of
    copies of one id, that of the least leaf counts.
    """
    copied = copy.select(F.col(manifest.id_col).alias("id"), row_digest(manifest.fields).alias("own")).groupBy("id").agg(F.min("own").alias("own"))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    checked = manifest.proofs.join(copied, "id", "left").withColumn("folded_root", fold("own", "path"))
    return checked.select(
        F.col("id").alias(manifest.id_col),
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(proof, 256).alias("proof_sha256"),
        "folded_root",
        F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False)).alias("verified"),
    )
