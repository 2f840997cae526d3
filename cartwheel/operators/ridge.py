"""Exact ridge regression on two categorical columns and a few numeric ones.

A fit needs only sums per pair of categorical values, which one group-by takes.
One-hot slots of one column never overlap, so the slots of the wide column
(brands) drop out of the normal equations one by one. Spark adds up what each of
them leaves behind, and only a small system of the narrow column's slots and the
numeric columns is solved on the driver. Each brand's own effect then follows
from the solution, on the cluster again.

The same sums serve many fits: several penalties share one pass over the data,
and so do training sets that leave out one fold each. Even a fold's error needs
no second look at its rows, since squared errors are sums of the same products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_small
from cartwheel.sources.workspace import materialize


def _products(q: int) -> dict[str, tuple[str, ...]]:
    """The sums of a cell by name: rows, labels and numeric columns, and their products with each other."""
    z = [f"z{i}" for i in range(q)]
    pairs = {f"{a}_{b}": (a, b) for i, a in enumerate(z) for b in z[i:]}
    return {"n": (), "y": ("y",), "yy": ("y", "y"), **{a: (a,) for a in z}, **{f"y_{a}": ("y", a) for a in z}, **pairs}


def cell_sums(rows: DataFrame, wide: str, narrow: str, numeric: list[str], label: str = "label", part: Column | None = None) -> DataFrame:
    """(part, wide, narrow, and sums): one row per pair of categorical values, in each part of the rows."""
    value = {"y": F.col(label).cast("double"), **{f"z{i}": F.col(c).cast("double") for i, c in enumerate(numeric)}}
    sums = [F.sum(reduce(Column.__mul__, [value[f] for f in factors], F.lit(1.0))).alias(name) for name, factors in _products(len(numeric)).items()]
    return rows.groupBy((F.lit(0) if part is None else part).cast("int").alias("part"), F.col(wide).alias("wide"), F.col(narrow).alias("narrow")).agg(*sums)


def _centred(cells: DataFrame, q: int) -> tuple[DataFrame, dict[str, float]]:
    """The sums as they are when each column's mean is taken off first, and the means. Keeps the equations well conditioned."""
    columns = ["y", *(f"z{i}" for i in range(q))]
    totals = cells.agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).first()
    if not totals["n"]:
        raise ValueError("the price model needs training rows")
    mean = {c: totals[c] / totals["n"] for c in columns}
    shifted = []
    for name, factors in _products(q).items():
        value = F.col(name)
        if len(factors) == 1:
            value = value - F.lit(mean[name]) * F.col("n")
        elif factors:
            a, b = factors
            value = value - F.lit(mean[a]) * F.col(b) - F.lit(mean[b]) * F.col(a) + F.lit(mean[a] * mean[b]) * F.col("n")
        shifted.append(value.alias(name))
    return cells.select("part", "wide", "narrow", *shifted), mean


@dataclass
class RidgeFits:
    """Fits of one or more training sets (`parts`), each with every penalty, on centred columns.

    A solution is an array: the intercept, an effect per value of `narrow`, a
    slope per numeric column, and -1 for the labels. `solved` holds (part,
    solutions), one per penalty, and `index` the place of each narrow value.
    rows and variances (of the solution's columns) are by part. effects: (part,
    wide, rows, effects), one effect per penalty.
    """

    narrow: list
    rows: dict[int, float]
    variances: dict[int, np.ndarray]
    solutions: dict[int, list[np.ndarray]]
    solved: DataFrame
    index: DataFrame
    effects: DataFrame


def _systems(sums: list[Row], place: dict, q: int) -> dict[int, np.ndarray]:
    """For each part, the sums of products of (1, narrow slots, numeric columns, label)."""
    z, label = 1 + len(place), 1 + len(place) + q
    grams: dict[int, np.ndarray] = {}
    for r in sums:
        gram = grams.setdefault(r["part"], np.zeros((label + 1, label + 1)))
        own = [*(r[f"z{i}"] for i in range(q)), r["y"]]
        gram[0, 0] += r["n"]
        gram[0, z:] += own
        if r["narrow"] in place:
            t = place[r["narrow"]]
            gram[0, t] += r["n"]
            gram[t, t] += r["n"]
            gram[t, z:] += own
        for i in range(q):
            gram[z + i, label] += r[f"y_z{i}"]
            for j in range(i, q):
                gram[z + i, z + j] += r[f"z{i}_z{j}"]
        gram[label, label] += r["yy"]
    return {part: gram + np.triu(gram, 1).T for part, gram in grams.items()}


def fit_cells(cells: DataFrame, q: int, penalties: list[float]) -> RidgeFits:
    """Solve every part of centred `cells` with every penalty.

    A fit is the minimiser of (1/2n) sum (y - b - w.x)^2 + (L/2) sum (s_j w_j)^2,
    L = penalty / stddev_pop(y), for slots x of standard deviation s. Constant slots
    have no effect, and so has every slot when all labels are equal.
    """
    spark, numbers = cells.sparkSession, range(len(penalties))
    small = cells.groupBy("part", "narrow").agg(*[F.sum(name).alias(name) for name in _products(q)]).collect()
    narrow = sorted({r["narrow"] for r in small if r["narrow"] is not None})
    place = {value: 1 + i for i, value in enumerate(narrow)}
    z, label = 1 + len(narrow), 1 + len(narrow) + q
    grams = _systems(small, place, q)
    variances = {part: np.diag(g) / g[0, 0] - (g[0] / g[0, 0]) ** 2 for part, g in grams.items()}
    for variance in variances.values():
        variance[variance < 1e-12] = 0.0
    strengths = {part: [grams[part][0, 0] * c / np.sqrt(v[label]) if v[label] else 0.0 for c in penalties] for part, v in variances.items()}
    parts = spark.createDataFrame([(part, float(g[0, 0]), [float(s) for s in strengths[part]]) for part, g in grams.items()], "part int, total double, strengths array<double>")
    index = spark.createDataFrame(list(place.items()), cells.select("narrow", F.lit(0).alias("i")).schema)

    # What each wide value adds to the system: its rows, those with each narrow value, and its sums.
    own = F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", F.col("n").alias("v"))))
    columns = {0: "n", **{z + i: f"z{i}" for i in range(q)}, label: "y"}
    by_wide = cells.join(F.broadcast(index), "narrow", "left").groupBy("part", "wide").agg(own.alias("own"), *[F.sum(c).alias(c) for c in columns.values()])
    entries = F.concat("own", F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in columns.items()]))
    share = F.col("n") / F.col("total")
    weights = F.transform("strengths", lambda s: F.when(share < 1, 1 / (F.col("n") + s * share * (1 - share))).otherwise(0.0))
    weighted = materialize(by_wide.join(F.broadcast(parts), "part").select("part", "wide", "n", entries.alias("entries"), weights.alias("weights")))
    pairs = weighted.select("part", "weights", "entries", F.explode("entries").alias("a")).select("part", "weights", "a", F.explode("entries").alias("b"))
    products = [F.sum(F.get("weights", F.lit(p)) * F.col("a.v") * F.col("b.v")).alias(f"p{p}") for p in numbers]
    taken = {part: np.zeros((len(penalties), label + 1, label + 1)) for part in grams}
    for r in pairs.groupBy("part", F.col("a.i").alias("i"), F.col("b.i").alias("j")).agg(*products).collect():  # the small system's cells
        taken[r["part"]][:, r["i"], r["j"]] = [r[f"p{p}"] for p in numbers]

    def solve(part: int, p: int) -> np.ndarray:
        gram, variance, solution = grams[part], variances[part][:label], np.append(np.zeros(label), -1.0)
        if not variances[part][label]:
            solution[0] = gram[0, label] / gram[0, 0]
            return solution
        live = np.flatnonzero(np.append(True, variance[1:] > 0))
        system = gram - taken[part][p] + np.diag(np.append(strengths[part][p] * variance, 0.0))
        solution[live] = np.linalg.solve(system[np.ix_(live, live)], system[live, label])
        return solution

    solutions = {part: [solve(part, p) for p in numbers] for part in grams}
    solved = spark.createDataFrame([(part, [s.tolist() for s in own]) for part, own in solutions.items()], "part int, solutions array<array<double>>")
    # Its labels, less what the solution explains, shrunk by the penalty.
    unexplained = F.transform("solutions", lambda s: F.aggregate("entries", F.lit(0.0), lambda total, e: total - e["v"] * F.get(s, e["i"])))
    effects = weighted.join(F.broadcast(solved), "part").select("part", "wide", F.col("n").alias("rows"), F.zip_with("weights", unexplained, lambda w, u: w * u).alias("effects"))
    return RidgeFits(narrow, {part: g[0, 0] for part, g in grams.items()}, variances, solutions, solved, index, effects)


@dataclass
class RidgeModel:
    """Intercept and effects per value or unit as they stand in the data.

    wide_effects: (value, rows, effect). deviations: sample deviation of each
    slot besides those of the wide column.
    """

    wide: str
    narrow: str
    rows: float
    intercept: float
    wide_effects: DataFrame
    narrow_effects: dict
    slopes: dict[str, float]
    deviations: dict[str, float]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `prediction`. A value that training did not see adds nothing."""
        wide = self.wide_effects.select(F.col("value").alias(self.wide), F.col("effect").alias("_wide_effect"))
        narrow = rows.sparkSession.createDataFrame(list(self.narrow_effects.items()), rows.select(self.narrow, F.lit(0.0).alias("_narrow_effect")).schema)
        total = F.lit(self.intercept) + F.coalesce("_wide_effect", F.lit(0.0)) + F.coalesce("_narrow_effect", F.lit(0.0))
        total = reduce(Column.__add__, [F.lit(slope) * F.col(c) for c, slope in self.slopes.items()], total)
        return rows.join(wide, self.wide, "left").join(F.broadcast(narrow), self.narrow, "left").select(*rows.columns, total.alias("prediction"))

    def coefficients(self) -> DataFrame:
        """feature, coefficient: of every slot when scaled to a sample deviation of 1, and '(intercept)'."""
        share = F.col("rows") / self.rows
        deviation = F.sqrt(share * (1 - share) * self.rows / max(self.rows - 1, 1))
        wide = self.wide_effects.select(F.concat(F.lit(f"{self.wide}="), "value").alias("feature"), (F.col("effect") * deviation).alias("coefficient"))
        effects = {**{f"{self.narrow}={value}": effect for value, effect in self.narrow_effects.items()}, **self.slopes}
        others = [(name, effect * self.deviations[name]) for name, effect in effects.items()] + [("(intercept)", self.intercept)]
        return wide.union(wide.sparkSession.createDataFrame(others, "feature string, coefficient double"))


def fit_ridge(train: DataFrame, wide: str, narrow: str, numeric: list[str], penalty: float, label: str = "label") -> RidgeModel:
    """The ridge model of `label`. `wide` may have any number of values; those of `narrow` make up the system that the driver solves."""
    q = len(numeric)
    cells, mean = _centred(materialize(cell_sums(train, wide, narrow, numeric, label)), q)
    fits = fit_cells(cells, q, [penalty])
    solution = fits.solutions[0][0].tolist()
    k, n = len(fits.narrow), fits.rows[0]
    slopes = dict(zip(numeric, solution[1 + k : -1], strict=True))
    deviation = np.sqrt(fits.variances[0] * n / max(n - 1, 1)).tolist()
    return RidgeModel(
        wide,
        narrow,
        float(n),
        solution[0] + mean["y"] - sum(slope * mean[f"z{i}"] for i, slope in enumerate(slopes.values())),
        broadcast_if_small(fits.effects.where("wide IS NOT NULL").select(F.col("wide").alias("value"), "rows", F.get("effects", F.lit(0)).alias("effect"))),
        dict(zip(fits.narrow, solution[1 : 1 + k], strict=True)),
        slopes,
        dict(zip([*(f"{narrow}={value}" for value in fits.narrow), *numeric], deviation[1:-1], strict=True)),
    )


def cross_validate(rows: DataFrame, fold: Column, folds: int, wide: str, narrow: str, numeric: list[str], penalties: list[float], label: str = "label") -> DataFrame:
    """(fold, penalty, rmse): the error on each fold's rows of the model that the other folds give.

    `fold` numbers the folds from 0 to `folds` - 1. The rows are read once. A fold
    without rows, or that holds all rows, has no error.
    """
    q = len(numeric)
    cells, _ = _centred(materialize(cell_sums(rows, wide, narrow, numeric, label, fold)), q)
    others = F.explode(F.filter(F.array(*map(F.lit, range(folds))), lambda f: f != F.col("part")))
    spread = cells.withColumn("part", others).groupBy("part", "wide", "narrow").agg(*[F.sum(name).alias(name) for name in _products(q)])
    fits = fit_cells(materialize(spread), q, penalties)
    held = cells.join(F.broadcast(fits.solved), "part").join(F.broadcast(fits.index), "narrow", "left").join(fits.effects.drop("rows"), ["part", "wide"], "left")

    def squared_error(p: int) -> Column:
        solution = F.get("solutions", F.lit(p))
        level = F.get(solution, F.lit(0)) + F.coalesce(F.get(solution, F.col("i")), F.lit(0.0)) + F.coalesce(F.get("effects", F.lit(p)), F.lit(0.0))
        # A cell's rows share all of their prediction but the numeric columns; `parts` are its factors by name.
        parts = {"y": F.lit(1.0), **{f"z{i}": -F.get(solution, F.lit(1 + len(fits.narrow) + i)) for i in range(q)}}
        total = level * level * F.col("n")
        for name, factors in _products(q).items():
            if len(factors) == 1:
                total = total - 2 * level * parts[name] * F.col(name)
            elif factors:
                a, b = factors
                total = total + (1 if a == b else 2) * parts[a] * parts[b] * F.col(name)
        return total

    errors = held.groupBy("part").agg(F.sum("n").alias("n"), *[F.sum(squared_error(p)).alias(f"p{p}") for p in range(len(penalties))])
    each = F.explode(F.array(*[F.struct(F.lit(float(c)).alias("penalty"), F.sqrt(F.greatest(F.col(f"p{p}"), F.lit(0.0)) / F.col("n")).alias("rmse")) for p, c in enumerate(penalties)]))
    return errors.select(F.col("part").alias("fold"), each.alias("e")).select("fold", "e.*")
