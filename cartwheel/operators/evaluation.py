"""Model evaluation as aggregations over scored rows.

Each metric family is one pass over the predictions. The ROC curve and its
area are exact (every distinct score is a threshold, tied scores count half)
and are computed from per-score counts with range-parallel running totals, so
no step needs the scored rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.bootstrap import intervals, resampled_sums
from cartwheel.operators.running import running_totals
from cartwheel.sources.workspace import materialize


def regression_metrics(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, rmse, mae, r2 = 1 - SSE/SST (null when every label is equal)."""
    err = F.col(label) - F.col(prediction)
    one = preds.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(label)) * F.count(F.col(label))).alias("_sst"),
    )
    return one.select(
        "rows",
        F.sqrt("_mse").alias("rmse"),
        F.col("_mae").alias("mae"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num/den as double, 0 when den is 0."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_metrics(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """accuracy and class-weighted precision, recall and F1 over classes 0 and 1.

    Per class c: precision = TP/(predicted c), 0 when never predicted; recall =
    TP/(actual c); F1 = 2PR/(P+R), 0 when P+R = 0; each class weighs its share
    of rows. Weighted recall therefore equals accuracy.
    """
    flags = class_flags(label, prediction)
    return class_scores(preds.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(flag).alias(name) for name, flag in flags.items()]))


def class_flags(label: str = "label", prediction: str = "prediction") -> dict[str, Column]:
    """For classes 0 and 1: is a row of that class, predicted to be, and both."""
    y, p = F.col(label), F.col(prediction)
    flags = {}
    for c in (0, 1):
        actual, predicted = y == F.lit(float(c)), p == F.lit(float(c))
        flags |= {f"actual{c}": actual, f"pred{c}": predicted, f"tp{c}": actual & predicted}
    return flags


def class_scores(one: DataFrame) -> DataFrame:
    """accuracy, precision, recall and f1 from `n` rows and how many of them have each class flag."""
    n = F.col("n")
    prec = {c: _ratio(F.col(f"tp{c}"), F.col(f"pred{c}")) for c in (0, 1)}
    rec = {c: _ratio(F.col(f"tp{c}"), F.col(f"actual{c}")) for c in (0, 1)}
    f1 = {c: _ratio(2 * prec[c] * rec[c], prec[c] + rec[c]) for c in (0, 1)}
    weight = {c: F.col(f"actual{c}") / n for c in (0, 1)}

    def weighted(m):
        return F.when(n > 0, weight[0] * m[0] + weight[1] * m[1])

    return one.select(
        F.when(n > 0, (F.col("tp0") + F.col("tp1")) / n).alias("accuracy"),
        weighted(prec).alias("precision"),
        weighted(rec).alias("recall"),
        weighted(f1).alias("f1"),
    )


def confusion_counts(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """label, prediction, rows for every observed pair."""
    return preds.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def confusion_matrix(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Two rows (actual 0 and 1) with predicted_0 and predicted_1 counts; missing cells are 0."""
    y, p = F.col(label), F.col(prediction)
    one = preds.agg(
        *[
            F.count_if((y == F.lit(float(a))) & (p == F.lit(float(b)))).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).cast("int").alias("actual"),
                        F.col(f"c{a}0").cast("bigint").alias("predicted_0"),
                        F.col(f"c{a}1").cast("bigint").alias("predicted_1"),
                    )
                    for a in (0, 1)
                ]
            )
        )
    )


def score_counts(preds: DataFrame, score: Column, label: str = "label", positive: float = 1.0) -> DataFrame:
    """One row per distinct score: score, pos, neg (rows of each class with that score)."""
    is_pos = F.col(label) == F.lit(positive)
    return preds.groupBy(score.alias("score")).agg(
        F.count_if(is_pos).cast("bigint").alias("pos"),
        F.count_if(~is_pos).cast("bigint").alias("neg"),
        F.lit(1).cast("bigint").alias("one"),
    )


def ranked_scores(preds: DataFrame, score: Column, label: str) -> DataFrame:
    """Per distinct score: counts and running totals in ascending score order."""
    counts = score_counts(preds, score, label)
    return running_totals(counts, "score", ["pos", "neg", "one"])


def roc_auc(preds: DataFrame, score: Column, label: str = "label") -> DataFrame:
    """auc = P(positive scored above negative) + half P(tie); null with one class.

    Equals the trapezoid area under the exact ROC curve. Pair counts are summed
    as 38-digit decimals, so they stay exact far beyond 64-bit row counts.
    """
    ranked = ranked_scores(preds, score, label)
    big = T.DecimalType(38, 0)
    below = (F.col("cum_neg") - F.col("neg")).cast(big)
    one = ranked.agg(
        F.sum(F.col("pos").cast(big) * below * 2 + F.col("pos").cast(big) * F.col("neg").cast(big)).alias("twice_wins"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return one.select(
        F.when(
            (F.col("p") > 0) & (F.col("n") > 0),
            F.col("twice_wins").cast("double") / (F.lit(2.0) * F.col("p").cast("double") * F.col("n").cast("double")),
        ).alias("auc")
    )


def roc_curve(preds: DataFrame, score: Column, label: str = "label") -> DataFrame:
    """point, threshold, fpr, tpr by falling threshold, from (0, 0) to (1, 1).

    Point 0 has a null threshold; point i is the i-th largest distinct score t,
    with rates of rows scored >= t. Rates are null when a class is absent.
    """
    ranked = materialize(ranked_scores(preds, score, label))
    totals = ranked.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("N"),
        F.count(F.lit(1)).alias("D"),
    ).first()
    p, n, d = totals["P"], totals["N"], totals["D"]

    def rate(count: Column, total: int) -> Column:
        return count / F.lit(float(total)) if total > 0 else F.lit(None).cast("double")

    pos_at_least = F.lit(p) - (F.col("cum_pos") - F.col("pos"))
    neg_at_least = F.lit(n) - (F.col("cum_neg") - F.col("neg"))
    points = ranked.select(
        (F.lit(d) - F.col("cum_one") + 1).cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        rate(neg_at_least, n).alias("fpr"),
        rate(pos_at_least, p).alias("tpr"),
    )
    spark = preds.sparkSession
    origin = spark.range(1).select(
        F.lit(0).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        (F.lit(0.0) if n > 0 else F.lit(None).cast("double")).alias("fpr"),
        (F.lit(0.0) if p > 0 else F.lit(None).cast("double")).alias("tpr"),
    )
    return origin.unionByName(points)


def regression_error_bars(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, tuple[float | None, float | None]]:
    """95% bootstrap intervals of rmse, mae and r2."""
    centre = preds.agg(F.avg(label)).first()[0] or 0.0
    cells = preds.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("copies"))
    err, y = F.col("y") - F.col("p"), F.col("y") - F.lit(centre)
    terms = {"scored": F.lit(1.0) + err * 0, "sse": err * err, "sae": F.abs(err), "labelled": F.lit(1.0) + y * 0, "sum": y, "squares": y * y}
    sums = resampled_sums(cells.select("copies", "y", "p", *[F.coalesce(x, F.lit(0.0)).alias(name) for name, x in terms.items()]), list(terms))
    spread = F.col("squares") - F.try_divide(F.col("sum") * F.col("sum"), F.col("labelled"))
    return intervals(
        sums.select(
            F.sqrt(F.try_divide("sse", "scored")).alias("rmse"),
            F.try_divide("sae", "scored").alias("mae"),
            # Equal labels leave a spread of rounding errors only.
            F.when(spread > F.col("squares") * 1e-9, 1 - F.try_divide(F.col("sse"), spread)).alias("r2"),
        ),
        ["rmse", "mae", "r2"],
    )


def classification_error_bars(preds: DataFrame, score: Column, label: str = "label", prediction: str = "prediction") -> dict[str, tuple[float | None, float | None]]:
    """95% bootstrap intervals of accuracy, precision, recall, f1 and auc.

    The area of a resample comes from how often each row wins against the other
    class in the whole table (its first-order expansion), so scores are ranked
    once and not for every resample.
    """
    flags = class_flags(label, prediction)
    cells = preds.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("copies"))
    cells = cells.select("*", F.lit(1.0).alias("n"), *[F.coalesce(flag.cast("double"), F.lit(0.0)).alias(name) for name, flag in flags.items()])
    found = intervals(class_scores(resampled_sums(cells, ["n", *flags])), ["accuracy", "precision", "recall", "f1"])
    ranked = materialize(ranked_scores(preds, score, label))
    p, n = ranked.agg(F.sum("pos"), F.sum("neg")).first()
    if not p or not n:
        return found | {"auc": (None, None)}
    # Share of the other class that a row of each class wins against.
    wins_pos = (F.col("cum_neg") - F.col("neg") / 2) / n
    wins_neg = 1 - (F.col("cum_pos") - F.col("pos") / 2) / p
    auc = ranked.agg(F.sum(F.col("pos") * wins_pos) / p).first()[0]
    rows = ranked.select("score", F.inline(F.array(*[
        F.struct(F.col(kind).alias("copies"), F.lit(float(kind == "pos")).alias("pos"), F.lit(float(kind == "neg")).alias("neg"), *[(wins - auc if own == kind else F.lit(0.0)).alias(f"{own}_wins") for own in ("pos", "neg")])
        for kind, wins in (("pos", wins_pos), ("neg", wins_neg))
    ]))).where("copies > 0")
    sums = resampled_sums(rows, ["pos", "neg", "pos_wins", "neg_wins"])
    area = F.lit(auc) + F.try_divide("pos_wins", "pos") + F.try_divide("neg_wins", "neg")
    return found | intervals(sums.select(F.when(area.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), area))).alias("auc")), ["auc"])
