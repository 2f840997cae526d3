"""Whole chart jobs: every chart's data as one tidy table.

Each job returns rows of (chart, position, label, measure, value): one row per
plotted number, so any plotting tool can draw the charts from a single small
table without touching event rows. Given `out_dir`, each chart's own table is
also written there as Parquet, one folder per chart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import residual
from cartwheel.operators import charts as chart_ops
from cartwheel.operators import evaluation as eval_ops
from cartwheel.operators import mining as mining_ops
from cartwheel.plans.common import clean_log, price_predictions, purchase_scores
from cartwheel.plans.evaluation import classifier_scores, purchase_probability
from cartwheel.plans.mining import mine_products
from cartwheel.sources.events import write_events


def tidy(chart: str, table: DataFrame, position: Column, label: Column, measures: list[str]) -> DataFrame:
    """One row per (chart item, measure) of a chart table."""
    return table.select(
        F.lit(chart).alias("chart"),
        position.cast("bigint").alias("position"),
        label.cast("string").alias("label"),
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ),
    )


def _collect(parts: list[tuple[str, DataFrame, DataFrame]], out_dir: str | None) -> DataFrame:
    if out_dir:
        for chart, table, _ in parts:
            write_events(table, f"{out_dir.rstrip('/')}/{chart}")
    return reduce(DataFrame.unionByName, [long for _, _, long in parts])


def descriptive_chart_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data of the five descriptive charts of the clean table, over all rows.

    price_histogram (10 equal-width bins), category_counts, price_by_category
    (box-plot figures), top_brands and top_products (five each).
    """
    clean = clean_log(spark, data_dir)
    hist = chart_ops.equal_width_histogram(clean, F.col("price"), 10)
    # Bar and box order: one row per category, so these windows run over per-category tables only.
    by_count = Window.orderBy(F.col("rows").desc(), F.col("category").asc())
    cats = chart_ops.group_counts_non_null(clean, "category").withColumn("bar", F.row_number().over(by_count))
    by_name = Window.orderBy(F.col("category").asc())
    box = chart_ops.box_stats(clean, "price", "category").withColumn("box", F.row_number().over(by_name))
    brands = chart_ops.top_non_null(clean, "brand", 5)
    products = chart_ops.top_non_null(clean, "product_name", 5)
    parts = [
        ("price_histogram", hist, tidy("price_histogram", hist, F.col("bin"), F.lit(None), ["bin_start", "bin_end", "rows"])),
        ("category_counts", cats, tidy("category_counts", cats, F.col("bar"), F.col("category"), ["rows"])),
        (
            "price_by_category",
            box,
            tidy(
                "price_by_category",
                box,
                F.col("box"),
                F.col("category"),
                ["rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"],
            ),
        ),
        ("top_brands", brands, tidy("top_brands", brands, F.col("rank"), F.col("brand"), ["rows"])),
        ("top_products", products, tidy("top_products", products, F.col("rank"), F.col("product_name"), ["rows"])),
    ]
    return _collect(parts, out_dir)


def rule_points(rules: DataFrame) -> DataFrame:
    """One (support, confidence, lift) point per rule, labelled, for the rules scatter."""
    return mining_ops.with_rule_label(rules).select("rule_label", "support", "confidence", "lift")


def product_rule_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of every product association rule, with its label."""
    return rule_points(mine_products(clean_log(spark, data_dir)).rules)


def model_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data of the model and mining report charts.

    confusion_matrix, roc_curve, classifier_scores (five bars),
    residual_histogram (60 bins), actual_vs_predicted (30% sample and axis
    end), rules_scatter, top_rules_by_lift and top_rules_by_confidence (15
    each, labelled), itemset_sizes.
    """
    return model_report(price_predictions(spark, data_dir), purchase_scores(spark, data_dir), mine_products(clean_log(spark, data_dir)), out_dir)


def model_report(prices: DataFrame, scores: DataFrame, mined: mining_ops.Mined, out_dir: str | None = None) -> DataFrame:
    """The model and mining report charts of the given predictions and rules."""
    confusion = eval_ops.confusion_matrix(scores)
    roc = eval_ops.roc_curve(scores, purchase_probability())
    bars = classifier_scores(scores, purchase_probability())
    resid = chart_ops.equal_width_histogram(prices, residual(F.col("label"), F.col("prediction")), 60)
    scatter = chart_ops.actual_vs_predicted(prices, "pred_id", 0.3)
    points = rule_points(mined.rules)
    by_lift = mining_ops.with_rule_label(mining_ops.top_rules(mined.rules, "lift", 15))
    by_conf = mining_ops.with_rule_label(mining_ops.top_rules(mined.rules, "confidence", 15))
    sizes = mining_ops.itemset_size_distribution(mined.itemsets)
    none = F.lit(None)
    parts = [
        ("confusion_matrix", confusion, tidy("confusion_matrix", confusion, F.col("actual"), none, ["predicted_0", "predicted_1"])),
        ("roc_curve", roc, tidy("roc_curve", roc, F.col("point"), none, ["threshold", "fpr", "tpr"])),
        (
            "classifier_scores",
            bars,
            tidy("classifier_scores", bars, none, none, ["accuracy", "precision", "recall", "f1", "auc"]),
        ),
        ("residual_histogram", resid, tidy("residual_histogram", resid, F.col("bin"), none, ["bin_start", "bin_end", "rows"])),
        (
            "actual_vs_predicted",
            scatter,
            tidy("actual_vs_predicted", scatter, F.col("pred_id"), none, ["label", "prediction", "axis_max"]),
        ),
        ("rules_scatter", points, tidy("rules_scatter", points, none, F.col("rule_label"), ["support", "confidence", "lift"])),
        ("top_rules_by_lift", by_lift, tidy("top_rules_by_lift", by_lift, F.col("rank"), F.col("rule_label"), ["lift"])),
        (
            "top_rules_by_confidence",
            by_conf,
            tidy("top_rules_by_confidence", by_conf, F.col("rank"), F.col("rule_label"), ["confidence"]),
        ),
        ("itemset_sizes", sizes, tidy("itemset_sizes", sizes, F.col("itemset_size"), none, ["itemsets"])),
    ]
    return _collect(parts, out_dir)
