"""The whole analysis in one run: clean, fit, evaluate, mine, and publish all results at once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import models, reports
from cartwheel.plans.cleaning import clean_raw_events
from cartwheel.plans.mining import mine_products
from cartwheel.sources.events import table_path
from cartwheel.sources.exports import export_itemsets, export_rules
from cartwheel.sources.workspace import run_folder


def raw_log_to_results_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """result, rows: all result files of the raw log, written under `out_dir` and published together.

    preprocessed-data (Parquet), regression_results, classification_results,
    frequent_itemsets and association_rules (CSV), and a folder of chart tables.
    Each run writes a folder of its own. Its last step adds one file to the
    manifest, which makes its results the current ones: a run that stops earlier
    leaves the results before it whole. A model without training rows has no
    result row. Folders of earlier runs are left for their owner to remove.
    """
    out = out_dir or run_folder(spark, "results")
    name = uuid.uuid4().hex
    run = f"{out}/runs/{name}"
    paths = {
        "preprocessed-data": table_path(run, "clean_event_log"),
        "regression_results": f"{run}/price_model/regression_results",
        "classification_results": f"{run}/purchase_model/classification_results",
        "frequent_itemsets": f"{run}/frequent_itemsets",
        "association_rules": f"{run}/association_rules",
    }
    clean = clean_raw_events(spark, data_dir, out_dir=paths["preprocessed-data"])
    mined = mine_products(clean)
    export_itemsets(mined.itemsets, paths["frequent_itemsets"])
    export_rules(mined.rules, paths["association_rules"])
    reports.descriptive_chart_tables(spark, run, out_dir=f"{run}/charts")
    fitted = {
        "regression_results": not models.SplitRows(models.price_rows(clean)).train.isEmpty(),
        "classification_results": not models.SplitRows(models.purchase_rows(clean)).train.isEmpty(),
    }
    if fitted["regression_results"]:
        models.price_regression_job(spark, run, out_dir=f"{run}/price_model")
    if fitted["classification_results"]:
        models.purchase_classifier_job(spark, run, out_dir=f"{run}/purchase_model")
    if all(fitted.values()):
        prices = spark.read.parquet(f"{run}/price_model/test_predictions").withColumn("pred_id", F.monotonically_increasing_id())
        reports.model_report(prices, spark.read.parquet(f"{run}/purchase_model/test_predictions"), mined, out_dir=f"{run}/charts")
    rows = {k: int(v) for k, v in fitted.items()} | {"preprocessed-data": clean.count(), "frequent_itemsets": mined.itemsets.count(), "association_rules": mined.rules.count()}
    manifest = spark.createDataFrame([(name, result, rows[result], path.removeprefix(f"{out}/")) for result, path in paths.items()], "run string, result string, rows long, path string")
    manifest.withColumn("finished", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{out}/manifest")
    return current_results(spark, out).select("result", "rows")


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """run, result, rows, path (under `out_dir`), finished: the results of the last run that was completed."""
    manifest = spark.read.parquet(f"{out_dir}/manifest")
    last = manifest.agg(F.max(F.struct("finished", "run")).alias("last")).select("last.run")
    return manifest.join(F.broadcast(last), "run")  # one row
