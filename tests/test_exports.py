"""Result files written by the jobs: headers, one row per model, item lists as text."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from cartwheel.plans import evaluation, mining, models
from tests.conftest import data_dir


def read_csv_folder(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


def test_mining_files(spark, scratch_dir):
    folder = data_dir("sf0.001")
    itemsets = mining.product_frequent_itemsets(spark, folder, out_dir=os.path.join(scratch_dir, "itemsets"))
    rows = read_csv_folder(os.path.join(scratch_dir, "itemsets"))
    assert rows[0] == ["items_str", "freq", "support", "itemset_size"]
    assert len(rows) - 1 == itemsets.count()
    assert any(" | " in r[0] for r in rows[1:])
    rules = mining.product_association_rules(spark, folder, out_dir=os.path.join(scratch_dir, "rules"))
    rows = read_csv_folder(os.path.join(scratch_dir, "rules"))
    assert rows[0] == ["antecedent_str", "consequent_str", "support", "confidence", "lift"]
    assert len(rows) - 1 == rules.count()


def test_metric_files(spark, scratch_dir):
    folder = data_dir("sf0.001")
    reg, clf = os.path.join(scratch_dir, "reg"), os.path.join(scratch_dir, "clf")
    values = evaluation.export_model_metrics_job(spark, folder, reg, clf).collect()
    reg_rows, clf_rows = read_csv_folder(reg), read_csv_folder(clf)
    assert reg_rows[0] == ["Model", "RMSE", "MAE", "R2"] and len(reg_rows) == 2
    assert clf_rows[0] == ["Model", "Accuracy", "Precision", "Recall", "F1", "AUC-ROC"] and len(clf_rows) == 2
    rmse = next(v.value for v in values if v.metric == "RMSE")
    assert float(reg_rows[1][1]) == rmse


def test_model_jobs_write_results_and_predictions(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "price")
    report = models.price_regression_job(spark, folder, out_dir=out).first()
    assert read_csv_folder(os.path.join(out, "regression_results"))[0] == ["Model", "RMSE", "MAE", "R2"]
    preds = spark.read.parquet(os.path.join(out, "test_predictions"))
    assert preds.columns == ["label", "prediction"] and preds.count() == report.test_rows
    out = os.path.join(scratch_dir, "purchase")
    report = models.purchase_classifier_job(spark, folder, out_dir=out).first()
    header = read_csv_folder(os.path.join(out, "classification_results"))[0]
    assert header == ["Model", "Accuracy", "Precision", "Recall", "F1", "AUC-ROC"]
    preds = spark.read.parquet(os.path.join(out, "test_predictions"))
    assert "probability" in preds.columns and preds.count() == report.test_rows
    assert report.recall == pytest.approx(report.accuracy, rel=1e-12)


def test_result_files_and_clean_table_survive_awkward_names(spark, scratch_dir):
    import csv
    from pathlib import Path

    from cartwheel.schemas import CLEAN_SCHEMA
    from cartwheel.sources.events import read_clean_events, write_events
    from cartwheel.sources.exports import export_itemsets

    names = ['12" tv\t', ' the "best", ltd', "back\\slash", "two\nlines"]  # made up to need quoting
    itemsets = spark.createDataFrame([([n], 1, 0.5, 1) for n in names], "items array<string>, freq long, support double, itemset_size int")
    export_itemsets(itemsets, f"{scratch_dir}/itemsets")
    with next(Path(scratch_dir, "itemsets").glob("*.csv")).open(newline="") as f:
        assert sorted(row["items_str"] for row in csv.DictReader(f)) == sorted(names)

    blank = dict.fromkeys(CLEAN_SCHEMA.names)
    events = spark.createDataFrame([blank | {"brand": n, "product_name": ""} for n in names], CLEAN_SCHEMA)
    write_events(events, f"{scratch_dir}/clean", fmt="csv", single_file=True)
    back = read_clean_events(spark, f"{scratch_dir}/clean", fmt="csv")
    assert sorted(back.collect(), key=str) == sorted(events.collect(), key=str)


def test_queries_see_replaced_files(spark, scratch_dir):
    """A query run again after its files were replaced from outside Spark reads the new ones."""
    import pandas as pd

    from cartwheel.plans import evaluation

    def write(rows: int) -> None:
        p = [k / rows for k in range(rows)]
        table = {"pred_id": range(rows), "label": [float(k % 2) for k in range(rows)], "prediction": [float(x > 0.5) for x in p]}
        pd.DataFrame(table | {"rawPrediction": [[-x, x] for x in p], "probability": [[1 - x, x] for x in p]}).to_parquet(f"{scratch_dir}/purchase_scores.parquet")

    write(10)
    first = evaluation.roc_curve(spark, scratch_dir).count()
    write(50)
    spark.catalog.refreshByPath(scratch_dir)
    assert evaluation.roc_curve(spark, scratch_dir).count() > first
