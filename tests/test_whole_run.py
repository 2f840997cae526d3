"""The whole analysis: its results, a second run, a run that stops half-way, and an empty log."""

from __future__ import annotations

import pytest

from cartwheel.plans import whole_run
from cartwheel.plans.mining import PRODUCT_CONFIDENCE, PRODUCT_SUPPORT
from cartwheel.plans.sql_text import CLEAN_FROM_RAW_SQL, baskets_sql, itemsets_sql, rules_sql
from tests.conftest import data_dir, duck


def test_results_are_published_together(spark, scratch_dir, monkeypatch):
    folder, out = data_dir("sf0.001"), f"{scratch_dir}/results"
    first = {r.result: r.rows for r in whole_run.raw_log_to_results_job(spark, folder, out).collect()}
    baskets = baskets_sql(f"({CLEAN_FROM_RAW_SQL})", "product_name", "purchase")
    queries = {"preprocessed-data": CLEAN_FROM_RAW_SQL, "frequent_itemsets": itemsets_sql(baskets, PRODUCT_SUPPORT), "association_rules": rules_sql(baskets, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE)}
    counts = {name: duck(folder).execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] for name, sql in queries.items()}
    assert first == counts | {"regression_results": 1, "classification_results": 1}
    current = {r.result: r for r in whole_run.current_results(spark, out).collect()}
    for name, row in current.items():
        read = spark.read.option("header", True)
        table = read.parquet(f"{out}/{row.path}") if name == "preprocessed-data" else read.csv(f"{out}/{row.path}")
        assert table.count() == row.rows
    assert spark.read.parquet(f"{out}/runs/{row.run}/charts/roc_curve").count() > 1

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(whole_run.models, "purchase_classifier_job", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            whole_run.raw_log_to_results_job(spark, folder, out)
    assert {r.run for r in whole_run.current_results(spark, out).collect()} == {row.run}


def test_empty_log(spark, scratch_dir):
    spark.read.parquet(f"{data_dir('sf0.001')}/shop_events.parquet").limit(0).write.parquet(f"{scratch_dir}/shop_events.parquet")
    for _ in range(2):
        rows = whole_run.raw_log_to_results_job(spark, scratch_dir, f"{scratch_dir}/out").collect()
        assert len(rows) == 5 and {r.rows for r in rows} == {0}
