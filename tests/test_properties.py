"""Laws of the operators on generated rows, and approximate results against exact ones."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators import charts, cleaning, profiling
from cartwheel.plans import charts as chart_plans
from cartwheel.plans import evaluation as eval_plans
from cartwheel.plans import profiling as profile_plans
from cartwheel.plans import reports
from cartwheel.schemas import RAW_SCHEMA
from tests.conftest import data_dir

text = st.one_of(st.none(), st.sampled_from(["", "view", "cart", "VIEW", "12.5", "12.50", " a ", "b\t"]))
raw_rows = st.lists(st.tuples(*[text] * 9), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=raw_rows)
def test_deduplication_laws(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    once = cleaning.deduplicate(df)
    twice = cleaning.deduplicate(once)
    out = once.collect()
    assert len(out) == len(set(out)) == len(set(rows))
    assert sorted(twice.collect(), key=repr) == sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=raw_rows)
def test_thinning_keeps_every_non_view_and_commutes_with_dedup(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    thinned = cleaning.downsample_class(df, 0.2)
    kept = thinned.collect()
    others = [r for r in rows if r[1] is not None and r[1] != "view"]
    assert sorted((tuple(r) for r in kept if r.event_type != "view"), key=repr) == sorted(others, key=repr)
    a = cleaning.deduplicate(cleaning.downsample_class(df, 0.2)).collect()
    b = cleaning.downsample_class(cleaning.deduplicate(df), 0.2).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60),
       bins=st.integers(min_value=1, max_value=12))
def test_histogram_bins_cover_every_value(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    hist = charts.equal_width_histogram(df, F.col("v"), bins).collect()
    assert len(hist) == bins and sum(r.rows for r in hist) == len(values)
    assert sorted(r.bin for r in hist) == list(range(1, bins + 1))


def test_approx_cardinalities_within_ten_percent(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        exact = {r.column_name: r.distinct_count for r in profile_plans.cardinalities(spark, folder).collect()}
        clean = spark.read.parquet(f"{folder}/clean_event_log.parquet")
        nulls = {c: clean.filter(F.col(c).isNull()).limit(1).count() for c in exact}
        approx = {r.column_name: r.estimate for r in profiling.approx_cardinalities(clean, list(exact)).collect()}
        again = {r.column_name: r.estimate for r in profile_plans.approx_cardinalities(spark, folder).collect()}
        assert approx == again
        for c, e in exact.items():
            non_null = e - nulls[c]
            assert abs(approx[c] - non_null) <= 0.10 * non_null


def test_chart_jobs_hold_the_single_chart_numbers(spark):
    folder = data_dir("sf0.001")
    tidy = reports.descriptive_chart_tables(spark, folder)
    hist = {r.bin: r.rows for r in chart_plans.price_histogram(spark, folder).collect()}
    got = {r.position: int(r.value) for r in tidy.filter("chart = 'price_histogram' AND measure = 'rows'").collect()}
    assert got == hist
    report = reports.model_report_tables(spark, folder)
    scores = {r.metric: r.score for r in eval_plans.metric_scores(spark, folder).collect()}
    bars = {r.measure: r.value for r in report.filter("chart = 'classifier_scores'").collect()}
    assert bars["auc"] == scores["AUC-ROC"] and bars["accuracy"] == scores["Accuracy"]
    charts_present = {r.chart for r in report.select("chart").distinct().collect()}
    assert {"confusion_matrix", "roc_curve", "residual_histogram", "rules_scatter", "itemset_sizes"} <= charts_present


def test_approx_quartiles_on_the_tables(spark):
    import math

    import pandas as pd

    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        clean = pd.read_parquet(f"{folder}/clean_event_log.parquet", columns=["category", "price"])
        clean = clean[clean["category"].notna() & clean["price"].notna()]
        clean = clean[~clean["price"].map(math.isnan)]
        got = {r.category: r for r in chart_plans.approx_price_quartiles(spark, folder).collect()}
        assert set(got) == set(clean["category"])
        for category, prices in clean.groupby("category")["price"]:
            values = sorted(prices)
            n = len(values)
            row = got[category]
            assert row.rows == n and row.q1 <= row.median <= row.q3
            for p, q in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
                below = sum(1 for v in values if v < q)
                at_most = sum(1 for v in values if v <= q)
                assert q in values
                assert below - 0.01 * n <= p * n <= at_most + 0.01 * n


def test_category_bars_are_numbered_by_count(spark):
    folder = data_dir("sf0.001")
    bars = (
        reports.descriptive_chart_tables(spark, folder)
        .filter("chart = 'category_counts'")
        .orderBy("position")
        .collect()
    )
    counts = [r.value for r in bars]
    assert [r.position for r in bars] == list(range(1, len(bars) + 1))
    assert counts == sorted(counts, reverse=True)
