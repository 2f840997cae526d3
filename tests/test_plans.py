"""Physical plan shape: no Python in the hot path, pushdown, and bounded broadcasts."""

from __future__ import annotations

from cartwheel.plans import charts, cleaning, mining, profiling
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_found_by_hashes_before_whole_rows_are_shuffled(spark):
    for query in (cleaning.deduplicate_events, cleaning.cleaning_audit, cleaning.conversion_funnel, cleaning.view_downsampling_mix):
        assert "getbit" in plan_text(query(spark, data_dir("sf0.001"))), query.__name__


def test_hashes_are_spread_before_they_are_counted(spark):
    # Grouped where they are read, all rows of a large row group would be held by one task.
    for query in (cleaning.conversion_funnel, cleaning.view_downsampling_mix):
        plan = plan_text(query(spark, data_dir("sf0.001"))).splitlines()
        groupings = [i for i, line in enumerate(plan) if "HashAggregate(keys=[_repeat_hash" in line]
        assert groupings and "REPARTITION_BY_COL" in "".join(plan[groupings[-1] + 1 : groupings[-1] + 4]), query.__name__


def test_repeated_rows_are_spread_before_they_are_grouped(spark):
    plan = plan_text(cleaning.view_downsampling_mix(spark, data_dir("sf0.001"))).splitlines()
    groupings = [i for i, line in enumerate(plan) if "HashAggregate(keys=[" in line and "event_time" in line]
    assert groupings and "REPARTITION_BY_COL" in "".join(plan[groupings[-1] + 1 : groupings[-1] + 4])


def test_cleaning_runs_without_python_udfs(spark):
    plan = plan_text(cleaning.deduplicate_events(spark, data_dir("sf0.001")))
    plan += plan_text(cleaning.cleaning_audit(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(profiling.non_view_events(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_type), Not(EqualTo(event_type,view))]" in plan
    plan = plan_text(charts.top_brands(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<brand:string>" in plan


def test_baskets_combine_before_the_shuffle(spark):
    plan = plan_text(mining.build_baskets(spark, data_dir("sf0.001")))
    assert plan.count("ObjectHashAggregate") >= 2 or plan.count("SortAggregate") >= 2


def test_box_statistics_broadcast_the_small_side(spark):
    plan = plan_text(charts.price_box_stats(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_roc_windows_run_per_score_range(spark):
    from pyspark.sql import functions as F

    from cartwheel.operators import evaluation
    from cartwheel.plans.common import purchase_scores

    # The area and the curve both read these ranked scores, after they are written once.
    ranked = evaluation.ranked_scores(purchase_scores(spark, data_dir("sf0.001")), F.col("probability")[1], "label")
    windows = [line for line in plan_text(ranked).splitlines() if "Window [" in line]
    assert windows and all("_range" in line for line in windows)
