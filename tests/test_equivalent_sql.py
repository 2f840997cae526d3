"""Every query that SQL can state equals its equivalent SQL run in DuckDB.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys. Floats are compared at six decimals; rows as bags.
"""

from __future__ import annotations

import pytest

from cartwheel.plans import charts, cleaning, evaluation, mining, models, profiling
from cartwheel.streaming import clean_stream
from tests.conftest import data_dir, duck, spark_bag, sql_bag

CASES = {
    "clean_raw_events": (cleaning.clean_raw_events, cleaning.CLEAN_EVENTS_SQL),
    "streaming_clean_events": (clean_stream.streaming_clean_events, cleaning.CLEAN_EVENTS_SQL),
    "deduplicate_events": (cleaning.deduplicate_events, cleaning.DISTINCT_RAW_EVENTS_SQL),
    "drop_incomplete_rows": (cleaning.drop_incomplete_rows, cleaning.COMPLETE_RAW_EVENTS_SQL),
    "downsample_views": (cleaning.downsample_views, cleaning.THINNED_RAW_EVENTS_SQL),
    "raw_log_profile": (cleaning.raw_log_profile, cleaning.RAW_NULL_PROFILE_SQL),
    "cleaning_audit": (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "view_downsampling_mix": (cleaning.view_downsampling_mix, cleaning.VIEW_THINNING_MIX_SQL),
    "build_baskets": (mining.build_baskets, mining.PRODUCT_BASKETS_SQL),
    "basket_size_distribution": (mining.basket_size_distribution, mining.BASKET_SIZE_DISTRIBUTION_SQL),
    "basket_size_stats": (mining.basket_size_stats, mining.BASKET_SIZE_STATS_SQL),
    "product_frequent_itemsets": (mining.product_frequent_itemsets, mining.PRODUCT_ITEMSETS_SQL),
    "product_association_rules": (mining.product_association_rules, mining.PRODUCT_RULES_SQL),
    "itemset_size_distribution": (mining.itemset_size_distribution, mining.ITEMSET_SIZE_DISTRIBUTION_SQL),
    "top_itemsets": (mining.top_itemsets, mining.TOP_PRODUCT_ITEMSETS_SQL),
    "top_rules_by_lift": (mining.top_rules_by_lift, mining.TOP_RULES_BY_LIFT_SQL),
    "top_rules_by_confidence": (mining.top_rules_by_confidence, mining.TOP_RULES_BY_CONFIDENCE_SQL),
    "rule_summary": (mining.rule_summary, mining.RULE_SUMMARY_SQL),
    "strong_rules": (mining.strong_rules, mining.STRONG_RULES_SQL),
    "category_itemsets": (mining.category_itemsets, mining.TOP_CATEGORY_ITEMSETS_SQL),
    "category_rules": (mining.category_rules, mining.TOP_CATEGORY_RULES_SQL),
    "brand_association_rules": (mining.brand_association_rules, mining.BRAND_RULES_SQL),
    "cart_basket_rules": (mining.cart_basket_rules, mining.CART_RULES_SQL),
    "session_interest_rules": (mining.session_interest_rules, mining.SESSION_RULES_SQL),
    "mining_counts": (mining.mining_counts, mining.MINING_COUNTS_SQL),
    "raw_events_top_rules": (mining.raw_events_top_rules, mining.RAW_TOP_RULES_SQL),
    "residuals": (charts.residuals, charts.RESIDUALS_SQL),
    "residual_histogram": (charts.residual_histogram, charts.RESIDUAL_HISTOGRAM_SQL),
    "actual_vs_predicted": (charts.actual_vs_predicted, charts.SAMPLED_PREDICTIONS_SQL),
    "price_histogram": (charts.price_histogram, charts.PRICE_HISTOGRAM_SQL),
    "category_distribution": (charts.category_distribution, charts.CATEGORY_COUNTS_SQL),
    "price_box_stats": (charts.price_box_stats, charts.PRICE_BOX_STATS_SQL),
    "top_brands": (charts.top_brands, charts.TOP_BRANDS_SQL),
    "top_products": (charts.top_products, charts.TOP_PRODUCTS_SQL),
    "regression_metrics": (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    "classification_metrics": (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AREA_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_POINTS_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "metric_scores": (evaluation.metric_scores, evaluation.METRIC_SCORES_SQL),
    "export_model_metrics": (evaluation.export_model_metrics_job, evaluation.MODEL_METRICS_SQL),
    "describe_numeric": (profiling.describe_numeric, profiling.NUMERIC_SUMMARY_SQL),
    "event_type_mix": (profiling.event_type_mix, profiling.EVENT_TYPE_COUNTS_SQL),
    "cardinalities": (profiling.cardinalities, profiling.DISTINCT_COUNTS_SQL),
    "top_values": (profiling.top_values, profiling.TOP_CATEGORY_AND_BRAND_VALUES_SQL),
    "preview_rows": (profiling.preview_rows, profiling.MOST_EXPENSIVE_EVENTS_SQL),
    "non_view_events": (profiling.non_view_events, profiling.NON_VIEW_EVENTS_SQL),
    "train_test_split": (profiling.train_test_split, profiling.TRAIN_TEST_SPLIT_SQL),
    "model_input_rows": (models.model_input_rows, models.MODEL_INPUT_ROWS_SQL),
    "binary_labels": (models.binary_labels, models.BINARY_LABELS_SQL),
    "category_indexes": (models.category_indexes, models.CATEGORY_INDEXES_SQL),
    "monthly_product_rules": (mining.monthly_product_rules, mining.MONTHLY_PRODUCT_RULES_SQL),
    "rule_stability": (mining.rule_stability, mining.RULE_STABILITY_SQL),
    "raw_event_quarantine": (cleaning.raw_event_quarantine, cleaning.RAW_EVENT_QUARANTINE_SQL),
    "basket_options_comparison": (mining.basket_options_comparison, mining.BASKET_OPTIONS_SQL),
    "closed_itemsets": (mining.closed_itemsets, mining.CLOSED_ITEMSETS_SQL),
    "product_recommendations": (mining.product_recommendations, mining.PRODUCT_RECOMMENDATIONS_SQL),
    "purchase_class_balance": (models.purchase_class_balance, models.PURCHASE_CLASS_BALANCE_SQL),
    "cart_outcomes": (cleaning.cart_outcomes, cleaning.CART_OUTCOMES_SQL),
    "fill_category_codes": (cleaning.fill_category_codes, cleaning.FILLED_CATEGORY_CODES_SQL),
    "conversion_funnel": (cleaning.conversion_funnel, cleaning.CONVERSION_FUNNEL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_equivalent_sql(spark, scale, name):
    folder = data_dir(scale)
    query, sql = CASES[name]
    got_cols, got = spark_bag(query(spark, folder))
    want_cols, want = sql_bag(duck(folder), sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
