"""Run one job or report by name.

With the package installed (pip install .):

    python -m cartwheel.run top_brands /data/shop --show 5

On a cluster, ship the package with the job:

    zip -r cartwheel.zip cartwheel
    spark-submit --py-files cartwheel.zip cartwheel/run.py raw_events_top_rules hdfs:///data/shop \
        --output hdfs:///reports/top_rules

The job reads the tables of `data_dir`; its result is written as Parquet (or
CSV with --format csv) to --output, and/or its first rows are printed with
--show. The session comes from spark-submit's configuration, including
spark.checkpoint.dir, which jobs that write intermediate results need.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cartwheel.plans import charts, cleaning, evaluation, mining, models, profiling, reports, whole_run
from cartwheel.streaming import clean_stream, daily_sales

JOBS = {
    fn.__name__: fn
    for fn in [
        whole_run.raw_log_to_results_job,
        mining.basket_options_comparison,
        evaluation.metric_error_bars,
        cleaning.clean_raw_events,
        cleaning.clean_events_csv_round_trip,
        cleaning.deduplicate_events,
        cleaning.drop_incomplete_rows,
        cleaning.downsample_views,
        cleaning.raw_log_profile,
        cleaning.cleaning_audit,
        cleaning.view_downsampling_mix,
        cleaning.conversion_funnel,
        cleaning.raw_event_quarantine,
        cleaning.cart_outcomes,
        cleaning.fill_category_codes,
        clean_stream.streaming_clean_events,
        daily_sales.streaming_daily_sales,
        profiling.describe_numeric,
        profiling.event_type_mix,
        profiling.cardinalities,
        profiling.approx_cardinalities,
        profiling.top_values,
        profiling.preview_rows,
        profiling.non_view_events,
        profiling.train_test_split,
        mining.build_baskets,
        mining.basket_size_distribution,
        mining.basket_size_stats,
        mining.product_frequent_itemsets,
        mining.product_association_rules,
        mining.itemset_size_distribution,
        mining.top_itemsets,
        mining.top_rules_by_lift,
        mining.top_rules_by_confidence,
        mining.rule_summary,
        mining.strong_rules,
        mining.category_itemsets,
        mining.category_rules,
        mining.brand_association_rules,
        mining.cart_basket_rules,
        mining.session_interest_rules,
        mining.mining_counts,
        mining.raw_events_top_rules,
        mining.basket_rules,
        mining.monthly_product_rules,
        mining.rule_stability,
        mining.closed_itemsets,
        mining.product_recommendations,
        models.model_input_rows,
        models.binary_labels,
        models.category_indexes,
        models.price_feature_matrix,
        models.purchase_feature_matrix,
        models.fit_price_model,
        models.price_model_summary,
        models.predict_price,
        models.fit_purchase_model,
        models.purchase_model_summary,
        models.predict_purchase,
        models.price_regression_job,
        models.purchase_classifier_job,
        models.training_roc_curve,
        models.purchase_class_balance,
        models.price_penalty_selection,
        models.score_new_carts,
        models.price_error_by_category,
        evaluation.regression_metrics,
        evaluation.classification_metrics,
        evaluation.roc_auc,
        evaluation.roc_curve,
        evaluation.confusion_counts,
        evaluation.confusion_matrix,
        evaluation.metric_scores,
        evaluation.export_model_metrics_job,
        charts.price_histogram,
        charts.category_distribution,
        charts.price_box_stats,
        charts.approx_price_quartiles,
        charts.top_brands,
        charts.top_products,
        charts.residuals,
        charts.residual_histogram,
        charts.actual_vs_predicted,
        reports.descriptive_chart_tables,
        reports.model_report_tables,
        reports.product_rule_points,
    ]
}
# Two plans are named apart from their operators of the same name.
JOBS["export_model_metrics"] = JOBS.pop("export_model_metrics_job")
JOBS["rule_points"] = JOBS.pop("product_rule_points")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named job and write or show its result."""
    parser = argparse.ArgumentParser(description="Run a cartwheel job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding shop_events, clean_event_log, ... as Parquet")
    parser.add_argument("--output", help="write the result here; an existing path is an error unless --replace")
    parser.add_argument("--replace", action="store_true", help="replace an existing --output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    options = parser.add_argument_group("job options", "each for the jobs that have it, such as basket_rules")
    options.add_argument("--item", help="column whose values fill the baskets")
    options.add_argument("--event", help="event type that counts")
    options.add_argument("--min-size", type=int, help="fewest items of a basket")
    options.add_argument("--min-support", type=float)
    options.add_argument("--min-confidence", type=float)
    options.add_argument("--out-dir", help="folder for the tables that the job itself writes")
    args = parser.parse_args(argv)
    names = ["item", "event", "min_size", "min_support", "min_confidence", "out_dir"]
    chosen = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    unknown = set(chosen) - set(inspect.signature(JOBS[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"cartwheel-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **chosen)
    if args.output:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
