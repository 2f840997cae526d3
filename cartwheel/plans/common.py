"""Table access shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.events import read_clean_events, read_raw_events, read_table, table_path


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """shop_events: the raw tracker export, read with the declared text schema."""
    return read_raw_events(spark, table_path(data_dir, "shop_events"))


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_event_log: the clean 12-column event table."""
    return read_clean_events(spark, table_path(data_dir, "clean_event_log"))


def price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_predictions: pred_id, label (actual price), prediction."""
    return read_table(spark, data_dir, "price_predictions")


def purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchase_scores: pred_id, label, prediction, rawPrediction, probability."""
    return read_table(spark, data_dir, "purchase_scores")
