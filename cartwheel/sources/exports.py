"""Result files of the modelling and mining jobs, as headered CSV.

Each writer takes the target folder from its caller and replaces it. Rows are
gathered into one part file; these tables are small (one row per model, one
row per itemset or rule above the support threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import ITEMSET_SEPARATOR, RULE_ITEM_SEPARATOR, format_items
from cartwheel.sources.events import STANDARD_CSV

REGRESSION_HEADER = ["Model", "RMSE", "MAE", "R2"]
CLASSIFICATION_HEADER = ["Model", "Accuracy", "Precision", "Recall", "F1", "AUC-ROC"]


def _write_csv(df: DataFrame, path: str) -> None:
    df.repartition(1).write.mode("overwrite").options(header=True, **STANDARD_CSV).csv(path)


def export_model_metrics(metrics: DataFrame, path: str, header: list[str]) -> None:
    """Write one row per model; `metrics` must hold the header's columns."""
    _write_csv(metrics.select(*[F.col(c) for c in header]), path)


def export_itemsets(itemsets: DataFrame, path: str) -> None:
    """items_str, freq, support, itemset_size; items joined by ' | '."""
    _write_csv(
        itemsets.select(
            format_items(F.col("items"), ITEMSET_SEPARATOR).alias("items_str"),
            "freq",
            "support",
            "itemset_size",
        ),
        path,
    )


def export_rules(rules: DataFrame, path: str) -> None:
    """antecedent_str, consequent_str, support, confidence, lift; items joined by ' + '."""
    _write_csv(
        rules.select(
            format_items(F.col("antecedent"), RULE_ITEM_SEPARATOR).alias("antecedent_str"),
            format_items(F.col("consequent"), RULE_ITEM_SEPARATOR).alias("consequent_str"),
            "support",
            "confidence",
            "lift",
        ),
        path,
    )
