"""Model features: index, one-hot encode, assemble and scale, learned on training rows.

Categorical columns are indexed by descending training frequency (ties by
value), one-hot encoded with one slot per value seen in training, and a value
never seen in training sets none of its slots. Numeric columns follow as they
are. Every slot is divided by its sample standard deviation over training
rows, without centring, which keeps the one-hot vectors sparse; a constant
slot becomes 0.

All stages are MLlib transformers: fitting is a few distributed aggregations
(value counts, column variances) and transforming is a per-row JVM expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import complete, filter_events
from cartwheel.operators.sampling import split_column
from cartwheel.schemas import MODEL_COLUMNS

SPLIT_KEY = ["user_session", "product_id", "event_type"]


def model_input(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with no null and no NaN in the seven model columns; repeats kept."""
    cols = list(dict.fromkeys([*MODEL_COLUMNS, *(keep or [])]))
    return clean.select(*cols).filter(complete(MODEL_COLUMNS) & ~F.isnan(F.col("price")))


def with_split(clean: DataFrame, train_fraction: float = 0.8, seed: int = 42, keep: list[str] | None = None) -> DataFrame:
    """Model-input rows, and the columns to `keep`, with a repeatable 'train'/'test' split by session, product and type."""
    rows = model_input(clean, keep=[*SPLIT_KEY, *(keep or [])])
    kept = [c for c in keep or [] if c not in MODEL_COLUMNS]
    return rows.withColumn("split", split_column(SPLIT_KEY, train_fraction, seed)).select(*MODEL_COLUMNS, *kept, "split")


def binary_labels(rows: DataFrame, positive: str = "purchase", negative: str = "cart") -> DataFrame:
    """Rows of the two classes only, labelled 1.0 (positive) and 0.0 (negative).

    The positive class is named, not chosen by frequency, so the label meaning
    does not flip when the class balance changes.
    """
    kind = F.col("event_type")
    return filter_events(rows, include=[positive, negative]).withColumn(
        "label", F.when(kind == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))
    )


@dataclass
class FeatureModel:
    """A fitted feature pipeline and the names of its output slots."""

    pipeline: PipelineModel
    categorical: list[str]
    numeric: list[str]

    @property
    def labels(self) -> dict[str, list[str]]:
        """Training values of each categorical column, in slot order."""
        if not self.categorical:
            return {}
        indexer = self.pipeline.stages[1]
        return {c: [key[len(_KEY_PREFIX):] for key in keys] for c, keys in zip(self.categorical, indexer.labelsArray)}

    @property
    def slot_names(self) -> list[str]:
        """'brand=<value>', ..., 'category=<value>', ..., then the numeric column names."""
        names = [f"{c}={v}" for c in self.categorical for v in self.labels[c]]
        return names + list(self.numeric)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled `features` vector."""
        return self.pipeline.transform(df)


# Categorical values are indexed as '=' + value: MLlib's attribute metadata rejects an
# empty name, and an empty brand is a real value. A common prefix keeps the value order.
_KEY_PREFIX = "="


def fit_features(train: DataFrame, categorical: list[str], numeric: list[str]) -> FeatureModel:
    """Fit indexers, encoder and scaler on the training rows."""
    keys = [f"{c}_key" for c in categorical]
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    stages = []
    if categorical:
        keyed = ", ".join(f"concat('{_KEY_PREFIX}', `{c}`) AS `{k}`" for c, k in zip(categorical, keys))
        stages += [
            SQLTransformer(statement=f"SELECT *, {keyed} FROM __THIS__"),
            StringIndexer(inputCols=keys, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        ]
    stages += [
        VectorAssembler(inputCols=vec + list(numeric), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
    ]
    return FeatureModel(Pipeline(stages=stages).fit(train), list(categorical), list(numeric))


def feature_matrix(featurized: DataFrame, label: str) -> DataFrame:
    """split, label, features (as array<double>) of rows already carrying `features`."""
    return featurized.select(
        "split",
        F.col(label).cast("double").alias("label"),
        vector_to_array(F.col("features")).alias("features"),
    )


def fit_indexer(train: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Training values of each column in index order (rows descending, ties by value)."""
    model = StringIndexer(
        inputCols=columns, outputCols=[f"{c}_idx" for c in columns], handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(train)
    return dict(zip(columns, model.labelsArray))


def category_index(labels: dict[str, list[str]], train: DataFrame) -> DataFrame:
    """column_name, value, rows, index of each training value, plus the unseen bucket.

    `labels` is a fitted indexer's order (rows descending, ties by value), so
    the index matches the feature slots. The bucket row has a null value, rows
    0 and index = number of values. The order table has one row per distinct
    training value, which the indexer already holds on the driver.
    """
    spark = train.sparkSession
    parts = None
    for c, values in labels.items():
        order = spark.createDataFrame(
            [(c, v, i) for i, v in enumerate(values)] + [(c, None, len(values))],
            "column_name string, value string, index int",
        )
        counts = train.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        part = order.join(counts, "value", "left").select(
            "column_name", "value", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "index"
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts
