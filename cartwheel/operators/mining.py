"""Frequent itemsets and association rules over session baskets.

Frequent itemsets come from Spark MLlib's FP-Growth, the parallel variant of
Han, Pei and Yin's algorithm: item counts are one distributed aggregation, and
each partition grows conditional FP-trees for its share of the frequent items,
so no task ever sees all baskets. Rules with a one-item consequent are then
derived with plain DataFrame joins of the itemsets against themselves.

An itemset is frequent when freq >= ceil(min_support * N), N being the number
of baskets. For a frequent set S and b in S, the rule (S - b) -> b has
support = freq(S)/N, confidence = freq(S)/freq(S - b) and
lift = confidence / (freq(b)/N).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import ITEMSET_SEPARATOR, RULE_ITEM_SEPARATOR, format_items, rule_label
from cartwheel.operators.ranking import top_k
from cartwheel.sources.workspace import materialize, work_root

ITEMSET_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.StringType()), True),
        T.StructField("freq", T.LongType(), True),
        T.StructField("itemset_size", T.IntegerType(), True),
        T.StructField("support", T.DoubleType(), True),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("antecedent", T.ArrayType(T.StringType()), True),
        T.StructField("consequent", T.ArrayType(T.StringType()), True),
        T.StructField("support", T.DoubleType(), True),
        T.StructField("confidence", T.DoubleType(), True),
        T.StructField("lift", T.DoubleType(), True),
    ]
)


@dataclass
class Mined:
    """Result of one mining run over a basket table."""

    baskets: int
    itemsets: DataFrame
    rules: DataFrame


def frequent_itemsets(
    baskets: DataFrame, min_support: float = 0.01, num_partitions: int | None = None
) -> tuple[int, DataFrame]:
    """(N, itemsets): every frequent itemset with items, freq, itemset_size, support.

    The basket table is materialized for FP-Growth's passes. The itemsets are
    checkpointed to the session's checkpoint folder: they are small, reused by
    rule derivation and reports, and a lost executor then re-reads them
    instead of mining again.
    """
    items = materialize(baskets.select("items"))
    n = items.count()
    spark = baskets.sparkSession
    if n == 0:
        return 0, spark.createDataFrame([], ITEMSET_SCHEMA)
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(items)
    itemsets = model.freqItemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").cast("bigint").alias("freq"),
        F.size("items").cast("int").alias("itemset_size"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"),
    )
    work_root(spark)
    return n, itemsets.checkpoint(eager=True)


def rules_from_itemsets(itemsets: DataFrame, n: int | str, min_confidence: float = 0.3) -> DataFrame:
    """Rules (S - b) -> [b] for every frequent S of two or more items and b in S.

    n: the number of baskets, or the column of `itemsets` that holds it.
    Each candidate looks up freq(S - b) and freq(b) by an equi-join on the item
    list; every subset of a frequent set is frequent, so both lookups match.
    """
    spark = itemsets.sparkSession
    if n == 0:
        return spark.createDataFrame([], RULE_SCHEMA)
    candidates = itemsets.filter(F.col("itemset_size") >= 2).select(
        F.col("items").alias("whole"),
        F.col("freq").alias("freq_union"),
        (F.col(n) if isinstance(n, str) else F.lit(n)).alias("n"),
        F.explode("items").alias("item"),
    )
    candidates = candidates.select(
        F.array_except("whole", F.array("item")).alias("antecedent"),
        F.array("item").alias("consequent"),
        "freq_union",
        "n",
    )
    lookup = itemsets.select(F.col("items").alias("key"), F.col("freq").alias("key_freq"))
    with_antecedent = candidates.join(
        lookup.withColumnRenamed("key", "antecedent").withColumnRenamed("key_freq", "freq_antecedent"),
        "antecedent",
    )
    singles = lookup.filter(F.size("key") == 1).select(
        F.col("key").alias("consequent"), F.col("key_freq").alias("freq_consequent")
    )
    scored = with_antecedent.join(singles, "consequent").select(
        "antecedent",
        "consequent",
        (F.col("freq_union") / F.col("n")).alias("support"),
        (F.col("freq_union") / F.col("freq_antecedent")).alias("confidence"),
        "freq_union",
        "freq_antecedent",
        "freq_consequent",
        "n",
    )
    # Written so that a -> b and b -> a have the same lift to the last digit.
    together = F.col("freq_union").cast("double") * F.col("n")
    apart = F.col("freq_antecedent").cast("double") * F.col("freq_consequent")
    return scored.filter(F.col("confidence") >= F.lit(min_confidence)).select(
        "antecedent",
        "consequent",
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        (together / apart).alias("lift"),
    )


def mine(
    baskets: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.3,
    num_partitions: int | None = None,
) -> Mined:
    """Frequent itemsets and association rules of a basket table."""
    n, itemsets = frequent_itemsets(baskets, min_support, num_partitions)
    return Mined(n, itemsets, rules_from_itemsets(itemsets, n, min_confidence))


@dataclass
class GroupedMined:
    """Result of mining many basket tables together; every table has the group columns."""

    baskets: DataFrame
    itemsets: DataFrame
    rules: DataFrame


def mine_groups(baskets: DataFrame, by: list[str], min_support: float = 0.01, min_confidence: float = 0.3) -> GroupedMined:
    """Itemsets and rules of each group of baskets on its own, as `mine` finds them, in a few runs for all groups.

    Items carry the number of their group, so no set spans two groups. Groups
    share a run of FP-Growth when their least frequencies are within a factor of
    two: a large group mined at a small one's threshold would yield far too many
    sets. There may be thousands of groups, but not one per user. Group columns
    must not be null.
    """
    spark = baskets.sparkSession
    baskets = materialize(baskets.select(*by, "items"))
    sizes = baskets.groupBy(*by).agg(F.count(F.lit(1)).alias("baskets"))
    found = [(*row, group, math.ceil(min_support * row["baskets"])) for group, row in enumerate(sizes.orderBy(*by).collect())]
    schema = T.StructType([*sizes.schema.fields, T.StructField("group", T.IntegerType()), T.StructField("least", T.LongType())])
    groups = F.broadcast(spark.createDataFrame(found, schema))
    band = F.floor(F.log2(F.greatest("least", F.lit(1))))
    tagged = baskets.join(groups, by).select(band.alias("band"), F.transform("items", lambda x: F.concat(F.col("group").cast("string"), F.lit(":"), x)).alias("items"))
    tagged = materialize(tagged)
    runs = [spark.createDataFrame([], "items array<string>, freq long")]
    for row in tagged.groupBy("band").count().collect():
        least = min(max(1, f[-1]) for f in found if math.floor(math.log2(max(1, f[-1]))) == row["band"])
        # Half a basket less, so that rounding cannot raise the threshold.
        fp = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / row["count"], minConfidence=0.0)
        runs.append(fp.fit(tagged.where(F.col("band") == row["band"]).select("items")).freqItemsets)
    sets = reduce(DataFrame.unionByName, runs).withColumn("group", F.substring_index(F.col("items")[0], ":", 1).cast("int"))
    sets = sets.join(groups, "group").where("freq >= least").select(*by, "group", "baskets", F.sort_array("items").alias("items"), "freq", F.size("items").alias("itemset_size"))
    sets = materialize(sets)

    def plain(column: str) -> Column:
        return F.transform(column, lambda x: F.substr(x, F.locate(":", x) + 1)).alias(column)

    itemsets = sets.select(*by, plain("items"), "freq", "itemset_size", (F.col("freq") / F.col("baskets")).alias("support"))
    rules = rules_from_itemsets(sets, "baskets", min_confidence).withColumn("group", F.substring_index(F.col("consequent")[0], ":", 1).cast("int"))
    rules = rules.join(groups, "group").select(*by, plain("antecedent"), plain("consequent"), "support", "confidence", "lift")
    return GroupedMined(sizes, itemsets, rules)


def itemset_size_distribution(itemsets: DataFrame) -> DataFrame:
    """itemset_size, itemsets: how many frequent sets have each size."""
    return itemsets.groupBy("itemset_size").agg(F.count(F.lit(1)).cast("bigint").alias("itemsets"))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The itemsets that no larger one makes redundant by being just as frequent.

    If a larger set is as frequent, so is one with a single item more, and that
    one is frequent too. So each set only marks the sets that lack one of its items.
    """
    larger = itemsets.where("itemset_size > 1").select("freq", "items", F.explode("items").alias("item"))
    redundant = larger.select(F.array_except("items", F.array("item")).alias("items"), "freq").distinct()
    return itemsets.join(redundant, ["items", "freq"], "left_anti").select(itemsets.columns)


def _itemset_order():
    return [F.col("freq").desc(), format_items(F.col("items"), ITEMSET_SEPARATOR).asc()]


def top_itemsets(itemsets: DataFrame, k: int = 20, size: int | None = None) -> DataFrame:
    """The k most frequent itemsets (of one size, if given), ties by the joined item text."""
    chosen = itemsets if size is None else itemsets.filter(F.col("itemset_size") == F.lit(size))
    return top_k(chosen, _itemset_order(), k)


def _rule_order(metric: str):
    return [
        F.col(metric).desc(),
        format_items(F.col("antecedent"), RULE_ITEM_SEPARATOR).asc(),
        format_items(F.col("consequent"), RULE_ITEM_SEPARATOR).asc(),
    ]


def top_rules(rules: DataFrame, metric: str = "lift", k: int = 20) -> DataFrame:
    """The k rules with the highest `metric`, ties by antecedent then consequent text."""
    return top_k(rules, _rule_order(metric), k)


def with_rule_label(rules: DataFrame) -> DataFrame:
    """Add rule_label, e.g. 'a + b  →  c'."""
    return rules.withColumn("rule_label", rule_label(F.col("antecedent"), F.col("consequent")))


def strong_rules(rules: DataFrame, min_lift: float = 1.0, min_confidence: float = 0.4) -> DataFrame:
    """Rules with lift strictly above min_lift and confidence at least min_confidence."""
    return rules.filter((F.col("lift") > F.lit(min_lift)) & (F.col("confidence") >= F.lit(min_confidence)))


def rule_summary(rules: DataFrame) -> DataFrame:
    """rules count; min, max, mean of confidence and lift; min, max of support."""
    return rules.agg(
        F.count(F.lit(1)).cast("bigint").alias("rules"),
        F.min("confidence").alias("conf_min"),
        F.max("confidence").alias("conf_max"),
        F.avg("confidence").alias("conf_avg"),
        F.min("lift").alias("lift_min"),
        F.max("lift").alias("lift_max"),
        F.avg("lift").alias("lift_avg"),
        F.min("support").alias("supp_min"),
        F.max("support").alias("supp_max"),
    )
