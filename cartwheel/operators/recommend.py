"""Recommendations from association rules.

A rule applies to a session when its whole antecedent is among the session's
items. Each rule is filed under the rarest item of its antecedent, so a
session looks up only rules that can still apply. The other items of such a
rule are then looked up one by one in the session and counted. Nothing compares
all sessions with all rules, and no session's items are gathered in one cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_small
from cartwheel.sources.workspace import materialize


def file_rules(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """(rule, key, others, recommended, confidence): every rule under its antecedent's rarest item, `key`."""
    counts = itemsets.where("itemset_size = 1").select(F.get("items", F.lit(0)).alias("item"), "freq")
    numbered = materialize(rules.select(F.monotonically_increasing_id().alias("rule"), "antecedent", F.get("consequent", F.lit(0)).alias("recommended"), "confidence"))
    rarest = (
        numbered.select("rule", F.explode("antecedent").alias("item"))
        .join(counts, "item")
        .groupBy("rule")
        .agg(F.min(F.struct("freq", "item"))["item"].alias("key"))
    )
    return numbered.join(rarest, "rule").select("rule", "key", F.array_remove("antecedent", F.col("key")).alias("others"), "recommended", "confidence")


def recommend(sessions: DataFrame, rules: DataFrame, itemsets: DataFrame, session: str = "user_session", item: str = "product_name") -> DataFrame:
    """session, item, confidence, rank: what the rules add to each session, best first.

    `sessions` holds one row per session and item; repeated rows and rows with a
    null change nothing. `itemsets` are those that the rules came from. An item
    that the session has is not recommended to it. Of several rules for one item
    the highest confidence counts; equal confidences are ranked by item.
    """
    held = materialize(sessions.select(F.col(session).alias("session"), F.col(item).alias("item")).dropna().distinct())
    filed = broadcast_if_small(file_rules(rules, itemsets))
    started = held.join(filed, F.col("item") == F.col("key")).select("session", "rule", "others", "recommended", "confidence")
    at_once = started.where(F.size("others") == 0).select("session", "recommended", "confidence")
    wanted = started.where(F.size("others") > 0).select("session", "rule", F.size("others").alias("n"), "recommended", "confidence", F.explode("others").alias("item"))
    completed = (
        wanted.join(held, ["session", "item"])
        .groupBy("session", "rule")
        .agg(F.count(F.lit(1)).alias("found"), *[F.first(c).alias(c) for c in ("n", "recommended", "confidence")])
        .where("found = n")
        .select("session", "recommended", "confidence")
    )
    best = at_once.union(completed).groupBy("session", F.col("recommended").alias("item")).agg(F.max("confidence").alias("confidence"))
    new = best.join(held, ["session", "item"], "left_anti")
    order = Window.partitionBy("session").orderBy(F.col("confidence").desc(), "item")
    return new.select(F.col("session").alias(session), F.col("item").alias(item), "confidence", F.row_number().over(order).alias("rank"))
