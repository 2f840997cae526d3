"""Market-basket jobs: baskets, frequent itemsets, association rules and their reports.

Product baskets hold the distinct sub-category names (product_name) a session
purchased; category baskets the distinct top-level categories. Product mining
runs at support 0.01 and confidence 0.3, category mining at 0.005 and 0.2.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import baskets as basket_ops
from cartwheel.operators import mining as mining_ops
from cartwheel.operators import recommend as recommend_ops
from cartwheel.operators.cleaning import filter_events
from cartwheel.plans.cleaning import clean_raw_events
from cartwheel.plans.common import clean_log
from cartwheel.plans.sql_text import CLEAN_FROM_RAW_SQL, baskets_sql, itemsets_sql, mining_ctes_sql, rules_sql, top_rules_sql
from cartwheel.sources.exports import export_itemsets, export_rules
from cartwheel.sources.workspace import run_folder

PRODUCT_SUPPORT, PRODUCT_CONFIDENCE = 0.01, 0.3
CATEGORY_SUPPORT, CATEGORY_CONFIDENCE = 0.005, 0.2


def product_baskets(clean: DataFrame) -> DataFrame:
    """Purchase baskets of distinct product names, two or more items each."""
    return basket_ops.build_baskets(clean, item="product_name", event="purchase")


def category_baskets(clean: DataFrame) -> DataFrame:
    """Purchase baskets of distinct categories, from rows that also name a product."""
    return basket_ops.build_baskets(clean, item="category", event="purchase", also_required=["product_name"])


def mine_products(clean: DataFrame) -> mining_ops.Mined:
    """Itemsets and rules of product baskets at support 0.01 and confidence 0.3."""
    return mining_ops.mine(product_baskets(clean), PRODUCT_SUPPORT, PRODUCT_CONFIDENCE)


def mine_categories(clean: DataFrame) -> mining_ops.Mined:
    """Itemsets and rules of category baskets at support 0.005 and confidence 0.2."""
    return mining_ops.mine(category_baskets(clean), CATEGORY_SUPPORT, CATEGORY_CONFIDENCE)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with two or more distinct purchased product names."""
    return product_baskets(clean_log(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchase baskets per basket size."""
    return basket_ops.basket_size_distribution(product_baskets(clean_log(spark, data_dir)))


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and median purchase basket size."""
    return basket_ops.basket_size_stats(product_baskets(clean_log(spark, data_dir)))


def product_frequent_itemsets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every frequent product itemset with its support; also written as a CSV file."""
    mined = mine_products(clean_log(spark, data_dir))
    export_itemsets(mined.itemsets, out_dir or run_folder(spark, "frequent_itemsets"))
    return mined.itemsets


def product_association_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product association rule (not only strong ones); also written as a CSV file."""
    mined = mine_products(clean_log(spark, data_dir))
    export_rules(mined.rules, out_dir or run_folder(spark, "association_rules"))
    return mined.rules


def itemset_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of frequent product itemsets per size."""
    return mining_ops.itemset_size_distribution(mine_products(clean_log(spark, data_dir)).itemsets)


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 product itemsets overall, top 15 singles, top 15 pairs, top 10 triples."""
    itemsets = mine_products(clean_log(spark, data_dir)).itemsets
    rankings = [("all", None, 20), ("size1", 1, 15), ("size2", 2, 15), ("size3", 3, 10)]
    parts = [
        mining_ops.top_itemsets(itemsets, k, size).select(
            F.lit(name).alias("ranking"), "rank", "items", "freq", "support"
        )
        for name, size, k in rankings
    ]
    return reduce(DataFrame.unionByName, parts)


def _top_rules_labelled(rules: DataFrame, metric: str, k: int = 20) -> DataFrame:
    ranked = mining_ops.with_rule_label(mining_ops.top_rules(rules, metric, k))
    return ranked.select("rank", "antecedent", "consequent", "support", "confidence", "lift", "rule_label")


def top_rules_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product rules with the highest lift, with a readable label."""
    return _top_rules_labelled(mine_products(clean_log(spark, data_dir)).rules, "lift")


def top_rules_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product rules with the highest confidence, with a readable label."""
    return _top_rules_labelled(mine_products(clean_log(spark, data_dir)).rules, "confidence")


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range and mean of confidence, lift and support over all product rules."""
    return mining_ops.rule_summary(mine_products(clean_log(spark, data_dir)).rules)


def strong_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rules with lift above 1 and confidence at least 0.4."""
    return mining_ops.strong_rules(mine_products(clean_log(spark, data_dir)).rules)


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 frequent category itemsets of purchase baskets, with support."""
    itemsets = mine_categories(clean_log(spark, data_dir)).itemsets
    return mining_ops.top_itemsets(itemsets, 20).select("rank", "items", "freq", "support")


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 category association rules by lift."""
    rules = mine_categories(clean_log(spark, data_dir)).rules
    return mining_ops.top_rules(rules, "lift", 20).select(
        "rank", "antecedent", "consequent", "support", "confidence", "lift"
    )


def brand_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between brands bought in the same session (brand case matters)."""
    baskets = basket_ops.build_baskets(clean_log(spark, data_dir), item="brand", event="purchase")
    return mining_ops.mine(baskets, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE).rules


def cart_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between product names added to the cart in the same session."""
    baskets = basket_ops.build_baskets(clean_log(spark, data_dir), item="product_name", event="cart")
    return mining_ops.mine(baskets, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE).rules


def session_interest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between product names touched by any event in the same session."""
    baskets = basket_ops.build_baskets(clean_log(spark, data_dir), item="product_name", event=None)
    return mining_ops.mine(baskets, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE).rules


def _level_counts(level: str, mined: mining_ops.Mined) -> DataFrame:
    is_strong = (F.col("lift") > 1.0) & (F.col("confidence") >= 0.4)
    flags = mined.itemsets.select(
        F.lit(1).alias("itemset"), F.lit(0).alias("rule"), F.lit(0).alias("strong")
    ).unionByName(
        mined.rules.select(F.lit(0).alias("itemset"), F.lit(1).alias("rule"), is_strong.cast("int").alias("strong"))
    )
    counts = flags.agg(
        F.coalesce(F.sum("itemset"), F.lit(0)).cast("bigint").alias("itemsets"),
        F.coalesce(F.sum("rule"), F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce(F.sum("strong"), F.lit(0)).cast("bigint").alias("strong_rules"),
    )
    return counts.select(
        F.lit(level).alias("level"),
        F.lit(mined.baskets).cast("bigint").alias("baskets"),
        "itemsets",
        "rules",
        "strong_rules",
    )


def mining_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, frequent itemsets, rules and strong rules at product and category level."""
    clean = clean_log(spark, data_dir)
    return _level_counts("product", mine_products(clean)).unionByName(
        _level_counts("category", mine_categories(clean))
    )


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    item: str = "product_name",
    event: str = "purchase",
    min_size: int = 2,
    min_support: float = PRODUCT_SUPPORT,
    min_confidence: float = PRODUCT_CONFIDENCE,
) -> DataFrame:
    """Association rules of any item column, event type, basket size and thresholds."""
    baskets = basket_ops.build_baskets(clean_log(spark, data_dir), item=item, event=event, min_size=min_size)
    return mining_ops.mine(baskets, min_support, min_confidence).rules


def raw_events_top_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the raw log to insight: clean, write the clean table, mine, top 20 rules by lift."""
    clean = clean_raw_events(spark, data_dir, out_dir=out_dir)
    rules = mine_products(clean).rules
    return mining_ops.top_rules(rules, "lift", 20).select(
        "rank", "antecedent", "consequent", "support", "confidence", "lift"
    )


# Equivalent DuckDB SQL: what each query above returns, stated as SQL over the same tables.

PRODUCT_BASKETS_SQL = baskets_sql("clean_event_log", "product_name", "purchase")

CATEGORY_BASKETS_SQL = baskets_sql("clean_event_log", "category", "purchase", ("product_name",))

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT CAST(len(items) AS INTEGER) AS basket_size, count(*) AS baskets
FROM ({PRODUCT_BASKETS_SQL}) GROUP BY 1"""

BASKET_SIZE_STATS_SQL = f"""
WITH sizes AS (SELECT len(items) AS s FROM ({PRODUCT_BASKETS_SQL})),
dist AS (SELECT s, count(*) AS c FROM sizes GROUP BY s),
cum AS (SELECT s, c, sum(c) OVER (ORDER BY s) AS at_most, sum(c) OVER () AS total FROM dist)
SELECT (SELECT count(*) FROM sizes) AS baskets,
       (SELECT CAST(min(s) AS INTEGER) FROM sizes) AS min_size,
       (SELECT CAST(max(s) AS INTEGER) FROM sizes) AS max_size,
       (SELECT avg(s) FROM sizes) AS mean_size,
       (SELECT CAST(min(s) AS INTEGER) FROM cum WHERE at_most * 2 >= total) AS median_size"""

PRODUCT_ITEMSETS_SQL = itemsets_sql(PRODUCT_BASKETS_SQL, PRODUCT_SUPPORT)

PRODUCT_RULES_SQL = rules_sql(PRODUCT_BASKETS_SQL, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE)

ITEMSET_SIZE_DISTRIBUTION_SQL = f"""
SELECT itemset_size, count(*) AS itemsets FROM ({PRODUCT_ITEMSETS_SQL}) GROUP BY itemset_size"""

TOP_PRODUCT_ITEMSETS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS ranking, rank, items, freq, support FROM (
    SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ' | ')) AS INTEGER) AS rank,
           items, freq, support
    FROM ({PRODUCT_ITEMSETS_SQL}) {'' if size is None else f'WHERE itemset_size = {size}'}
) WHERE rank <= {k}"""
    for name, size, k in [("all", None, 20), ("size1", 1, 15), ("size2", 2, 15), ("size3", 3, 10)]
)

_RULE_LABEL_SQL = ",\n           array_to_string(antecedent, ' + ') || '  →  ' || array_to_string(consequent, ' + ') AS rule_label"

TOP_RULES_BY_LIFT_SQL = top_rules_sql(
    mining_ctes_sql(PRODUCT_BASKETS_SQL, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE), "lift", 20, _RULE_LABEL_SQL
)

TOP_RULES_BY_CONFIDENCE_SQL = top_rules_sql(
    mining_ctes_sql(PRODUCT_BASKETS_SQL, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE), "confidence", 20, _RULE_LABEL_SQL
)

RULE_SUMMARY_SQL = f"""
SELECT count(*) AS rules,
       min(confidence) AS conf_min, max(confidence) AS conf_max, avg(confidence) AS conf_avg,
       min(lift) AS lift_min, max(lift) AS lift_max, avg(lift) AS lift_avg,
       min(support) AS supp_min, max(support) AS supp_max
FROM ({PRODUCT_RULES_SQL})"""

STRONG_RULES_SQL = f"SELECT * FROM ({PRODUCT_RULES_SQL}) WHERE lift > 1.0 AND confidence >= 0.4"

TOP_CATEGORY_ITEMSETS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ' | ')) AS INTEGER) AS rank,
           items, freq, support
    FROM ({itemsets_sql(CATEGORY_BASKETS_SQL, CATEGORY_SUPPORT)})
) WHERE rank <= 20"""

TOP_CATEGORY_RULES_SQL = top_rules_sql(
    mining_ctes_sql(CATEGORY_BASKETS_SQL, CATEGORY_SUPPORT, CATEGORY_CONFIDENCE), "lift", 20
)

BRAND_RULES_SQL = rules_sql(
    baskets_sql("clean_event_log", "brand", "purchase"), PRODUCT_SUPPORT, PRODUCT_CONFIDENCE
)

CART_RULES_SQL = rules_sql(
    baskets_sql("clean_event_log", "product_name", "cart"), PRODUCT_SUPPORT, PRODUCT_CONFIDENCE
)

SESSION_RULES_SQL = rules_sql(
    baskets_sql("clean_event_log", "product_name", None), PRODUCT_SUPPORT, PRODUCT_CONFIDENCE
)


def _level_counts_sql(level: str, baskets: str, support: float, confidence: float) -> str:
    return f"""
SELECT '{level}' AS level, baskets, itemsets, rules, strong_rules FROM (
    WITH {mining_ctes_sql(baskets, support, confidence)}
    SELECT (SELECT n FROM n) AS baskets,
           (SELECT count(*) FROM itemsets) AS itemsets,
           (SELECT count(*) FROM rules) AS rules,
           (SELECT count(*) FROM rules WHERE lift > 1.0 AND confidence >= 0.4) AS strong_rules
)"""


MINING_COUNTS_SQL = (
    _level_counts_sql("product", PRODUCT_BASKETS_SQL, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE)
    + "\nUNION ALL\n"
    + _level_counts_sql("category", CATEGORY_BASKETS_SQL, CATEGORY_SUPPORT, CATEGORY_CONFIDENCE)
)

RAW_TOP_RULES_SQL = top_rules_sql(
    mining_ctes_sql(
        baskets_sql(f"({CLEAN_FROM_RAW_SQL})", "product_name", "purchase"), PRODUCT_SUPPORT, PRODUCT_CONFIDENCE
    ),
    "lift",
    20,
)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent product itemsets without the redundant ones.

    A shorter report that loses nothing: the frequency of any frequent set is
    the highest among the closed sets that hold all its items.
    """
    return mining_ops.closed_itemsets(mine_products(clean_log(spark, data_dir)).itemsets)


CLOSED_ITEMSETS_SQL = f"""
WITH found AS ({PRODUCT_ITEMSETS_SQL})
SELECT * FROM found AS s
WHERE NOT EXISTS (SELECT 1 FROM found AS t WHERE t.freq = s.freq AND t.itemset_size > s.itemset_size AND list_has_all(t.items, s.items))"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every session with a cart or purchase, the products that usually go with what it holds.

    The rules are the product association rules of purchase baskets.
    """
    clean = clean_log(spark, data_dir)
    mined = mine_products(clean)
    return recommend_ops.recommend(filter_events(clean, include=["cart", "purchase"]), mined.rules, mined.itemsets)


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH rules AS ({PRODUCT_RULES_SQL}),
sessions AS (
    SELECT user_session, list(DISTINCT product_name) AS items FROM clean_event_log
    WHERE event_type IN ('cart', 'purchase') AND user_session IS NOT NULL AND product_name IS NOT NULL
    GROUP BY user_session
),
best AS (
    SELECT user_session, consequent[1] AS product_name, max(confidence) AS confidence
    FROM sessions JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent[1])
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_session ORDER BY confidence DESC, product_name) AS INTEGER) AS rank FROM best"""


def basket_options_comparison(
    spark: SparkSession,
    data_dir: str,
    items: tuple[str, ...] = ("product_name", "brand", "category"),
    events: tuple[str, ...] = ("purchase", "cart", "all"),
    min_size: int = 2,
    min_support: float = PRODUCT_SUPPORT,
    min_confidence: float = PRODUCT_CONFIDENCE,
    out_dir: str | None = None,
) -> DataFrame:
    """Baskets, itemsets, rules and highest lift for each choice of item column and event type ('all': every event).

    Shows which baskets give useful rules. One scan builds the baskets of all
    choices, which are then mined together. Their itemsets and rules are written
    under `out_dir`, which must not exist yet, in a folder per choice.
    """
    out = out_dir or run_folder(spark, "basket_options")
    item = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in items]))
    event = F.explode(F.array(*[F.lit(e) if e == "all" else F.when(F.col("event_type") == e, e) for e in events])).alias("event")
    rows = clean_log(spark, data_dir).select("user_session", "event_type", item.alias("choice")).select("user_session", "choice.*", event)
    by = ["item", "event"]
    mined = mining_ops.mine_groups(basket_ops.build_baskets(rows, item="value", event=None, min_size=min_size, by=by), by, min_support, min_confidence)
    mined.itemsets.write.partitionBy(*by).parquet(f"{out}/itemsets")
    mined.rules.write.partitionBy(*by).parquet(f"{out}/rules")
    choices = spark.createDataFrame([(i, e) for i in items for e in events], "item string, event string")
    counts = [
        mined.baskets,
        mined.itemsets.groupBy(*by).agg(F.count(F.lit(1)).alias("itemsets")),
        mined.rules.groupBy(*by).agg(F.count(F.lit(1)).alias("rules"), F.max("lift").alias("max_lift")),
    ]
    table = reduce(lambda left, right: left.join(right, by, "left"), counts, choices)
    return table.fillna(0, ["baskets", "itemsets", "rules"]).select(*by, "baskets", "itemsets", "rules", "max_lift")


def _basket_option_sql(item: str, event: str) -> str:
    baskets = baskets_sql("clean_event_log", item, None if event == "all" else event)
    return f"""
SELECT '{item}' AS item, '{event}' AS event, * FROM (
    WITH {mining_ctes_sql(baskets, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE)}
    SELECT (SELECT n FROM n) AS baskets, (SELECT count(*) FROM itemsets) AS itemsets,
           (SELECT count(*) FROM rules) AS rules, (SELECT max(lift) FROM rules) AS max_lift
)"""


BASKET_OPTIONS_SQL = "\nUNION ALL\n".join(
    _basket_option_sql(item, event) for item in ("product_name", "brand", "category") for event in ("purchase", "cart", "all")
)


def monthly_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product association rules mined separately for each month of each year.

    Each month's purchase baskets are mined on their own (support 0.01,
    confidence 0.3, N = that month's baskets), so a rule that holds in every
    month can be told from one carried by a single month. Rows with an unknown
    year or month are left out. All months are mined together.
    """
    months = ["year", "month"]
    baskets = basket_ops.build_baskets(clean_log(spark, data_dir), item="product_name", event="purchase", by=months)
    return mining_ops.mine_groups(baskets, months, PRODUCT_SUPPORT, PRODUCT_CONFIDENCE).rules


def monthly_product_rules_sql(year: int) -> str:
    """The monthly rules of one year."""
    return "\nUNION ALL\n".join(
        f"SELECT {year} AS year, {month} AS month, * FROM ("
        + rules_sql(
            baskets_sql(f"(SELECT * FROM clean_event_log WHERE year = {year} AND month = {month})", "product_name", "purchase"),
            PRODUCT_SUPPORT,
            PRODUCT_CONFIDENCE,
        )
        + ")"
        for month in range(1, 13)
    )


MONTHLY_PRODUCT_RULES_SQL = monthly_product_rules_sql(2025)


def rule_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product rule found in any month: the months it holds in and how its lift varies.

    One row per (antecedent, consequent): months (sorted, as 2025-09), month_count, and the
    minimum, maximum and mean lift and mean confidence over those months. A
    rule holding in every month with a steady lift is a lasting association.
    """
    monthly = monthly_product_rules(spark, data_dir)
    return monthly.groupBy("antecedent", "consequent").agg(
        F.sort_array(F.collect_list(F.format_string("%04d-%02d", "year", "month"))).alias("months"),
        F.count(F.lit(1)).cast("bigint").alias("month_count"),
        F.min("lift").alias("lift_min"),
        F.max("lift").alias("lift_max"),
        F.avg("lift").alias("lift_avg"),
        F.avg("confidence").alias("confidence_avg"),
    )


RULE_STABILITY_SQL = f"""
SELECT antecedent, consequent, list_sort(list(printf('%04d-%02d', year, month))) AS months, count(*) AS month_count,
       min(lift) AS lift_min, max(lift) AS lift_max, avg(lift) AS lift_avg, avg(confidence) AS confidence_avg
FROM ({MONTHLY_PRODUCT_RULES_SQL})
GROUP BY antecedent, consequent"""
