r"""DuckDB SQL fragments shared by the equivalent SQL of the plans.

Each plan module states, as a top-level constant next to the query's code,
SQL that computes the same result as the query over the same tables
(registered as views named shop_events, clean_event_log, price_predictions,
purchase_scores). The test suite runs that SQL in DuckDB and compares it with
the Spark result. These fragments keep the shared rules (the content hash,
the parsing of raw text, brute-force itemset counting) written once.
"""

from __future__ import annotations

RAW_COLUMNS_SQL = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
)

# True when none of the nine raw columns is null.
RAW_COMPLETE_SQL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in RAW_COLUMNS_SQL.split(","))


def unit_hash_sql(purpose: str, columns: list[str], seed: int = 42) -> str:
    """u in [0, 1): first 8 hex digits of md5('<seed>:<purpose>:' + columns joined by '|')."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in columns)
    text = f"'{seed}:{purpose}:' || concat_ws('|', {parts})"
    return f"(('0x' || substr(md5({text}), 1, 8))::UBIGINT / 4294967296.0)"


RAW_THINNING_HASH_SQL = unit_hash_sql("downsample", [c.strip() for c in RAW_COLUMNS_SQL.split(",")])

# Non-null types other than exactly 'view' stay; views stay when their hash is below 0.2.
RAW_KEEP_SQL = f"(event_type IS NOT NULL AND (event_type <> 'view' OR {RAW_THINNING_HASH_SQL} < 0.2))"

EVENT_TIME_SQL = r"""CASE
    WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
        THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
END"""

PRICE_SQL = r"""CASE
    WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(price AS DOUBLE)
    WHEN price = 'NaN' THEN CAST('NaN' AS DOUBLE)
END"""


def clean_select_sql(source: str) -> str:
    """The 12 clean columns derived from raw rows of `source`."""
    return f"""
SELECT event_type, product_id, brand,
       {PRICE_SQL} AS price,
       user_id, user_session,
       string_split(trim(lower(category_code), ' '), '.')[2] AS product_name,
       string_split(trim(lower(category_code), ' '), '.')[1] AS category,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year
FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM {source})"""


# Clean table of shop_events: distinct complete rows, views thinned, then parsed.
CLEAN_FROM_RAW_SQL = clean_select_sql(
    f"(SELECT DISTINCT * FROM shop_events WHERE {RAW_COMPLETE_SQL}) AS d WHERE {RAW_KEEP_SQL}"
)


def baskets_sql(source: str, item: str, event: str | None, also_required: tuple[str, ...] = ()) -> str:
    """user_session, items: sorted distinct items per session, two or more."""
    conditions = ["user_session IS NOT NULL", f"{item} IS NOT NULL"]
    conditions += [f"{c} IS NOT NULL" for c in also_required]
    if event is not None:
        conditions.insert(0, f"event_type = '{event}'")
    where = " AND ".join(conditions)
    return f"""
SELECT user_session, list_sort(list(DISTINCT {item})) AS items
FROM {source}
WHERE {where}
GROUP BY user_session
HAVING count(DISTINCT {item}) >= 2"""


def mining_ctes_sql(baskets: str, min_support: float, min_confidence: float) -> str:
    """CTEs baskets, n, itemsets (items, freq) and rules over the given basket query.

    Brute force: each basket keeps only its frequent single items (every item
    of a frequent set is itself frequent), then every non-empty subset of what
    remains is counted.
    """
    return f"""
baskets AS ({baskets}),
n AS (SELECT count(*) AS n FROM baskets),
min_count AS (SELECT ceil(CAST({min_support!r} AS DOUBLE) * n) AS c FROM n),
item_counts AS (
    SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item
),
frequent_items AS (SELECT item FROM item_counts WHERE freq >= (SELECT c FROM min_count)),
pruned AS (
    SELECT user_session, list_sort(list(item)) AS items
    FROM (SELECT user_session, unnest(items) AS item FROM baskets) JOIN frequent_items USING (item)
    GROUP BY user_session
),
masks AS (SELECT items, unnest(generate_series(1, (CAST(1 AS BIGINT) << len(items)) - 1)) AS m FROM pruned),
subsets AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items FROM masks),
itemsets AS (
    SELECT items, count(*) AS freq FROM subsets GROUP BY items HAVING count(*) >= (SELECT c FROM min_count)
),
candidates AS (SELECT items AS whole, freq AS freq_union, unnest(items) AS b FROM itemsets WHERE len(items) >= 2),
rules AS (
    SELECT list_filter(c.whole, lambda x: x <> c.b) AS antecedent,
           [c.b] AS consequent,
           CAST(c.freq_union AS DOUBLE) / (SELECT n FROM n) AS support,
           CAST(c.freq_union AS DOUBLE) / a.freq AS confidence,
           (CAST(c.freq_union AS DOUBLE) * (SELECT n FROM n)) / (CAST(a.freq AS DOUBLE) * s.freq) AS lift
    FROM candidates c
    JOIN itemsets a ON a.items = list_filter(c.whole, lambda x: x <> c.b)
    JOIN itemsets s ON s.items = [c.b]
    WHERE CAST(c.freq_union AS DOUBLE) / a.freq >= CAST({min_confidence!r} AS DOUBLE)
)"""


RULE_COLUMNS_SQL = "antecedent, consequent, support, confidence, lift"


def rules_sql(baskets: str, min_support: float, min_confidence: float) -> str:
    """All rules of the baskets: antecedent, consequent, support, confidence, lift."""
    return f"WITH {mining_ctes_sql(baskets, min_support, min_confidence)}\nSELECT {RULE_COLUMNS_SQL} FROM rules"


def itemsets_sql(baskets: str, min_support: float) -> str:
    """All frequent itemsets: items, freq, itemset_size, support."""
    return f"""WITH {mining_ctes_sql(baskets, min_support, 1.0)}
SELECT items, freq, CAST(len(items) AS INTEGER) AS itemset_size, CAST(freq AS DOUBLE) / (SELECT n FROM n) AS support
FROM itemsets"""


def top_rules_sql(rules_cte_sql: str, metric: str, k: int, extra: str = "") -> str:
    """Rank rules by metric, then antecedent and consequent text; keep ranks 1..k."""
    return f"""WITH {rules_cte_sql}
SELECT * FROM (
    SELECT CAST(row_number() OVER (
               ORDER BY {metric} DESC, array_to_string(antecedent, ' + '), array_to_string(consequent, ' + ')
           ) AS INTEGER) AS rank,
           {RULE_COLUMNS_SQL}{extra}
    FROM rules
) WHERE rank <= {k}"""
