"""Scalar column expressions used by the cleaning, mining and report operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as the tracker writes it: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The two timestamp layouts the tracker emits.
_SPACED_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
_ISO_ZULU = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

RULE_ARROW = "  →  "  # two spaces, the arrow U+2192, two spaces
RULE_ITEM_SEPARATOR = " + "
ITEMSET_SEPARATOR = " | "


def parse_price(text: Column) -> Column:
    """Price text to double: a decimal number, 'NaN' as NaN, anything else null.

    Thousands separators, 'n/a', empty text and other junk give null instead of
    failing the job (Spark's ANSI cast would raise).
    """
    return (
        F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
        .when(text == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_event_time(text: Column) -> Column:
    """Event time text to TIMESTAMP_NTZ (wall-clock UTC), null unless well formed.

    Accepts 'yyyy-MM-dd HH:mm:ss UTC' and 'yyyy-MM-ddTHH:mm:ssZ' with valid
    fields; impossible dates or times ('2025-09-31 25:61:00 UTC') give null. The
    result carries no time zone, so calendar parts do not depend on the
    session's time zone.
    """
    normalized = F.when(text.rlike(_SPACED_UTC), F.substring(text, 1, 19)).when(
        text.rlike(_ISO_ZULU), F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    )
    return normalized.try_cast("timestamp_ntz")


def normalize_text(text: Column) -> Column:
    """Lower-case and trim spaces at both ends; tabs and inner spaces stay."""
    return F.trim(F.lower(text))


def split_category(code: Column) -> tuple[Column, Column]:
    """(category, product_name): first and second '.'-separated segments of a normalized code.

    product_name is null when the code has no second segment; deeper segments
    are dropped.
    """
    parts = F.split(normalize_text(code), r"\.")
    return F.get(parts, 0), F.get(parts, 1)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour (0-23), day of week (1 = Sunday ... 7 = Saturday), month and year."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofweek(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


def format_items(items: Column, separator: str = ITEMSET_SEPARATOR) -> Column:
    """Sorted item list as one text, e.g. 'audio | smartphone'."""
    return F.concat_ws(separator, F.sort_array(items))


def rule_label(antecedent: Column, consequent: Column) -> Column:
    """Readable rule text: 'a + b  →  c'."""
    return F.concat(
        format_items(antecedent, RULE_ITEM_SEPARATOR),
        F.lit(RULE_ARROW),
        format_items(consequent, RULE_ITEM_SEPARATOR),
    )


def residual(label: Column, prediction: Column) -> Column:
    """Actual minus predicted."""
    return label - prediction
