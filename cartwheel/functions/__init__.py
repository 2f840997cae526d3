"""Column expressions: parsing raw text, repeatable hashing, display labels."""

from cartwheel.functions.columns import (
    calendar_parts,
    format_items,
    normalize_text,
    parse_event_time,
    parse_price,
    residual,
    rule_label,
    split_category,
)
from cartwheel.functions.hashing import unit_hash

__all__ = [
    "calendar_parts",
    "format_items",
    "normalize_text",
    "parse_event_time",
    "parse_price",
    "residual",
    "rule_label",
    "split_category",
    "unit_hash",
]
