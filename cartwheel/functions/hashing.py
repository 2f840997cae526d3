"""Repeatable pseudo-random numbers derived from row content.

Spark's `sample` and `randomSplit` depend on partitioning and row order, so the
same seed picks different rows after a shuffle. Hashing the row's own text
instead gives a number that is the same wherever and whenever the row is seen:
identical rows always share a fate, and results do not change with cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the first 8 hex digits of the digest are read as an unsigned 32-bit integer.
_TWO_POW_32 = 4294967296.0


def hash_text(*parts: Column, seed: int = 42, purpose: str) -> Column:
    """'<seed>:<purpose>:' followed by the parts joined by '|', null read as empty text."""
    joined = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.concat(F.lit(f"{seed}:{purpose}:"), joined)


def unit_hash(*parts: Column, seed: int = 42, purpose: str) -> Column:
    """A number u in [0, 1) from the MD5 digest of the row's text.

    u = first 8 hex digits of md5(hash_text(...)) as an integer, divided by 2^32.
    Use a distinct `purpose` per decision (down-sampling, splitting, chart
    samples) so the decisions are independent of each other.
    """
    digest = F.md5(hash_text(*parts, seed=seed, purpose=purpose))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)
