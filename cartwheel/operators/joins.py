"""Joins against small aggregate tables.

A per-group statistics table (one row per category, say) is usually tiny, and
broadcasting it lets the large side join without a shuffle, which also keeps
a hot group from landing in one reducer. It is only broadcast after its row
count has been checked against a bound; beyond the bound the ordinary
shuffle join (with AQE's skew handling) takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from cartwheel.sources.workspace import materialize

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`small` materialized and marked for broadcast when it has at most max_rows rows."""
    small = materialize(small)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


#: A table of 64 bits each tells which hashes are known: 67 million bits, however many hashes there are.
_WORDS = 1 << 20


def mark_known(df: DataFrame, hashes: DataFrame, column: str, mark: str) -> DataFrame:
    """`df` with `mark`: true where its hash in `column` is among `hashes` (a column of that name), and rarely elsewhere.

    Every task gets a bit table of fixed size, so that the rows of `df` are not
    shuffled. A fuller table marks more other rows and misses none.
    """
    word, bit = F.pmod(column, F.lit(_WORDS)), F.shiftrightunsigned(column, 58).cast("int")
    table = hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = df.withColumn("_word", word).join(F.broadcast(table), "_word", "left")
    return found.withColumn(mark, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")
