"""Joins of the large record tables with small per-partition tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-partition tables (positions, log ranges, progress) have one row per topic
# partition; beyond this many rows they are joined by shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    Joining on the topic partition alone would otherwise shuffle the large
    side by partition and put a hot partition into one task; a broadcast keeps
    the large side where it is.  The size is checked with a bounded count, and
    a larger table falls back to an ordinary shuffle join.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
