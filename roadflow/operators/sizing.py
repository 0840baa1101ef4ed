"""Size-checked broadcast joins.

A join side is broadcast only after counting it: dimension-like inputs
(stations, per-station aggregates, per-batch watermarks, request candidates)
are small at any scale, but their size is still checked before every copy of
them is shipped to every task.  Above the bound the join is left to Spark,
which shuffles both sides (and splits skewed partitions adaptively).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may have (a few tens of bytes each).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count runs one job over ``df``; use it on sides that are cheap to
    compute (small scans) or persisted.  Tasks send one number each.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df
