"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a "small" side is joined with a shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Cache ``df``, count it, and mark it for broadcast only when within ``max_rows``.

    Returns the (possibly hinted) frame and its row count, so callers can also
    use the count (for example to reject an empty file listing).
    """
    cached = df.cache()
    n = cached.count()
    return (F.broadcast(cached) if n <= max_rows else cached), n
