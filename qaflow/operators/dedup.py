"""Keeping one copy per key, and numbering rows in a global order.

``first_copies`` is an aggregate, not a window: Spark computes a partial
minimum per key inside every map task before the shuffle, so a key that holds
a large share of all copies (a pinned question captured again and again)
sends at most one row per map task to its reducer.

``with_position`` numbers rows 1..n in a total order without moving all rows
into one task: a range shuffle sorts the rows, each partition is counted, and
the (tiny) per-partition offsets are broadcast back.  The sorted rows are
checkpointed first, so that the rows and the counts come from the same split:
planned twice, a range shuffle may cut its ranges differently each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaflow.session import shared_dir

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def first_copies(copies: DataFrame, key: str, order: list[str], payload: list[str],
                 count_as: str | None = None) -> DataFrame:
    """For each ``key`` value (nulls form one key) the whole copy that is least by ``order``.

    ``order`` must identify a copy uniquely, so the winner is deterministic.
    """
    best = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = copies.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col("_w").getField(c).alias(c) for c in order + payload]
    if count_as:
        cols.append(F.col(count_as).cast("bigint"))
    return out.select(*cols)


def newest_first_order(date_col: str = "creation_date", key: str = "question_id") -> list[Column]:
    """creation date descending with missing dates last, then the key ascending (null key last)."""
    return [F.col(date_col).desc_nulls_last(), F.col(key).asc_nulls_last()]


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (which must be a total order)."""
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    shared_dir(df.sparkSession)  # checkpoints need the shared folder to be set
    ordered = ordered.checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PART_BITS)
    # One row per shuffle partition: bounded by spark.sql.shuffle.partitions.
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))
