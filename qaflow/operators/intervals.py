"""Stretches of whole numbers that no interval covers.

The intervals are sorted by range partitioning.  A gap lies before an interval that starts beyond everything
earlier intervals reach, so each task needs only the furthest end so far: a running maximum within
its partition, and one number from all partitions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qaflow.session import shared_dir


def uncovered(intervals: DataFrame) -> DataFrame:
    """gap_start, gap_end and next_key: the longest stretches between the first and last covered number that no interval covers.

    ``intervals`` has ``key``, ``first`` and ``last`` (both included).  ``next_key`` is the least key among the intervals that begin right after
    the gap.  Empty intervals and those with a null end cover nothing.
    """
    shared_dir(intervals.sparkSession)  # checkpoints need the shared folder to be set
    # Written before it is read twice: planned anew, a range shuffle may cut its ranges elsewhere.
    placed = (intervals.where("first <= last").repartitionByRange("first", "key").sortWithinPartitions("first", "key")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    ends = placed.groupBy("part").agg(F.max("last").alias("reach"))
    # One row per shuffle partition.
    earlier = ends.select("part", F.max("reach").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = Window.partitionBy("part").orderBy("first", "key").rowsBetween(Window.unboundedPreceding, -1)
    reached = placed.join(F.broadcast(earlier), "part").withColumn("covered", F.greatest("before", F.max("last").over(within)))
    return reached.where(F.col("first") > F.col("covered") + 1).select(
        (F.col("covered") + 1).alias("gap_start"), (F.col("first") - 1).alias("gap_end"), F.col("key").alias("next_key"))
