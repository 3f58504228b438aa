"""Numbering rows in a global order, at a size where a range shuffle has many differently cut partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from qaflow.operators.dedup import newest_first_order, with_position


def test_a_million_wide_rows_are_numbered_without_gaps(spark):
    rows = spark.range(1_000_000).select(
        F.when(F.col("id") % 97 != 0, F.pmod(F.xxhash64("id"), F.lit(50_000))).alias("creation_date"),
        F.col("id").alias("question_id"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("body"))
    got = with_position(rows.repartition(16), newest_first_order())
    found = got.agg(F.count("*").alias("n"), F.count_distinct("position").alias("places"),
                    F.min("position").alias("low"), F.max("position").alias("high")).first()
    assert tuple(found) == (1_000_000, 1_000_000, 1, 1_000_000)


def test_positions_follow_the_order(spark):
    rows = spark.createDataFrame([(5, 1), (None, 2), (9, 4), (9, 3), (5, None)], "creation_date long, question_id long")
    got = [(r.creation_date, r.question_id) for r in with_position(rows, newest_first_order()).orderBy("position").collect()]
    assert got == [(9, 3), (9, 4), (5, 1), (5, None), (None, 2)]
