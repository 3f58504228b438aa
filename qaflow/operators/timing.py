"""When questions are asked: per day, per weekday and hour, and a procrastination index.

Calendars are built as small generated ranges (days of the dataset's span,
the 168 cells of a week) and left-joined to grouped counts, so empty days and
cells appear with 0 without any cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaflow.functions.time import utc_date, utc_hour

# Working-week hours for the procrastination index: Monday to Friday, 09:00-17:59 UTC.
WORK_DAYS = (1, 2, 3, 4, 5)
WORK_HOURS = range(9, 18)


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("creation_date").isNotNull()).select(
        "*", utc_date(F.col("creation_date")).alias("_day"), utc_hour(F.col("creation_date")).alias("_hour"))


def daily_counts(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """created_day, questions, running_total for every UTC day from the first to the last."""
    per_day = (_dated(rows).groupBy(F.col("_day").alias("created_day"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("questions")))
    span = per_day.agg(F.min("created_day").alias("lo"), F.max("created_day").alias("hi")).first()
    if span.lo is None:
        return per_day.withColumn("running_total", F.col("questions"))
    n_days = (span.hi - span.lo).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(span.lo), F.col("id").cast("int")).alias("created_day"))
    filled = (days.join(per_day, "created_day", "left")
              .withColumn("questions", F.coalesce("questions", F.lit(0)).cast("bigint")))
    # One row per calendar day of the span: the running sum is over days, not questions.
    running = F.sum("questions").over(Window.orderBy("created_day")
                                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.withColumn("running_total", running.cast("bigint"))


def weekday_hour_counts(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """All 168 (weekday 1=Monday..7, hour 0..23) cells with questions and their share."""
    dated = _dated(rows)
    counts = (dated.groupBy((F.weekday("_day") + 1).cast("int").alias("weekday"),
                            F.col("_hour").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("questions")))
    total = dated.count()
    cells = spark.range(7 * 24).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                       (F.col("id") % 24).cast("int").alias("hour_of_day"))
    filled = (cells.join(counts, ["weekday", "hour_of_day"], "left")
              .withColumn("questions", F.coalesce("questions", F.lit(0)).cast("bigint")))
    share = F.col("questions") / F.lit(total) if total else F.lit(None).cast("double")
    return filled.select("weekday", "hour_of_day", "questions", share.alias("share"))


def procrastination_index(rows: DataFrame) -> DataFrame:
    """Per UTC month: how strongly questions crowd into working-week hours.

    work_hour_share is the share of the month's questions created Monday to
    Friday between 09:00 and 17:59 UTC; the index divides it by the share of
    the week those hours make up (45 of 168), so 1.0 means no preference and
    values above 1 mean people ask while they are supposed to be working.
    """
    dated = _dated(rows)
    in_work = (F.weekday("_day") + 1).isin(list(WORK_DAYS)) & F.col("_hour").isin(list(WORK_HOURS))
    expected = len(WORK_DAYS) * len(WORK_HOURS) / 168.0
    per_month = dated.groupBy(F.trunc(F.col("_day"), "month").alias("created_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        F.count(F.when(in_work, 1)).cast("bigint").alias("work_hour_questions"))
    share = F.col("work_hour_questions") / F.col("questions")
    return per_month.select("created_month", "questions", "work_hour_questions", share.alias("work_hour_share"),
                            (share / F.lit(expected)).alias("index"))
