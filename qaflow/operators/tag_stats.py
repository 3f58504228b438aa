"""Tag analytics over the question dataset.

Every job starts from ``question_tags``: one row per question and distinct tag,
made by a narrow explode of the parsed tag list.  Counts are grouped
aggregates (partial per map task, so a very common tag costs one row per task
in the shuffle).  Rankings over all tags use ``with_position``, which sorts by
range partitions instead of one global window.  Co-occurring pairs are formed
inside one question's own tag list, whose length the site bounds, and are
counted with the same partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qaflow.functions.tags import distinct_tags
from qaflow.functions.time import utc_date
from qaflow.operators.dedup import with_position


def question_tags(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """question_id, tag (+ ``extra`` columns): each tag once per dataset row."""
    keep = [F.col(c) for c in (extra or [])]
    return (rows.select("question_id", *keep, F.explode(distinct_tags(F.col("tags"))).alias("tag")))


def tag_counts(rows: DataFrame) -> DataFrame:
    """tag, questions, share of dataset rows, rank (questions desc, then tag by bytes)."""
    total = F.lit(rows.count())   # one number: the dataset's row count
    counts = question_tags(rows).groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("questions"))
    ranked = with_position(counts, [F.col("questions").desc(), F.col("tag").asc()], "rank")
    return ranked.select("tag", "questions", (F.col("questions") / total).alias("share"), "rank")


def month_of(epoch_seconds) -> F.Column:
    """First day of the UTC calendar month of an epoch-second value."""
    return F.trunc(utc_date(epoch_seconds), "month")


def monthly_tag_counts(rows: DataFrame) -> DataFrame:
    """tag, created_month, questions for months in which the tag has questions."""
    dated = rows.where(F.col("creation_date").isNotNull())
    tagged = question_tags(dated, ["creation_date"]).withColumn("created_month", month_of(F.col("creation_date")))
    return tagged.groupBy("tag", "created_month").agg(F.count(F.lit(1)).cast("bigint").alias("questions"))


def tag_trends_monthly(rows: DataFrame) -> DataFrame:
    """Every month from each tag's first month to the dataset's last month, empty months as 0,
    with the previous month's count and the change."""
    monthly = monthly_tag_counts(rows)
    last = rows.where(F.col("creation_date").isNotNull()).agg(
        F.max(month_of(F.col("creation_date"))).alias("m")).first().m   # one value
    if last is None:
        return monthly.select("tag", "created_month", "questions",
                              F.lit(None).cast("bigint").alias("prev_questions"),
                              F.lit(None).cast("bigint").alias("change"))
    spans = monthly.groupBy("tag").agg(F.min("created_month").alias("first_month"))
    months = spans.select("tag", F.explode(F.sequence(F.col("first_month"), F.lit(last),
                                                      F.expr("interval 1 month"))).alias("created_month"))
    filled = (months.join(monthly, ["tag", "created_month"], "left")
              .withColumn("questions", F.coalesce("questions", F.lit(0)).cast("bigint")))
    # Partitioned by tag: a tag holds one row per month of the dataset's span.
    prev = F.lag("questions").over(Window.partitionBy("tag").orderBy("created_month"))
    return (filled.withColumn("prev_questions", prev.cast("bigint"))
            .withColumn("change", (F.col("questions") - F.col("prev_questions")).cast("bigint"))
            .select("tag", "created_month", "questions", "prev_questions", "change"))


def week_of(epoch_seconds) -> F.Column:
    """The Monday of the UTC week of an epoch-second value."""
    day = F.floor(epoch_seconds / 86_400)       # day 0 was a Thursday
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def tag_trends_weekly(rows: DataFrame) -> DataFrame:
    """Every week from each tag's first week to the dataset's last week, empty weeks as 0,
    with the previous week's count and the change."""
    dated = rows.where(F.col("creation_date").isNotNull()).withColumn("week_start", week_of(F.col("creation_date")))
    weekly = question_tags(dated, ["week_start"]).groupBy("tag", "week_start").agg(F.count(F.lit(1)).alias("questions"))
    last = dated.agg(F.max("week_start").alias("last_week"))
    weeks = weekly.groupBy("tag").agg(F.min("week_start").alias("first_week")).join(F.broadcast(last)).select(     # one row
        "tag", F.explode(F.sequence("first_week", "last_week", F.expr("interval 7 days"))).alias("week_start"))
    filled = weeks.join(weekly, ["tag", "week_start"], "left").withColumn("questions", F.coalesce("questions", F.lit(0)))
    # Partitioned by tag: a tag holds one row per week of the dataset's span.
    prev = F.lag("questions").over(Window.partitionBy("tag").orderBy("week_start"))
    return filled.withColumn("prev_questions", prev).withColumn("change", F.col("questions") - F.col("prev_questions"))


def top_tags_per_month(rows: DataFrame, k: int = 10) -> DataFrame:
    """created_month, rank, tag, questions for the k most used tags of each month.

    The filter on the row number lets Spark keep only k rows per month in every
    task before the shuffle (a partial window group limit).
    """
    monthly = monthly_tag_counts(rows)
    rank = F.row_number().over(Window.partitionBy("created_month")
                               .orderBy(F.col("questions").desc(), F.col("tag").asc()))
    return (monthly.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("created_month", "rank", "tag", "questions"))


def tag_pairs(rows: DataFrame) -> DataFrame:
    """tag_a, tag_b (tag_a < tag_b by bytes), questions carrying both."""
    lists = rows.select(F.array_sort(distinct_tags(F.col("tags"))).alias("t")).where(F.size("t") >= 2)
    indexed = lists.select("t", F.posexplode("t").alias("i", "tag_a"))
    pairs = indexed.select("tag_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).cast("bigint").alias("questions"))


def tag_cooccurrence(rows: DataFrame) -> DataFrame:
    """Pairs with questions and lift = questions * rows / (count_a * count_b)."""
    total = rows.count()   # one number: the dataset's row count
    counts = question_tags(rows).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = tag_pairs(rows)
    a = counts.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = counts.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    lift = F.col("questions") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))
    return pairs.join(a, "tag_a").join(b, "tag_b").select("tag_a", "tag_b", "questions", lift.alias("lift"))


def score_view_stats(rows: DataFrame) -> DataFrame:
    """tag, questions, avg_score, avg_views, answered_share (among rows with an answer count)."""
    tagged = question_tags(rows, ["score", "view_count", "answer_count"])
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        F.avg("score").alias("avg_score"),
        F.avg("view_count").alias("avg_views"),
        F.avg((F.col("answer_count") > 0).cast("double")).alias("answered_share"))


def unanswered_share(rows: DataFrame) -> DataFrame:
    """tag, questions, unanswered, share, rank (share desc, questions desc, tag by bytes)."""
    counted = rows.where(F.col("answer_count").isNotNull())
    per_tag = question_tags(counted, ["answer_count"]).groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        F.count(F.when(F.col("answer_count") == 0, 1)).cast("bigint").alias("unanswered"))
    per_tag = per_tag.withColumn("share", F.col("unanswered") / F.col("questions"))
    ranked = with_position(per_tag, [F.col("share").desc(), F.col("questions").desc(), F.col("tag").asc()], "rank")
    return ranked.select("tag", "questions", "unanswered", "share", "rank")


def approx_top_tags(rows: DataFrame, support: float = 0.0075) -> DataFrame:
    """Tags carried by more than ``support`` of the rows, with their counts.

    Counts come from a grouped aggregate reduced in every map task, so the
    figures are exact (well inside any error bound) and the cost is one shuffle
    of at most one row per tag and task.  The threshold sits between the
    listing floor and the must-list level of a heavy-hitters report.
    """
    total = rows.count()
    counts = question_tags(rows).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") > F.lit(support * total))
            .select("tag", F.col("n").cast("double").alias("est_count")))
