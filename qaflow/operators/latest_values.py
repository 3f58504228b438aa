"""The newest known value of every question field, merged from captures that arrive in any order.

A capture often lacks fields: a run may fetch no bodies, a file may hold fewer columns.  So each
field keeps its own capture time, and the newest value that is not null stays.  A value travels with its
rank, and merging takes the least rank per question and field.  A minimum does not depend on
order or repetition, so neither does the table: late captures replace nothing newer, and applying one
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["title", "body", "tags", "creation_date", "score", "answer_count", "view_count", "favorite_count"]

_NEVER = 2 ** 62        # ranks copies without a capture time last


def rank(captured_at: Column, *place: Column) -> Column:
    """Latest capture first; captures of the same time by ``place``."""
    late = F.coalesce(-F.unix_micros(captured_at), F.lit(_NEVER))
    return F.struct(late.alias("late"), *[p.alias(f"place{i}") for i, p in enumerate(place)])


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("question_id").agg(*[F.min(c).alias(c) for c in FIELDS], F.min("first_seen").alias("first_seen"),
                                           F.max("last_seen").alias("last_seen"))


def ranked_values(copies: DataFrame) -> DataFrame:
    """One row per question of ``copies`` (question_id, the fields, captured_at, rank): each field's best value with its rank.

    Copies without a question_id are left out.  A question captured by many copies is reduced in every task before it is sent.
    """
    fields = [F.when(F.col(c).isNotNull(), F.struct("rank", F.col(c).alias("value"))).alias(c) for c in FIELDS]
    return _merged(copies.where("question_id IS NOT NULL").select(
        "question_id", *fields, F.col("captured_at").alias("first_seen"), F.col("captured_at").alias("last_seen")))


def merge_values(ranked: DataFrame) -> DataFrame:
    """One row per question of several ``ranked_values`` results."""
    return _merged(ranked)


def current_values(ranked: DataFrame) -> DataFrame:
    """The values alone."""
    return merge_values(ranked).select("question_id", *[F.col(c).getField("value").alias(c) for c in FIELDS], "first_seen", "last_seen")
