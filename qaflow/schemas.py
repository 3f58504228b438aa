"""Declared schemas of the landed tables and the documented question columns."""

from __future__ import annotations

from pyspark.sql import types as T

API_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SNAPSHOT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SNAPSHOT_RECORDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("creation_date", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("is_accepted", T.BooleanType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The nine documented columns of the question dataset, in documented order.
QUESTION_COLUMNS = [
    "question_id", "title", "body", "tags", "creation_date",
    "score", "answer_count", "view_count", "favorite_count",
]

# Documented columns held as whole numbers; the rest of the nine are text.
INTEGER_COLUMNS = ["question_id", "creation_date", "score", "answer_count", "view_count", "favorite_count"]

TEXT_COLUMNS = ["title", "body", "tags"]


def question_type(name: str) -> T.DataType:
    return T.LongType() if name in INTEGER_COLUMNS else T.StringType()
