"""Analyses of the copies behind the dataset and of its columns.

* ``conflicting_copies``  - questions whose captured counts disagree
* ``snapshot_overlap``    - questions shared by each pair of files
* ``dataset_profile``     - present and distinct values of every column
* ``approx_distinct``     - HyperLogLog estimate of distinct questions
* ``view_count_quantiles``- approximate percentiles of view counts
* ``askers``              - questions per asking user

All of them are grouped aggregates with map-side reduction.  The file overlap
never pairs copies of one question: each question is first reduced to the set
of files holding it, equal sets are counted, and pairs are formed per distinct
set, whose number the count of files bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qaflow.operators.dedup import with_position

# JSON reader options that accept Python-literal objects ({'a': 'x', ...}).
LITERAL_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                   "allowNonNumericNumbers": "true"}


def conflicting_copies(copies: DataFrame) -> DataFrame:
    """question_id with >= 2 copies that differ in score, answer_count or view_count."""
    keyed = copies.where(F.col("question_id").isNotNull())
    counts = F.struct("score", "answer_count", "view_count")   # a struct is never null: nulls compare equal
    agg = keyed.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(counts).alias("_variants"),
        F.count_distinct("score").alias("distinct_scores"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.min_by("score", F.struct("file_no", "record_no")).alias("kept_score"),
        F.max("view_count").alias("max_view_count"))
    return (agg.where((F.col("copies") >= 2) & (F.col("_variants") >= 2))
            .select("question_id", F.col("copies").cast("bigint"), F.col("distinct_scores").cast("bigint"),
                    "min_score", "max_score", "kept_score", "max_view_count"))


def snapshot_overlap(copies: DataFrame, manifest: DataFrame) -> DataFrame:
    """path_a, path_b (a before b in file order), shared ids, ids only in a."""
    ids = copies.where(F.col("question_id").isNotNull()).select("file_no", "question_id").distinct()
    per_file = ids.groupBy("file_no").agg(F.count(F.lit(1)).alias("n_ids"))
    # A question's file set holds at most one entry per matched file.
    sets = ids.groupBy("question_id").agg(F.array_sort(F.collect_set("file_no")).alias("files"))
    set_counts = sets.groupBy("files").agg(F.count(F.lit(1)).alias("n")).where(F.size("files") >= 2)
    indexed = set_counts.select("n", "files", F.posexplode("files").alias("i", "file_a"))
    pairs = (indexed.select("n", "file_a", F.explode(F.slice("files", F.col("i") + 2, F.size("files")))
                            .alias("file_b"))
             .groupBy("file_a", "file_b").agg(F.sum("n").alias("shared")))
    paths = manifest.select("file_no", "path")
    return (pairs.join(per_file.withColumnRenamed("file_no", "file_a"), "file_a")
            .join(paths.select(F.col("file_no").alias("file_a"), F.col("path").alias("path_a")), "file_a")
            .join(paths.select(F.col("file_no").alias("file_b"), F.col("path").alias("path_b")), "file_b")
            .select("path_a", "path_b", F.col("shared").cast("bigint"),
                    (F.col("n_ids") - F.col("shared")).cast("bigint").alias("only_a")))


def dataset_profile(rows: DataFrame, columns: dict[str, str], types: DataFrame) -> DataFrame:
    """column_name, non_null, distinct_values, type for every union column.

    ``columns`` maps each union column name to the row column holding its cell
    text; ``types`` is the ``infer_types`` result.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(col).cast("string").alias("v"))
                        for name, col in columns.items()])
    long = rows.select(F.explode(entries).alias("e")).select("e.column_name", "e.v")
    stats = long.groupBy("column_name").agg(F.count("v").cast("bigint").alias("non_null"),
                                            F.count_distinct("v").cast("bigint").alias("distinct_values"))
    return (stats.join(types.select("column_name", "type"), "column_name", "left")
            .select("column_name", "non_null", "distinct_values", F.coalesce("type", F.lit("string")).alias("type")))


def approx_distinct(ids: DataFrame, rsd: float = 0.005) -> DataFrame:
    """copies (non-null ids) and a HyperLogLog++ estimate of distinct ids (relative s.d. ``rsd``)."""
    keyed = ids.where(F.col("question_id").isNotNull())
    return keyed.agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                     F.approx_count_distinct("question_id", rsd).cast("double").alias("distinct_questions"))


def view_count_quantiles(rows: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """p, view_count: Greenwald-Khanna percentiles with rank error at most 1/accuracy."""
    probs = list(probabilities)
    est = rows.where(F.col("view_count").isNotNull()).agg(
        F.percentile_approx("view_count", probs, accuracy).alias("q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("view_count"))
    return (est.select(F.explode(zipped).alias("z"))
            .select(F.col("z.p").cast("double").alias("p"), F.col("z.view_count").cast("bigint").alias("view_count")))


def owner_user_id(owner: Column) -> Column:
    """user_id of an owner object in Python-literal or JSON spelling; null when absent or unreadable."""
    # Python's words for missing and truth values, where a value stands; only the id is read, so
    # the same words inside a name do no harm.
    text = owner
    for word, spelled in [("None", "null"), ("True", "true"), ("False", "false")]:
        text = F.regexp_replace(text, rf"([:,\[]\s*){word}(?=\s*[,}}\]])", f"$1{spelled}")
    return F.from_json(text, "user_id bigint", LITERAL_OPTIONS).getField("user_id")


def askers(rows: DataFrame, owner_col: str) -> DataFrame:
    """user_id, questions, total_score, rank (questions desc, then user_id)."""
    owned = rows.select(owner_user_id(F.col(owner_col)).alias("user_id"), "score").where(F.col("user_id").isNotNull())
    per_user = owned.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("questions"),
                                            F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"))
    return with_position(per_user, [F.col("questions").desc(), F.col("user_id").asc()], "rank")
