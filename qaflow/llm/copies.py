"""Exact copies of texts, found through an extendible-hash index on shared files.

Copies meet by the hash of their text and are compared byte by byte, after each
task has reduced its own copies to one.  The index holds one entry per distinct
text.  Its directory starts with one bucket and doubles while a bucket is overfull;
a bucket is a range of hash values, and each range is written by the task that owns
it.  Different texts under one hash value form a chain in their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaflow.llm.text import read_documents, store

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_ENTRIES = 20_000


def normalised(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_col).alias("doc_id"), F.regexp_replace(text, WHITE_SPACE, " ").alias("text"))
    return rows.withColumn("key", F.xxhash64("text"))


def _slot(depth: int):
    """The first ``depth`` bits of the hash value: the place in a directory of 2 ** depth slots."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")


def directory(entries: DataFrame, capacity: int) -> tuple[int, list[tuple[int, int]]]:
    """The directory's depth and its (slot, bucket) pairs.

    Bucket numbers rise with the hash value.  The driver holds a few numbers for each
    ``capacity`` entries, not the entries.  A bucket that stays overfull at full depth keeps its chain.
    """
    most = max(0, (entries.count() // capacity).bit_length() + 2)
    sizes = [0] * (1 << most)
    for row in entries.groupBy(_slot(most).alias("slot")).count().collect():
        sizes[row["slot"]] = row["count"]
    depth, buckets = 0, [(0, 1 << most)]
    while depth < most and any(b - a > 1 and sum(sizes[a:b]) > capacity for a, b in buckets):
        depth += 1  # the directory doubles, and only overfull buckets are split
        buckets = [part for a, b in buckets for part in
                   (((a, (a + b) // 2), ((a + b) // 2, b)) if b - a > 1 and sum(sizes[a:b]) > capacity else ((a, b),))]
    return depth, [(slot, number) for number, (a, b) in enumerate(buckets) for slot in range(a >> (most - depth), b >> (most - depth))]


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of the distinct texts: bucket, key, chain, text_sha256, keep_id, group_size."""
    spark = documents.sparkSession
    same = normalised(documents, id_col, text_col).groupBy("key", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = store(same.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "distinct-texts")
    depth, slots = directory(entries, capacity)
    chained = entries.withColumn("chain", F.row_number().over(Window.partitionBy("key").orderBy("text_sha256")) - 1)
    owned = (chained.withColumn("slot", _slot(depth)).join(spark.createDataFrame(slots, "slot bigint, bucket int"), "slot")
             .repartitionByRange("bucket").sortWithinPartitions("bucket", "key", "chain"))
    return store(owned.select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size"), "text-index")


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after every run of white space is one space; a null
    text counts as empty.  Of equal texts the smallest id is kept.  Only the two named
    columns are read.  Rows that repeat an id together with its text are all marked kept.
    """
    index = build_index(documents, id_col, text_col, capacity)
    rows = normalised(documents, id_col, text_col).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    repeated = index.where(F.col("group_size") > 1).select("text_sha256", "keep_id", "group_size")
    found = rows.join(repeated, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(F.col("doc_id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return find_copies(read_documents(spark, folder))
