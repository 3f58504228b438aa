"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir): the session, the documents that the stages before kept, and
the folder of the input tables, where the first two find what they learn from.  All but the last return the columns
of ``docs``; the last returns the pieces of the remaining documents and their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm import copies, language, near_copies, packing, quality
from qaflow.llm.text import read_documents, store

SURE_ENOUGH = 0.5   # share of belief that the likeliest language needs


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language clearly."""
    found = language.identify_languages(docs, language.train_on_table(docs))
    return _only(docs, found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE_ENOUGH)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones."""
    scored = quality.score_quality(docs, quality.train_on_tables(spark, docs, sf_dir))
    return _only(docs, scored.where(F.col("score") >= quality.KEEP_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text keep the one with the smallest id."""
    return _only(docs, copies.find_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id."""
    return _only(docs, near_copies.near_copy_groups(docs).where("doc_id = component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every remaining document its place in a sequence of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
