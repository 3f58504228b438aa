"""Tag suggestions for new questions from the words of older ones.

Older questions give an index from each word to the tags it speaks for, best first.  A new question's words
look up their tags there, and what they add to each tag's usual share decides.  A tag's own name is a word like others, but
few older questions may hold it, so it is first taken to mean its tag as often as names do on average.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaflow.functions.tags import distinct_tags
from qaflow.operators.ml import DEFAULT_SPLIT
from qaflow.session import shared_dir

WORD = r"[\p{L}\p{N}]+(?:[.+#-]+[\p{L}\p{N}]+)*[+#]*"
TAGS_PER_WORD = 50      # of a word's tags, so many are kept in the index
DOUBT = 3.0             # older questions that a word's own figures must outweigh
SURE = 5.0              # standard deviations by which a word and a tag must meet more often than by chance


def words(title: Column, body: Column) -> Column:
    """The different words of a title and of an HTML body; those of the body are marked, as they say less about the topic."""
    def found(text: Column) -> Column:
        plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<[^>]*>|&[#\w]{1,10};", " ")
        return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0)))

    return F.concat(found(title), F.transform(found(body), lambda word: F.concat(F.lit("body:"), word)))


def tag_shares(older: DataFrame) -> DataFrame:
    """tag, share: the part of the older questions that carry each tag."""
    n = older.count()
    return older.select(F.explode("tags").alias("tag")).groupBy("tag").agg((F.count(F.lit(1)) / F.lit(n)).alias("share"))


def word_index(older: DataFrame, shares: DataFrame, tags_per_word: int = TAGS_PER_WORD) -> DataFrame:
    """word, tag, share, weight: how much likelier each word makes its best tags.

    ``older`` has words and tags, each once per question.
    """
    by_word = older.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    both = older.select(F.explode("tags").alias("tag"), "words").select("tag", F.explode("words").alias("word")).groupBy("word", "tag").agg(
        F.count(F.lit(1)).alias("n_both"))
    is_name = F.col("word") == F.lower("tag")
    names = shares.select(F.lower("tag").alias("word"), "tag").join(by_word, "word", "left").join(both, ["word", "tag"], "left")
    meant = names.agg((F.sum("n_both") / F.sum("n_word")).alias("r")).first().r or 0.0     # one number
    pairs = both.join(by_word, "word").where(~is_name).unionByName(names.select("word", "tag", F.coalesce("n_both", F.lit(0)).alias("n_both"),
                                                                                F.coalesce("n_word", F.lit(0)).alias("n_word")))
    chance = F.col("n_word") * F.col("share")
    sure = is_name | (F.col("n_both") > chance + SURE * F.sqrt(chance) + 1)
    rise = (F.col("n_both") + DOUBT * F.when(is_name, F.lit(meant)).otherwise(F.col("share"))) / (F.col("n_word") + DOUBT) - F.col("share")
    weighed = pairs.join(shares, "tag").where(sure).select("word", "tag", "share", rise.alias("weight")).where("weight > 0")
    best = F.row_number().over(Window.partitionBy("word").orderBy(F.col("weight").desc(), "tag"))
    return weighed.withColumn("place", best).where(F.col("place") <= tags_per_word).drop("place")


def suggest_tags(rows: DataFrame, split: dt.datetime = DEFAULT_SPLIT, k: int = 5) -> DataFrame:
    """question_id, rank, tag: ``k`` tags for each question created at or after ``split``, learned from the older ones.

    A newer question's own tags play no part.  Where its words name fewer than ``k`` tags, the most frequent older tags follow.
    """
    shared_dir(rows.sparkSession)   # checkpoints need the shared folder to be set
    tagged = rows.where("question_id IS NOT NULL AND creation_date IS NOT NULL AND title IS NOT NULL").select(
        "question_id", "creation_date", distinct_tags(F.col("tags")).alias("tags"), words(F.col("title"), F.col("body")).alias("words")
    ).where(F.size("tags") > 0).checkpoint()
    is_older = F.col("creation_date") < F.lit(int(split.timestamp()))
    older, newer = tagged.where(is_older), tagged.where(~is_older).select("question_id", "words")
    shares = tag_shares(older).checkpoint()
    found = newer.select("question_id", F.explode("words").alias("word")).join(word_index(older, shares), "word").select(
        "question_id", "tag", "share", "weight")
    frequent = shares.orderBy(F.col("share").desc(), "tag").limit(k).withColumn("weight", F.lit(0.0))
    usual = newer.select("question_id").join(F.broadcast(frequent))     # k rows
    scored = found.unionByName(usual).groupBy("question_id", "tag").agg((F.sum("weight") + F.max("share")).alias("weight"))
    # Rounded, so that the order in which weights were added decides no tie.
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy(F.round("weight", 9).desc(), F.col("weight").desc(), "tag"))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("question_id", "rank", "tag")
