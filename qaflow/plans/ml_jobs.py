"""Learning jobs over the consolidated dataset, one per named query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qaflow.operators import ml
from qaflow.operators.tag_suggestions import suggest_tags
from qaflow.plans import jobs


def answered_forecast_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each recent question gets an answer, learned from older questions."""
    return ml.answered_forecast(jobs.dataset_columns(spark, sf_dir, [*jobs.FIGURES, "title", "body"]))


def question_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A k-means cluster for every question, from its title words and tags."""
    return ml.question_clusters(jobs.dataset_columns(spark, sf_dir, ["question_id", "title", "tags"]))


def title_keywords_tfidf_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten title words most typical of each tag."""
    return ml.title_keywords(jobs.dataset_columns(spark, sf_dir, ["question_id", "title", "tags"]))


def tag_volume_forecast_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Next month's question count per tag, with last month's forecast against what happened."""
    return ml.tag_volume_forecast(jobs.dataset_columns(spark, sf_dir))


def tag_suggestions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five tags for each newer question, from its title and body."""
    return suggest_tags(jobs.dataset_columns(spark, sf_dir, ["question_id", "creation_date", "title", "body", "tags"]))
