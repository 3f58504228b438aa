"""Learning on the question dataset: answer prediction, clustering, title keywords, tag forecasts.

Models are Spark ML pipelines (feature hashing, IDF, logistic regression,
k-means), trained and applied on the executors.  Title text is tokenized by
built-in functions; only HTML-entity decoding runs in Python, as an
Arrow-batched pandas UDF around the standard library's decoder.
"""

from __future__ import annotations

import datetime as dt
import html

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qaflow.functions.tags import distinct_tags
from qaflow.operators import tag_stats as tg

# Questions created before this instant train the answer model; later ones are scored.
DEFAULT_SPLIT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
TERM_PATTERN = r"[\p{L}\p{N}]+"


@F.pandas_udf(T.StringType())
def _unescape(text: pd.Series) -> pd.Series:
    return text.map(lambda t: html.unescape(t) if isinstance(t, str) else t)


def unescape_html(text: Column) -> Column:
    """Decode named and numeric HTML character references; text without '&' is passed through."""
    return F.when(text.contains("&"), _unescape(text)).otherwise(text)


def title_terms(title: Column) -> Column:
    """Distinct terms of a title: decoded, lower-cased, runs of letters or digits of length >= 2."""
    runs = F.regexp_extract_all(F.lower(unescape_html(title)), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.filter(runs, lambda t: F.length(t) >= 2))


def title_keywords(rows: DataFrame, top: int = 10) -> DataFrame:
    """tag, rank, term, score = tf(tag, term) * ln(N / df(term)), the top terms of each tag."""
    titled = rows.where(F.col("title").isNotNull()).select(
        "question_id", "tags", title_terms(F.col("title")).alias("terms")).checkpoint()
    n_titles = titled.count()
    terms = titled.select(F.explode("terms").alias("term"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    pairs = titled.select(F.explode(distinct_tags(F.col("tags"))).alias("tag"), "terms")
    tf = pairs.select("tag", F.explode("terms").alias("term")).groupBy("tag", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * F.log(F.lit(float(n_titles)) / F.col("df")))
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.col("score").desc(), F.col("term").asc()))
    return (scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("tag", "rank", "term", "score"))


def question_features(rows: DataFrame) -> DataFrame:
    """Features of a question as captured: traffic per day of age, score, favourites and body shape.

    View counts grow with a question's age, so raw views mislead when a model
    trained on older questions scores newer ones; views per day between
    creation and capture (the source file's minute) travel across that shift.
    A copy without a capture time is taken as 30 days old.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    age_days = F.coalesce((F.unix_seconds("captured_at") - F.col("creation_date")) / 86400.0, F.lit(30.0))
    log_views = F.log1p(F.greatest(F.coalesce("view_count", F.lit(0)), F.lit(0)).cast("double"))
    return rows.select(
        "question_id", "creation_date", "answer_count",
        (log_views - F.log1p(F.greatest(age_days, F.lit(1.0 / 24)))).alias("log_views_per_day"),
        F.coalesce("score", F.lit(0)).cast("double").alias("score_f"),
        F.log1p(F.greatest(F.coalesce("favorite_count", F.lit(0)), F.lit(0)).cast("double")).alias("log_favs"),
        F.log1p(F.length(body).cast("double")).alias("log_body_len"),
        body.contains("<code>").cast("double").alias("has_code"),
        F.coalesce(F.col("title"), F.lit("")).endswith("?").cast("double").alias("asks"))


FEATURES = ["log_views_per_day", "score_f", "log_favs", "log_body_len", "has_code", "asks"]


def answered_model(train: DataFrame) -> Pipeline:
    """Standardised features into a lightly regularised logistic regression."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="num_vec"),
        StandardScaler(inputCol="num_vec", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                           maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def answered_forecast(rows: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """question_id, p_answered for questions created at or after ``split``, trained on earlier ones."""
    usable = rows.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull()
                        & F.col("answer_count").isNotNull())
    feats = question_features(usable).withColumn("label", (F.col("answer_count") > 0).cast("double"))
    cut = int(split.timestamp())
    train = feats.where(F.col("creation_date") < cut).checkpoint()
    test = feats.where(F.col("creation_date") >= cut)
    if train.limit(1).count() == 0:
        # Nothing to learn from: every question is equally likely to be answered.
        return test.select("question_id", F.lit(0.5).alias("p_answered"))
    model = answered_model(train)
    scored = model.transform(test)
    return scored.select("question_id", vector_to_array("probability")[1].alias("p_answered"))


def question_clusters(rows: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """question_id, cluster: k-means over TF-IDF of title terms and tags."""
    docs = rows.where(F.col("question_id").isNotNull()).select(
        "question_id",
        F.concat(F.coalesce(title_terms(F.col("title")), F.array().cast("array<string>")),
                 F.transform(F.coalesce(distinct_tags(F.col("tags")), F.array().cast("array<string>")),
                             lambda t: F.concat(F.lit("tag:"), t))).alias("words"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ])
    docs = docs.checkpoint()
    model = pipeline.fit(docs)
    return model.transform(docs).select("question_id", F.col("cluster").cast("int"))


def tag_volume_forecast(rows: DataFrame, window: int = 3) -> DataFrame:
    """Next month's questions per tag: a weighted mean of the last ``window`` months (newest weighs most).

    Also reports the same forecast made one month earlier against what then
    happened (backtest_forecast, backtest_actual), to judge its accuracy.
    """
    trends = tg.tag_trends_monthly(rows)
    by_tag = Window.partitionBy("tag").orderBy("created_month")
    weights = list(range(window, 0, -1))
    weighted = sum(F.coalesce(F.lag("questions", i).over(by_tag), F.lit(0)) * w for i, w in enumerate(weights))
    forecast = weighted / F.lit(float(sum(weights)))
    series = (trends.withColumn("forecast_next", forecast)
              .withColumn("prev_forecast", F.lag("forecast_next", 1).over(by_tag))
              .withColumn("_last", F.row_number().over(by_tag.orderBy(F.col("created_month").desc()))))
    latest = series.where(F.col("_last") == 1)
    return latest.select("tag", F.add_months("created_month", 1).alias("forecast_month"),
                         F.col("forecast_next").alias("forecast"), F.col("questions").alias("last_month_questions"),
                         F.col("prev_forecast").alias("backtest_forecast"),
                         F.col("questions").alias("backtest_actual"))
