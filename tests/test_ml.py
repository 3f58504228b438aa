"""Learning jobs: held-out accuracy for the answer model, brute force for title keywords."""

from __future__ import annotations

import html
import math
import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import brute
from qaflow.functions.tags import distinct_tags
from qaflow.operators import ml
from qaflow.operators.tag_suggestions import suggest_tags
from qaflow.plans import jobs


def test_answered_forecast_beats_base_rate(spark, data_root):
    rows = jobs.dataset(spark, os.path.join(data_root, "sf0.01"))[0].rows
    usable = rows.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull()
                        & F.col("answer_count").isNotNull())
    cut = int(ml.DEFAULT_SPLIT.timestamp())
    train = usable.where(F.col("creation_date") < cut)
    base = train.agg(F.avg((F.col("answer_count") > 0).cast("double"))).first()[0]
    pred = ml.answered_forecast(rows).join(usable.select("question_id", "answer_count"), "question_id").collect()
    assert len(pred) == usable.where(F.col("creation_date") >= cut).count()
    labels = [1 if r.answer_count > 0 else 0 for r in pred]
    probs = [min(max(r.p_answered, 1e-12), 1 - 1e-12) for r in pred]
    assert all(0.0 <= r.p_answered <= 1.0 for r in pred)

    def logloss(ps):
        return -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in zip(labels, ps)) / len(labels)
    assert logloss(probs) < logloss([base] * len(labels))
    pos = [p for p, y in zip(probs, labels) if y]
    neg = [p for p, y in zip(probs, labels) if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.60


def test_title_keywords_brute_force(spark):
    # Made-up titles with escapes, Cyrillic, digits and one-letter runs.
    data = [(1, "Parse &quot;JSON&quot; in Python 3?", "['python', 'json']"),
            (2, "Python lists &amp; dicts", "['python']"),
            (3, "Разбор JSON в Java", "['java', 'json']"),
            (4, "a b cc &#1046;Ж", "['misc']"),
            (5, None, "['python']")]
    rows = spark.createDataFrame(data, "question_id bigint, title string, tags string")
    got = {(r.tag, r.rank): (r.term, round(r.score, 9)) for r in ml.title_keywords(rows).collect()}
    titled = [(t, brute.parse_tags(g)) for _, t, g in data if t is not None]

    def terms(t):
        return {w for w in re.findall(r"[^\W_]+", html.unescape(t).lower()) if len(w) >= 2}
    n = len(titled)
    df = {}
    for t, _ in titled:
        for w in terms(t):
            df[w] = df.get(w, 0) + 1
    want = {}
    for tag in {g for _, tags in titled for g in tags}:
        tf = {}
        for t, tags in titled:
            if tag in tags:
                for w in terms(t):
                    tf[w] = tf.get(w, 0) + 1
        ranked = sorted(tf, key=lambda w: (-tf[w] * math.log(n / df[w]), w.encode()))
        for i, w in enumerate(ranked[:10]):
            want[(tag, i + 1)] = (w, round(tf[w] * math.log(n / df[w]), 9))
    assert got == want


def test_every_question_gets_one_cluster(spark, small_dir):
    rows = jobs.dataset(spark, small_dir)[0].rows
    clusters = ml.question_clusters(rows, k=4)
    n = rows.where(F.col("question_id").isNotNull()).count()
    assert clusters.count() == n
    assert clusters.select("question_id").distinct().count() == n


def test_suggested_tags_beat_the_most_frequent_ones(spark, data_root):
    rows = jobs.dataset_columns(spark, os.path.join(data_root, "sf0.01"), ["question_id", "creation_date", "title", "body", "tags"])
    suggested = defaultdict(list)
    for r in suggest_tags(rows).orderBy("question_id", "rank").collect():
        suggested[r.question_id].append(r.tag)
    found = rows.where("question_id IS NOT NULL AND creation_date IS NOT NULL AND title IS NOT NULL").select(
        "question_id", "creation_date", distinct_tags(F.col("tags")).alias("tags")).where("size(tags) > 0").collect()
    split = ml.DEFAULT_SPLIT.timestamp()
    older = Counter(tag for r in found if r.creation_date < split for tag in r.tags)
    frequent = sorted(older, key=lambda tag: (-older[tag], tag))[:5]
    newer = [r for r in found if r.creation_date >= split]
    recall = lambda tags_of: sum(len(set(r.tags) & set(tags_of(r))) / len(r.tags) for r in newer) / len(newer)
    assert {r.question_id for r in newer} == set(suggested) and all(len(set(t)) == 5 and set(t) <= set(older) for t in suggested.values())
    assert recall(lambda r: suggested[r.question_id]) >= recall(lambda r: frequent) + 0.05


def test_suggestions_with_few_or_no_older_tags(spark):
    # Made-up questions: three tags are known, and the newer question names one of them.
    rows = [(1, 0, "ab tool", None, '["ab", "cd"]'), (2, 5, "else", "<p>x</p>", '["ef"]'), (3, 2_000_000_000, "how to ab", None, '["zz"]')]
    table = spark.createDataFrame(rows, "question_id bigint, creation_date bigint, title string, body string, tags string")
    assert [(r.rank, r.tag) for r in suggest_tags(table).orderBy("rank").collect()] == [(1, "ab"), (2, "cd"), (3, "ef")]
    assert suggest_tags(table.where("question_id = 3")).count() == 0
