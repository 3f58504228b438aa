"""Analyses over dataset rows built here, checked against plain-Python counts.

The question rows below are made up for the tests and include odd rows:
repeated tags, Python-literal lists, unreadable lists, null dates and ids.
"""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from qaflow.operators import answers as an
from qaflow.operators import copies as cp
from qaflow.operators import tag_stats as tg
from qaflow.operators import timing as tm
from qaflow.operators.graph import connected_components

ROWS = [
    # question_id, tags, creation_date, score, answer_count, view_count, owner
    (1, '["a","b","c"]', 1735689600, 3, 2, 100, "{'user_id': 7, 'display_name': 'x'}"),
    (2, "['a', 'b']", 1735776000, None, 0, 50, "{'user_id': 7}"),
    (3, "['b', 'b', 'd']", 1738368000, 1, None, None, '{"user_id": 8}'),
    (4, "not a list", 1738454400, 0, 0, 10, "{'user_type': 'does_not_exist', 'display_name': 'gone'}"),
    (5, None, None, 5, 1, 20, None),
    (None, "['e']", 1740787200, 2, 0, 5, "{'user_id': 9"),
    (6, "[]", 1740873600, 1, 3, 1, "{'user_id': 8}"),
    (7, "['d','e']", 1743465600, -1, 0, 7, "{'user_id': 10}"),
]
SCHEMA = ("question_id bigint, tags string, creation_date bigint, score bigint, answer_count bigint, "
          "view_count bigint, owner string")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def tag_sets():
    out = []
    for r in ROWS:
        tags = brute.parse_tags(r[1]) or []
        out.append((r, sorted(set(tags))))
    return out


def test_tag_counts(rows):
    counts = collections.Counter(t for _, tags in tag_sets() for t in tags)
    got = {r.tag: (r.questions, r.share, r.rank) for r in tg.tag_counts(rows).collect()}
    order = sorted(counts, key=lambda t: (-counts[t], t.encode()))
    assert got == {t: (counts[t], counts[t] / len(ROWS), order.index(t) + 1) for t in counts}


def test_pairs_and_lift(rows):
    counts = collections.Counter(t for _, tags in tag_sets() for t in tags)
    pairs = collections.Counter((a, b) for _, tags in tag_sets() for i, a in enumerate(tags) for b in tags[i + 1:])
    got = {(r.tag_a, r.tag_b): (r.questions, r.lift) for r in tg.tag_cooccurrence(rows).collect()}
    assert got == {p: (n, n * len(ROWS) / (counts[p[0]] * counts[p[1]])) for p, n in pairs.items()}


def test_components(spark, rows):
    vertices = tg.question_tags(rows).select(F.col("tag").alias("vertex")).distinct()
    edges = tg.tag_pairs(rows).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    got = {r.vertex: (r.component, r.size) for r in connected_components(vertices, edges).collect()}
    assert got == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "d": ("a", 5), "e": ("a", 5)}


def test_chain_components(spark):
    # A long chain needs many propagation rounds.
    names = [f"v{i:03d}" for i in range(40)]
    vertices = spark.createDataFrame([(n,) for n in names + ["lonely"]], "vertex string")
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])), "src string, dst string")
    got = {r.vertex: (r.component, r.size) for r in connected_components(vertices, edges).collect()}
    assert got["v039"] == ("v000", 40)
    assert got["lonely"] == ("lonely", 1)


def test_trends_fill_empty_months(rows):
    got = {(r.tag, r.created_month): (r.questions, r.prev_questions, r.change)
           for r in tg.tag_trends_monthly(rows).collect()}
    # 'c' appears only in 2025-01; the dataset's last month is 2025-04.
    assert got[("c", dt.date(2025, 1, 1))] == (1, None, None)
    assert got[("c", dt.date(2025, 2, 1))] == (0, 1, -1)
    assert got[("c", dt.date(2025, 4, 1))] == (0, 0, 0)
    assert ("c", dt.date(2025, 5, 1)) not in got
    assert got[("e", dt.date(2025, 3, 1))] == (1, None, None)


def test_daily_and_weekday(spark, rows):
    daily = tm.daily_counts(spark, rows).orderBy("created_day").collect()
    assert daily[0].created_day == dt.date(2025, 1, 1)
    assert daily[-1].created_day == dt.date(2025, 4, 1)
    assert len(daily) == 91
    assert daily[-1].running_total == 7
    cells = tm.weekday_hour_counts(spark, rows).collect()
    assert len(cells) == 168 and sum(c.questions for c in cells) == 7
    wed = [c for c in cells if c.weekday == 3 and c.hour_of_day == 0][0]   # 2025-01-01 was a Wednesday
    assert wed.questions == 1


def test_askers(rows):
    got = {r.user_id: (r.questions, r.total_score, r.rank) for r in cp.askers(rows, "owner").collect()}
    assert got == {7: (2, 3, 1), 8: (2, 2, 2), 10: (1, -1, 3)}


def test_unanswered_share(rows):
    got = {r.tag: (r.questions, r.unanswered) for r in tg.unanswered_share(rows).collect()}
    assert got == {"a": (2, 1), "b": (2, 1), "c": (1, 0), "d": (1, 1), "e": (2, 2)}


ANSWERS = [
    # answer_id, question_id, creation_date, score, is_accepted, owner_user_id, fetched_at
    (10, 1, 1735690000, 1, False, 100, dt.datetime(2025, 2, 1)),
    (10, 1, 1735690000, 4, True, 100, dt.datetime(2025, 3, 1)),      # refetched: newer wins
    (11, 1, 1735689000, 2, False, None, dt.datetime(2025, 2, 1)),
    (12, 1, 1735689000, 0, True, 101, dt.datetime(2025, 2, 1)),
    (13, 2, 1735777000, 5, False, 100, dt.datetime(2025, 2, 1)),
    (14, 99, 1735777000, 5, False, 102, dt.datetime(2025, 2, 1)),    # no such question
]
ANSWER_SCHEMA = ("answer_id bigint, question_id bigint, creation_date bigint, score bigint, "
                 "is_accepted boolean, owner_user_id bigint, fetched_at timestamp")


@pytest.fixture(scope="module")
def answers(spark):
    return an.latest_versions(spark.createDataFrame(ANSWERS, ANSWER_SCHEMA))


def test_latest_versions(answers):
    got = {r.answer_id: r.score for r in answers.collect()}
    assert got == {10: 4, 11: 2, 12: 0, 13: 5, 14: 5}


def test_question_stats_and_delays(rows, answers):
    stats = {r.question_id: tuple(r)[1:] for r in an.question_answer_stats(rows, answers).collect()}
    assert stats[1] == (3, 10, 4, 1735689000)
    assert stats[2] == (1, None, 5, 1735777000)
    assert stats[3] == (0, None, None, None)
    acc = {r.question_id: (r.accepted_answer_id, r.delay_seconds, r.answer_rank)
           for r in an.accepted_delay(rows, answers).collect()}
    # Answers of question 1 by (creation_date, answer_id): 11, 12, 10; the lowest accepted id is 10.
    assert acc == {1: (10, 400, 3)}
    orphans = [r.answer_id for r in an.orphans(rows, answers).collect()]
    assert orphans == [14]


def test_top_answerers(answers):
    got = [(r.owner_user_id, r.answers, r.accepted, r.total_score, r.rank)
           for r in an.top_answerers(answers).orderBy("rank").collect()]
    assert got == [(100, 2, 1, 9, 1), (102, 1, 0, 5, 2), (101, 1, 1, 0, 3)]
