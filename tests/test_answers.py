"""Answer ranks and waiting times against direct computations, with one very popular question."""

from __future__ import annotations

import random

import pytest

from qaflow.operators import answers as an

ANSWERS = "answer_id bigint, question_id bigint, creation_date bigint, score bigint, is_accepted boolean"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    return [(i, draw.choice([1, 1, 1, 1, *range(2, 40)]), draw.choice([100, 2_000, 90_000, 700_000, draw.randrange(800_000)]),
             draw.randrange(-2, 6), draw.random() < 0.1) for i in range(900)]


def test_every_answer_keeps_its_rank(spark, rows):
    got = {r.answer_id: (r.score_rank, r.accepted_is_best) for r in an.score_ranks(spark.createDataFrame(rows, ANSWERS)).collect()}
    want = {}
    for i, question, _, score, _ in rows:
        others = [r for r in rows if r[1] == question]
        accepted = min((r[0], r[3]) for r in others if r[4]) if any(r[4] for r in others) else None
        want[i] = (1 + sum(r[3] > score for r in others), accepted and accepted[1] == max(r[3] for r in others))
    assert got == want


def test_waiting_questions_count_until_the_last_answer(spark, rows):
    draw = random.Random(9)
    asked = {i: draw.choice([0, 50, 5_000, 600_000, 10 ** 9]) for i in range(1, 80)}
    tags = {i: draw.sample("abc", draw.randrange(4)) for i in asked}
    got = an.answered_within(spark.createDataFrame(list(asked.items()), "question_id bigint, creation_date bigint"), spark.createDataFrame(rows, ANSWERS),
                             spark.createDataFrame([(i, t) for i, found in tags.items() for t in found], "question_id bigint, tag string"))
    end = max(r[2] for r in rows)
    for row in got.collect():
        waits = []
        for i in (i for i, found in tags.items() if row.tag in found and asked[i] <= end):
            first = min((r[2] for r in rows if r[1] == i), default=None)
            waits.append((max(0, (end if first is None else first) - asked[i]), first is not None))
        assert (row.questions, row.answered) == (len(waits), sum(came for _, came in waits))
        for name, most in an.ANSWER_WAITS.items():
            left = 1.0
            for t in {t for t, came in waits if came and t <= most}:
                left *= 1 - sum(came and w == t for w, came in waits) / sum(w >= t for w, _ in waits)
            assert row[name] == pytest.approx(1 - left)
    no_answers = spark.createDataFrame([], ANSWERS)
    assert an.answered_within(spark.createDataFrame([(1, 5)], "question_id bigint, creation_date bigint"), no_answers,
                              spark.createDataFrame([(1, "a")], "question_id bigint, tag string")).count() == 0
