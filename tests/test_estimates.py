"""Estimating jobs against exact figures computed by DuckDB, within their stated error bounds."""

from __future__ import annotations

import os

import duckdb
import pytest

from qaflow.plans import analysis_jobs, answer_jobs, jobs, page_jobs

TABLES = ["api_pages", "snapshot_files", "snapshot_records", "answers"]


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rank_bounds_hold(values, reported, p, slack=0.01):
    n = len(values)
    below = sum(v < reported for v in values)
    at_or_below = sum(v <= reported for v in values)
    return below <= (p + slack) * n and at_or_below >= (p - slack) * n


def test_view_count_quantiles(spark, folder):
    con = connect(folder)
    views = [r[0] for r in con.execute(
        f"SELECT view_count FROM ({jobs.CONSOLIDATED_SQL}) WHERE view_count IS NOT NULL").fetchall()]
    got = {r.p: r.view_count for r in analysis_jobs.approx_view_count_quantiles_job(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        assert v in views
        assert rank_bounds_hold(views, v, p)


def test_distinct_questions(spark, folder):
    con = connect(folder)
    files = f"SELECT question_id FROM ({jobs.COPIES_SQL})"
    runs = f"SELECT question_id FROM ({page_jobs.INGEST_ROWS_SQL})"
    copies, distinct = con.execute(
        f"SELECT count(question_id), count(DISTINCT question_id) FROM ({files} UNION ALL {runs})").fetchall()[0]
    got = analysis_jobs.approx_distinct_questions_job(spark, folder).first()
    assert got.copies == copies
    assert abs(got.distinct_questions - distinct) <= 0.02 * distinct


def test_top_tags(spark, folder):
    con = connect(folder)
    n = con.execute(f"SELECT count(*) FROM ({jobs.CONSOLIDATED_SQL})").fetchall()[0][0]
    exact = dict(con.execute(f"SELECT tag, count(*) FROM ({analysis_jobs.QUESTION_TAGS_SQL}) GROUP BY tag").fetchall())
    got = {r.tag: r.est_count for r in analysis_jobs.approx_top_tags_job(spark, folder).collect()}
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n
        assert exact[tag] >= 0.005 * n
    for tag, count in exact.items():
        if count > 0.01 * n:
            assert tag in got


def test_delay_percentiles(spark, folder):
    con = connect(folder)
    delays = con.execute(f"""
        WITH d AS ({answer_jobs.ANSWER_DELAYS_SQL}), t AS ({analysis_jobs.QUESTION_TAGS_SQL})
        SELECT t.tag, d.delay_seconds FROM d JOIN (SELECT DISTINCT question_id, tag FROM t) t USING (question_id)
    """).fetchall()
    per_tag = {}
    for tag, delay in delays:
        per_tag.setdefault(tag, []).append(delay)
    got = {r.tag: r for r in answer_jobs.answer_delay_percentiles_by_tag_job(spark, folder).collect()}
    assert set(got) == set(per_tag)
    for tag, values in per_tag.items():
        row = got[tag]
        assert row.questions == len(values)
        assert row.p50_delay in values and row.p90_delay in values
        assert rank_bounds_hold(values, row.p50_delay, 0.5)
        assert rank_bounds_hold(values, row.p90_delay, 0.9)
