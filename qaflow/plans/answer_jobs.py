"""Jobs over answer records, alone or attached to the consolidated dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qaflow.operators import answers as an
from qaflow.plans import analysis_jobs, jobs
from qaflow.sinks import added
from qaflow.sources import tables


def upsert_answers(spark: SparkSession, table_root: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` answer rows into the stored table: a newer fetch replaces an older one.

    Only fetches that the table lacks are written; readers take the latest of each answer.
    """
    rows, stored = an.latest_versions(incoming), added.read(spark, table_root)
    if stored is not None:
        rows = rows.join(stored.select("answer_id", "fetched_at"), ["answer_id", "fetched_at"], "left_anti").select(*an.ANSWER_COLUMNS)
    rows = rows.checkpoint()
    if stored is None or not rows.isEmpty():
        added.add(spark, table_root, rows)
        added.merge_small(spark, table_root, an.latest_versions)
    return an.latest_versions(added.read(spark, table_root))


def current_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per answer, its latest fetch."""
    return an.latest_versions(tables.read_answers(spark, sf_dir))


def latest_answer_versions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current record of every answer, upserted into the stored answers table of this landing folder."""
    root = tables.growing_work_dir(spark, "answers", sf_dir, ["answers"])
    return upsert_answers(spark, f"{root}/answers", tables.read_answers(spark, sf_dir))


def question_answer_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer count, accepted answer, best score and first answer time of every question."""
    return an.question_answer_stats(jobs.dataset_columns(spark, sf_dir), current_answers(spark, sf_dir))


def answer_delay_per_question_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seconds from each answered question's creation to its first answer."""
    return an.answer_delays(jobs.dataset_columns(spark, sf_dir), current_answers(spark, sf_dir))


def answer_delay_percentiles_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile first-answer delay per tag."""
    rows = jobs.dataset_columns(spark, sf_dir)
    delays = an.answer_delays(rows, current_answers(spark, sf_dir))
    return an.delay_percentiles_by_tag(delays, analysis_jobs.tag_of_questions(rows))


def accepted_answer_delay_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delay to the accepted answer and that answer's place among the question's answers."""
    return an.accepted_delay(jobs.dataset_columns(spark, sf_dir), current_answers(spark, sf_dir))


def answer_count_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recorded answer counts against the answers fetched, up to each copy's capture minute."""
    return an.answer_count_check(jobs.dataset_columns(spark, sf_dir), current_answers(spark, sf_dir))


def orphan_answers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answers to questions that no snapshot holds."""
    return an.orphans(jobs.dataset_columns(spark, sf_dir), current_answers(spark, sf_dir))


def top_answerers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users ranked by answers written, then total score."""
    return an.top_answerers(current_answers(spark, sf_dir))


def answer_rank_by_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each answer's rank by score within its question, and whether the accepted answer is a best one."""
    return an.score_ranks(current_answers(spark, sf_dir))


def answered_within_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tag, the estimated chance of a first answer within an hour, a day and a week."""
    rows = jobs.dataset_columns(spark, sf_dir)
    return an.answered_within(rows, current_answers(spark, sf_dir), analysis_jobs.tag_of_questions(rows))


# DuckDB statements over the landed tables that state what the answer jobs return;
# the test suite compares each job with its statement.

LATEST_ANSWERS_SQL = """
SELECT DISTINCT ON (answer_id) answer_id, question_id, creation_date, score, is_accepted, owner_user_id, fetched_at
FROM answers ORDER BY answer_id, fetched_at DESC
"""

TOP_ANSWERERS_SQL = """
WITH l AS (""" + LATEST_ANSWERS_SQL + """),
u AS (SELECT owner_user_id, count(*)::BIGINT AS answers, count(*) FILTER (WHERE is_accepted)::BIGINT AS accepted,
             coalesce(sum(score), 0)::BIGINT AS total_score
      FROM l WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id)
SELECT owner_user_id, answers, accepted, total_score,
       row_number() OVER (ORDER BY answers DESC, total_score DESC, owner_user_id)::BIGINT AS rank
FROM u
"""

QUESTION_ANSWER_STATS_SQL = """
WITH q AS (SELECT question_id FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE question_id IS NOT NULL),
a AS (""" + LATEST_ANSWERS_SQL + """),
s AS (SELECT question_id, count(*) AS answers, min(answer_id) FILTER (WHERE is_accepted) AS accepted_answer_id,
             max(score) AS max_answer_score, min(creation_date) AS first_answer_at
      FROM a GROUP BY question_id)
SELECT q.question_id, coalesce(s.answers, 0)::BIGINT AS answers, s.accepted_answer_id, s.max_answer_score,
       s.first_answer_at
FROM q LEFT JOIN s USING (question_id)
"""

ANSWER_DELAYS_SQL = """
WITH q AS (SELECT question_id, creation_date FROM (""" + jobs.CONSOLIDATED_SQL + """)
           WHERE question_id IS NOT NULL AND creation_date IS NOT NULL),
a AS (""" + LATEST_ANSWERS_SQL + """),
s AS (SELECT question_id, count(*) AS answers, min(creation_date) AS first_answer_at FROM a GROUP BY question_id)
SELECT q.question_id, s.first_answer_at, (s.first_answer_at - q.creation_date)::BIGINT AS delay_seconds,
       s.answers::BIGINT AS answers
FROM q JOIN s USING (question_id)
"""

ACCEPTED_DELAY_SQL = """
WITH q AS (SELECT question_id, creation_date FROM (""" + jobs.CONSOLIDATED_SQL + """)
           WHERE question_id IS NOT NULL AND creation_date IS NOT NULL),
a AS (""" + LATEST_ANSWERS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY creation_date, answer_id) AS answer_rank FROM a),
acc AS (SELECT question_id, min(answer_id) AS accepted_answer_id FROM a WHERE is_accepted GROUP BY question_id)
SELECT q.question_id, acc.accepted_answer_id, (r.creation_date - q.creation_date)::BIGINT AS delay_seconds,
       r.answer_rank::BIGINT AS answer_rank
FROM q JOIN acc USING (question_id) JOIN r ON r.answer_id = acc.accepted_answer_id
"""

ORPHAN_ANSWERS_SQL = """
WITH q AS (SELECT question_id FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE question_id IS NOT NULL),
a AS (""" + LATEST_ANSWERS_SQL + """)
SELECT answer_id, question_id, creation_date FROM a WHERE question_id NOT IN (SELECT question_id FROM q)
"""

ANSWER_COUNT_CHECK_SQL = """
WITH q AS (SELECT question_id, answer_count AS recorded,
                  CASE WHEN regexp_matches(regexp_extract(source_path, '[^/]*$'), 'qa_raw_[0-9]+_[0-9]{8}_[0-9]{4}\\.csv$')
                       THEN epoch(strptime(regexp_extract(regexp_extract(source_path, '[^/]*$'),
                                                          'qa_raw_[0-9]+_([0-9]{8}_[0-9]{4})\\.csv$', 1),
                                           '%Y%m%d_%H%M') - INTERVAL 3 HOUR) + 60 END AS until
           FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE question_id IS NOT NULL),
a AS (""" + LATEST_ANSWERS_SQL + """),
c AS (SELECT q.question_id, count(a.answer_id) AS fetched,
             count(a.answer_id) FILTER (WHERE a.creation_date < q.until) AS by_capture
      FROM q LEFT JOIN a USING (question_id) GROUP BY q.question_id)
SELECT q.question_id, q.recorded, c.fetched::BIGINT AS fetched,
       CASE WHEN q.until IS NOT NULL THEN c.by_capture END::BIGINT AS fetched_by_capture,
       CASE WHEN q.recorded IS NULL OR q.until IS NULL THEN 'unknown'
            WHEN q.recorded = c.by_capture THEN 'match'
            WHEN c.by_capture < q.recorded THEN 'fewer_fetched' ELSE 'more_fetched' END AS status
FROM q JOIN c USING (question_id)
"""

SCORE_RANKS_SQL = """
WITH l AS (""" + LATEST_ANSWERS_SQL + """),
r AS (SELECT *, rank() OVER (PARTITION BY question_id ORDER BY score DESC) AS score_rank FROM l),
a AS (SELECT question_id, arg_min(score_rank, answer_id) = 1 AS accepted_is_best FROM r WHERE is_accepted GROUP BY question_id)
SELECT question_id, answer_id, score, is_accepted, score_rank::BIGINT AS score_rank, accepted_is_best FROM r LEFT JOIN a USING (question_id)
"""

ANSWERED_WITHIN_SQL = """
WITH l AS (""" + LATEST_ANSWERS_SQL + """),
f AS (SELECT question_id, min(creation_date) AS t FROM l GROUP BY question_id),
e AS (SELECT max(creation_date) AS t FROM l),
q AS (SELECT question_id, tag_list, f.t IS NOT NULL AS answered, greatest(0, coalesce(f.t, e.t) - creation_date) AS wait
      FROM (""" + analysis_jobs.TAG_LISTS_SQL + """) d CROSS JOIN e LEFT JOIN f USING (question_id)
      WHERE question_id IS NOT NULL AND creation_date <= e.t),
g AS (SELECT DISTINCT question_id, answered, wait, unnest(tag_list) AS tag FROM q),
s AS (SELECT tag, wait, count(*) FILTER (answered) AS a,
             sum(count(*)) OVER (PARTITION BY tag ORDER BY wait DESC) AS n
      FROM g GROUP BY tag, wait),
p AS (SELECT tag, """ + ", ".join(f"1 - coalesce(product(1 - a / n) FILTER (a > 0 AND wait <= {most}), 1) AS {name}" for name, most in an.ANSWER_WAITS.items()) + """
      FROM s GROUP BY tag)
SELECT tag, count(*)::BIGINT AS questions, count(*) FILTER (answered)::BIGINT AS answered, any_value(within_1h) AS within_1h,
       any_value(within_1d) AS within_1d, any_value(within_7d) AS within_7d
FROM g JOIN p USING (tag) GROUP BY tag
"""
