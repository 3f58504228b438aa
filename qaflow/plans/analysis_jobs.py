"""Analysis jobs over the consolidated dataset and its copies, one per named query.

Each job takes a session and a landing folder and returns a DataFrame.  The
dataset's columns that a job needs are built once (checkpointed in the shared
folder) and then read by the analysis operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.operators import copies as cp
from qaflow.operators import snapshots as snap
from qaflow.operators import tag_stats as tg
from qaflow.operators import timing as tm
from qaflow.operators.graph import connected_components
from qaflow.plans import consolidate as cons
from qaflow.plans import jobs
from qaflow.plans import page_jobs


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.dataset_columns(spark, sf_dir)


# --- tags ------------------------------------------------------------------------------------

def tag_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions per tag, their share of the dataset and their rank."""
    return tg.tag_counts(_rows(spark, sf_dir))


def tag_trends_monthly_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tag's monthly count, empty months as 0, with the month-over-month change."""
    return tg.tag_trends_monthly(_rows(spark, sf_dir))


def tag_trends_weekly_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tag's weekly count, empty weeks as 0, with the week-over-week change."""
    return tg.tag_trends_weekly(_rows(spark, sf_dir))


def top_tags_per_month_job(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k most used tags of every month."""
    return tg.top_tags_per_month(_rows(spark, sf_dir), k)


def tag_cooccurrence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of tags used on the same question, with count and lift."""
    return tg.tag_cooccurrence(_rows(spark, sf_dir))


def score_view_stats_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tag: questions, mean score, mean views and the answered share."""
    return tg.score_view_stats(_rows(spark, sf_dir))


def unanswered_share_by_tag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tags ranked by the share of their questions left without answers."""
    return tg.unanswered_share(_rows(spark, sf_dir))


def approx_top_tags_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tags carried by a large share of questions, with their counts."""
    return tg.approx_top_tags(_rows(spark, sf_dir))


# --- timing ----------------------------------------------------------------------------------

def daily_question_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions per UTC day, empty days included, with a running total."""
    return tm.daily_counts(spark, _rows(spark, sf_dir))


def questions_by_weekday_hour_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions in each of the 168 weekday-and-hour cells."""
    return tm.weekday_hour_counts(spark, _rows(spark, sf_dir))


def procrastination_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, how strongly questions crowd into working-week hours."""
    return tm.procrastination_index(_rows(spark, sf_dir))


# --- copies and columns ----------------------------------------------------------------------

def conflicting_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions whose copies disagree on counts, with the score the first-read rule kept."""
    copies = cons.typed_copies(jobs.snapshot_scan(spark, sf_dir), text_of="none").rows
    return cp.conflicting_copies(copies)


def snapshot_overlap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions shared by each ordered pair of snapshot files."""
    scan = jobs.snapshot_scan(spark, sf_dir)
    copies = cons.typed_copies(scan, text_of="none").rows
    return cp.snapshot_overlap(copies, scan.manifest)


def dataset_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Present and distinct values of every union column of the dataset, with its inferred type."""
    ds, scan = jobs.dataset(spark, sf_dir, text_of="all")
    types = snap.infer_types(snap.long_cells(scan.accepted))
    return cp.dataset_profile(ds.rows, ds.extra, types)


def approx_view_count_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the dataset's view counts."""
    return cp.view_count_quantiles(_rows(spark, sf_dir))


def top_askers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions and total score per asking user, ranked."""
    ds, _ = jobs.dataset(spark, sf_dir)
    if "owner" not in ds.extra:
        return spark.createDataFrame([], "user_id bigint, questions bigint, total_score bigint, rank bigint")
    return cp.askers(ds.rows, ds.extra["owner"]).select("user_id", "questions", "total_score", "rank")


def approx_distinct_questions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies with an id and an estimate of distinct questions over snapshots and accepted items."""
    file_ids = cons.typed_copies(jobs.snapshot_scan(spark, sf_dir), text_of="none").rows.select("question_id")
    run_ids = page_jobs.accepted_item_rows(spark, sf_dir).select("question_id")
    return cp.approx_distinct(file_ids.unionByName(run_ids))


def tag_of_questions(rows: DataFrame) -> DataFrame:
    """(question_id, tag) rows of the dataset, each tag once per question."""
    return tg.question_tags(rows).select("question_id", "tag")


def tag_cooccurrence_components_job(spark: SparkSession, sf_dir: str, min_questions: int = 1) -> DataFrame:
    """Clusters of tags linked by at least ``min_questions`` shared questions."""
    rows = _rows(spark, sf_dir)
    vertices = tg.question_tags(rows).select(F.col("tag").alias("vertex")).distinct()
    edges = (tg.tag_pairs(rows).where(F.col("questions") >= min_questions)
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    return connected_components(vertices, edges).select(F.col("vertex").alias("tag"), "component", "size")


# DuckDB statements over the landed tables that state what the timing jobs return;
# the test suite compares each job with its statement.

DAILY_COUNTS_SQL = """
WITH d AS (SELECT CAST(make_timestamp(creation_date * 1000000) AS DATE) AS created_day
           FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE creation_date IS NOT NULL),
c AS (SELECT created_day, count(*) AS n FROM d GROUP BY created_day),
s AS (SELECT CAST(unnest(generate_series(min(created_day), max(created_day), INTERVAL 1 DAY)) AS DATE) AS created_day
      FROM d)
SELECT s.created_day, coalesce(c.n, 0)::BIGINT AS questions,
       sum(coalesce(c.n, 0)) OVER (ORDER BY s.created_day)::BIGINT AS running_total
FROM s LEFT JOIN c USING (created_day)
"""

WEEKDAY_HOUR_SQL = """
WITH d AS (SELECT make_timestamp(creation_date * 1000000) AS ts
           FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE creation_date IS NOT NULL),
c AS (SELECT isodow(ts) AS weekday, hour(ts) AS hour_of_day, count(*) AS n FROM d GROUP BY ALL),
g AS (SELECT (i // 24 + 1) AS weekday, (i % 24) AS hour_of_day FROM range(168) t(i))
SELECT g.weekday::INT AS weekday, g.hour_of_day::INT AS hour_of_day, coalesce(c.n, 0)::BIGINT AS questions,
       coalesce(c.n, 0) / (SELECT count(*) FROM d) AS share
FROM g LEFT JOIN c ON c.weekday = g.weekday AND c.hour_of_day = g.hour_of_day
"""

# One row per dataset row and distinct tag of its tags cell (a list of quoted strings,
# JSON or Python-literal spelling; any other text gives no tags).  The patterns
# are written for DuckDB's regular expressions and quoted as SQL literals.
_SQ = r"'(?:[^'\\]|\\.)*'"
_DQ = r'"(?:[^"\\]|\\.)*"'
_ITEM = f"(?:{_SQ}|{_DQ})"
_LIST = rf"\s*\[\s*(?:{_ITEM}\s*(?:,\s*{_ITEM}\s*)*)?\]\s*"


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


QUESTION_TAGS_SQL = """
WITH q AS (""" + jobs.CONSOLIDATED_SQL + """),
l AS (SELECT row_number() OVER () AS row_id, question_id, tags, score, view_count, answer_count,
             creation_date FROM q),
p AS (SELECT row_id, question_id, score, view_count, answer_count, creation_date,
             list_transform(regexp_extract_all(tags, """ + _sql_text(_ITEM) + """),
                            lambda x: regexp_replace(x[2:length(x) - 1], """ + _sql_text(r"\\(.)") + """, '\\1', 'g'))
               AS items
      FROM l WHERE regexp_full_match(tags, """ + _sql_text(_LIST) + """))
SELECT DISTINCT row_id, question_id, score, view_count, answer_count, creation_date, unnest(items) AS tag FROM p
"""

TAG_COUNTS_SQL = """
WITH t AS (""" + QUESTION_TAGS_SQL + """),
c AS (SELECT tag, count(*) AS questions FROM t GROUP BY tag)
SELECT tag, questions::BIGINT AS questions,
       questions / (SELECT count(*) FROM (""" + jobs.CONSOLIDATED_SQL + """)) AS share,
       row_number() OVER (ORDER BY questions DESC, tag::BLOB)::BIGINT AS rank
FROM c
"""

TAG_PAIRS_SQL = """
WITH t AS (""" + QUESTION_TAGS_SQL + """),
c AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
      FROM t a JOIN t b ON a.row_id = b.row_id AND a.tag::BLOB < b.tag::BLOB GROUP BY ALL)
SELECT tag_a, tag_b, questions::BIGINT AS questions,
       questions * (SELECT count(*) FROM (""" + jobs.CONSOLIDATED_SQL + """))::DOUBLE / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.tag = p.tag_a JOIN c cb ON cb.tag = p.tag_b
"""

SCORE_VIEW_SQL = """
WITH t AS (""" + QUESTION_TAGS_SQL + """)
SELECT tag, count(*)::BIGINT AS questions, avg(score) AS avg_score, avg(view_count) AS avg_views,
       avg(CASE WHEN answer_count > 0 THEN 1.0 WHEN answer_count IS NOT NULL THEN 0.0 END) AS answered_share
FROM t GROUP BY tag
"""

UNANSWERED_SQL = """
WITH t AS (""" + QUESTION_TAGS_SQL + """),
c AS (SELECT tag, count(*) AS questions, count(*) FILTER (WHERE answer_count = 0) AS unanswered
      FROM t WHERE answer_count IS NOT NULL GROUP BY tag)
SELECT tag, questions::BIGINT AS questions, unanswered::BIGINT AS unanswered, unanswered / questions AS share,
       row_number() OVER (ORDER BY unanswered / questions DESC, questions DESC, tag::BLOB)::BIGINT AS rank
FROM c
"""

MONTHLY_TAGS_SQL = """
WITH t AS (""" + QUESTION_TAGS_SQL + """)
SELECT tag, date_trunc('month', CAST(make_timestamp(creation_date * 1000000) AS DATE)) AS created_month,
       count(*) AS questions
FROM t WHERE creation_date IS NOT NULL GROUP BY ALL
"""

TOP_TAGS_PER_MONTH_SQL = """
WITH m AS (""" + MONTHLY_TAGS_SQL + """),
r AS (SELECT created_month, tag, questions,
             row_number() OVER (PARTITION BY created_month ORDER BY questions DESC, tag::BLOB) AS rank FROM m)
SELECT CAST(created_month AS DATE) AS created_month, rank::INT AS rank, tag, questions::BIGINT AS questions
FROM r WHERE rank <= 10
"""

TAG_TRENDS_SQL = """
WITH m AS (""" + MONTHLY_TAGS_SQL + """),
last AS (SELECT max(date_trunc('month', CAST(make_timestamp(creation_date * 1000000) AS DATE))) AS hi
         FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE creation_date IS NOT NULL),
s AS (SELECT tag, CAST(unnest(generate_series(min(created_month), (SELECT hi FROM last), INTERVAL 1 MONTH)) AS DATE)
               AS created_month
      FROM m GROUP BY tag),
f AS (SELECT s.tag, s.created_month, coalesce(m.questions, 0) AS questions
      FROM s LEFT JOIN m ON m.tag = s.tag AND CAST(m.created_month AS DATE) = s.created_month)
SELECT tag, created_month, questions::BIGINT AS questions,
       lag(questions) OVER (PARTITION BY tag ORDER BY created_month)::BIGINT AS prev_questions,
       (questions - lag(questions) OVER (PARTITION BY tag ORDER BY created_month))::BIGINT AS change
FROM f
"""

PROCRASTINATION_SQL = """
WITH d AS (SELECT make_timestamp(creation_date * 1000000) AS ts
           FROM (""" + jobs.CONSOLIDATED_SQL + """) WHERE creation_date IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS created_month, count(*) AS questions,
             count(*) FILTER (WHERE isodow(ts) <= 5 AND hour(ts) BETWEEN 9 AND 17) AS work_hour_questions
      FROM d GROUP BY ALL)
SELECT created_month, questions::BIGINT AS questions, work_hour_questions::BIGINT AS work_hour_questions,
       work_hour_questions / questions AS work_hour_share, (work_hour_questions / questions) / (45 / 168) AS index
FROM m
"""


def tag_list_sql(cell: str) -> str:
    """The tags cell as a list in order, null when it is not a list of strings."""
    return f"""CASE WHEN regexp_full_match({cell}, {_sql_text(_LIST)})
               THEN list_transform(regexp_extract_all({cell}, {_sql_text(_ITEM)}),
                                   lambda x: regexp_replace(x[2:length(x) - 1], {_sql_text(r"\\(.)")}, '\\1', 'g'))
          END"""


TAG_LISTS_SQL = """
SELECT *, """ + tag_list_sql("tags") + """ AS tag_list
FROM (""" + jobs.CONSOLIDATED_SQL + """)
"""

PARSE_TAGS_SQL = """
SELECT question_id, CAST(generate_subscripts(tag_list, 1) - 1 AS INT) AS pos, unnest(tag_list) AS tag
FROM (""" + TAG_LISTS_SQL + """)
"""

TOP_ASKERS_SQL = """
WITH o AS (SELECT TRY_CAST(regexp_extract(_owner, '^\\s*\\{.*[''"]user_id[''"]\\s*:\\s*(-?[0-9]+)\\s*[,}]', 1) AS BIGINT)
                    AS user_id, score
           FROM (SELECT w.*, v.owner AS _owner FROM (""" + jobs.CONSOLIDATED_SQL + """) w
                 LEFT JOIN (SELECT path, record_no,
                                   CASE WHEN list_position(header, 'owner') > 0
                                        THEN cells[list_position(header, 'owner')] END AS owner
                            FROM (""" + jobs.CELLS_SQL + """)) v
                   ON v.path = w.source_path AND v.record_no = w.source_record)),
u AS (SELECT user_id, count(*) AS questions, coalesce(sum(score), 0) AS total_score
      FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, questions::BIGINT AS questions, total_score::BIGINT AS total_score,
       row_number() OVER (ORDER BY questions DESC, user_id)::BIGINT AS rank
FROM u
"""

DATASET_PROFILE_SQL = """
WITH w AS (SELECT source_path, source_record FROM (""" + jobs.CONSOLIDATED_SQL + """)),
c AS (SELECT path, record_no, header, cells FROM (""" + jobs.CELLS_SQL + """) WHERE NOT quarantined),
u AS (SELECT unnest(c.header) AS column_name, unnest(c.cells[1:len(c.header)]) AS v
      FROM w JOIN c ON c.path = w.source_path AND c.record_no = w.source_record),
n AS (SELECT DISTINCT column_name FROM (""" + jobs.UNION_COLUMNS_SQL + """)),
s AS (SELECT column_name, count(v) AS non_null, count(DISTINCT v) AS distinct_values FROM u GROUP BY column_name)
SELECT n.column_name, coalesce(s.non_null, 0)::BIGINT AS non_null, coalesce(s.distinct_values, 0)::BIGINT AS distinct_values,
       coalesce(t.type, 'string') AS type
FROM n LEFT JOIN s USING (column_name) LEFT JOIN (""" + jobs.INFER_TYPES_SQL + """) t USING (column_name)
"""

TAG_COMPONENTS_SQL = """
WITH RECURSIVE t AS (""" + QUESTION_TAGS_SQL + """),
v AS (SELECT DISTINCT tag FROM t),
e AS (SELECT DISTINCT a.tag AS src, b.tag AS dst FROM t a JOIN t b ON a.row_id = b.row_id AND a.tag <> b.tag),
r(tag, label) AS (SELECT tag, tag FROM v
                  UNION SELECT e.dst, r.label FROM r JOIN e ON e.src = r.tag),
c AS (SELECT tag, min(label) AS component FROM r GROUP BY tag)
SELECT tag, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM c
"""

WEEKLY_TRENDS_SQL = """
WITH d AS (SELECT *, CAST(date_trunc('week', make_timestamp(creation_date * 1000000)) AS DATE) AS week_start
           FROM (""" + TAG_LISTS_SQL + """) WHERE creation_date IS NOT NULL),
w AS (SELECT tag, week_start, count(*) AS questions FROM (SELECT DISTINCT question_id, week_start, unnest(tag_list) AS tag FROM d) GROUP BY ALL),
s AS (SELECT tag, CAST(unnest(generate_series(min(week_start), (SELECT max(week_start) FROM d), INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM w GROUP BY tag),
f AS (SELECT tag, week_start, coalesce(questions, 0) AS questions FROM s LEFT JOIN w USING (tag, week_start))
SELECT tag, week_start, questions::BIGINT AS questions,
       lag(questions) OVER (PARTITION BY tag ORDER BY week_start)::BIGINT AS prev_questions,
       (questions - lag(questions) OVER (PARTITION BY tag ORDER BY week_start))::BIGINT AS change
FROM f
"""
