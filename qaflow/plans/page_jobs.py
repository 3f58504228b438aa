"""Jobs over the landed API pages, one per named query, each a (spark, folder) function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.operators import pages as pg
from qaflow.operators.intervals import uncovered
from qaflow.plans import ingest as ing
from qaflow.session import new_work_dir
from qaflow.sources import tables


def _flow(spark: SparkSession, sf_dir: str, max_records: int = pg.DEFAULT_MAX_RECORDS) -> ing.PageFlow:
    return ing.page_flow(tables.read_api_pages(spark, sf_dir), max_records)


def scan_responses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed page once, with its stored status, times and body."""
    return (pg.distinct_pages(tables.read_api_pages(spark, sf_dir))
            .select("run_id", "page", "status", "requested_at", "landed_at", "body"))


def classify_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's state (http_error, bad_json, no_items, empty, ok) and item count."""
    return _flow(spark, sf_dir).classified.select("run_id", "page", "status", "state", "n_items")


def accept_pages_job(spark: SparkSession, sf_dir: str, max_records: int = pg.DEFAULT_MAX_RECORDS) -> DataFrame:
    """The pages each run keeps: whole good pages before the first bad or missing one, up to the cap."""
    return (_flow(spark, sf_dir, max_records).acceptance.where("accepted")
            .select("run_id", "page", "n_items", "items_before"))


def explode_items_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item of every accepted page, with its place in the page and in the run."""
    return _flow(spark, sf_dir).items


def records_to_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run's snapshot columns: every item key in first-seen order, with how often it is filled."""
    return pg.run_columns(_flow(spark, sf_dir).items)


def repeated_items_per_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions a run received more than once while the listing shifted."""
    return pg.repeated_items(pg.typed_items(_flow(spark, sf_dir).items))


def run_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run: pages landed, pages accepted, records kept, and why it stopped."""
    flow = _flow(spark, sf_dir)
    return pg.run_report(flow.classified, flow.acceptance)


def quota_usage_per_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """API quota used per run, from the quota figures on its ok and empty pages."""
    return pg.quota_usage(_flow(spark, sf_dir).classified)


def ingest_runs_job(spark: SparkSession, sf_dir: str, max_records: int = pg.DEFAULT_MAX_RECORDS) -> DataFrame:
    """Write one raw snapshot per run and return the kept records.

    The working folder belongs to the landed pages as they are, so a restart finds the finished files.
    """
    out = tables.stable_work_dir(spark, "ingest", sf_dir, ["api_pages"], str(max_records))
    rows, _ = ing.ingest(spark, tables.read_api_pages(spark, sf_dir), out, max_records)
    return rows


def write_snapshot_job(spark: SparkSession, sf_dir: str, at=ing.FIRST_REQUEST) -> DataFrame:
    """Write each run's snapshot file; one row per file.

    ``at`` is the time in the file names: each run's page-1 request, a timestamp for all, or None for now.
    """
    out = new_work_dir(spark, "snapshots")
    flow = _flow(spark, sf_dir)
    flow.items = pg.with_entries(flow.items).checkpoint()
    summary = ing.write_snapshots(spark, flow, out, at=at)
    return summary.select("run_id", "file_name", "n_rows", "n_columns")


def accepted_item_rows(spark: SparkSession, sf_dir: str, max_records: int = pg.DEFAULT_MAX_RECORDS) -> DataFrame:
    """The typed records ingestion keeps, without writing snapshots, with each page's request time."""
    flow = _flow(spark, sf_dir, max_records)
    typed = pg.typed_items(flow.items)
    requested = flow.deduped.select("run_id", "page", "requested_at")
    return typed.join(requested, ["run_id", "page"])


def collection_gaps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Creation periods between the first and last collected question that no run reached."""
    dated = pg.typed_items(_flow(spark, sf_dir).items).where("creation_date IS NOT NULL")
    # A run lists questions newest first, so it saw everything between its oldest and newest one.
    runs = dated.groupBy(F.col("run_id").alias("key")).agg(F.min("creation_date").alias("first"), F.max("creation_date").alias("last"))
    return uncovered(runs).select("gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("seconds"),
                                  F.col("next_key").alias("next_run_id"))


# DuckDB statements over the landed tables that state what the page jobs return;
# the test suite compares each job with its statement.

DISTINCT_PAGES_SQL = """
SELECT DISTINCT run_id, page, status, requested_at, landed_at, body FROM api_pages
"""

PAGE_STATES_SQL = """
WITH p AS (SELECT DISTINCT run_id, page, status, body FROM api_pages),
s AS (
  SELECT run_id, page, status, body,
         CASE WHEN status IS NULL OR status <> 200 THEN 'http_error'
              WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'bad_json'
              WHEN NOT list_contains(json_keys(body::JSON), 'items') THEN 'no_items'
              WHEN json_type(body::JSON, '$.items') <> 'ARRAY' OR json_array_length(body::JSON, '$.items') = 0
                   THEN 'empty'
              ELSE 'ok' END AS state
  FROM p)
SELECT run_id, page, status, state,
       CASE WHEN state = 'ok' THEN json_array_length(body::JSON, '$.items')::BIGINT
            WHEN state = 'empty' THEN 0::BIGINT END AS n_items
FROM s
"""

ACCEPTED_PAGES_SQL = """
WITH s AS (""" + PAGE_STATES_SQL + """),
w AS (
  SELECT run_id, page, n_items, state,
         count(*) FILTER (WHERE state = 'ok' AND page >= 1)
           OVER (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS ok_so_far,
         coalesce(sum(n_items) OVER (PARTITION BY run_id ORDER BY page
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS items_before
  FROM s)
SELECT run_id, page, n_items, items_before FROM w
WHERE state = 'ok' AND ok_so_far = page AND items_before < 20000
"""

RUN_REPORT_SQL = """
WITH s AS (""" + PAGE_STATES_SQL + """),
a AS (""" + ACCEPTED_PAGES_SQL + """),
r AS (
  SELECT s.run_id, count(DISTINCT s.page) AS pages_landed, max(s.page) AS max_page,
         (SELECT count(*) FROM a WHERE a.run_id = s.run_id) AS pages_accepted,
         (SELECT coalesce(sum(n_items), 0) FROM a WHERE a.run_id = s.run_id) AS records
  FROM s GROUP BY s.run_id)
SELECT r.run_id, r.pages_landed::BIGINT AS pages_landed, r.pages_accepted::BIGINT AS pages_accepted,
       r.records::BIGINT AS records, (r.pages_accepted + 1)::INT AS stop_page,
       CASE WHEN k.state IS NOT NULL AND k.state <> 'ok' THEN k.state
            WHEN k.state = 'ok' THEN 'cap'
            WHEN r.max_page > r.pages_accepted + 1 THEN 'gap'
            ELSE 'end' END AS stop_reason,
       k.status::INT AS stop_status
FROM r LEFT JOIN s k ON k.run_id = r.run_id AND k.page = r.pages_accepted + 1
"""

QUOTA_USAGE_SQL = """
WITH s AS (""" + PAGE_STATES_SQL + """),
p AS (SELECT DISTINCT run_id, page, body FROM api_pages),
q AS (SELECT s.run_id, s.page,
             CASE WHEN json_valid(p.body) THEN TRY_CAST(json_extract(p.body, '$.quota_remaining') AS BIGINT) END
               AS remaining,
             CASE WHEN json_valid(p.body) THEN TRY_CAST(json_extract(p.body, '$.quota_max') AS BIGINT) END AS qmax
      FROM s JOIN p USING (run_id, page) WHERE s.state IN ('ok', 'empty'))
SELECT run_id, count(*)::BIGINT AS pages, arg_min(remaining, page) AS first_remaining,
       arg_max(remaining, page) AS last_remaining,
       (arg_min(remaining, page) - arg_max(remaining, page))::BIGINT AS used, max(qmax)::BIGINT AS quota_max
FROM q WHERE remaining IS NOT NULL AND qmax IS NOT NULL GROUP BY run_id
"""

ACCEPTED_ITEMS_SQL = """
WITH a AS (""" + ACCEPTED_PAGES_SQL + """),
p AS (SELECT DISTINCT run_id, page, requested_at, body FROM api_pages),
j AS (SELECT a.run_id, a.page, a.items_before, p.requested_at,
             CASE WHEN json_valid(p.body) THEN json_extract(p.body, '$.items') END AS items
      FROM a JOIN p USING (run_id, page)),
u AS (SELECT run_id, page, items_before, requested_at, items, unnest(range(json_array_length(items)::BIGINT)) AS pos
      FROM j)
SELECT run_id, page, pos::INT AS pos, (items_before + pos + 1)::BIGINT AS seq, requested_at,
       json_extract(items, '$[' || pos || ']') AS item
FROM u
"""

INGEST_ROWS_SQL = """
SELECT run_id, page, pos,
       TRY_CAST(json_extract_string(item, '$.question_id') AS BIGINT) AS question_id,
       TRY_CAST(json_extract_string(item, '$.creation_date') AS BIGINT) AS creation_date,
       TRY_CAST(json_extract_string(item, '$.score') AS BIGINT) AS score,
       TRY_CAST(json_extract_string(item, '$.answer_count') AS BIGINT) AS answer_count,
       TRY_CAST(json_extract_string(item, '$.view_count') AS BIGINT) AS view_count,
       TRY_CAST(json_extract_string(item, '$.favorite_count') AS BIGINT) AS favorite_count,
       json_extract_string(item, '$.title') AS title,
       json_extract_string(item, '$.body') AS body,
       TRY_CAST(json_extract(item, '$.tags') AS VARCHAR[]) AS tags
FROM (""" + ACCEPTED_ITEMS_SQL + """)
"""

REPEATED_ITEMS_SQL = """
SELECT run_id, question_id, count(*)::BIGINT AS copies, min(page)::INT AS first_page, max(page)::INT AS last_page
FROM (""" + INGEST_ROWS_SQL + """) WHERE question_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

RUN_COLUMNS_SQL = """
WITH i AS (""" + ACCEPTED_ITEMS_SQL + """),
k AS (SELECT run_id, seq, item, generate_subscripts(json_keys(item), 1) AS key_pos, unnest(json_keys(item)) AS key
      FROM i),
f AS (SELECT run_id, key, min((seq, key_pos)) AS first_seen,
             count(*) FILTER (WHERE json_type(item, '$."' || key || '"') <> 'NULL') AS n_present
      FROM k GROUP BY ALL)
SELECT run_id, key AS column_name,
       row_number() OVER (PARTITION BY run_id ORDER BY first_seen)::INT AS ordinal, n_present::BIGINT AS n_present
FROM f
"""

WRITTEN_SNAPSHOTS_SQL = """
WITH r AS (SELECT run_id, count(*) AS n_rows FROM (""" + ACCEPTED_ITEMS_SQL + """) GROUP BY run_id),
c AS (SELECT run_id, count(*) AS n_columns FROM (""" + RUN_COLUMNS_SQL + """) GROUP BY run_id),
t AS (SELECT DISTINCT run_id, requested_at FROM api_pages WHERE page = 1)
SELECT r.run_id, 'qa_raw_' || r.n_rows || '_' || strftime(t.requested_at, '%Y%m%d_%H%M') || '.csv' AS file_name,
       r.n_rows::BIGINT AS n_rows, c.n_columns::BIGINT AS n_columns
FROM r JOIN c USING (run_id) JOIN t USING (run_id)
"""

HOURLY_QUESTIONS_SQL = """
SELECT date_trunc('hour', make_timestamp(creation_date * 1000000)) AS created_hour,
       count(DISTINCT question_id)::BIGINT AS questions
FROM (""" + INGEST_ROWS_SQL + """) WHERE question_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY ALL
"""

EXPLODED_ITEMS_SQL = """
SELECT run_id, page, pos, seq, CAST(item AS VARCHAR) AS item FROM (""" + ACCEPTED_ITEMS_SQL + """)
"""

COLLECTION_GAPS_SQL = """
WITH r AS (SELECT run_id, min(creation_date) AS a, max(creation_date) AS b FROM (""" + INGEST_ROWS_SQL + """)
           WHERE creation_date IS NOT NULL GROUP BY run_id),
c AS (SELECT *, max(b) OVER (ORDER BY a, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r)
SELECT reach + 1 AS gap_start, a - 1 AS gap_end, a - reach - 1 AS seconds, run_id AS next_run_id FROM c WHERE a > reach + 1
"""
