"""A stored question table that every new capture updates.

* ``refresh_question_table_job`` - apply the snapshot files and API runs that the table has not seen yet
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.functions.tags import parse_tags
from qaflow.operators import latest_values as lv
from qaflow.operators import pages as pg
from qaflow.operators import snapshots as snap
from qaflow.plans import analysis_jobs, jobs, page_jobs
from qaflow.plans import consolidate as cons
from qaflow.plans import ingest as ing
from qaflow.sinks import added
from qaflow.sources import tables

log = logging.getLogger("qaflow")

COPY_COLUMNS = ["question_id", *lv.FIELDS, "captured_at", "rank"]


def file_copies(files: DataFrame, records: DataFrame) -> DataFrame:
    """The records of snapshot files, captured at the minute in the file's name."""
    rows = cons.typed_copies(snap.scan_snapshots(files, records, require_match=False), text_of="none").rows
    _, folder = snap.folder_of(F.col("path"), snap.DEFAULT_FOLDERS)
    place = lv.rank(F.col("captured_at"), F.lit(0), folder, F.regexp_extract("path", r"[^/]*$", 0), F.col("record_no"))
    return rows.withColumn("tags", parse_tags(F.col("tags"))).withColumn("rank", place).select(*COPY_COLUMNS)


def run_copies(pages: DataFrame, max_records: int = pg.DEFAULT_MAX_RECORDS) -> DataFrame:
    """The items that API runs keep, captured when their page was requested."""
    flow = ing.page_flow(pages, max_records)
    requested = flow.deduped.select("run_id", "page", F.col("requested_at").alias("captured_at"))
    place = lv.rank(F.col("captured_at"), F.lit(1), F.lit(0), F.col("run_id"), F.col("seq"))
    return pg.typed_items(flow.items).join(requested, ["run_id", "page"]).withColumn("rank", place).select(*COPY_COLUMNS)


def file_states(files: DataFrame) -> DataFrame:
    """capture, state: a file is new again when its size or time changes."""
    return snap.discover_snapshots(files).select(F.col("path").alias("capture"), F.xxhash64("size_bytes", "modified_at").alias("state"))


def run_states(pages: DataFrame) -> DataFrame:
    """capture, state: a run is new again when another page of it has landed."""
    page = F.xxhash64("page", "status", "requested_at").cast("decimal(38,0)")
    return pg.distinct_pages(pages).groupBy(F.col("run_id").alias("capture")).agg(F.xxhash64(F.count(F.lit(1)), F.sum(page)).alias("state"))


def apply_captures(spark: SparkSession, root: str, copies: DataFrame, states: DataFrame) -> None:
    """Add the newest values of ``copies`` to the table, then note the captures they came from.

    After a stop between the two, the captures are applied once more, which changes nothing.
    """
    added.add(spark, f"{root}/questions", lv.ranked_values(copies))
    added.add(spark, f"{root}/captures", states)
    added.merge_small(spark, f"{root}/questions", lv.merge_values)
    added.merge_small(spark, f"{root}/captures")


def unseen(spark: SparkSession, root: str, states: DataFrame) -> DataFrame:
    """The captures that the table lacks, or holds in another state."""
    seen = added.read(spark, f"{root}/captures")
    return (states if seen is None else states.join(seen, ["capture", "state"], "left_anti")).checkpoint()


def refresh_question_table(spark: SparkSession, root: str, files: DataFrame, records: DataFrame, pages: DataFrame) -> DataFrame:
    """Bring the table under ``root`` up to date and return it: one row per question, each field at its newest known value.

    Only files and runs that the table has not seen are read.  Values that came from a file stay when the file is removed.
    """
    new_files = unseen(spark, root, file_states(files))
    if not new_files.isEmpty():
        some = files.join(new_files, files.path == new_files.capture, "left_semi")
        apply_captures(spark, root, file_copies(some, records), new_files)
    new_runs = unseen(spark, root, run_states(pages))
    if not new_runs.isEmpty():
        apply_captures(spark, root, run_copies(pages.join(new_runs, pages.run_id == new_runs.capture, "left_semi")), new_runs)
    log.info("applied %d files and %d runs", new_files.count(), new_runs.count())
    stored = added.read(spark, f"{root}/questions")
    if stored is None:      # nothing was ever captured
        stored = lv.ranked_values(file_copies(files, records))
    return lv.current_values(stored)


def refresh_question_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the stored question table of a landing folder with all files and runs that landed since the last call."""
    root = tables.growing_work_dir(spark, "questions", sf_dir, ["api_pages", "snapshot_files", "snapshot_records"])
    return refresh_question_table(spark, root, tables.read_snapshot_files(spark, sf_dir), tables.read_snapshot_records(spark, sf_dir),
                                  tables.read_api_pages(spark, sf_dir))


# DuckDB statement over the landed tables that states what refresh_question_table_job returns.
NEWEST_VALUES_SQL = """
WITH c AS (SELECT question_id, title, body, """ + analysis_jobs.tag_list_sql("tags") + """ AS tags, creation_date, score, answer_count,
                  view_count, favorite_count, captured_at, 0 AS kind, file_no::BIGINT AS file_no, '' AS run_id, record_no AS record
           FROM (""" + jobs.CAPTURED_COPIES_SQL + """)
           UNION ALL
           SELECT question_id, title, body, tags, creation_date, score, answer_count, view_count, favorite_count,
                  requested_at, 1, 0, run_id, page * 1000000 + pos
           FROM (""" + page_jobs.INGEST_ROWS_SQL + """) JOIN (SELECT DISTINCT run_id, page, requested_at FROM api_pages) USING (run_id, page)),
n AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY captured_at DESC NULLS LAST, kind, file_no, run_id, record) AS n
      FROM c WHERE question_id IS NOT NULL)
SELECT question_id, """ + ", ".join(f"arg_min({c}, n) FILTER ({c} IS NOT NULL) AS {c}" for c in lv.FIELDS) + """,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM n GROUP BY question_id
"""
