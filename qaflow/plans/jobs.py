"""One job per named query: each takes a session and a landing folder and returns a DataFrame.

A landing folder holds the Parquet tables ``api_pages``, ``snapshot_files``,
``snapshot_records`` and ``answers``.  Jobs that must leave files behind (the
dataset CSV, snapshots, quarantine tables) write them under a fresh folder
inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow import schemas
from qaflow.functions.tags import parse_tags
from qaflow.functions.time import creation_time, utc_text
from qaflow.operators import snapshots as snap
from qaflow.operators.dedup import first_copies, newest_first_order, with_position
from qaflow.plans import consolidate as cons
from qaflow.session import new_work_dir, shared_dir
from qaflow.sources import tables


def snapshot_scan(spark: SparkSession, sf_dir: str) -> snap.SnapshotScan:
    return snap.scan_snapshots(tables.read_snapshot_files(spark, sf_dir),
                               tables.read_snapshot_records(spark, sf_dir))


def dataset(spark: SparkSession, sf_dir: str, order: str = "first",
            text_of: str = "extra") -> tuple[cons.Dataset, snap.SnapshotScan]:
    """The consolidated dataset rows (checkpointed, since jobs reuse them several times).

    ``order`` is ``"first"`` (first copy read wins) or ``"freshest"`` (last
    capture wins); ``text_of`` chooses which union columns also travel as cell
    text (see ``typed_copies``).
    """
    scan = snapshot_scan(spark, sf_dir)
    copies = cons.typed_copies(scan, text_of=text_of)
    if order == "freshest":
        copies.rows = cons.freshest_order(copies.rows)
        best = cons.winners(copies, cons.FRESHEST)
    else:
        best = cons.winners(copies, cons.FIRST_READ)
    positioned = with_position(best, newest_first_order())
    return cons.Dataset(positioned, copies.union_names, copies.extra), scan


# The small columns of a question, enough for counts and times.
FIGURES = ["question_id", "tags", "creation_date", "score", "answer_count", "view_count", "favorite_count",
           "captured_at"]


def dataset_columns(spark: SparkSession, sf_dir: str, columns: list[str] = FIGURES) -> DataFrame:
    """The given columns of the consolidated dataset, without places: only they travel with each copy."""
    copies = cons.typed_copies(snapshot_scan(spark, sf_dir), text_of="none").rows
    payload = [c for c in columns if c != "question_id"]
    best = first_copies(copies, "question_id", cons.FIRST_READ, payload).select(*columns)
    shared_dir(spark)  # checkpoints need the shared folder to be set
    return best.checkpoint()   # analyses read the rows several times


def placed_rows(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    """``dataset_columns`` with each row's place, newest first."""
    return with_position(dataset_columns(spark, sf_dir, columns), newest_first_order())


# --- files and cells -------------------------------------------------------------------------

def discover_snapshots_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The snapshot files to merge, numbered in the order that decides which copy survives."""
    listed = snap.discover_snapshots(tables.read_snapshot_files(spark, sf_dir)).cache()
    if listed.limit(1).count() == 0:
        raise snap.NoSnapshotsError("no snapshot file matched")
    return listed.select("file_no", "path", "folder", "name", "size_bytes")


def snapshot_headers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each matched file's header cells, with their 1-based place."""
    return snap.snapshot_headers(snapshot_scan(spark, sf_dir).manifest).select("path", "ordinal", "column_name")


def read_snapshots_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every accepted data record as (path, record_no, column_name, cell_value)."""
    return snap.long_cells(snapshot_scan(spark, sf_dir).accepted).select("path", "record_no", "column_name", "cell_value")


def quarantine_bad_records_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records with more cells than their header, written to their own table and read back."""
    out = new_work_dir(spark, "quarantine") + "/quarantined_records"
    snap.quarantine_rows(snapshot_scan(spark, sf_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def infer_types_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The type each union column's values support: bigint, double, boolean or string."""
    return snap.infer_types(snap.long_cells(snapshot_scan(spark, sf_dir).accepted))


def union_snapshots_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The union's columns in first-seen order, with the files and rows that carry each."""
    scan = snapshot_scan(spark, sf_dir)
    cols = snap.union_columns(scan.manifest)
    per_file = scan.accepted.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    having = snap.snapshot_headers(scan.manifest).select("path", "column_name").distinct()
    rows = (having.join(per_file, "path", "left").groupBy("column_name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")))
    return (cols.join(rows, "column_name", "left")
            .select("column_name", "ordinal", F.col("files").cast("bigint").alias("files"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def rows_per_file_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files found and the rows read from each, empty files included."""
    return snap.rows_per_file(snapshot_scan(spark, sf_dir))


def missing_id_rows_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted records whose question_id is null; the first one becomes the null-id dataset row."""
    scan = snapshot_scan(spark, sf_dir)
    copies = cons.typed_copies(scan, text_of="none")
    missing = (copies.rows.where(F.col("question_id").isNull()).select("file_no", "path", "record_no")
               .join(scan.accepted.select("path", "record_no", "cells"), ["path", "record_no"]))
    # A single aggregated value: the first null-id copy in read order.
    first = missing.agg(F.min(F.struct("file_no", "record_no")).alias("f")).first().f
    non_null = F.size(F.filter("cells", lambda c: c.isNotNull())).cast("int")
    kept = F.lit(False)
    if first is not None:
        kept = (F.col("file_no") == F.lit(first.file_no)) & (F.col("record_no") == F.lit(first.record_no))
    return missing.select("path", "record_no", non_null.alias("cells"), kept.alias("kept"))


def dedup_first_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each question_id (nulls as one key) the first copy's path and record, and the copy count."""
    copies = cons.typed_copies(snapshot_scan(spark, sf_dir), text_of="none").rows
    return (first_copies(copies, "question_id", cons.FIRST_READ, ["path"], count_as="copies")
            .select("question_id", "path", "record_no", "copies"))


def dataset_shape_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records read, unique questions kept, union width and duplicates dropped."""
    scan = snapshot_scan(spark, sf_dir)
    copies = cons.typed_copies(scan, text_of="none")
    shape = copies.rows.agg(F.count(F.lit(1)).alias("records"),
                            F.count_distinct("question_id").alias("ids"),
                            F.max(F.col("question_id").isNull().cast("int")).alias("has_null"))
    unique = F.col("ids") + F.coalesce(F.col("has_null"), F.lit(0))
    return shape.select(F.col("records").cast("bigint"), unique.cast("bigint").alias("unique_questions"),
                        F.lit(len(copies.union_names)).cast("bigint").alias("n_columns"),
                        (F.col("records") - unique).cast("bigint").alias("duplicates_dropped"))


# --- the dataset -----------------------------------------------------------------------------

def consolidate_snapshots_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all snapshots (first copy read wins), write data/qa_final.csv and report.

    Records with more cells than their header are written beside it, as ``quarantined_records``.
    """
    ds, scan = dataset(spark, sf_dir)
    work = new_work_dir(spark, "consolidate")
    snap.quarantine_rows(scan).write.parquet(f"{work}/quarantined_records")
    cons.write_dataset(spark, ds, work)
    cons.report(ds, scan)
    return ds.result()


def consolidate_freshest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all snapshots keeping each question's last-captured copy; write the dataset file."""
    ds, _ = dataset(spark, sf_dir, order="freshest")
    work = new_work_dir(spark, "freshest")
    cons.write_dataset(spark, ds, work)
    return ds.rows.select(*schemas.QUESTION_COLUMNS, "source_path", "source_record", "captured_at", "position")


def newest_first_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each dataset row's place, newest creation date first."""
    return placed_rows(spark, sf_dir, ["question_id", "creation_date"])


def preview_newest_job(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The n newest questions of the dataset."""
    return (placed_rows(spark, sf_dir, ["question_id", "title", "creation_date", "score"]).where(F.col("position") <= n)
            .select("position", "question_id", "title", "creation_date", "score"))


def creation_time_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each question's creation date as a timestamp and as UTC text."""
    rows = dataset_columns(spark, sf_dir, ["question_id", "creation_date"]).where(F.col("creation_date").isNotNull())
    created = creation_time(F.col("creation_date"))
    return rows.select("question_id", created.alias("created_at"), utc_text(created).alias("created_text"))


def parse_tags_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per question and tag, in list order."""
    rows = dataset_columns(spark, sf_dir, ["question_id", "tags"])
    return (rows.select("question_id", F.posexplode(parse_tags(F.col("tags"))).alias("pos", "tag"))
            .select("question_id", F.col("pos").cast("int"), "tag"))


# DuckDB statement over the landed listing that states what discover_snapshots_job returns;
# the test suite compares the job with it.

MATCHED_FILES_SQL = """
WITH f AS (
  SELECT path, size_bytes,
         CASE WHEN position('/' IN path) = 0 THEN '.'
              WHEN starts_with(path, 'data/') AND position('/' IN substr(path, 6)) = 0 THEN 'data' END AS folder,
         regexp_extract(path, '[^/]*$') AS name
  FROM snapshot_files)
SELECT (row_number() OVER (ORDER BY CASE folder WHEN '.' THEN 0 ELSE 1 END, name::BLOB, path) - 1)::INT AS file_no,
       path, folder, name, size_bytes
FROM f WHERE folder IS NOT NULL AND regexp_full_match(name, '.*qa_raw_.*\\.csv')
"""

# DuckDB statements that state the merge: matched files, their headers and
# cells, typed copies, first copy per question and the newest-first place.
HEADERS_SQL = """
WITH m AS (""" + MATCHED_FILES_SQL + """)
SELECT m.file_no, m.path,
       list_transform(regexp_extract_all(',' || regexp_replace(r.text, '\\r$', ''),
                                         ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                                     THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS header
FROM m JOIN snapshot_records r ON r.path = m.path AND r.record_no = 0
WHERE regexp_replace(r.text, '\\r$', '') <> ''
"""

CELLS_SQL = """
WITH h AS (""" + HEADERS_SQL + """),
c AS (
  SELECT h.file_no, h.path, r.record_no, r.text, h.header,
         list_transform(regexp_extract_all(',' || regexp_replace(r.text, '\\r$', ''),
                                           ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS raw
  FROM h JOIN snapshot_records r ON r.path = h.path AND r.record_no >= 1)
SELECT file_no, path, record_no, text, header, len(raw) > len(header) AS quarantined,
       list_transform(raw, lambda x: CASE WHEN x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
                                                     '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN',
                                                     'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS cells
FROM c
"""

COPIES_SQL = """
WITH v AS (""" + CELLS_SQL + """ ),
t AS (
  SELECT file_no, path, record_no,
         CASE WHEN list_position(header, 'question_id') > 0 THEN cells[list_position(header, 'question_id')] END AS qid_t,
         CASE WHEN list_position(header, 'title') > 0 THEN cells[list_position(header, 'title')] END AS title,
         CASE WHEN list_position(header, 'body') > 0 THEN cells[list_position(header, 'body')] END AS body,
         CASE WHEN list_position(header, 'tags') > 0 THEN cells[list_position(header, 'tags')] END AS tags,
         CASE WHEN list_position(header, 'creation_date') > 0 THEN cells[list_position(header, 'creation_date')] END AS cd_t,
         CASE WHEN list_position(header, 'score') > 0 THEN cells[list_position(header, 'score')] END AS sc_t,
         CASE WHEN list_position(header, 'answer_count') > 0 THEN cells[list_position(header, 'answer_count')] END AS ac_t,
         CASE WHEN list_position(header, 'view_count') > 0 THEN cells[list_position(header, 'view_count')] END AS vc_t,
         CASE WHEN list_position(header, 'favorite_count') > 0 THEN cells[list_position(header, 'favorite_count')] END AS fc_t
  FROM v WHERE NOT quarantined)
SELECT file_no, path, record_no, title, body, tags,
       CASE WHEN regexp_full_match(qid_t, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_replace(qid_t, '\\.0+$', '') AS BIGINT) END AS question_id,
       CASE WHEN regexp_full_match(cd_t, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_replace(cd_t, '\\.0+$', '') AS BIGINT) END AS creation_date,
       CASE WHEN regexp_full_match(sc_t, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_replace(sc_t, '\\.0+$', '') AS BIGINT) END AS score,
       CASE WHEN regexp_full_match(ac_t, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_replace(ac_t, '\\.0+$', '') AS BIGINT) END AS answer_count,
       CASE WHEN regexp_full_match(vc_t, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_replace(vc_t, '\\.0+$', '') AS BIGINT) END AS view_count,
       CASE WHEN regexp_full_match(fc_t, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_replace(fc_t, '\\.0+$', '') AS BIGINT) END AS favorite_count
FROM t
"""

SNAPSHOT_HEADERS_SQL = """
SELECT path, CAST(generate_subscripts(header, 1) AS INT) AS ordinal, unnest(header) AS column_name
FROM (""" + HEADERS_SQL + """)
"""

QUARANTINE_SQL = """
SELECT path, record_no, len(regexp_extract_all(',' || regexp_replace(text, '\\r$', ''),
                                               ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1))::INT AS cells,
       len(header)::INT AS header_cells, text
FROM (""" + CELLS_SQL + """) WHERE quarantined
"""

READ_SNAPSHOTS_SQL = """
WITH v AS (SELECT * FROM (""" + CELLS_SQL + """) WHERE NOT quarantined),
u AS (SELECT path, record_no, cells, generate_subscripts(header, 1) AS i, unnest(header) AS column_name FROM v)
SELECT path, record_no, column_name, cells[i] AS cell_value FROM u
"""

ROWS_PER_FILE_SQL = """
WITH m AS (""" + MATCHED_FILES_SQL + """),
c AS (SELECT path, count(*) FILTER (WHERE NOT quarantined) AS n_rows, count(*) FILTER (WHERE quarantined) AS q
      FROM (""" + CELLS_SQL + """) GROUP BY path)
SELECT m.file_no, m.path, coalesce(c.n_rows, 0)::BIGINT AS n_rows, coalesce(c.q, 0)::BIGINT AS quarantined,
       (SELECT count(*) FROM m)::BIGINT AS files_found
FROM m LEFT JOIN c USING (path)
"""

INFER_TYPES_SQL = """
WITH r AS (""" + READ_SNAPSHOTS_SQL + """),
a AS (SELECT column_name, count(cell_value) AS non_null,
             bool_and(regexp_full_match(cell_value, '[+-]?[0-9]+(\\.0+)?')) AS b,
             bool_and(regexp_full_match(cell_value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS d,
             bool_and(cell_value IN ('True', 'False')) AS l
      FROM r GROUP BY column_name)
SELECT column_name,
       CASE WHEN non_null = 0 THEN 'string' WHEN b THEN 'bigint' WHEN d THEN 'double' WHEN l THEN 'boolean'
            ELSE 'string' END AS type,
       non_null::BIGINT AS non_null
FROM a
"""

UNION_COLUMNS_SQL = """
WITH h AS (SELECT file_no, path, CAST(generate_subscripts(header, 1) AS INT) AS ordinal, unnest(header) AS column_name
           FROM (""" + HEADERS_SQL + """)),
f AS (SELECT column_name, min((file_no, ordinal)) AS first_seen, count(DISTINCT path) AS files FROM h GROUP BY ALL),
n AS (SELECT path, count(*) FILTER (WHERE NOT quarantined) AS n FROM (""" + CELLS_SQL + """) GROUP BY path),
r AS (SELECT h.column_name, sum(coalesce(n.n, 0)) AS n_rows
      FROM (SELECT DISTINCT path, column_name FROM h) h LEFT JOIN n USING (path) GROUP BY ALL)
SELECT f.column_name, row_number() OVER (ORDER BY f.first_seen)::INT AS ordinal, f.files::BIGINT AS files,
       coalesce(r.n_rows, 0)::BIGINT AS n_rows
FROM f LEFT JOIN r USING (column_name)
"""

DATASET_SHAPE_SQL = """
WITH k AS (""" + COPIES_SQL + """)
SELECT records::BIGINT AS records, ids::BIGINT AS unique_questions,
       (SELECT count(*) FROM (""" + UNION_COLUMNS_SQL + """))::BIGINT AS n_columns,
       (records - ids)::BIGINT AS duplicates_dropped
FROM (SELECT count(*) AS records,
             count(DISTINCT question_id) + max(CASE WHEN question_id IS NULL THEN 1 ELSE 0 END) AS ids
      FROM k)
"""

CONSOLIDATED_SQL = """
WITH k AS (""" + COPIES_SQL + """),
w AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY file_no, record_no) AS n FROM k)
SELECT question_id, title, body, tags, creation_date, score, answer_count, view_count, favorite_count,
       path AS source_path, record_no AS source_record,
       row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id ASC NULLS LAST)::BIGINT AS position
FROM w WHERE n = 1
"""

DEDUP_FIRST_SQL = """
WITH k AS (""" + COPIES_SQL + """),
w AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY file_no, record_no) AS n,
             count(*) OVER (PARTITION BY question_id) AS copies FROM k)
SELECT question_id, path, record_no, copies::BIGINT AS copies FROM w WHERE n = 1
"""

NEWEST_FIRST_SQL = """
SELECT question_id, creation_date, position FROM (""" + CONSOLIDATED_SQL + """)
"""

PREVIEW_NEWEST_SQL = """
SELECT position, question_id, title, creation_date, score FROM (""" + CONSOLIDATED_SQL + """) WHERE position <= 5
"""

CREATION_TIME_SQL = """
SELECT question_id, make_timestamp(creation_date * 1000000) AS created_at,
       strftime(make_timestamp(creation_date * 1000000), '%Y-%m-%d %H:%M:%S') AS created_text
FROM (""" + CONSOLIDATED_SQL + """) WHERE creation_date IS NOT NULL
"""

CAPTURED_COPIES_SQL = """
WITH k AS (""" + COPIES_SQL + """)
SELECT *, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), 'qa_raw_[0-9]+_[0-9]{8}_[0-9]{4}\\.csv$')
               THEN strptime(regexp_extract(regexp_extract(path, '[^/]*$'), 'qa_raw_[0-9]+_([0-9]{8}_[0-9]{4})\\.csv$', 1),
                             '%Y%m%d_%H%M') - INTERVAL 3 HOUR END AS captured_at
FROM k
"""

FRESHEST_SQL = """
WITH k AS (""" + CAPTURED_COPIES_SQL + """),
w AS (SELECT *, row_number() OVER (PARTITION BY question_id
                                   ORDER BY captured_at DESC NULLS LAST, file_no, record_no) AS n FROM k)
SELECT question_id, title, body, tags, creation_date, score, answer_count, view_count, favorite_count,
       path AS source_path, record_no AS source_record, captured_at,
       row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id ASC NULLS LAST)::BIGINT AS position
FROM w WHERE n = 1
"""

MISSING_ID_SQL = """
WITH v AS (SELECT * FROM (""" + CELLS_SQL + """) WHERE NOT quarantined),
k AS (""" + COPIES_SQL + """),
m AS (SELECT k.file_no, k.path, k.record_no, len(list_filter(v.cells, lambda x: x IS NOT NULL))::INT AS cells
      FROM k JOIN v USING (path, record_no) WHERE k.question_id IS NULL)
SELECT path, record_no, cells, row_number() OVER (ORDER BY file_no, record_no) = 1 AS kept FROM m
"""

CONFLICTS_SQL = """
WITH k AS (SELECT * FROM (""" + COPIES_SQL + """) WHERE question_id IS NOT NULL)
SELECT question_id, count(*)::BIGINT AS copies, count(DISTINCT score)::BIGINT AS distinct_scores,
       min(score) AS min_score, max(score) AS max_score,
       arg_min(score, (file_no, record_no)) AS kept_score, max(view_count) AS max_view_count
FROM k GROUP BY question_id
HAVING count(*) >= 2 AND count(DISTINCT (score, answer_count, view_count)) >= 2
"""

OVERLAP_SQL = """
WITH m AS (""" + MATCHED_FILES_SQL + """),
i AS (SELECT DISTINCT file_no, question_id FROM (""" + COPIES_SQL + """) WHERE question_id IS NOT NULL),
n AS (SELECT file_no, count(*) AS ids FROM i GROUP BY file_no),
p AS (SELECT a.file_no AS fa, b.file_no AS fb, count(*) AS shared
      FROM i a JOIN i b ON a.question_id = b.question_id AND a.file_no < b.file_no GROUP BY ALL)
SELECT ma.path AS path_a, mb.path AS path_b, p.shared::BIGINT AS shared, (n.ids - p.shared)::BIGINT AS only_a
FROM p JOIN n ON n.file_no = p.fa JOIN m ma ON ma.file_no = p.fa JOIN m mb ON mb.file_no = p.fb
"""

ARRIVAL_MERGE_SQL = """
WITH k AS (SELECT k.*, f.modified_at FROM (""" + COPIES_SQL + """) k JOIN snapshot_files f USING (path)),
w AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY modified_at, path, record_no) AS n FROM k)
SELECT question_id, title, body, tags, creation_date, score, answer_count, view_count, favorite_count,
       path AS source_path, record_no AS source_record
FROM w WHERE n = 1
"""
