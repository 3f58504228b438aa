"""Streaming jobs fed in landing order, file by file, against their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from qaflow import schemas
from qaflow.plans import consolidate as cons
from qaflow.plans import jobs, stream_jobs
from qaflow.sources import tables
from qaflow.streaming import files_stream as fst
from qaflow.streaming import pages_stream as pst


def land_in_order(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one landing step each."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_r") == i).drop("_r").coalesce(1).write.parquet(f"{folder}/step={i:03d}")


def test_stream_merge_first_arrival(spark, small_dir, tmp_path):
    listing = tables.read_snapshot_files(spark, small_dir)
    records = tables.read_snapshot_records(spark, small_dir).join(listing.select("path", "modified_at"), "path")
    by_file = records.withColumn("_k", F.concat(F.date_format("modified_at", "yyyyMMddHHmmss"), F.lit("|"), "path"))
    keys = [r._k for r in by_file.select("_k").distinct().orderBy("_k").collect()]
    flat = tmp_path / "flat"
    for i, k in enumerate(keys):
        by_file.where(F.col("_k") == k).drop("_k", "modified_at").coalesce(1).write.parquet(str(flat / f"f{i:03d}"))
    parts = sorted(flat.glob("f*/*.parquet"))
    land = tmp_path / "land"
    land.mkdir()
    for i, f in enumerate(parts):
        target = land / f"part-{i:03d}.parquet"
        target.write_bytes(f.read_bytes())
        # The file source takes files oldest first; give each a distinct landing time.
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    out = str(tmp_path / "out")
    src = (spark.readStream.schema(schemas.SNAPSHOT_RECORDS).option("maxFilesPerTrigger", "1").parquet(str(land)))
    fst.run_consolidate_stream(spark, src, listing, out, str(tmp_path / "q"), str(tmp_path / "ckpt")).awaitTermination()
    got = {r.question_id: (r.source_path, r.source_record) for r in fst.read_merged(spark, out).collect()}
    # Batch version of the same rule: arrival order is modified_at, then path, then record.
    scan = jobs.snapshot_scan(spark, small_dir)
    copies = cons.typed_copies(scan, text_of="none").rows.collect()
    best = {}
    for c in sorted(copies, key=lambda c: (c.modified_at, c.path, c.record_no)):
        best.setdefault(c.question_id, (c.path, c.record_no))
    assert got == best


def test_a_file_may_arrive_in_parts_and_out_of_order(spark, tmp_path):
    # Made-up records: file a's second record comes a batch after its header, file b's header a batch after its record.
    names = ["qa_raw_2_20260101_1200.csv", "qa_raw_2_20260102_1200.csv"]
    listing = spark.createDataFrame([(n, 1, dt.datetime(2026, 1, i + 1)) for i, n in enumerate(names)], schemas.SNAPSHOT_FILES)
    batches = [[(names[0], 0, "question_id,title"), (names[0], 1, "1,a"), (names[1], 1, "x,2")],
               [(names[0], 2, "3,c")], [(names[1], 0, "title,question_id"), (names[1], 2, "y,4")], [(names[1], 3, "z,5")]]
    out = str(tmp_path / "out")
    for i, rows in [*enumerate(batches), (3, batches[3])]:      # the last batch runs again after a stop
        fst.merge_batch(spark, listing, spark.createDataFrame(rows, schemas.SNAPSHOT_RECORDS), out, str(tmp_path / "q"), i)
    assert sorted((r.question_id, r.title) for r in fst.read_merged(spark, out).collect()) == [(1, "a"), (2, "x"), (3, "c"), (4, "y"), (5, "z")]


def test_state_holds_no_page_bodies():
    assert {field.name for field in pst.STATE} == {"next_page", "items", "stopped", "held_pages", "held_states", "held_counts", "held_files"}


def test_new_files_continue_the_stream(spark, tmp_path, monkeypatch):
    # Made-up pages; the even ones land later, so page 3 has to wait for page 2.
    at = dt.datetime(2026, 1, 1)
    rows = [("r", page, at, at, 200, f'{{"items": [{{"question_id": {page}}}]}}') for page in range(1, 6)]
    pages, table = spark.createDataFrame(rows, schemas.API_PAGES), str(tmp_path / "api_pages.parquet")
    pages.where("page % 2 = 1").coalesce(1).write.parquet(table)
    read = lambda: sorted(r.question_id for r in stream_jobs.stream_ingest_pages_job(spark, str(tmp_path)).collect())
    assert read() == [1]
    pages.where("page % 2 = 0").coalesce(1).write.mode("append").parquet(table)
    seen = []
    monkeypatch.setattr(pst, "records_of", lambda df, of=pst.records_of: seen.extend(r.page for r in df.select("page").collect()) or of(df))
    assert read() == [1, 2, 3, 4, 5] and sorted(seen) == [2, 3, 4, 5]
