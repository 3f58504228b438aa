"""Streaming jobs run to completion over a landing folder, one per named query.

Each job starts its streaming query with an ``availableNow`` trigger over the
landed table, waits until everything that has landed is processed, and
returns the output table read back.  The checkpoint and output folders stay the
same while files are added to the landed table, so running a job again resumes
from its checkpoint and processes only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qaflow import schemas
from qaflow.sources import tables
from qaflow.streaming import files_stream as fst
from qaflow.streaming import pages_stream as pst


def _ingested(spark: SparkSession, sf_dir: str) -> str:
    """Run the streaming ingest over what has landed; return the folder of its records."""
    work = tables.growing_work_dir(spark, "stream-ingest", sf_dir, ["api_pages"])
    query = pst.run_ingest_stream(tables.read_table_stream(spark, sf_dir, "api_pages", schemas.API_PAGES),
                                  f"{work}/records", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/records"


def stream_ingest_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted records of all runs, emitted by the streaming ingest as pages land."""
    return pst.read_records(spark, _ingested(spark, sf_dir))


def stream_consolidate_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First-arrived copy of each question, merged by the streaming file merge."""
    work = tables.growing_work_dir(spark, "stream-merge", sf_dir, ["snapshot_files", "snapshot_records"])
    records = tables.read_table_stream(spark, sf_dir, "snapshot_records",
                                       schemas.SNAPSHOT_RECORDS)
    query = fst.run_consolidate_stream(spark, records, tables.read_snapshot_files(spark, sf_dir),
                                       f"{work}/questions", f"{work}/quarantine", f"{work}/checkpoint")
    query.awaitTermination()
    return fst.read_merged(spark, f"{work}/questions")


def stream_hourly_questions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct questions per creation hour, counted by a stream over the records that the streaming ingest emits."""
    records = spark.readStream.schema(pst.RECORDS).parquet(_ingested(spark, sf_dir))
    work = tables.growing_work_dir(spark, "stream-hourly", sf_dir, ["api_pages"])
    query = fst.run_hourly_stream(records, f"{work}/hourly", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/hourly")
