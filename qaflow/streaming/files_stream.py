"""Streaming merge of snapshot files and streaming hourly question counts.

``run_consolidate_stream`` reads snapshot records as they arrive and, per
micro-batch, splits them into cells with the batch snapshot operators, keeps
the first copy of each question within the batch (arrival order: the file's
``modified_at``, then path, then record), drops questions an earlier batch
already kept, and appends the rest to the output table.  Each batch writes
its own ``batch=<id>`` folder in overwrite mode and looks only at folders of
earlier batches, so a batch replayed after a restart replaces its own output
instead of adding rows twice.

A file's records may arrive over several micro-batches and in any order.  Each file's header is
kept in a table of its own for the records that follow later, and records that arrive before
their file's header wait in another until it is there.

``hourly_questions_stream`` counts distinct questions per creation hour over
the accepted-record stream with built-in streaming deduplication and
aggregation; its state lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow import schemas
from qaflow.functions.time import hour_start
from qaflow.operators import snapshots as snap
from qaflow.operators.dedup import first_copies
from qaflow.plans import consolidate as cons
from qaflow.session import shared_dir
from qaflow.streaming.batches import committed_batches

MERGED = ", ".join(f"{c} {schemas.question_type(c).simpleString()}" for c in schemas.QUESTION_COLUMNS) + ", source_path string, source_record bigint"
RECORD = "path string, record_no bigint, text string"


def _with_file_context(spark: SparkSession, records: DataFrame, output: str, batch_id: int) -> DataFrame:
    """The batch's records with those that waited for their header, and the headers that came earlier.

    Records whose header is still missing are set aside for the next batch, and new headers are kept.
    """
    headers, waiting = f"{output}_headers", f"{output}_waiting"
    last_batch = F.col("batch") == batch_id - 1
    waited = committed_batches(spark, waiting, RECORD + ", batch bigint", before=batch_id).where(last_batch).select("path", "record_no", "text")
    records = records.select("path", "record_no", "text").unionByName(waited)
    new = records.where("record_no = 0").dropDuplicates(["path"])
    known = committed_batches(spark, headers, RECORD, before=batch_id).unionByName(new).dropDuplicates(["path"])
    new.write.mode("overwrite").parquet(f"{headers}/batch={batch_id}")
    (records.join(known, "path", "left_anti").withColumn("batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}"))
    return records.where("record_no > 0").unionByName(known.join(records.select("path").distinct(), "path", "left_semi"))


def merge_batch(spark: SparkSession, listing: DataFrame, records: DataFrame, output: str,
                quarantine: str, batch_id: int) -> None:
    """Append the batch's new questions to ``output`` and its wide records to ``quarantine``."""
    records = _with_file_context(spark, records, output, batch_id).checkpoint()
    scan = snap.scan_snapshots(listing, records, require_match=False)
    copies = cons.typed_copies(scan, text_of="none").rows.withColumn(
        "_arrival", F.struct(F.unix_micros("modified_at").alias("t"), F.col("path").alias("p")))
    payload = [c for c in schemas.QUESTION_COLUMNS if c != "question_id"] + ["path"]
    best = (first_copies(copies, "question_id", ["_arrival", "record_no"], payload)
            .select(*schemas.QUESTION_COLUMNS, F.col("path").alias("source_path"),
                    F.col("record_no").alias("source_record")))
    known = committed_batches(spark, output, MERGED, before=batch_id).select(F.col("question_id").alias("_known"))
    best = best.join(known, best.question_id.eqNullSafe(known._known), "left_anti")
    best.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    snap.quarantine_rows(scan).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")


def run_consolidate_stream(spark: SparkSession, records_stream: DataFrame, listing: DataFrame,
                           output: str, quarantine: str, checkpoint: str, available_now: bool = True):
    """Start the streaming merge; ``listing`` is the snapshot file listing (path, size_bytes, modified_at)."""
    shared_dir(spark)       # checkpoints need the shared folder to be set

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, listing, batch, output, quarantine, batch_id)

    writer = records_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """The streaming merge's output table: every committed batch folder."""
    return committed_batches(spark, output, MERGED)


def hourly_questions_stream(records: DataFrame) -> DataFrame:
    """created_hour, questions: distinct question ids per UTC creation hour (complete mode)."""
    keyed = records.where(F.col("question_id").isNotNull() & F.col("creation_date").isNotNull())
    hour = hour_start(F.col("creation_date")).alias("created_hour")
    first = keyed.select("question_id", hour).dropDuplicates(["question_id", "created_hour"])
    return first.groupBy("created_hour").agg(F.count(F.lit(1)).cast("bigint").alias("questions"))


def run_hourly_stream(records_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start the hourly count query; every trigger rewrites the table of counts in full."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (hourly_questions_stream(records_stream).writeStream.outputMode("complete")
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
