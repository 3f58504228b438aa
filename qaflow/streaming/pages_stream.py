"""Streaming ingestion: accept API pages as they land, emitting each kept record once.

Pages of a run can land late, twice and out of order.  Page metadata is
classified on the JVM (state, item count); a per-run state machine in
``applyInPandasWithState`` then settles pages strictly in page order:

* the state holds the next page number the run expects, the items accepted
  so far, whether the run has stopped, and of the pages that arrived early
  their numbers, states, item counts and the landed file that holds each;
* a page is released when it is the expected one: ``ok`` pages under the cap
  are accepted, anything else stops the run, after which later pages are
  dropped.

Bodies never enter the state.  Each micro-batch reads the bodies of the pages
it releases from the files they landed in, and flattens them into records with
built-in JSON functions.  It writes them to a folder of its own, which a repeated
micro-batch replaces, so a restart emits nothing twice and loses nothing.  Landed files
must stay in place until their pages are released.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from qaflow import schemas
from qaflow.functions.envelope import OK, envelope, item_count, page_state
from qaflow.operators import pages as pg
from qaflow.session import shared_dir
from qaflow.streaming.batches import committed_batches

RECORDS = f"run_id string, page int, pos int, {pg.ITEM_SCHEMA}"

RELEASED = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("items_before", T.LongType()),
    T.StructField("file", T.StringType()),
])

STATE = T.StructType([
    T.StructField("next_page", T.IntegerType()),
    T.StructField("items", T.LongType()),
    T.StructField("stopped", T.BooleanType()),
    T.StructField("held_pages", T.ArrayType(T.IntegerType())),
    T.StructField("held_states", T.ArrayType(T.StringType())),
    T.StructField("held_counts", T.ArrayType(T.LongType())),
    T.StructField("held_files", T.ArrayType(T.StringType())),
])


def settle_pages(max_records: int):
    """The per-run state function releasing accepted pages in page order."""

    def settle(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (run_id,) = key
        if state.exists:
            next_page, items, stopped, hp, hs, hc, hb = state.get
            held = {int(p): (s, c, b) for p, s, c, b in zip(hp, hs, hc, hb)}
        else:
            next_page, items, stopped, held = 1, 0, False, {}
        for batch in batches:
            if stopped:
                continue
            for p, s, c, b in zip(batch["page"], batch["state"], batch["n_items"], batch["file"]):
                p = int(p)
                if p >= next_page and p not in held:      # a page landed twice is identical
                    held[p] = (s, None if pd.isna(c) else int(c), b)
        out = []
        while not stopped and next_page in held:
            s, c, b = held.pop(next_page)
            if s != OK or items >= max_records:
                stopped = True
                break
            out.append((run_id, next_page, items, b))
            items += c
            next_page += 1
        if stopped:
            held = {}
        pages = sorted(held)
        state.update((next_page, items, stopped, pages, [held[p][0] for p in pages],
                      [held[p][1] for p in pages], [held[p][2] for p in pages]))
        if out:
            yield pd.DataFrame(out, columns=["run_id", "page", "items_before", "file"])

    return settle


def accepted_pages_stream(pages: DataFrame, max_records: int = pg.DEFAULT_MAX_RECORDS) -> DataFrame:
    """Streaming accepted pages (run_id, page, items_before, file) from a file stream of landed pages."""
    env = envelope(F.col("body"))
    classified = pages.select("run_id", "page", "body", F.col("_metadata.file_path").alias("file"),
                              page_state(F.col("status"), F.col("body"), env).alias("state"))
    classified = classified.withColumn("n_items", item_count(F.col("state"), envelope(F.col("body")))).drop("body")
    return classified.groupBy("run_id").applyInPandasWithState(
        settle_pages(max_records), RELEASED, STATE, "append", GroupStateTimeout.NoTimeout)


def with_bodies(spark: SparkSession, released: DataFrame) -> DataFrame:
    """The released pages with their bodies, read from the landed files that hold them."""
    files = [unquote(r.file) for r in released.select("file").distinct().collect()]     # landed files of one micro-batch and its gaps
    if not files:
        return released.drop("file").withColumn("body", F.lit(None).cast("string"))
    landed = spark.read.schema(schemas.API_PAGES).parquet(*files).select("run_id", "page", "body", F.col("_metadata.file_path").alias("file"))
    return landed.join(released, ["run_id", "page", "file"]).dropDuplicates(["run_id", "page"]).drop("file")


def records_of(accepted: DataFrame) -> DataFrame:
    """Flatten pages with bodies into typed records (the ingest result columns), on the JVM."""
    items = accepted.select("run_id", "page", "items_before",
                            F.posexplode(envelope(F.col("body")).getField("items")).alias("pos", "item"))
    parsed = F.from_json(F.col("item"), pg.ITEM_SCHEMA)
    return items.select("run_id", F.col("page").cast("int"), F.col("pos").cast("int"),
                        *[parsed.getField(c).alias(c) for c in pg.ITEM_COLUMNS])


def run_ingest_stream(pages: DataFrame, output: str, checkpoint: str,
                      max_records: int = pg.DEFAULT_MAX_RECORDS, available_now: bool = True):
    """Start the query adding records to ``output``; returns the StreamingQuery."""
    def each_batch(released: DataFrame, batch_id: int) -> None:
        spark = released.sparkSession
        released = released.checkpoint()        # a second pass over the state operator would cost another run of it
        records_of(with_bodies(spark, released)).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    shared_dir(pages.sparkSession)      # checkpoints need the shared folder to be set
    writer = (accepted_pages_stream(pages, max_records).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """The records that the ingest stream has emitted so far."""
    return committed_batches(spark, output, RECORDS)
