"""Landed API pages: classify each response, accept whole pages per run, flatten items.

A collection run asks the API for pages 1, 2, ... of a newest-first listing
and stops at the first failed response or once it holds ``max_records``
items.  Here the responses are already landed in a table, so the same rule
is a take-while over each run's pages:

    page p is accepted  <=>  pages 1..p all exist and are ok
                             and pages 1..p-1 hold fewer than max_records items

Only page metadata (run, page, state, item count) goes through the per-run
window; page bodies stay hash-partitioned by (run_id, page) from the
de-duplication, so the join that brings the accepted bodies back exchanges
only the small accepted-key side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaflow.functions import csv as csvf
from qaflow.functions.envelope import EMPTY, OK, envelope, item_count, page_state

DEFAULT_MAX_RECORDS = 20000

# Typed fields of a question item; keys an item lacks read as null.
ITEM_SCHEMA = ("question_id bigint, creation_date bigint, score bigint, answer_count bigint, "
               "view_count bigint, favorite_count bigint, title string, body string, tags array<string>")

ITEM_COLUMNS = ["question_id", "creation_date", "score", "answer_count", "view_count",
                "favorite_count", "title", "body", "tags"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page): pages landed twice are identical, so either copy serves."""
    return pages.dropDuplicates(["run_id", "page"])


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``state``, ``n_items``, ``quota_max`` and ``quota_remaining`` decoded from ``body``."""
    env = envelope(F.col("body"))
    state = page_state(F.col("status"), F.col("body"), env)
    return (pages.withColumn("_env", env)
            .withColumn("state", state)
            .withColumn("n_items", item_count(F.col("state"), F.col("_env")))
            .withColumn("quota_max", F.when(F.col("state").isin(OK, EMPTY), F.col("_env.quota_max")))
            .withColumn("quota_remaining", F.when(F.col("state").isin(OK, EMPTY), F.col("_env.quota_remaining")))
            .drop("_env"))


def page_acceptance(classified: DataFrame, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Page metadata with ``items_before`` and ``accepted`` under the take-while rule.

    The window runs over one row of metadata per page; bodies are not carried.
    """
    meta = classified.select("run_id", "page", "status", "state", "n_items")
    by_page = Window.partitionBy("run_id").orderBy("page")
    so_far = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    ok_so_far = F.count(F.when((F.col("state") == OK) & (F.col("page") >= 1), 1)).over(so_far)
    items_before = F.coalesce(F.sum("n_items").over(before), F.lit(0)).cast("bigint")
    return (meta.withColumn("items_before", items_before)
            .withColumn("accepted", (ok_so_far == F.col("page")) & (F.col("state") == OK)
                        & (F.col("items_before") < F.lit(max_records))))


def accepted_items(deduped: DataFrame, acceptance: DataFrame) -> DataFrame:
    """One row per element of items on an accepted page: run_id, page, pos, seq, item (JSON text)."""
    keys = acceptance.where("accepted").select("run_id", "page", "items_before")
    pages = deduped.join(keys, ["run_id", "page"])
    exploded = pages.select("run_id", "page", "items_before",
                            F.posexplode(envelope(F.col("body")).getField("items")).alias("pos", "item"))
    return exploded.select("run_id", F.col("page").cast("int"), F.col("pos").cast("int"),
                           (F.col("items_before") + F.col("pos") + 1).cast("bigint").alias("seq"), "item")


def typed_items(items: DataFrame) -> DataFrame:
    """The documented question fields of each item, typed; absent keys give null."""
    parsed = F.from_json(F.col("item"), ITEM_SCHEMA)
    return items.select("run_id", "page", "pos", "seq", "item",
                        *[parsed.getField(c).alias(c) for c in ITEM_COLUMNS])


def item_entries(item: Column) -> Column:
    """The item as map<string,string>: scalar values as text, lists and objects as JSON text."""
    return F.from_json(item, "map<string,string>")


def with_entries(items: DataFrame) -> DataFrame:
    """Add ``entries`` (``item_entries`` of ``item``) so later steps parse each item once."""
    return items if "entries" in items.columns else items.withColumn("entries", item_entries(F.col("item")))


def run_columns(items: DataFrame) -> DataFrame:
    """Per run, every top-level item key in first-seen order: run_id, column_name, ordinal, n_present.

    Keys come from the parsed entries, which keep the item's key order.
    """
    keyed = (with_entries(items)
             .select("run_id", "seq", F.posexplode(F.map_entries("entries")).alias("key_pos", "e"))
             .select("run_id", "seq", "key_pos", F.col("e.key").alias("key"), F.col("e.value").alias("value")))
    present = F.col("value").isNotNull()
    per_key = (keyed.groupBy("run_id", F.col("key").alias("column_name"))
               .agg(F.min(F.struct("seq", "key_pos")).alias("_first"),
                    F.count(F.when(present, 1)).alias("n_present")))
    # A run's keys number in the tens, so this window is over a small table.
    order = Window.partitionBy("run_id").orderBy(F.col("_first.seq"), F.col("_first.key_pos"))
    return per_key.select("run_id", "column_name", F.row_number().over(order).cast("int").alias("ordinal"),
                          F.col("n_present").cast("bigint"))


def run_report(classified: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Per run: pages landed and accepted, records kept, and the page and reason the run stopped."""
    per_run = acceptance.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.count(F.when(F.col("accepted"), 1)).alias("pages_accepted"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n_items"))), F.lit(0)).alias("records"),
        F.max("page").alias("max_page"))
    per_run = per_run.withColumn("stop_page", (F.col("pages_accepted") + 1).cast("int"))
    stop = classified.select("run_id", F.col("page").alias("stop_page"), F.col("state").alias("_state"),
                             F.col("status").alias("stop_status"))
    joined = per_run.join(stop, ["run_id", "stop_page"], "left")
    reason = (F.when(F.col("_state").isNotNull() & (F.col("_state") != OK), F.col("_state"))
              .when(F.col("_state") == OK, F.lit("cap"))
              .when(F.col("max_page") > F.col("stop_page"), F.lit("gap"))
              .otherwise(F.lit("end")))
    return joined.select("run_id", F.col("pages_landed").cast("bigint"), F.col("pages_accepted").cast("bigint"),
                         F.col("records").cast("bigint"), "stop_page", reason.alias("stop_reason"),
                         F.col("stop_status").cast("int"))


def quota_usage(classified: DataFrame) -> DataFrame:
    """Per run, quota use from the pages that carry both quota figures."""
    carrying = classified.where(F.col("quota_remaining").isNotNull() & F.col("quota_max").isNotNull())
    agg = carrying.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min_by("quota_remaining", "page").alias("first_remaining"),
        F.max_by("quota_remaining", "page").alias("last_remaining"),
        F.max("quota_max").alias("quota_max"))
    return agg.select("run_id", F.col("pages").cast("bigint"), F.col("first_remaining").cast("bigint"),
                      F.col("last_remaining").cast("bigint"),
                      (F.col("first_remaining") - F.col("last_remaining")).cast("bigint").alias("used"),
                      F.col("quota_max").cast("bigint"))


def repeated_items(typed: DataFrame) -> DataFrame:
    """Questions a run received more than once: copies and the first and last page holding them."""
    return (typed.where(F.col("question_id").isNotNull())
            .groupBy("run_id", "question_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("page").alias("first_page"),
                 F.max("page").alias("last_page"))
            .where(F.col("copies") >= 2)
            .select("run_id", "question_id", F.col("copies").cast("bigint"),
                    F.col("first_page").cast("int"), F.col("last_page").cast("int")))


def snapshot_lines(items: DataFrame, columns: DataFrame) -> DataFrame:
    """Each run's snapshot as CSV lines: run_id, seq, value, the header line at seq 0.

    ``columns`` is ``run_columns`` output (one row per run and key), which is
    gathered into one key array per run before the join.
    """
    keys = (columns.groupBy("run_id")
            .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))).alias("_k"))
            .select("run_id", F.col("_k.column_name").alias("_keys")))
    header = keys.select("run_id", F.lit(0).cast("bigint").alias("seq"),
                         F.concat_ws(",", F.transform("_keys", csvf.csv_field)).alias("value"))
    values = F.transform(F.col("_keys"), lambda k: csvf.csv_field(F.try_element_at(F.col("entries"), k)))
    lines = with_entries(items).join(keys, "run_id").select("run_id", "seq", F.concat_ws(",", values).alias("value"))
    return header.unionByName(lines)
