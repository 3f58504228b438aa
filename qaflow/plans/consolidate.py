"""Merging raw snapshots into the question dataset.

``consolidate`` is the flagship pipeline:

    listing -> matched files -> headers -> cells per record (quarantine wide records)
            -> union by column name -> typed documented columns
            -> first copy per question_id (file order, then record order)
            -> newest-first position -> one CSV file

Rows cross the network at two exchanges only: the hash exchange of the
per-question minimum (already reduced map-side) and the range exchange that
numbers the result.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow import schemas
from qaflow.functions import values
from qaflow.operators import snapshots as snap
from qaflow.operators.dedup import first_copies, newest_first_order, with_position
from qaflow.sinks.csv_text import write_single_csv

log = logging.getLogger("qaflow")

FINAL_NAME = "qa_final.csv"

# Copy order of the first-read merge: file (folder order, then name), then record.
FIRST_READ = ["file_no", "record_no"]


@dataclass
class Copies:
    """Every accepted data record as a typed row, with its provenance."""

    rows: DataFrame
    union_names: list[str]
    extra: dict[str, str] = field(default_factory=dict)   # union name -> internal text column

    def extra_columns(self) -> list[str]:
        return list(self.extra.values())


def typed_copies(scan: snap.SnapshotScan, union_names: list[str] | None = None,
                 text_of: str = "extra") -> Copies:
    """One row per accepted record: the nine documented columns typed, other columns as text.

    ``text_of`` chooses which union columns also travel as raw cell text:
    ``"extra"`` (those outside the nine), ``"all"`` or ``"none"``.
    """
    names = union_names if union_names is not None else snap.union_column_names(scan.manifest)
    cols = [F.col("file_no"), F.col("path"), F.col("record_no"), F.col("captured_at"), F.col("modified_at")]
    for name in schemas.QUESTION_COLUMNS:
        if name in names:
            text = snap.cell(name)
            value = values.to_bigint(text) if name in schemas.INTEGER_COLUMNS else text
        else:
            value = F.lit(None).cast(schemas.question_type(name))
        cols.append(value.alias(name))
    extra = {}
    for i, name in enumerate(names):
        if text_of == "all" or (text_of == "extra" and name not in schemas.QUESTION_COLUMNS):
            extra[name] = f"_u{i}"
            cols.append(snap.cell(name).alias(f"_u{i}"))
    return Copies(scan.accepted.select(*cols), names, extra)


def winners(copies: Copies, order: list[str], count_as: str | None = None,
            keep_extra: bool = True) -> DataFrame:
    """First copy per question_id under ``order``; provenance kept as source_path/source_record."""
    payload = ["path"] + [c for c in schemas.QUESTION_COLUMNS if c != "question_id"]
    payload += ["captured_at"]
    if keep_extra:
        payload += copies.extra_columns()
    order_cols = [c for c in order]
    best = first_copies(copies.rows, "question_id", order_cols, [c for c in payload if c not in order_cols],
                        count_as=count_as)
    return best.withColumnRenamed("path", "source_path").withColumn("source_record", F.col("record_no"))


@dataclass
class Dataset:
    rows: DataFrame                 # documented columns, provenance, position, extra text columns
    union_names: list[str]
    extra: dict[str, str]

    OUTPUT = schemas.QUESTION_COLUMNS + ["source_path", "source_record", "position"]

    def result(self) -> DataFrame:
        return self.rows.select(*self.OUTPUT)

    def file_values(self) -> list[Column]:
        """Values of every union column, in union order, as the dataset file holds them."""
        out = []
        for name in self.union_names:
            out.append(F.col(name) if name in schemas.QUESTION_COLUMNS else F.col(self.extra[name]))
        return out

    def typed(self, types: dict[str, str]) -> DataFrame:
        """Every union column under its own name: the documented columns as declared, the others
        cast to the type ``infer_types`` found for them (``types``: column name -> type name)."""
        cols = []
        for name in self.union_names:
            if name in schemas.QUESTION_COLUMNS:
                cols.append(F.col(name))
            else:
                cols.append(values.cast_text(F.col(self.extra[name]), types.get(name, "string")).alias(name))
        return self.rows.select(*cols, "source_path", "source_record", "position")


def consolidate_rows(files: DataFrame, records: DataFrame, folders=snap.DEFAULT_FOLDERS,
                     pattern: str = snap.DEFAULT_PATTERN, order: list[str] | None = None) -> tuple[Dataset, snap.SnapshotScan]:
    """The deduplicated, positioned dataset over the matched snapshot files."""
    scan = snap.scan_snapshots(files, records, folders, pattern)
    copies = typed_copies(scan)
    best = winners(copies, order or FIRST_READ)
    positioned = with_position(best, newest_first_order())
    return Dataset(positioned, copies.union_names, copies.extra), scan


def freshest_order(copies: DataFrame) -> DataFrame:
    """Add the sort key of the freshest-capture rule: latest capture first, missing capture last."""
    return copies.withColumn("_fresh", F.coalesce(-F.unix_micros("captured_at"), F.lit(2 ** 62)))


FRESHEST = ["_fresh", "file_no", "record_no"]


def write_dataset(spark: SparkSession, dataset: Dataset, work_dir: str, name: str = FINAL_NAME) -> str:
    """Overwrite ``<work_dir>/data/<name>`` with every union column, newest first."""
    target = f"{work_dir.rstrip('/')}/data/{name}"
    staging = f"{work_dir.rstrip('/')}/_staging_dataset"
    return write_single_csv(spark, dataset.rows, dataset.union_names, dataset.file_values(),
                            "position", target, staging, overwrite=True)


@dataclass
class Report:
    files: int
    rows_per_file: list[tuple[str, int]]
    unique_questions: int
    preview: list


def report(dataset: Dataset, scan: snap.SnapshotScan, n: int = 5) -> Report:
    """The merge's console report: files found, rows per file, unique questions, five newest rows."""
    per_file = [(r.path, r.n_rows) for r in snap.rows_per_file(scan).orderBy("file_no").collect()]
    unique = dataset.rows.count()
    preview = (dataset.rows.where(F.col("position") <= n).orderBy("position")
               .select("position", "question_id", "title", "creation_date", "score").collect())
    rep = Report(scan.n_files, per_file, unique, preview)
    log.info("files found: %d", rep.files)
    for path, rows in per_file:
        log.info("loaded %s: %d rows", path, rows)
    log.info("unique questions: %d", unique)
    for row in preview:
        log.info("newest: %s", row)
    return rep
