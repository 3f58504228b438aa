"""Raw CSV snapshots: find the files, read their headers, split records into cells.

The input is a file listing ``(path, size_bytes, modified_at)`` and the files'
records ``(path, record_no, text)``, where record 0 is the header.  Everything
here is a narrow transformation of the records plus small aggregates over the
listing, so the work is spread over record partitions; no file is funnelled
through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaflow.functions import csv as csvf
from qaflow.functions import values
from qaflow.functions.time import capture_time
from qaflow.operators.joins import bounded_broadcast

DEFAULT_FOLDERS = (".", "data")
DEFAULT_PATTERN = "*qa_raw_*.csv"


class NoSnapshotsError(RuntimeError):
    """No file in the searched folders matches the snapshot pattern."""


def glob_regex(pattern: str) -> str:
    """A case-sensitive, anchored Java regex for a name glob (* any text, ? one character)."""
    out = []
    literal = []
    for ch in pattern:
        if ch in "*?":
            if literal:
                out.append(r"\Q" + "".join(literal) + r"\E")
                literal = []
            out.append(".*" if ch == "*" else ".")
        else:
            literal.append(ch)
    if literal:
        out.append(r"\Q" + "".join(literal) + r"\E")
    return "^" + "".join(out) + "$"


def folder_of(path: Column, folders: tuple[str, ...]) -> tuple[Column, Column]:
    """(folder label, folder rank) for paths directly inside one of ``folders``."""
    label = F.lit(None).cast("string")
    rank = F.lit(None).cast("int")
    for i, folder in reversed(list(enumerate(folders))):
        if folder in (".", ""):
            inside = ~path.contains("/")
        else:
            prefix = folder.rstrip("/") + "/"
            rest = path.substr(len(prefix) + 1, 1 << 30)
            inside = path.startswith(prefix) & (F.length(rest) > 0) & ~rest.contains("/")
        label = F.when(inside, F.lit(folder.rstrip("/") or ".")).otherwise(label)
        rank = F.when(inside, F.lit(i)).otherwise(rank)
    return label, rank


def discover_snapshots(files: DataFrame, folders=DEFAULT_FOLDERS, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Matched snapshot files with ``file_no``: folders in the given order, then name by bytes.

    The listing holds one row per file, so the global numbering window runs
    over file metadata only, never over records.
    """
    folders = tuple(folders)
    label, rank = folder_of(F.col("path"), folders)
    name = F.regexp_extract(F.col("path"), r"[^/]*$", 0)
    listed = (files.select("path", "size_bytes", "modified_at",
                           label.alias("folder"), rank.alias("folder_rank"), name.alias("name"))
              .where(F.col("folder_rank").isNotNull() & F.col("name").rlike(glob_regex(pattern))))
    order = Window.orderBy("folder_rank", "name", "path")
    return listed.withColumn("file_no", (F.row_number().over(order) - 1).cast("int"))


def file_manifest(files: DataFrame, records: DataFrame, folders=DEFAULT_FOLDERS,
                  pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per matched file with its parsed header (null when it has none)."""
    matched = discover_snapshots(files, folders, pattern)
    first = (records.where(F.col("record_no") == 0)
             .select("path", csvf.strip_record_end(F.col("text")).alias("header_text")))
    joined = matched.join(first, "path", "left")
    header = F.when(F.col("header_text").isNotNull() & (F.col("header_text") != ""),
                    csvf.header_cells(F.col("header_text")))
    return (joined.withColumn("header", header)
            .withColumn("header_cells", F.size("header").cast("int"))
            .withColumn("captured_at", capture_time(F.col("name")))
            .drop("header_text"))


@dataclass
class SnapshotScan:
    """The matched files and their data records, split into cells."""

    manifest: DataFrame      # file_no, path, folder, name, size_bytes, modified_at, header, header_cells, captured_at
    n_files: int
    records: DataFrame       # data records of files with a header, with cells and the quarantine flag

    @property
    def accepted(self) -> DataFrame:
        return self.records.where(~F.col("quarantined"))

    @property
    def quarantined(self) -> DataFrame:
        return self.records.where(F.col("quarantined"))


def scan_snapshots(files: DataFrame, records: DataFrame, folders=DEFAULT_FOLDERS,
                   pattern: str = DEFAULT_PATTERN, require_match: bool = True) -> SnapshotScan:
    """Split every data record of every matched file into cells under its own header.

    The manifest (one row per file) is counted, which also enforces that
    something matched, and broadcast only within a checked row bound; the
    records side is never shuffled by this step.
    """
    manifest, n_files = bounded_broadcast(file_manifest(files, records, folders, pattern))
    if require_match and n_files == 0:
        raise NoSnapshotsError(f"no file matches {pattern!r} in {', '.join(folders)}")
    with_header = manifest.where(F.col("header").isNotNull()).select(
        "path", "file_no", "header", "header_cells", "captured_at", "modified_at")
    data = (records.where(F.col("record_no") >= 1)
            .join(with_header, "path")
            # Exploding a list of one keeps the split a step of its own: filters on the cells are not
            # moved below it, where each record would be split a second time.
            .withColumn("cells", F.explode(F.array(csvf.value_cells(F.col("text")))))
            .withColumn("n_cells", F.size("cells").cast("int"))
            .withColumn("quarantined", F.col("n_cells") > F.col("header_cells")))
    return SnapshotScan(manifest, n_files, data)


def snapshot_headers(manifest: DataFrame) -> DataFrame:
    """path, ordinal (1-based), column_name for every matched file that has a header."""
    return (manifest.where(F.col("header").isNotNull())
            .select("path", "file_no", F.posexplode("header").alias("pos", "column_name"))
            .select("path", "file_no", (F.col("pos") + 1).cast("int").alias("ordinal"), "column_name"))


def union_columns(manifest: DataFrame) -> DataFrame:
    """Union column names in first-seen order: column_name, ordinal, files."""
    headers = snapshot_headers(manifest)
    first = (headers.groupBy("column_name")
             .agg(F.min(F.struct("file_no", "ordinal")).alias("first_seen"),
                  F.countDistinct("path").alias("files")))
    order = Window.orderBy(F.col("first_seen.file_no"), F.col("first_seen.ordinal"))
    return first.select("column_name", F.row_number().over(order).cast("int").alias("ordinal"), "files")


def union_column_names(manifest: DataFrame) -> list[str]:
    """The union's column names, collected once: their number is the schema width."""
    return [r.column_name for r in union_columns(manifest).orderBy("ordinal").collect()]


def cell(column_name: str) -> Column:
    """The cell text of one named column of a record (null when its file lacks it)."""
    pos = F.array_position(F.col("header"), F.lit(column_name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def long_cells(data: DataFrame) -> DataFrame:
    """One row per record and header column: path, record_no, column_name, cell_value."""
    zipped = F.arrays_zip(F.col("header").alias("column_name"), F.col("cells").alias("cell_value"))
    return (data.select("path", "file_no", "record_no", F.explode(zipped).alias("z"))
            .where(F.col("z.column_name").isNotNull())
            .select("path", "file_no", "record_no", F.col("z.column_name").alias("column_name"),
                    F.col("z.cell_value").alias("cell_value")))


def infer_types(long: DataFrame) -> DataFrame:
    """column_name, type, non_null from one pass over all cells.

    The aggregate is partial per partition, so only one row per column and
    partition crosses the shuffle.
    """
    flags = values.type_flags(F.col("cell_value"))
    agg = long.groupBy("column_name").agg(
        F.count("cell_value").alias("non_null"),
        F.bool_and(F.coalesce(flags["bigint"], F.lit(True))).alias("all_bigint"),
        F.bool_and(F.coalesce(flags["double"], F.lit(True))).alias("all_double"),
        F.bool_and(F.coalesce(flags["boolean"], F.lit(True))).alias("all_boolean"),
    )
    type_name = (F.when(F.col("non_null") == 0, F.lit("string"))
                 .when(F.col("all_bigint"), F.lit("bigint"))
                 .when(F.col("all_double"), F.lit("double"))
                 .when(F.col("all_boolean"), F.lit("boolean"))
                 .otherwise(F.lit("string")))
    return agg.select("column_name", type_name.alias("type"), F.col("non_null").cast("bigint"))


def rows_per_file(scan: SnapshotScan) -> DataFrame:
    """file_no, path, n_rows, quarantined, files_found for every matched file."""
    counts = (scan.records.groupBy("path")
              .agg(F.count(F.when(~F.col("quarantined"), 1)).alias("n_rows"),
                   F.count(F.when(F.col("quarantined"), 1)).alias("quarantined")))
    return (scan.manifest.select("file_no", "path").join(counts, "path", "left")
            .select("file_no", "path",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
                    F.lit(scan.n_files).cast("bigint").alias("files_found")))


def quarantine_rows(scan: SnapshotScan) -> DataFrame:
    """path, record_no, cells, header_cells, text of records with too many cells."""
    return scan.quarantined.select("path", "record_no", F.col("n_cells").alias("cells"),
                                   "header_cells", "text")
