"""Readers for the landed tables, always under a declared schema.

A landing folder holds one Parquet dataset per table:

* ``api_pages``        - one row per page request of a collection run
* ``snapshot_files``   - the listing of the collection folders
* ``snapshot_records`` - the text of those files, one row per CSV record
* ``answers``          - answer records fetched for the questions
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import qaflow
from qaflow import fs, schemas
from qaflow.session import shared_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A table landed as a few large row groups scans in a few tasks, and every
    narrow step after it (cell splitting, JSON decoding) would run in those
    tasks alone.  Scans of large tables already have more splits than cores
    and are returned unchanged, so no shuffle is added where it is not needed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _input_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()


def growing_work_dir(spark: SparkSession, label: str, folder: str, names: list[str], key: str = "") -> str:
    """A work folder that stays the same while its input tables only gain files.

    A stored table or a stream's checkpoint in it goes on when new files land.  When a
    file that was there before has changed or is gone, or with a newer version of the code, work starts
    afresh in another folder.
    """
    digest = hashlib.sha1(f"{qaflow.__version__}|{folder}|{key}".encode()).hexdigest()[:12]
    base = f"{shared_dir(spark)}/{label}-{digest}"
    files = reduce(DataFrame.unionByName, [_input_files(spark, folder, name) for name in names]).checkpoint()
    starts = sorted(int(st.name) for st in fs.list_dir(spark, base) if st.name.isdigit() and fs.exists(spark, f"{st.path}/_inputs/_SUCCESS"))
    if starts:
        work = f"{base}/{starts[-1]}"
        known = spark.read.parquet(f"{work}/_inputs").checkpoint()
        if known.join(files, files.columns, "left_anti").isEmpty():
            files.join(known, files.columns, "left_anti").write.mode("append").parquet(f"{work}/_inputs")
            return work
    work = f"{base}/{starts[-1] + 1 if starts else 1}"
    files.write.mode("overwrite").parquet(f"{work}/_inputs")
    return work


def stable_work_dir(spark: SparkSession, label: str, folder: str, names: list[str], key: str = "") -> str:
    """A work folder named after the files of its input tables and the library version.

    A rerun after a stop finds its own progress; changed tables or a newer
    version of the code start afresh.
    """
    digest = hashlib.sha1(f"{qaflow.__version__}|{folder}|{key}".encode())
    for name in names:
        state = _input_files(spark, folder, name).agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("h")).first()
        digest.update(f"|{name}|{state.n}|{state.h}".encode())
    return f"{shared_dir(spark)}/{label}-{digest.hexdigest()[:12]}"


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.schema(schemas.API_PAGES).parquet(table_path(folder, "api_pages")))


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.SNAPSHOT_FILES).parquet(table_path(folder, "snapshot_files"))


def read_snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.schema(schemas.SNAPSHOT_RECORDS).parquet(table_path(folder, "snapshot_records")))


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.schema(schemas.ANSWERS).parquet(table_path(folder, "answers")))


def read_table_stream(spark: SparkSession, folder: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream under its declared schema.

    A table stored as a folder of Parquet files streams that folder, new files
    being picked up as they land.  A table stored as one file streams its
    parent folder restricted to that file name, since a file stream source
    watches folders.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
