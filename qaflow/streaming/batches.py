"""Output tables of streaming jobs: one folder per micro-batch, replaced when the batch runs again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qaflow import fs


def committed_batches(spark: SparkSession, output: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all complete micro-batches, or of those before number ``before``."""
    paths = [st.path for st in fs.list_dir(spark, output) if st.is_dir and st.name.startswith("batch=")
             and (before is None or int(st.name.split("=", 1)[1]) < before) and fs.exists(spark, f"{st.path}/_SUCCESS")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
