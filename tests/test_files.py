"""Writing and reading real files: the dataset file, collected runs and late snapshot files."""

from __future__ import annotations

import csv
import io
import os

import brute
import pytest
from qaflow.plans import jobs
from qaflow.sources import tables


def test_work_folder_follows_the_content_of_its_tables(spark, tmp_path):
    table = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(table)
    first = tables.stable_work_dir(spark, "x", str(tmp_path), ["t"])
    assert tables.stable_work_dir(spark, "x", str(tmp_path), ["t"]) == first
    spark.range(4).write.mode("append").parquet(table)
    assert tables.stable_work_dir(spark, "x", str(tmp_path), ["t"]) != first


def test_each_record_is_split_once(spark, small_dir):
    plan = jobs.snapshot_scan(spark, small_dir).accepted.select("cells")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("-1.#QNAN") == 1   # a missing-value spelling, looked for in each data cell
