"""Parallel reading of one CSV file, with splits small enough to cut records and quoted fields."""

from __future__ import annotations

import csv
import random

import pytest

from qaflow.sources import quoted_csv


@pytest.fixture
def small_splits(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def records_of(text: str) -> list[str]:
    """Records by reading one character after another."""
    found, quoted, at = [], False, 0
    for i, letter in enumerate(text):
        if letter == '"':
            quoted = not quoted
        elif letter == "\n" and not quoted:
            found.append(text[at:i])
            at = i + 1
    return found + ([text[at:]] if at < len(text) else [])


@pytest.mark.parametrize("seed", range(2))
def test_records_across_splits(spark, small_splits, tmp_path, seed):
    draw = random.Random(seed)
    field = lambda: "".join(draw.choice(['a', "é", ",", '"', "\n", "\r\n", " ", "x" * 9]) for _ in range(draw.choice([0, 2, 5, 60 if seed else 600])))
    path = tmp_path / "rows.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([[field() for _ in range(3)] for _ in range(40)])
    text = path.read_bytes().decode()
    read = quoted_csv.read_records(spark, str(path))
    assert [r.text for r in sorted(read.collect(), key=lambda r: r.record_no)] == records_of(text)
    assert sorted(r.record_no for r in read.collect()) == list(range(40))
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 2


def test_small_and_empty_files(spark, tmp_path):
    for i, text in enumerate(["", "a,b\n", "a,b", '"a\nb"\n\nc\n']):
        path = tmp_path / f"{i}.csv"
        path.write_text(text)
        got = sorted(tuple(r) for r in quoted_csv.read_records(spark, str(path)).collect())
        assert got == list(enumerate(records_of(text)))
