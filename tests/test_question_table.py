"""The stored question table: captures in any order, twice, and after a stop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from qaflow import schemas
from qaflow.operators import latest_values as lv
from qaflow.plans import question_table as qt
from qaflow.session import new_work_dir
from qaflow.sinks import added

COLUMNS = ["title", "score", "tags"]


def capture(spark, rows):
    """Copies as (question_id, title, score, tags, capture time, record)."""
    table = spark.createDataFrame(rows, "question_id bigint, title string, score bigint, tags array<string>, captured_at timestamp, record bigint")
    for name in lv.FIELDS:
        if name not in COLUMNS:
            table = table.withColumn(name, F.lit(None).cast("string" if name == "body" else "bigint"))
    return table.withColumn("rank", lv.rank(F.col("captured_at"), F.col("record")))


def newest(rows):
    """The first non-null value of each field, latest capture first."""
    found = {}
    for row in sorted(rows, key=lambda r: (-(r[4].timestamp() if r[4] else 0), r[5])):
        if row[0] is None:
            continue
        values = found.setdefault(row[0], [None, None, None, None, None])
        for i in range(3):
            if values[i] is None:
                values[i] = row[i + 1]
        if row[4]:
            values[3] = min(values[3] or row[4], row[4])
            values[4] = max(values[4] or row[4], row[4])
    return found


def as_dict(df):
    return {r.question_id: [r.title, r.score, r.tags, r.first_seen, r.last_seen] for r in df.collect()}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    day = lambda n: dt.datetime(2026, 3, n)
    return [(draw.choice([None, 1, 2, 3, 4, 5]), draw.choice([None, "a", "b", ""]), draw.choice([None, 0, 7, 9]), draw.choice([None, [], ["x", "y"]]),
             draw.choice([None, *map(day, range(1, 9))]), i) for i in range(60)]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_repetition_of_captures_do_not_matter(spark, rows, seed):
    root, draw = new_work_dir(spark, "table"), random.Random(seed)
    parts = [rows[i::6] for i in range(6)]
    for part in draw.sample([*parts, parts[0], parts[3]], 8):
        added.add(spark, root, lv.ranked_values(capture(spark, part)))
        added.merge_small(spark, root, lv.merge_values)
    assert as_dict(lv.current_values(added.read(spark, root))) == newest(rows)
    assert len(added.commits(spark, root)) < 8


def files_and_records(spark, names):
    """Made-up snapshot files: each holds question 1 with its own score, and one question of its own; only the first has titles."""
    listing, records = [], []
    for i, name in enumerate(names):
        listing.append((name, 10 + i, dt.datetime(2026, 5, 1 + i)))
        head, cell = ("question_id,score,title", ",t") if i == 0 else ("question_id,score", "")
        records += [(name, 0, head), (name, 1, f"1,{i}{cell}"), (name, 2, f"{10 + i},{i}{cell}")]
    return spark.createDataFrame(listing, schemas.SNAPSHOT_FILES), spark.createDataFrame(records, schemas.SNAPSHOT_RECORDS)


def test_only_new_files_are_applied_and_a_stop_loses_none(spark, monkeypatch):
    root, names = new_work_dir(spark, "table"), [f"qa_raw_2_2026050{i}_1200.csv" for i in range(1, 4)]
    pages = spark.createDataFrame([], schemas.API_PAGES)
    files, records = files_and_records(spark, names)
    late = files.where(files.path == names[1])      # the file between the others lands last
    first = qt.refresh_question_table(spark, root, files.where(files.path != names[1]), records, pages)
    assert {r.question_id: (r.score, r.title) for r in first.collect()} == {1: (2, "t"), 10: (0, "t"), 12: (2, None)}

    merged, applied = added.add, []

    def stop_before_noting(spark, path, rows):
        if path.endswith("/captures"):
            raise KeyboardInterrupt
        merged(spark, path, rows)

    monkeypatch.setattr(added, "add", stop_before_noting)
    with pytest.raises(KeyboardInterrupt):
        qt.refresh_question_table(spark, root, files, records, pages)
    monkeypatch.setattr(added, "add", merged)
    monkeypatch.setattr(qt, "file_copies", lambda some, r, read=qt.file_copies: applied.extend(x.path for x in some.collect()) or read(some, r))
    for _ in range(2):
        table = qt.refresh_question_table(spark, root, files, records, pages)
    assert applied == [late.first().path]
    assert {r.question_id: (r.score, r.title) for r in table.collect()} == {1: (2, "t"), 10: (0, "t"), 11: (1, None), 12: (2, None)}


def test_no_captures(spark):
    files, records = files_and_records(spark, [])
    assert qt.refresh_question_table(spark, new_work_dir(spark, "table"), files, records, spark.createDataFrame([], schemas.API_PAGES)).count() == 0


def test_merging_keeps_few_folders_and_all_rows(spark):
    root = new_work_dir(spark, "table")
    for i in range(9):
        added.add(spark, root, spark.range(i * 100, i * 100 + 100).coalesce(1))
        added.merge_small(spark, root)
    assert len(added.commits(spark, root)) <= 4 and sorted(r.id for r in added.read(spark, root).collect()) == list(range(900))
