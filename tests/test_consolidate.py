"""The merge against a record-at-a-time version, on the smallest tables and on the odd-rows copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from qaflow.operators import snapshots as snap
from qaflow.plans import jobs

NINE = brute.NINE


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_discover_order(spark, folder):
    got = [r.path for r in jobs.discover_snapshots_job(spark, folder).orderBy("file_no").collect()]
    assert got == brute.matched_files(folder)


def test_first_copy_wins(spark, folder):
    expected = brute.first_copies(brute.copies(folder))
    rows = jobs.dataset(spark, folder)[0].rows.collect()
    assert len(rows) == len(expected)
    pos = brute.positions(expected)
    for r in rows:
        want = expected[r.question_id]
        for c in NINE:
            assert getattr(r, c) == want[c], (r.question_id, c)
        assert (r.source_path, r.source_record) == (want["path"], want["record_no"])
        assert r.position == pos[r.question_id]


def test_freshest_copy_wins(spark, folder):
    items = brute.copies(folder)
    far_past = -1e18

    def key(c):
        t = brute.capture_time(c["name"])
        return (-(t.timestamp() if t else far_past), c["file_no"], c["record_no"])
    best = {}
    for c in sorted(items, key=key):
        best.setdefault(c["question_id"], c)
    got = {r.question_id: r for r in jobs.dataset(spark, folder, order="freshest")[0].rows.collect()}
    assert set(got) == set(best)
    for qid, want in best.items():
        assert (got[qid].source_path, got[qid].source_record) == (want["path"], want["record_no"])


def test_dedup_first_counts(spark, folder):
    items = brute.copies(folder)
    counts = {}
    for c in items:
        counts[c["question_id"]] = counts.get(c["question_id"], 0) + 1
    got = {r.question_id: r.copies for r in jobs.dedup_first_job(spark, folder).collect()}
    assert got == counts


def test_shape(spark, folder):
    items = brute.copies(folder)
    r = jobs.dataset_shape_job(spark, folder).first()
    assert r.records == len(items)
    assert r.unique_questions == len({c["question_id"] for c in items})


def test_result_does_not_depend_on_partitions(spark, small_dir):
    before = sorted(jobs.dataset(spark, small_dir)[0].rows.select("question_id", "position").collect(),
                    key=lambda r: r.position)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(jobs.dataset(spark, small_dir)[0].rows.select("question_id", "position").collect(),
                       key=lambda r: r.position)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_ids_unique(spark, small_dir):
    rows = jobs.dataset(spark, small_dir)[0].rows
    assert rows.count() == rows.select("question_id").distinct().count()
    assert rows.where(F.col("position").isNull()).count() == 0


def test_typed_union_columns(spark, small_dir):
    ds, scan = jobs.dataset(spark, small_dir)
    types = {r.column_name: r.type for r in snap.infer_types(snap.long_cells(scan.accepted)).collect()}
    typed = ds.typed(types)
    assert typed.columns[:len(ds.union_names)] == ds.union_names
    kinds = dict(typed.dtypes)
    for name, kind in types.items():
        if name not in NINE:
            assert kinds[name] == kind
    assert typed.count() == ds.rows.count()


def test_every_record_read_or_quarantined(spark, folder):
    scan = jobs.snapshot_scan(spark, folder)
    read = {(r.path, r.record_no) for r in jobs.read_snapshots_job(spark, folder).select("path", "record_no").collect()}
    held = {(r.path, r.record_no) for r in jobs.quarantine_bad_records_job(spark, folder).collect()}
    data = {(r.path, r.record_no) for r in scan.records.select("path", "record_no").collect()}
    assert not (read & held)
    assert read | held <= data
    empty_rows = {(r.path, r.record_no) for r in scan.accepted.where(F.size("cells") == 0).collect()}
    assert data - held - read <= empty_rows
