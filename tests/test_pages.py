"""Page classification and the take-while acceptance rule, on small pages built here.

All page bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

import brute
from qaflow import schemas
from qaflow.operators import pages as pg
from qaflow.plans import page_jobs

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def body(n: int, start: int = 0, **extra) -> str:
    items = [{"question_id": start + i, "creation_date": 1_700_000_000 - i, "title": f"t{start + i}",
              "tags": ["a", "b"]} for i in range(n)]
    return json.dumps({"items": items, "has_more": True, "quota_max": 100, "quota_remaining": 90, **extra})


def pages_df(spark, rows):
    full = [(r, p, T0 + dt.timedelta(seconds=p), T0 + dt.timedelta(seconds=p + 1), s, b) for r, p, s, b in rows]
    return spark.createDataFrame(full, schemas.API_PAGES)


@pytest.fixture(scope="module")
def odd_pages(spark):
    return pages_df(spark, [
        ("run-a", 1, 200, body(100, 0)),
        ("run-a", 2, 200, body(100, 100)),
        ("run-a", 2, 200, body(100, 100)),            # landed twice, identical
        ("run-a", 3, 200, body(100, 200)),
        ("run-a", 4, 200, body(100, 300)),
        ("run-b", 1, 200, body(3, 1000)),
        ("run-b", 2, 429, '{"error_id":502}'),
        ("run-b", 3, 200, body(3, 2000)),             # after a failed page: never accepted
        ("run-c", 1, 200, '{"items": [{"question_id": 1'),   # truncated JSON
        ("run-d", 1, 200, '{"has_more": false}'),
        ("run-e", 1, 200, '{"items": null}'),
        ("run-f", 1, 200, '{"items": []}'),
        ("run-g", 1, 200, body(2, 5000)),
        ("run-g", 3, 200, body(2, 6000)),             # page 2 missing
        ("run-h", 1, 200, '<html>busy</html>'),
        ("run-i", 2, 200, body(1, 7000)),             # no page 1 at all
    ])


def test_states(odd_pages):
    got = {(r.run_id, r.page): (r.state, r.n_items)
           for r in pg.classify_pages(pg.distinct_pages(odd_pages)).collect()}
    assert got[("run-a", 1)] == ("ok", 100)
    assert got[("run-b", 2)] == ("http_error", None)
    assert got[("run-c", 1)] == ("bad_json", None)
    assert got[("run-d", 1)] == ("no_items", None)
    assert got[("run-e", 1)] == ("empty", 0)
    assert got[("run-f", 1)] == ("empty", 0)
    assert got[("run-h", 1)] == ("bad_json", None)
    assert len(got) == 15


def test_ingest_matches_brute_force(spark, small_dir):
    pages = brute.table(small_dir, "api_pages").drop_duplicates(["run_id", "page"])
    expected = set()
    for run_id, group in pages.groupby("run_id"):
        group = group.set_index("page")
        total, p = 0, 1
        while p in group.index and total < 20000:
            row = group.loc[p]
            try:
                env = json.loads(row["body"]) if row["status"] == 200 else None
            except ValueError:
                env = None
            if not isinstance(env, dict) or not env.get("items"):
                break
            for pos, item in enumerate(env["items"]):
                expected.add((run_id, p, pos, item.get("question_id")))
            total += len(env["items"])
            p += 1
    got = {(r.run_id, r.page, r.pos, r.question_id)
           for r in page_jobs.accepted_item_rows(spark, small_dir).collect()}
    assert got == expected
