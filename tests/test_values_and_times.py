"""Typed cells, page states and UTC calendars on rows made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from qaflow.functions.envelope import envelope, page_state
from qaflow.functions.tags import parse_tags
from qaflow.functions.time import name_minute, utc_text
from qaflow.functions.values import to_bigint, to_double
from qaflow.operators.copies import owner_user_id
from qaflow.operators.tag_stats import month_of
from qaflow.operators.timing import weekday_hour_counts


def test_a_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12.0",), ("12.0\n",), ("1e3\n",)], "t string")
    got = rows.select(to_bigint(F.col("t")), to_double(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(12, 12.0), (None, None), (12, 12.0), (None, None), (None, None)]


def test_text_after_the_object_makes_a_page_bad(spark):
    bodies = ['{"items":[{"a":1}]}', '{"items":[{"a":1}]} \n', '{"items":[{"a":1}]}<html>', '{"items":[]}{"x":1}', "[1]", None]
    rows = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    got = rows.select(page_state(F.col("status"), F.col("body"), envelope(F.col("body"))).alias("s")).collect()
    assert [r.s for r in got] == ["ok", "ok", "bad_json", "bad_json", "bad_json", "bad_json"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_calendars_do_not_follow_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Saturday 2026-01-31 23:30 UTC
        rows = spark.createDataFrame([(1769902200,)], "creation_date bigint")
        cell = weekday_hour_counts(spark, rows).where("questions > 0").first()
        assert (cell.weekday, cell.hour_of_day) == (6, 23)
        assert rows.select(month_of(F.col("creation_date"))).first()[0] == datetime.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tag_lists_follow_their_spelling(spark):
    # Made-up cells in both spellings, some of them broken.
    cells = {r"['caf\xe9', 'it\'s', 'a\d']": ["café", "it's", r"a\d"], "['a',]": ["a"], r'["a\x"]': None,
             r'["caf\u00e9"]': ["café"], '''["it's", 'b']''': ["it's", "b"], "[]": [], "[1]": None, r"['a\\x41']": [r"a\x41"],
             '["a"] tail': None}
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", parse_tags(F.col("c")).alias("t")).collect()
    assert {r.c: r.t for r in rows} == cells


def test_owner_objects_with_missing_and_truth_values(spark):
    owners = ["{'user_id': 5, 'link': None, 'ok': True}", '{"user_id": 6, "link": null}', "{'name': 'None, True', 'user_id': 7}"]
    rows = spark.createDataFrame([(o,) for o in owners], "o string").select(owner_user_id(F.col("o")).alias("u")).collect()
    assert [r.u for r in rows] == [5, 6, 7]


def test_utc_texts_do_not_depend_on_the_session_zone(spark):
    # 02:30 UTC on the night when clocks go forward, and both passes of the hour when they go back.
    seconds = [1_774_751_400, 1_792_888_200, 1_792_891_800, -1]
    want = ["2026-03-29 02:30:00", "2026-10-25 00:30:00", "2026-10-25 01:30:00", "1969-12-31 23:59:59"]
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ["Europe/Berlin", "America/New_York", "UTC"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        times = F.timestamp_seconds("s")
        got = spark.createDataFrame([(i, s) for i, s in enumerate([*seconds, None])], "i int, s bigint").orderBy("i").select(
            utc_text(times).alias("text"), name_minute(times).alias("minute")).collect()
        spark.conf.set("spark.sql.session.timeZone", before)
        assert [r.text for r in got] == [*want, None]
        assert [r.minute for r in got] == [*(w[:16].replace("-", "").replace(" ", "_").replace(":", "") for w in want), None]
