"""The JSON envelope of an API response page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
NO_ITEMS = "no_items"
EMPTY = "empty"
OK = "ok"

# The envelope fields the jobs read; items stay JSON text, one string per item.
ENVELOPE_SCHEMA = "items array<string>, has_more boolean, quota_max bigint, quota_remaining bigint"


def envelope(body: Column) -> Column:
    return F.from_json(body, ENVELOPE_SCHEMA)


def page_state(status: Column, body: Column, env: Column) -> Column:
    """http_error, bad_json, no_items, empty or ok, tested in that order."""
    keys = F.json_object_keys(body)
    # As the only element of an array the body is read to its end, so text after the object shows.
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    items = env.getField("items")
    return (F.when(status.isNull() | (status != 200), F.lit(HTTP_ERROR))
            .when(keys.isNull() | ~whole, F.lit(BAD_JSON))
            .when(~F.array_contains(keys, "items"), F.lit(NO_ITEMS))
            .when(items.isNull() | (F.size(items) == 0), F.lit(EMPTY))
            .otherwise(F.lit(OK)))


def item_count(state: Column, env: Column) -> Column:
    """Items on an ok page, 0 on an empty page, null otherwise."""
    return (F.when(state == OK, F.size(env.getField("items")).cast("bigint"))
            .when(state == EMPTY, F.lit(0).cast("bigint")))
