"""Serialized tag lists, in JSON spelling or Python-literal spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQ = r"'(?:[^'\\]|\\.)*+'"
_DQ = r'"(?:[^"\\]|\\.)*+"'
_ITEM = rf"(?:{_SQ}|{_DQ})"

# ["a", "b"]: double quotes only, read by JSON's rules.
JSON_LIST = rf"^\s*\[\s*(?:{_DQ}\s*(?:,\s*{_DQ}\s*)*)?\]\s*\z"
# ['a', "it's"]: at least one single-quoted string; a comma may follow the last one.
LITERAL_LIST = rf"^\s*\[\s*(?:{_DQ}\s*,\s*)*{_SQ}\s*(?:,\s*{_ITEM}\s*)*(?:,\s*)?\]\s*\z"

# The backslash that starts an escape, behind any number of escaped backslashes.
_ESCAPE = r"(?<!\\)((?:\\\\)*)\\"


def _literal_as_json(cell: Column) -> Column:
    """Python's string escapes respelled for the JSON reader; unknown ones keep their backslash."""
    out = F.regexp_replace(cell, r",\s*\]\s*\z", "]")
    for escape, spelled in [("x([0-9a-fA-F]{2})", r"\\u00$2"), ("(')", r"\\u0027"), ("(a)", r"\\u0007"),
                            ("(v)", r"\\u000b"), (r"([^\\'\"nrtbfuxUN0-7])", r"\\\\$2")]:
        out = F.regexp_replace(out, _ESCAPE + escape, "$1" + spelled)
    return out


def parse_tags(cell: Column) -> Column:
    """array<string> of the tags in order; [] gives an empty array, other text null.

    Escapes follow the spelling of the list.  Octal, named and eight-digit
    escapes of Python literals are not read and give null.
    """
    return (F.when(cell.rlike(JSON_LIST), F.from_json(cell, "array<string>"))
            .when(cell.rlike(LITERAL_LIST),
                  F.from_json(_literal_as_json(cell), "array<string>", {"allowSingleQuotes": "true"})))


def distinct_tags(cell: Column) -> Column:
    """The tags of one question with repeats removed (first occurrence kept)."""
    return F.array_distinct(parse_tags(cell))
