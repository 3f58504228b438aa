"""Typing cell text: whole numbers, decimals and booleans, decided by pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and digits, optionally a point and only zeros ("12.0").
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?\z"
# Decimal number with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Boolean spellings of the snapshot files.
BOOLEAN_WORDS = ["True", "False"]


def to_bigint(text: Column) -> Column:
    """Whole-number text as bigint ("12.0" reads as 12); anything else is null."""
    digits = F.regexp_replace(text, r"\.0+\z", "")
    return F.when(text.rlike(WHOLE_NUMBER), digits.try_cast("bigint"))


def to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))


def type_flags(text: Column) -> dict[str, Column]:
    """Per-value tests whose conjunction over a column decides its type."""
    return {
        "bigint": text.rlike(WHOLE_NUMBER),
        "double": text.rlike(DECIMAL_NUMBER),
        "boolean": text.isin(BOOLEAN_WORDS),
    }


def cast_text(text: Column, type_name: str) -> Column:
    if type_name == "bigint":
        return to_bigint(text)
    if type_name == "double":
        return to_double(text)
    if type_name == "boolean":
        return to_boolean(text)
    return text
