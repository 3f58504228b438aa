"""Finding licence statements in texts by ordered signature rules.

A text is searched only for signatures whose keyword it contains.  Where the
places found overlap, the more confident one wins, then the longer, then the one
listed first.  The base phrases of ``license_rules`` are always kept, and only a
place inside theirs is dropped because of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.license_rules import BASE_PHRASES, all_signatures, parsed
from qaflow.llm.text import read_documents, utf8

# On lower-cased UTF-8 a word is a run of digits, a-z and bytes of non-ASCII characters.
_WORD = rb"[0-9a-z\x80-\xff]"
_GAP = rb"[^0-9a-z\x80-\xff]+"
_IS_WORD = np.array([bool(re.match(_WORD, bytes([b]))) for b in range(256)])

SCHEMA = ("{id} bigint, n_words bigint, detections array<struct<label:string, confidence:double, base:boolean, "
          "first_word:bigint, matched:string>>")


@dataclass(frozen=True)
class Rule:
    order: int
    label: str
    confidence: float
    base: bool
    search: re.Pattern


def _spaced(pattern: str) -> bytes:
    return pattern.encode().replace(b" ?", b"(?:" + _GAP + b")?").replace(b" ", _GAP)


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(b"(?<!" + _WORD + b")(?:" + _spaced(pattern) + b")(?!" + _WORD + b")", re.DOTALL)


@cache
def rules_by_keyword() -> list[tuple[bytes, re.Pattern, list[Rule]]]:
    """The signatures under each keyword: its longest word, the keyword itself, its rules."""
    base, found = parsed(BASE_PHRASES), defaultdict(list)
    for order, (label, confidence, keyword, pattern) in enumerate(base + all_signatures()):
        words = " ".join(re.findall("[a-z0-9]+", keyword))
        found[words].append(Rule(order, label, confidence, order < len(base), _whole_words(pattern)))
    return [(max(words.split(), key=len).encode(), re.compile(_spaced(words)), rules) for words, rules in found.items()]


def count_words(text: bytes) -> int:
    """Words of a lower-cased UTF-8 text."""
    word = _IS_WORD[np.frombuffer(text, np.uint8)]
    return int(np.count_nonzero(word[1:] & ~word[:-1]) + word[0]) if len(word) else 0


def detect(text: bytes) -> list[dict]:
    """The licence statements of a lower-cased UTF-8 text, in text order."""
    places = [(m.start(), m.end(), rule) for word, keyword, rules in rules_by_keyword()
              if word in text and keyword.search(text) for rule in rules for m in rule.search.finditer(text)]
    places.sort(key=lambda p: (not p[2].base, -p[2].confidence, p[0] - p[1], p[2].order))
    kept: list[tuple[int, int, Rule]] = []
    for start, end, rule in places:
        beaten = any(start < e and s < end and (not r.base or s <= start and end <= e) for s, e, r in kept)
        if rule.base or not beaten:
            kept.append((start, end, rule))
    kept.sort(key=lambda p: (p[0], p[2].order))
    return [{"label": r.label, "confidence": r.confidence, "base": r.base, "first_word": count_words(text[:start]),
             "matched": text[start:end].decode("utf-8", "replace")} for start, end, r in kept]


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and its ``detections`` in text order.

    Only the two named columns are read.  A null text counts as empty: no words,
    no detections.  Rows with a null or repeated id are scanned like any other.
    """
    schema = SCHEMA.format(id=id_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = [], []
            for text in utf8(batch.column(1)):
                text = text.lower()  # of bytes, this changes A-Z only
                words.append(count_words(text))
                found.append(detect(text))
            kind = pa.list_(pa.struct([("label", pa.string()), ("confidence", pa.float64()), ("base", pa.bool_()),
                                       ("first_word", pa.int64()), ("matched", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(found, kind)],
                                             [id_col, "n_words", "detections"])

    return documents.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string")).mapInArrow(scan, schema)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence labels, the places of the base phrases and the surest detection's confidence."""
    found = scan_licenses(read_documents(spark, folder))
    base = F.filter("detections", lambda d: d["base"])
    starts = F.transform(base, lambda d: d["first_word"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda d: d["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
