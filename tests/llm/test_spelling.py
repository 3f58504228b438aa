"""Spelling variants against all pairs of words, and word counts against a plain count; all texts are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from qaflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(((-counts[x], x) for x in near[w]), default=(0, "")) for w in counts}
    form = {w: best[w][1] if -best[w][0] >= 10 * n else None for w, n in counts.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [1000, 4])
def test_variants_against_all_pairs(spark, part_words):
    draw, counts = random.Random(2), {}
    for _ in range(700):
        counts["".join(draw.choice("abé") for _ in range(draw.randrange(7, 10)))] = draw.choice([2, 3, 5, 20, 300, 4000])
    table = spark.createDataFrame([(w, n, "x", 0) for w, n in counts.items()], "word string, n int, part string, low int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(table, part_words=part_words).collect()}
    assert got == variants(counts) and any(form and form != root for form, root, *_ in got.values())
    sizes = spelling.parts(table.select("word", "n"), part_words).groupBy("part", "low", "high").count().collect()
    assert all(r["count"] <= part_words or r.high - r.low == 1 for r in sizes)


def test_words_are_counted_over_whole_texts_with_planted_misspellings(spark):
    draw = random.Random(3)
    words = ["Straße-Überfluss", "ÜBERFLUSS", "naïveté", "letterbox", "LETTERbox", "short", "x" * 50, "house7keepers", "日本letters"]
    texts = {i: " ".join(draw.choice(words) for _ in range(draw.randrange(60))) for i in range(80)} | {90: None, 91: "", 92: "letterbox " * 20_000}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id bigint, text string, run string, draw int").repartition(3)
    want = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
            draw_of = zlib.crc32(f"{i}:{run}".encode())
            want[run[:draw_of % len(run)] + run[draw_of % len(run) + 1:] if draw_of % 31 == 0 else run] += 1
    want = {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in spelling.count_words(table).collect()} == want
    assert spelling.count_words(table, damage_every=0).where("word = 'letterbox'").first().n > 20_000
    assert spelling.count_words(table.where("doc_id < 0")).count() == 0


def test_without_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
