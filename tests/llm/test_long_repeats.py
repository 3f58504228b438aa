"""Removal of repeated passages against counting every window, on small texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from qaflow.llm import long_repeats

LENGTH = 40


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bytes]]:
    """Bytes, removed runs and kept bytes of each text, by looking at every window."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[i:i + LENGTH] for t in data.values() for i in range(len(t) - LENGTH + 1))
    results = {}
    for key, text in data.items():
        cut = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i:i + LENGTH]] > 1:
                cut[i:i + LENGTH] = b"\1" * LENGTH
        results[key] = (len(text), len(bytes(cut).replace(b"\0", b" ").split()),
                        bytes(b for b, gone in zip(text, cut, strict=True) if not gone))
    return results


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    some = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    shared, short = some(300), some(90)
    rows = [some(draw.randrange(200)) + draw.choice([shared, shared[40:260], short, some(50), short * 3, "a" * 130]) + some(draw.randrange(200))
            for _ in range(100)]
    return dict(enumerate([*rows, rows[3], rows[3], rows[5] + "x", "", None, "b" * 39, "c" * 40, "d" * 41, "ef" * 30]))


@pytest.mark.parametrize("group_stretches", [1000, 3])
def test_every_repeated_window_goes(spark, texts, group_stretches):
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, "no id, but a text of more than forty bytes", "y", 2)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, place string, bytes int").repartition(3)
    got = {r.doc_id: (r.n_bytes, len(r.removed), r.kept) for r in long_repeats.remove_repeats(table, LENGTH, 12, group_stretches).collect()}
    assert got.pop(None) == (42, 0, b"no id, but a text of more than forty bytes")
    assert got == without_repeats(texts)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "z" + "0123456789" * 3 + "abcdefghijkl")] * 2, "doc_id bigint, text string")
    assert [(r.doc_id, r.kept) for r in long_repeats.remove_repeats(table, LENGTH, 12).collect()] == [(1, b"")] * 2
    assert long_repeats.remove_repeats(table.where("doc_id < 0"), LENGTH, 12).count() == 0


def test_texts_longer_than_a_block(spark, monkeypatch):
    draw = np.random.default_rng(5)
    text = bytes(draw.integers(97, 123, 3 * long_repeats.BLOCK // 2, dtype=np.uint8)).decode()
    table = spark.createDataFrame([(1, text), (2, "-" + text[long_repeats.BLOCK - 300:long_repeats.BLOCK + 300] + "-")], "doc_id bigint, text string")
    got = {r.doc_id: ([tuple(x) for x in r.removed], len(r.kept)) for r in long_repeats.remove_repeats(table).collect()}
    assert got == {1: ([(long_repeats.BLOCK - 300, long_repeats.BLOCK + 300)], len(text) - 600), 2: ([(1, 601)], 2)}


def test_array_sizes_fall_geometrically():
    arrays, draw = long_repeats.SuffixArrays(), np.random.default_rng(6)
    hashes = draw.integers(0, 5000, 6400).astype(np.uint64)
    repeated = np.unique(np.concatenate([arrays.add(hashes[at:at + 100], np.arange(at, at + 100)) for at in range(0, 6400, 100)]))
    values, count = np.unique(hashes, return_counts=True)
    assert (hashes[repeated][:, None] == values[count > 1]).any(axis=1).all() and len(repeated) == count[count > 1].sum()
    sizes = [len(level[0]) for level in arrays.levels]
    assert len(sizes) <= 7 and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
