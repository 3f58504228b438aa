"""Document operators on small made-up texts: nulls, empty and very long texts, ties, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from qaflow.llm import copies, hashing, html_text, language, licenses, near_copies, packing, quality, segmentations, suffix_tree
from qaflow.llm.text import store

# Made up for the tests, as are all texts below.
WORDS = "the river runs past a small house where two old friends mend nets and talk about rain".split()
LONG = " ".join(WORDS[i * 7 % 17] + str(i % 389) for i in range(30_000))
TEXTS = {
    1: "The river runs past a small house, where two friends mend nets and talk about rain all day long.",
    2: "the  river runs past a small house, where two friends mend nets and talk about rain all day long.",
    3: "the river runs past a small house, where two friends mend nets and talk about rain all day long. And more",
    4: None, 5: "", 6: " \t\n", 7: "one two", 8: "ONE\ttwo", 9: "Über 你好 \U0001f600 café's 12 <|endoftext|> x",
    10: LONG, 11: LONG + " end", 12: "!!! ... 123",
    13: "Released under the MIT license. Apache License, Version 2.0; under the mit-license and CC BY-NC 4.0!",
}


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with columns that the operators name too, and one row without id."""
    rows = [(i, t, "x", 1.5, "y") for i, t in TEXTS.items()] + [(None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, score double, label string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("doc_id < 0")


def by_id(df, id_col="doc_id"):
    return {r[id_col]: r for r in df.collect()}


def test_exact_copies(documents, empty):
    got = by_id(copies.find_copies(documents, capacity=2))
    assert len(got) == 14 and got[None].kept
    groups = {}
    for i, t in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
    assert copies.find_copies(empty).count() == 0


def test_index_buckets_hold_ranges_and_no_more_than_their_capacity(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 2000).cast("string").alias("text"))
    index = copies.build_index(rows, capacity=100).toPandas()
    assert len(index) == 2000 and index.groupby("bucket").size().max() <= 100
    keys = index.assign(place=index.key.astype("uint64")).groupby("bucket").place.agg(["min", "max"])
    assert (keys["min"].values[1:] > keys["max"].values[:-1]).all()


def test_only_white_space_separates_words():
    # Control characters made up for the test.
    hashes, counts = hashing.word_hashes(hashing.joined([b"a\x01b \x00\tc\x1f", b"\x0e", b" "]))
    assert counts.tolist() == [3, 1, 0] and len(set(hashes.tolist())) == 4


def test_near_copies_against_all_pairs(documents, empty, spark):
    # Chains of texts that each differ a little from the one before, and a list long enough for a leader.
    chain = [" ".join(f"w{i + s}" for i in range(60)) for s in range(0, 90, 3)]
    crowd = [" ".join([f"c{i}" for i in range(50)] + [f"own{n}"] * (n % 9)) for n in range(120)]
    texts = TEXTS | dict(enumerate(chain + crowd, 100))
    got = by_id(near_copies.near_copy_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)))
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert near_copies.near_copy_groups(documents).count() == 14
    assert near_copies.near_copy_groups(empty).count() == 0


def test_near_copies_store_no_whole_sets(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(near_copies, "store", lambda df, label: stored.append(df) or store(df, label))
    words = [" ".join(f"w{i + s}" for i in range(400)) for s in (0, 1, 2)]
    got = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(words)), "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert stored and not [df.columns for df in stored if "binary" in dict(df.dtypes).values()]


def test_near_copies_keep_equal_lists_as_one(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(near_copies, "store", lambda df, label: stored.setdefault(label, []).append(store(df, label)) or stored[label][-1])
    words = [" ".join(f"w{i + s}" for i in range(400)) for s in (0, 1, 2)]
    near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(words)), "doc_id bigint, text string")).collect()
    assert 0 < stored["lists"][0].count() <= 9     # three pairs and one triple of sets, whatever the number of shingles


def test_counting_frequent_shingles_takes_less_memory_than_the_sets():
    draw = np.random.default_rng(5).integers(0, 2 ** 64, 100_000, dtype=np.uint64)
    sets = [np.sort(draw[i * 50:i * 50 + 4_000]) for i in range(1_900)]
    tracemalloc.start()
    found = list(near_copies._frequent(sets))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    assert np.array_equal(np.concatenate([f[0] for f in found]), shingles[counts >= 3])
    assert np.array_equal(np.concatenate([f[1] for f in found]), counts[counts >= 3])
    assert peak < sum(s.nbytes for s in sets)


def test_pairs_that_just_miss_a_link_do_not_leave_their_list(spark):
    # Invented shingles: 40 sets with 335 in common and 65 of their own, and one that differs from the first in 10.
    draw = np.random.default_rng(3).integers(0, 2 ** 64, 335 + 41 * 65, dtype=np.uint64)
    sets = [np.append(draw[:335], draw[335 + 65 * i:400 + 65 * i]) for i in range(40)]
    sets.append(np.append(sets[0][:-10], draw[-10:]))
    names = [f"s{i}" for i in range(8)]
    rows = [(7, i, i, 400, 100, near_copies.sketch(s, 4096).tolist(), *near_copies.sketch(s).tolist()) for i, s in enumerate(sets)]
    entries = spark.createDataFrame(rows, "list bigint, class bigint, set_id bigint, size int, times bigint, outline array<bigint>, "
                                    + ", ".join(f"{name} bigint" for name in names))
    assert [tuple(r) for r in near_copies.meeting_pairs(entries, 75).collect()] == [(0, 40)]


def test_packing_keeps_every_token_and_fills_sequences(documents, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(documents, keep_ids=True).toPandas()
    for i, t in TEXTS.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == i].sort_values("piece")
        assert b"".join(own.ids) == ids.tobytes()
        assert own.start.tolist() == list(range(0, len(ids), 2048)) and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(x) for x in own.ids]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert got.sequence_id.nunique() == -(-got.length.sum() // 2048)
    assert packing.pack_documents(empty).count() == 0


def test_plans_hold_all_pieces_and_match_the_best_packing():
    draw = np.random.default_rng(4)

    def fewest(items: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not items:
            return len(rooms)
        options = [fewest(items[1:], tuple(sorted((*rooms[:i], r - items[0], *rooms[i + 1:])))) for i, r in enumerate(rooms)
                   if r >= items[0] and r not in rooms[:i]]
        return min([*options, fewest(items[1:], tuple(sorted((*rooms, 20 - items[0]))))])

    worse = 0
    for _ in range(60):
        items = draw.integers(1, 21, 7).tolist()
        plan = packing.plan_bins(Counter(items), 20)
        assert Counter(x for bin, n in plan for x in bin for _ in range(n)) == Counter(items)
        assert all(sum(bin) <= 20 for bin, _ in plan)
        worse += sum(n for _, n in plan) - fewest(tuple(sorted(items, reverse=True)), ())
    assert worse <= 1


def test_licences(documents, empty):
    found = by_id(licenses.scan_licenses(documents))
    own = found[13].detections
    assert [(d.label, d.first_word) for d in own if d.base] == [("mit", 1), ("apache-2", 5), ("mit", 10), ("cc-by-nc", 15)]
    assert {d.label for d in own} == {"mit", "apache-2", "cc-by-nc", "cc-by-nc-4.0"}
    for i, t in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        assert found[i].n_words == len(words)
    assert found[4].detections == [] and licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("GNU Lesser General Public License, version 2.1 or any later version", ["lgpl-2.1-or-later"]),
    ("licensed under the GPLv3", ["gpl-3"]), ("SPDX-License-Identifier: ISC", ["isc"]), ("permit licensing of maps", []),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", ["cc-by-sa-4.0"]),
])
def test_licence_signatures(text, labels):
    assert [d["label"] for d in licenses.detect(text.lower().encode())] == labels


def test_languages(spark, empty):
    # Invented languages: each has letters of its own.
    draw = np.random.default_rng(1)
    make = lambda letters: " ".join("".join(draw.choice(list(letters), draw.integers(2, 7))) for _ in range(40))
    rows = [(i, make("abcde" if i % 2 else "defgh"), "aa" if i % 2 else "bb") for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 ...", "bb"), (902, "abc", None)], "doc_id bigint, text string, lang string")
    model = language.train(table.where("doc_id % 4 != 2"))
    got = by_id(language.identify_languages(table, model))
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[900].lang_pred == got[901].lang_pred == "und"
    untaught = language.train(table.where("lang = 'zz'"))
    assert {r.lang_pred for r in language.identify_languages(table, untaught).collect()} == {"und"}


def test_quality(spark, documents, empty):
    good = lambda i: " ".join(WORDS[(i * 3 + j * 5) % 17] for j in range(30))
    rows = [(i, good(i) if i % 3 else " ".join(w + "$$$" for w in good(i).split()), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train(table.drop("quality"), table.select("doc_id", "quality").where("doc_id % 5 != 0"))
    got = by_id(quality.score_quality(table, model))
    assert all((got[i].score >= quality.KEEP_FROM) == bool(mark) for i, _, mark in rows if i % 5 == 0)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents, model).collect())
    one_sided = quality.train(table, table.select("doc_id", F.lit(1).alias("quality")))
    assert min(r.score for r in quality.score_quality(table, one_sided).collect()) > 0.99
    assert quality.score_quality(empty, model).count() == 0


def test_word_and_suffix_tree_scores(documents, empty):
    learn = F.col("doc_id") % 5 != 1
    got = by_id(suffix_tree.score_texts(documents.where("doc_id is not null"), learn))
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, own in words.items() if i % 5 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in words.items():
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[1].score == pytest.approx(got[2].score)
    assert suffix_tree.score_texts(empty, learn).count() == 0


def test_suffix_tree_scores_against_plain_counts(documents):
    texts = {i: b"\n" * 5 + b" ".join((t or "").encode().lower().split()) + b"\n" for i, t in TEXTS.items()}
    counts = defaultdict(Counter)
    for text in (t for i, t in texts.items() if i % 5 != 1):
        for at in range(5, len(text)):
            for size in range(6):
                counts[text[at - size:at]][text[at]] += 1
    total = {c: sum(n.values()) for c, n in counts.items()}
    gain = lambda c: sum(n * log(n / total[c] / counts[c[1:]][s] * total[c[1:]]) for s, n in counts[c].items())
    tree = {c[i:] for c in counts if c and total[c] >= 50 and gain(c) >= 20 for i in range(len(c))}

    @cache
    def probability(context, symbol):
        if not context:
            return (counts[b""][symbol] + 0.5) / (total[b""] + 128)
        shorter = probability(context[1:], symbol)
        return (counts[context][symbol] + 4 * shorter) / (total[context] + 4) if context in tree else shorter

    got = by_id(suffix_tree.score_texts(documents.where("doc_id is not null"), F.col("doc_id") % 5 != 1))
    assert any(len(c) > 2 for c in tree)
    for i, text in texts.items():
        assert got[i].score == pytest.approx(sum(log10(probability(text[at - 5:at], text[at])) for at in range(5, len(text))))


def test_a_task_counts_its_words_and_grams_once(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")     # so that the task gets many batches
    try:
        texts = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("one two one").alias("text"), (F.col("id") < 30).alias("learn")).coalesce(1)
        rows = suffix_tree.count_blocks(texts).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len({r.block for r in rows}) == 1
    assert sorted(r.n for r in rows if r.kind == "word") == [30, 30, 60]        # the end, "two" and "one"
    grams = [r for r in rows if r.kind == "gram"]
    assert len({r.key for r in grams}) == len(grams) and sum(r.n for r in grams) == 30 * 12


def test_suffix_tree_gives_a_distribution(spark):
    seen = {97: 90, 98: 60, 10: 1}
    grams = [(int.from_bytes(b"edcba") << 8 | s, seen.get(s, 0)) for s in range(256)] + [(int.from_bytes(b"edxyz") << 8 | 99, 400)]
    table, codes, log_p = suffix_tree.grow_tree(spark.createDataFrame(grams, "key bigint, n bigint"))
    assert sum(10 ** r.value for r in table.where(F.shiftright("key", 8) == int.from_bytes(b"edcba")).collect()) == pytest.approx(1)
    assert (10 ** log_p[codes >> 32 == int.from_bytes(b"ed")]).sum() == pytest.approx(1)


def test_suffix_tree_keeps_every_context_that_diverges(spark):
    # 21,952 made-up words whose last letter follows from the three before it.
    letters = "abcdefghijklmnopqrstuvwxyz01"
    words = [(i, "".join(letters[x] for x in (a, b, c, (a + 3 * b + 5 * c) % 28)))
             for i, (a, b, c) in enumerate(product(range(28), repeat=3))]
    texts = spark.createDataFrame(words, "doc_id bigint, word string").select("doc_id", F.repeat(F.concat("word", F.lit(" ")), F.lit(60)).alias("text"))
    lowest, highest = suffix_tree.score_texts(texts, F.lit(True)).agg(F.min("score"), F.max("score")).first()
    assert lowest > -20


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return segmentations.Vocabulary(file.read())


def test_segmentations_spell_the_text_and_differ(documents, empty, vocabulary):
    got = segmentations.sample_segmentations(documents, k=3).collect()
    per_row = Counter(r.doc_id for r in got)
    assert per_row[4] == per_row[5] == 1 and per_row[1] == per_row[10] == 3
    assert len({(r.doc_id, tuple(r.ids)) for r in got}) == len(got)
    for r in got:
        if r.doc_id is not None:
            assert vocabulary.decode(r.ids) == (TEXTS[r.doc_id] or "")
            assert r.log_inclusion <= 0
    again = segmentations.sample_segmentations(documents.repartition(1), k=3).collect()
    assert {(r.doc_id, r["sample"]): r.ids for r in got} == {(r.doc_id, r["sample"]): r.ids for r in again}
    assert segmentations.sample_segmentations(empty).count() == 0


def test_all_segmentations_decode_to_their_documents(spark, small_dir, documents):
    got = segmentations.document_segmentations(spark, small_dir)
    assert got.where("restored and size(ids) = n_pieces").count() == got.count() > 0
    samples = segmentations.sample_segmentations(documents.where("doc_id is not null"), k=1).withColumn("ids", F.when(F.col("doc_id") != 1, F.col("ids")))
    assert {r.doc_id: r.decoded for r in segmentations.decode_segmentations(samples).collect()} == {i: t or "" for i, t in TEXTS.items()} | {1: None}


def test_segmentations_follow_their_probabilities(vocabulary):
    n = 4000
    first, second, chance = Counter(), Counter(), {}
    for _, found, _ in segmentations._portion(list(range(n)), ["the cat"] * n, vocabulary, 2):
        first[tuple(found[0].ids)] += 1
        second[tuple(found[1].ids)] += 1
        chance |= {tuple(s.ids): np.exp(s.log_probability) for s in found}
    best = sorted(chance, key=chance.get, reverse=True)[:4]
    for x in best:
        then = sum(chance[y] * chance[x] / (1 - chance[y]) for y in chance if y != x)
        assert first[x] / n == pytest.approx(chance[x], abs=0.03) and second[x] / n == pytest.approx(then, abs=0.04)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A  title</h1><p>First paragraph, with a comma &amp; an <b>important
<a href="/x">link</a>, and more text to read.<p>Second one, <br>also long enough, it seems.</p><script>var t="</p>";</script>
<div class="comments"><p>Reader says: first, second, third.</p></div></article><aside>Other, news, here</aside>
<form><p>Your mail, please, now</p></form><footer>&copy; nobody</footer>"""


def test_main_text(spark):
    want = "A title\nFirst paragraph, with a comma & an important link, and more text to read.\nSecond one, also long enough, it seems."
    div = "<body><div id=menu><ul><li><a href=a>One</a></ul></div><div class=box><p>Long text, with commas, in a box. " + "x " * 60 + "</p></div>"
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", div), (6, "u", "just text"), (7, "u", "a < b <"), (1, "u", PAGE),
            (8, "u", "<div>" * 3000 + "deep"), (9, "u", "<script>only code")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit(1))).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 10 and texts[1] == want
    assert texts[2] == texts[3] == texts[4] == texts[9] == ""
    assert texts[5].startswith("Long text") and "One" not in texts[5]
    assert (texts[6], texts[8]) == ("just text", "deep") and texts[7].startswith("a < b")


def test_a_memo_outgrows_its_table_and_forgets():
    from qaflow.llm.text import WordMemo
    memo = WordMemo({"a": 0}, np.ones((1, 2)), lambda word: np.full(2, float(word)), room=5)
    rows = memo.rows(["a", *map(str, range(20)), "3"])
    assert memo.table[rows][:, 0].tolist() == [1.0, *range(20), 3.0]
    memo.trim()
    assert memo == {"a": 0} and memo.table[memo.rows(["7", "a"])][:, 1].tolist() == [7.0, 1.0]
