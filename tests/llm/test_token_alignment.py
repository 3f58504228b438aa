"""Token alignment against a comparison of all tokens' places, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from qaflow.llm import token_alignment

# Among them the strings of special tokens, which are plain text here, and a character that one side writes as a space.
TEXTS = {1: "The river runs past a small house, where two friends mend nets.", 2: None, 3: "", 4: "   ", 5: " a  b\n\n c\t ", 6: "x▁y",
         7: "<|endoftext|> <s> über 你好 \U0001f600\x00z", 8: "friends, friends; unfriendly 1234 friends", 9: "the nets " * 4000}


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_tokenizer(files):
    found = Tokenizer.from_file(files[0])
    found.encode_special_tokens = True
    return found


def test_byte_tokens_are_those_of_the_definition(files, byte_tokenizer):
    with open(files[0], encoding="utf-8") as file:
        ours = token_alignment.ByteTokenizer(file.read())
    draw, letters = random.Random(3), [*map(chr, range(1, 0x250)), *map(chr, range(0x2000, 0x2100)), "　", "中", "\U0001f600", *" " * 200, *"'s'll 12abc" * 20]
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 40))) for _ in range(1500)]
    assert ours.encode(texts) == [byte_tokenizer.encode(" " + t, add_special_tokens=False).ids for t in texts]


def aligned(texts: dict[int, str | None], files, byte_tokenizer) -> dict[int, tuple]:
    pieces, letters = SentencePieceProcessor(model_file=files[1]), token_alignment._byte_letters()
    results, links = {}, {}
    for key, text in texts.items():
        results[key], links[key] = (0, 0, 0, ""), []
        sides = []
        for ids, spell in ((byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(map(letters.get, byte_tokenizer.id_to_token(i)))),
                           (pieces.encode(text or ""), lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                            else pieces.id_to_piece(i).replace("▁", " ").encode())):
            owner = [place for place, i in enumerate(ids) for _ in spell(i)]       # the token that each byte belongs to
            sides.append((ids, owner, b"".join(map(spell, ids))))
        (a, a_owner, a_text), (b, b_owner, b_text) = sides
        if not text or not a_text == b_text == (" " + text).encode():
            continue
        links[key] = [(a[i], b[j]) for i, j in dict.fromkeys(zip(a_owner, b_owner, strict=True))]
        groups, i, j = [], 0, 0
        for at in range(1, len(a_text) + 1):
            if at == len(a_text) or (a_owner[at] != a_owner[at - 1] and b_owner[at] != b_owner[at - 1]):
                k, m = a_owner[at - 1] + 1, b_owner[at - 1] + 1
                groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                i, j = k, m
        results[key] = (len(a), len(b), len(groups), ";".join(groups))
    count = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return {key: (*found[:3], len(links[key]), sum(count[x] == best[x[1]] for x in links[key]), sum(count[x] for x in links[key]), found[3],
                  hashlib.sha256(found[3].encode()).hexdigest() if found[3] else "") for key, found in results.items()}


@pytest.mark.parametrize("held_pairs", [100_000, 5, 0])
def test_links_and_groups(spark, files, byte_tokenizer, held_pairs):
    rows = [(i, t, "x", 1) for i, t in TEXTS.items()]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, pairs string, n_a int").repartition(2)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups, r.groups_sha256)
           for r in token_alignment.align_tokenizers(table, *files, held_pairs=held_pairs, keep_groups=True).collect()}
    assert got == aligned(TEXTS, files, byte_tokenizer)
    assert got[6][0] == 0 and got[7][0] > 0


def test_repeated_rows_and_empty_tables(spark, files):
    table = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in token_alignment.align_tokenizers(table, *files).collect())
    assert got == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]
    assert token_alignment.align_tokenizers(table.where("doc_id < 0"), *files).count() == 0
