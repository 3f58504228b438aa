"""Sampled segmentations of short words against all their spellings."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

import numpy as np

from qaflow.llm import segmentations


def spellings(text: str, pieces: dict[str, int]) -> set[tuple[int, ...]]:
    if not text:
        return {()}
    return {(pieces[text[:n]], *rest) for n in range(1, len(text) + 1) if text[:n] in pieces for rest in spellings(text[n:], pieces)}


@pytest.mark.parametrize("text", ["a", "of", "cat", "a of"])
def test_all_spellings_come_out(spark, text):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = spellings("▁" + text.replace(" ", "▁"), {model.id_to_piece(i): i for i in range(259, model.get_piece_size())})
    # Pieces never hold a space after a letter, so words are spelled one by one.
    table = spark.createDataFrame([(i, text) for i in range(1, 41)], "doc_id bigint, text string")
    for k in (2, len(every) + 3):
        found = {}
        for r in segmentations.sample_segmentations(table, k).collect():
            found.setdefault(r.doc_id, []).append(tuple(r.ids))
        assert len(found) == 40 and all(len(set(ids)) == len(ids) == min(k, len(every)) and set(ids) <= every for ids in found.values())


def test_a_lattice_is_as_wide_as_its_longest_piece():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = segmentations.Vocabulary(file.read())
    lattice = segmentations.Lattice(["▁of", "a"], vocabulary)
    assert vocabulary.longest > 3 and lattice.piece.shape == lattice.probability.shape == (4, 3)


def test_characters_outside_the_vocabulary_are_spelled_by_their_bytes():
    # Made-up ids: two pieces, and two characters that stand for themselves.
    ids = np.array([300, -2 - ord("é"), 5, -2 - ord("\U0001f600")], np.int32)
    spelled = segmentations._with_bytes(ids)
    assert spelled.dtype == np.int32
    assert spelled.tolist() == [300, *(3 + b for b in "é".encode()), 5, *(3 + b for b in "\U0001f600".encode())]
