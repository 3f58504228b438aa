"""Sampled segmentations of texts into SentencePiece pieces, each drawn once, and their decoding.

A text's lattice holds every way to spell it with the vocabulary.  Segmentations are drawn without
replacement by Gumbel top-k: the set of all segmentations has a random arrival time, and after a
segmentation is taken, what is left is split into parts (same first words, another spelling of the next
one) with later times of their own.  A heap always opens the part that comes first, so
only as much of the lattice is searched as the samples need.  Pieces never reach across the
beginning of a word, so words are spelled independently, and equal words share one lattice.

Random numbers depend on the row's key, the word's place and the sample's number
alone: a row gets the same samples wherever it is processed.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from qaflow.llm.hashing import in_portions, mixed
from qaflow.llm.text import read_documents, strings

_WORDS = re.compile("▁*[^▁]+|▁+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = 2 ** 64 - 1
_FIRST_BITS = 18     # of a hash, that find it in the table of pieces
_SAMPLE = np.uint64(0xD1B54A32D192ED03)
_RAREST = 1e-5       # spellings of a word that together are rarer, once the others are barred, are drawn only if the text lacks others
_FAR = 60.0
_SCALE = 20.0        # for each character, so that the weights of long words stay within range


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 (both excluded) that depend on the keys only."""
    h: int | np.ndarray = 0
    for key in keys:
        if isinstance(key, int) and isinstance(h, int):
            h = _mixed_int(h * int(_STEP) + key + 1)
        else:
            h = mixed(np.array(h, np.uint64, ndmin=1) * _STEP + np.asarray(key).astype(np.uint64) + np.uint64(1))
    return _unit_interval(np.array(h, np.uint64, ndmin=1))


def _mixed_int(x: int) -> int:
    """``mixed`` of one number, which is faster without an array."""
    x &= _WORD
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _WORD
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _WORD
    return x ^ x >> 31


def _unit_interval(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


@dataclass
class Vocabulary:
    """The pieces of a model, weighted by their rank: 1 / (rank + 10)."""

    model: bytes
    first_piece: int = 259       # after the control and byte pieces
    longest: int = field(init=False, default=16)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of all beginnings of pieces, the id of the piece that each is, or -1, and where hashes with the same first bits begin."""
        pieces = {i: self.processor.id_to_piece(i) for i in range(self.first_piece, self.processor.get_piece_size())}
        self.longest = max(map(len, pieces.values()))
        hashes, names = np.zeros(len(pieces), np.uint64), np.array(list(pieces))
        sizes = np.fromiter(map(len, pieces.values()), np.int64)
        beginnings, ids = [], []
        for at in range(self.longest):
            rows = np.flatnonzero(sizes > at)
            hashes[rows] = _longer(hashes[rows], np.array([ord(p[at]) for p in pieces.values() if len(p) > at], np.uint64))
            beginnings.append(hashes[rows])
            ids.append(np.where(sizes[rows] == at + 1, names[rows], -1))
        found, place = np.unique(np.concatenate(beginnings), return_inverse=True)
        piece = np.full(len(found), -1)
        np.maximum.at(piece, place, np.concatenate(ids))
        # The highest number closes the hashes, so that a search always ends.
        found, piece = np.append(found, np.uint64(_WORD)), np.append(piece, -1)
        return found, piece, np.searchsorted(found, np.arange(1 << _FIRST_BITS, dtype=np.uint64) << np.uint64(64 - _FIRST_BITS))

    def spellings(self) -> list[bytes]:
        """What each id stands for in a text: nothing for the three control pieces, then the bytes, then the pieces."""
        pieces = range(self.first_piece, self.processor.get_piece_size())
        return [b""] * 3 + [bytes([b]) for b in range(256)] + [self.processor.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def _longer(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return mixed(hashes * _STEP + characters + np.uint64(1))


class Lattice:
    """All spellings of some words: at each character, the pieces that begin there and their probabilities."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        hashes, ids, begins = vocabulary.table
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        end = np.repeat(np.cumsum(sizes), sizes)
        self.first, self.size = np.cumsum(sizes) - sizes, sizes
        at, h, pieces = np.arange(len(text)), np.zeros(len(text), np.uint64), []
        for length in range(1, vocabulary.longest + 1):
            inside = at + length <= end[at]
            at, h = at[inside], h[inside]
            h = _longer(h, text[at + length - 1].astype(np.uint64))
            place = begins[h >> np.uint64(64 - _FIRST_BITS)]
            further = np.flatnonzero(hashes[place] < h)
            while len(further):
                place[further] += 1
                further = further[hashes[place[further]] < h[further]]
            begun = hashes[place] == h          # where no piece begins so, no longer one does
            at, h, found = at[begun], h[begun], ids[place[begun]]
            whole = found >= 0
            pieces.append((at[whole], found[whole]))
        longest = max((length for length, (places, _) in enumerate(pieces, 1) if len(places)), default=1)
        self.piece = np.full((len(text), longest), -1, np.int32)
        weight = np.zeros((len(text), longest))
        for length, (places, found) in enumerate(pieces[:longest], 1):
            self.piece[places, length - 1] = found
            weight[places, length - 1] = _SCALE ** length / (found - vocabulary.first_piece + 10)
        unknown = self.piece[:, 0] < 0           # spelled by its bytes
        self.piece[unknown, 0] = -2 - text[unknown].astype(np.int32)
        weight[unknown, 0] = _SCALE / (np.count_nonzero(ids >= 0) + 10)
        mass = np.ones(len(text) + longest)          # of the spellings from a character to its word's end
        behind = np.lib.stride_tricks.sliding_window_view(mass, longest)
        rows, left = self.first + sizes, sizes
        for back in range(1, int(sizes.max(initial=0)) + 1):
            rows, left = rows[left >= back] - 1, left[left >= back]
            own, reach = weight[rows], min(back, longest)
            follow = behind[rows + 1, :reach]
            follow[:, back - 1:] = 1.0           # the piece ends the word
            own[:, :reach] *= follow
            # Long words are rescaled as they grow; only ratios count within a word.
            mass[rows] = total = own.sum(axis=1)
            weight[rows] = own / total[:, None]
        self.probability = weight
        self.upto = np.cumsum(weight, axis=1)
        self.upto[self.upto > 1 - 1e-12] = 2.0       # so that the last piece is taken whatever the rounding

    def draw(self, words: np.ndarray, keys: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A spelling of each word: all pieces, where each word's begin, and the log probabilities."""
        at, stop = self.first[words], (self.first + self.size)[words]
        live = np.arange(len(words))
        log_p, owners, pieces = np.zeros(len(words)), [], []
        own = keys + np.array([sample], np.uint64) * _SAMPLE - at.astype(np.uint64) * _STEP     # so that only the place within the word counts
        upto, piece, probability = self.upto.ravel(), self.piece.ravel(), self.probability.ravel()
        while len(live):
            u = _unit_interval(mixed(own + at.astype(np.uint64) * _STEP))
            first = at * self.upto.shape[1]
            chosen = first.copy()
            further = np.flatnonzero(upto[chosen] <= u)
            while len(further):                 # few pieces are long
                chosen[further] += 1
                further = further[upto[chosen[further]] <= u[further]]
            owners.append(live)
            pieces.append(piece[chosen])
            log_p[live] += np.log(probability[chosen])
            at = at + chosen - first + 1
            more = at < stop
            at, stop, own, live = at[more], stop[more], own[more], live[more]
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        flat = np.concatenate(pieces)[order] if pieces else np.zeros(0, np.int32)
        return flat, np.searchsorted(owner[order], np.arange(len(words) + 1)), log_p


@dataclass
class Sample:
    ids: np.ndarray
    starts: np.ndarray          # where each word's pieces begin, and the end
    log_words: np.ndarray
    log_probability: float
    arrival: float


@dataclass(order=True)
class Part:
    """Segmentations that spell the words before ``at`` like ``parent`` and word ``at`` like none of ``barred``."""

    arrival: float
    number: int
    parent: Sample | None = field(default=None, compare=False)
    at: int = field(default=0, compare=False)
    barred: list[np.ndarray] = field(default_factory=list, compare=False)
    barred_mass: float = field(default=0.0, compare=False)


class OtherSpellings:
    """The spellings of a word that are not barred.

    The barred ones form a tree.  Its nodes get the mass of what else can follow there, from the ends back, by adding up
    what is left instead of taking away what is barred, so that no rare spelling is lost to rounding.
    """

    def __init__(self, lattice: Lattice, word: int, barred: list[np.ndarray]):
        self.lattice, self.start, self.stop = lattice, int(lattice.first[word]), int(lattice.first[word] + lattice.size[word])
        self.after: list[dict[int, int]] = [{}]     # for each node, the length of the next barred piece and the node it leads to
        places = [self.start]
        for ids in barred:
            node = 0
            for piece in ids.tolist():
                at = places[node]
                length = int((lattice.piece[at, :self.stop - at] == piece).argmax())
                if length not in self.after[node]:
                    self.after[node][length] = len(places)
                    self.after.append({})
                    places.append(at + length + 1)
                node = self.after[node][length]
        self.left = np.zeros(len(places))       # nothing is left at the end of a barred spelling
        for node in range(len(places) - 1, -1, -1):     # nodes come before those they lead to
            if self.after[node]:
                self.left[node] = self._masses(places[node], node).sum()

    def _masses(self, at: int, node: int | None) -> np.ndarray:
        masses = self.lattice.probability[at].copy()
        for length, following in (self.after[node] if node is not None else {}).items():
            masses[length] *= self.left[following]
        return masses

    @property
    def mass(self) -> float:
        return float(self.left[0])

    def draw(self, key: int, sample: int) -> tuple[np.ndarray, float]:
        """One of them and its log probability among all spellings."""
        at, node, ids, log_p = self.start, 0, [], 0.0
        while at < self.stop:
            upto = np.cumsum(self._masses(at, node))
            length = int(np.searchsorted(upto, uniform(key, sample, at - self.start)[0] * upto[-1], side="right"))
            ids.append(self.lattice.piece[at, length])
            log_p += math.log(self.lattice.probability[at, length])
            node = self.after[node].get(length) if node is not None else None
            at += length + 1
        return np.array(ids, np.int32), log_p


def draw_distinct(lattice: Lattice, words: np.ndarray, keys: np.ndarray, drawn: list[tuple], span: tuple[int, int], seed: int,
                  k: int, rare_too: bool = False) -> tuple[list[Sample], float]:
    """At most ``k`` different segmentations of one text, soonest first, and the arrival time of the next one.

    ``drawn`` holds independent spellings of all words; a part's free words take theirs from the next of them.
    Where a word's other spellings are very rare, their mass is only worked out (``rare_too``) if the text has not enough segmentations without them.
    """
    a, b = span
    heap, samples, number = [Part(-math.log(uniform(seed, 0)[0]), 0)], [], 0
    while heap:
        part = heapq.heappop(heap)
        if len(samples) == k:
            return samples, part.arrival
        flat, starts, log_p = drawn[len(samples)]
        at, barred_mass = part.at, part.barred_mass
        ids, places, logs = flat[starts[a + at]:starts[b]], starts[a + at:b + 1] - starts[a + at], log_p[a + at:b]
        if part.parent is not None:
            first, log_first = ids[:places[1]], float(logs[0])
            if any(np.array_equal(first, x) for x in part.barred):
                first, log_first = OtherSpellings(lattice, int(words[a + at]), part.barred).draw(int(keys[a + at]), k + len(samples))
            shared = part.parent.starts[at]
            ids = np.concatenate([part.parent.ids[:shared], first, ids[places[1]:]])
            places = np.concatenate([part.parent.starts[:at + 1], places[1:] - places[1] + shared + len(first)])
            logs = np.concatenate([part.parent.log_words[:at], [log_first], logs[1:]])
        sample = Sample(ids, places, logs, float(logs.sum()), part.arrival)
        samples.append(sample)
        # What is left of the part, by the first word that is spelled otherwise.
        before = np.cumsum(logs) - logs
        # Behind the word where the shared beginning gets rarer than exp(-_FAR), what is left is below the
        # precision of the arrival times.
        stop = max(at, int(np.searchsorted(-before, _FAR - before[at]))) if at < len(logs) else at
        left = -np.expm1(logs[at:stop])
        if at < stop:
            left[0] -= barred_mass
        if rare_too:
            for i in np.flatnonzero(left <= _RAREST).tolist():
                spelled = ids[places[at + i]:places[at + i + 1]]
                left[i] = OtherSpellings(lattice, int(words[a + at + i]), [spelled, *(part.barred if i == 0 else [])]).mass
        else:
            left[left <= _RAREST] = 0.0
        with np.errstate(divide="ignore", over="ignore"):
            mass = left * np.exp(before[at:stop])
            later = part.arrival - np.log(uniform(seed, len(samples), np.arange(at, stop))) / mass
        soonest = np.argpartition(later, k)[:k + 1] if len(later) > k + 1 else np.arange(len(later))    # more are never opened
        for i in soonest.tolist():
            if math.isfinite(later[i]):
                number += 1
                word = at + i
                barred = [ids[places[word]:places[word + 1]], *(part.barred if i == 0 else [])]
                heapq.heappush(heap, Part(float(later[i]), number, sample, word, barred,
                                          float(np.exp(logs[word])) + (barred_mass if i == 0 else 0.0)))
    if len(samples) < k and not rare_too:
        return draw_distinct(lattice, words, keys, drawn, span, seed, k, rare_too=True)
    return samples, math.inf


def _with_bytes(ids: np.ndarray) -> np.ndarray:
    """Characters outside the vocabulary as the ids of their UTF-8 bytes, which follow the three control pieces."""
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids
    characters = [chr(-2 - x).encode() for x in ids[unknown].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] = list(map(len, characters))
    spelled = np.repeat(ids, sizes)
    spelled[spelled < 0] = 3 + np.frombuffer(b"".join(characters), np.uint8).astype(np.int32)
    return spelled


def _read_model(model_file: str | None) -> bytes:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sample_segmentations(documents: DataFrame, k: int = 2, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                         keep_ids: bool = True, keep_text: bool = False) -> DataFrame:
    """Up to ``k`` different segmentations of every text, fewer only if it has no more.

    Returns per sample: the id, ``sample`` (from 0), ``n_pieces``, ``ids_crc32``, ``log_probability``,
    ``log_inclusion`` (log of the chance to be among the ``k``, given the arrival of the next one; 0 if all were
    drawn) and, with ``keep_ids``, the piece ids, which ``decode_segmentations`` turns back into the text; with ``keep_text``
    also the text as ``text``.
    Only the two named columns are read.  A null text counts as empty: it has one segmentation without pieces.
    Rows with the same id and text get the same samples.  ``model_file`` defaults to ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_read_model(model_file))
    names = [id_col, "sample", "n_pieces", "ids_crc32", "log_probability", "log_inclusion", "ids", "text"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int32()), pa.string()]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), strings(batch.column(1))
            for a, b in in_portions(texts):
                rows = [row for text, (doc_id, found, next_one) in zip(texts[a:b], _portion(ids[a:b], texts[a:b], vocabulary, k), strict=True)
                        for row in _rows(doc_id, found, next_one, text)]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def _rows(doc_id, found: list[Sample], next_one: float, text: str) -> Iterator[tuple]:
        for number, s in enumerate(found):
            spelled = _with_bytes(s.ids)
            # A segmentation of probability p arrives before time t with probability 1 - exp(-p t).
            reach = s.log_probability + math.log(next_one) if math.isfinite(next_one) else math.inf
            log_inclusion = 0.0 if reach > 3.5 else reach if reach < -30 else math.log(-math.expm1(-math.exp(reach)))
            yield (doc_id, number, len(spelled), zlib.crc32(spelled.astype("<u4").tobytes()), s.log_probability, log_inclusion,
                   spelled if keep_ids else None, text if keep_text else None)

    rows = documents.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string"))
    found = rows.mapInArrow(sample, f"{id_col} bigint, sample int, n_pieces bigint, ids_crc32 bigint, log_probability double, "
                                    "log_inclusion double, ids array<int>, text string")
    return found.drop(*(name for name, kept in (("ids", keep_ids), ("text", keep_text)) if not kept))


def decode_segmentations(segmentations: DataFrame, model_file: str | None = None, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """The rows with the text that their piece ids spell; null ids spell none.  ``model_file`` as for ``sample_segmentations``."""
    # As hexadecimal digits, since a character can be spelled by several byte pieces.
    pieces = F.split(F.lit(",".join(piece.hex() for piece in Vocabulary(_read_model(model_file)).spellings())), ",")
    spelled = F.array_join(F.transform(ids_col, lambda i: F.get(pieces, i)), "")
    return segmentations.withColumn(decoded_col, F.regexp_replace(F.decode(F.unhex(spelled), "UTF-8"), "^ ", ""))


def _portion(ids: list[int | None], texts: list[str], vocabulary: Vocabulary, k: int) -> Iterator[tuple[int | None, list[Sample], float]]:
    """The samples of some texts, whose words share one lattice."""
    split = [_WORDS.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__       # a new word gets the next number
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
    counts = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(counts)
    seeds = np.array([(i or 0) & (2 ** 64 - 1) for i in ids], np.uint64)
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    keys = mixed(np.repeat(mixed(seeds), counts) + place.astype(np.uint64))
    lattice = Lattice(list(number), vocabulary)
    drawn = [lattice.draw(words, keys, s) for s in range(k)]
    for i, doc_id in enumerate(ids):
        yield doc_id, *draw_distinct(lattice, words, keys, drawn, (int(ends[i] - counts[i]), int(ends[i])), int(seeds[i]), k)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document with their scores, and whether their piece ids decode to the document's text."""
    found = decode_segmentations(sample_segmentations(read_documents(spark, folder), keep_text=True))
    return found.withColumn("restored", F.col("decoded") == F.col("text")).drop("text", "decoded")
