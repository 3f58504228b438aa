"""Packing tokenised documents into sequences of a fixed length, as few as possible.

Only the number of pieces of each length matters for the plan, so the whole
packing is worked out on that histogram, which has one entry per length whatever
the number of documents.  Dominance comes first: a set of lengths that can replace
any other company of the longest piece is fixed for good and leaves the histogram.
What remains is packed best-fit, longest first.  Pieces then take the places planned for their
length, each by its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qaflow.llm.text import read_documents, store, strings

SEPARATOR = 0
SEQUENCE = 2048
_ZERO = np.uint32(SEPARATOR).tobytes()

# Texts of these characters alone are split here as the tokenizer would split them; other texts go to it whole.
_PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-įı-ž]*")
_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^\\sa-zß-öø-ž0-9]+")


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes, with the ids of frequent words kept.

    For vocabularies that lower-case a text, drop its white space and encode each word on its own.
    """

    def __init__(self, definition: str, room: int = 400_000):
        self.tokenizer, self.room, self.known = Tokenizer.from_str(definition), room, {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call and cut the ids where the next word begins."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, word_of = np.array(found.ids, "<u4").tobytes(), np.array(found.word_ids, np.int64)
        starts = np.flatnonzero(np.diff(word_of, prepend=-1)) * 4
        if len(starts) != len(words):
            raise ValueError("the tokenizer splits a word that was to be encoded whole")
        self.known.update(zip(words, (ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 200):
            some = texts[at:at + 200]
            split = [_WORDS.findall(t.lower()) if _PLAIN.fullmatch(t) and "<|" not in t else None for t in some]
            if len(self.known) > self.room:
                self.known.clear()
            if new := set().union(*filter(None, split)).difference(self.known):
                self._learn(list(new))
            for text, words in zip(some, split, strict=True):
                yield self._whole(text) if words is None else b"".join(map(self.known.__getitem__, words))


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a bin, number of such bins) for ``counts`` pieces of each length."""
    left = {length: n for length, n in counts.items() if n > 0}
    fixed = _fix_dominating(left, capacity)
    return fixed + _best_fit(left, capacity)


def _fix_dominating(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out of ``left`` the bins that some optimal packing surely holds."""
    fixed, lengths = [], sorted(left)

    def take(company: tuple[int, ...]) -> None:
        times = min(left[x] // company.count(x) for x in set(company))
        fixed.append((company, times))
        for x in company:
            left[x] -= times
        for x in set(company):
            if not left[x]:
                del left[x]
                lengths.remove(x)

    for longest in sorted(left, reverse=True):
        while longest in left:
            room = capacity - longest
            left[longest] -= 1  # one piece of this length is in the bin
            others = lengths if left[longest] else [x for x in lengths if x != longest]
            place = bisect.bisect_right(others, room)
            left[longest] += 1
            if not place:
                take((longest,))  # nothing else fits beside it
                continue
            best, smallest = others[place - 1], others[0]
            if best == room or 2 * smallest > room:
                take((longest, best))  # it fills the bin, or no two pieces fit
            elif 3 * smallest > room and not _pair_between(others, best, room):
                take((longest, best))  # any two pieces that fit could stand where this one stands
            else:
                break
    return fixed


def _pair_between(lengths: list[int], low: int, high: int) -> bool:
    """Whether two of the lengths add up to more than ``low`` and at most ``high``."""
    for a in lengths:
        if 2 * a > high:
            return False
        b = bisect.bisect_right(lengths, high - a)
        if b and a + lengths[b - 1] > low:
            return True
    return False


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Each piece, longest first, into the fullest bin that has room; equal bins are filled together."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(company: tuple[int, ...], times: int) -> None:
        room = capacity - sum(company)
        if not open_bins[room]:
            bisect.insort(rooms, room)
        open_bins[room].append((company, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            place = bisect.bisect_left(rooms, length)
            if place == len(rooms):
                each = min(n, capacity // length)
                put((length,) * each, n // each)
                n %= each
                continue
            room = rooms[place]
            company, times = open_bins[room].pop()
            if not open_bins[room]:
                rooms.pop(place)
            each = min(room // length, max(1, n // times))  # as many as one after another would go there
            used = min(times, n // each)
            if used < times:
                put(company, times - used)
            put(company + (length,) * each, used)
            n -= used * each
    return [bin for bins in open_bins.values() for bin in bins]


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """The plan as runs of places: pieces of ``length`` ranked from ``rank`` on go to sequences from ``sequence`` on, at ``offset``."""
    runs, used, first = [], defaultdict(int), 0
    for company, times in plan:
        offset = 0
        for length in company:
            runs.append((length, used[length], first, offset))
            used[length] += times
            offset += length
        first += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T, strict=True))


def tokenised_pieces(documents: DataFrame, definition: str, sequence: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """The documents' pieces with the checksum of their ids, and each piece's rank among those of its length in its task."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, seen = WordTokenizer(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(strings(batch.column(1))), strict=True):
                ids += _ZERO
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length], part if keep_ids else None))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                                             if rows else [pa.array([], kind) for kind in kinds], names)

    return documents.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, task_rank bigint, ids binary")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, sequence: int = SEQUENCE, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Cut documents into pieces of at most ``sequence`` tokens and give each piece its place in a sequence.

    A document is its token ids and a closing 0; only longer ones are cut.  Returns per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with
    ``keep_ids`` the ids themselves, as unsigned 32-bit little-endian bytes.  Only the two
    named columns are read.  A null or empty text is the closing 0 alone.  Repeated rows are packed each.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = store(tokenised_pieces(documents, definition, sequence, id_col, text_col, keep_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One number for each length up to ``sequence``.
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = documents.sparkSession.sparkContext.broadcast(places(plan_bins(histogram, sequence)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        key = (table["length"] << 44) + table["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.searchsorted(key, (length << 44) + rank, side="right") - 1
            added = [pa.array(table["sequence"][run] + rank - table["rank"][run]), pa.array(table["offset"][run])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *added, *([batch.column("ids")] if keep_ids else [])],
                                             [*names, "sequence_id", "offset", *(["ids"] if keep_ids else [])])

    ranked = pieces.join(firsts, ["task", "length"]).withColumn("rank", F.col("first") + F.col("task_rank"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank", *(["ids"] if keep_ids else [])).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
               + (", ids binary" if keep_ids else ""))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder))
