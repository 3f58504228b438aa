"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers encode the whole text.  Wherever tokens of both end and a token that begins with a
space follows on both sides, the text is cut into windows.  A window is known by its token ids
alone, so its alignment is worked out once and looked up afterwards.  Within a window, tokens are
linked where their bytes overlap, and groups end where tokens of both sides end.

How often each pair of ids is linked is counted over all texts.  Most links belong to a bounded number
of frequent pairs, whose counts every task holds; the links of all other pairs are joined with theirs.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from qaflow.llm.text import read_documents, store, strings

HELD_PAIRS = 500_000        # pairs whose counts are sent to every task, at most
KNOWN_WINDOWS = 300_000     # windows whose alignment a task remembers
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary, read from the text of its JSON definition; ids rise in the order of the merges."""

    def __init__(self, definition: str):
        letters, model = _byte_letters(), json.loads(definition)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece vocabulary, which puts a space before the text by itself."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.token_bytes = [self._bytes(i) for i in range(self.processor.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class Aligner(dict):
    """Aligns id lists of two tokenizers, window by window.

    It maps the ids of each known window (32 bits each, those of the right side raised by the left vocabulary's size) to its
    groups as text, their number, and its linked pairs.
    """

    def __init__(self, left: list[bytes], right: list[bytes], known_windows: int = KNOWN_WINDOWS):
        super().__init__()
        self.left, self.right, self.room = left, right, known_windows
        self.left_bytes, self.right_bytes = [*map(len, left)], [*map(len, right)]
        self.left_size, self.right_size = np.array(self.left_bytes), np.array(self.right_bytes)
        self.left_spaced, self.right_spaced = (np.array([token.startswith(b" ") for token in side]) for side in (left, right))

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
        """Where windows begin and the last one ends, in bytes of 32-bit ids on both sides."""
        a_ends, b_ends = np.cumsum(self.left_size[a]), np.cumsum(self.right_size[b])
        i = np.flatnonzero(self.left_spaced[a[1:]])         # the token after place i begins with a space
        j = np.searchsorted(b_ends, a_ends[i])              # the right token that ends there or later
        cut = (b_ends[j] == a_ends[i]) & self.right_spaced[b[np.minimum(j + 1, len(b) - 1)]]
        return [0, *(4 * i[cut] + 4).tolist(), 4 * len(a)], [0, *(4 * j[cut] + 4).tolist(), 4 * len(b)]

    def __missing__(self, window: bytes) -> tuple[str, int, bytes]:
        ids = array("i", window)
        a, b = [i for i in ids if i < len(self.left)], [i - len(self.left) for i in ids if i >= len(self.left)]
        found = self[window] = self._align(a, b)
        return found

    def _align(self, a: list[int], b: list[int]) -> tuple[str, int, bytes]:
        if len(a) == 1 or len(b) == 1:
            return (f"{','.join(map(str, a))}|{','.join(map(str, b))}", 1, array("q", [i * len(self.right) + j for i in a for j in b]).tobytes())
        # Where one more token ends on either side, a link ends; where both end, a group does.
        a_ends, b_ends = [*accumulate([self.left_bytes[i] for i in a])], [*accumulate([self.right_bytes[j] for j in b])]
        pairs, text, i, j, last = [], str(a[0]), 0, 0, len(a) - 1
        n, beside = 1, str(b[0])
        while True:
            pairs.append(a[i] * len(self.right) + b[j])
            if a_ends[i] < b_ends[j]:
                i += 1
                text += f",{a[i]}"
            elif a_ends[i] > b_ends[j]:
                j += 1
                beside += f",{b[j]}"
            elif i == last:
                return f"{text}|{beside}", n, array("q", pairs).tobytes()
            else:
                i, j, n = i + 1, j + 1, n + 1
                text, beside = f"{text}|{beside};{a[i]}", str(b[j])

    def align(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens on both sides, groups, the groups as text, and the linked pairs; nothing if either side does not spell the text."""
        spelt = b" " + text.encode()
        if not text or b"".join(map(self.left.__getitem__, a)) != spelt or b"".join(map(self.right.__getitem__, b)) != spelt:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        if len(self) > self.room:
            self.clear()
        a_ids, b_ids = np.array(a, np.int32), np.array(b, np.int32)
        at, beside = self.windows(a_ids, b_ids)
        a_ids, b_ids = a_ids.tobytes(), (b_ids + len(self.left)).tobytes()
        windows = [a_ids[i:k] + b_ids[j:m] for i, k, j, m in zip(at[:-1], at[1:], beside[:-1], beside[1:], strict=True)]
        found = map(self.__getitem__, windows)
        texts, groups, pairs = zip(*found, strict=True)
        return len(a), len(b), sum(groups), ";".join(texts), np.frombuffer(b"".join(pairs), np.int64)


def _aligned(documents: DataFrame, left_file: str, right_file: str, id_col: str, text_col: str, keep_groups: bool) -> tuple[DataFrame, int]:
    """A stored row per document with its groups and its linked pairs, and the size of the right vocabulary."""
    with open(left_file, encoding="utf-8") as file:
        left = file.read()
    with open(right_file, "rb") as file:
        right = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((left, right))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = ByteTokenizer(shared.value[0]), PieceTokenizer(shared.value[1])
        aligner, row = Aligner(a_side.token_bytes, b_side.token_bytes), TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = strings(batch.column("text"))
                found = [aligner.align(*x) for x in zip(texts, a_side.encode(texts), b_side.encode(texts), strict=True)]
                tallies = [np.unique(pairs, return_counts=True) for *_, pairs in found]
                offsets = np.cumsum([0, *(len(pairs) for pairs, _ in tallies)])
                n_a, n_b, n_groups, groups = ([x[i] for x in found] for i in range(4))
                columns = {
                    "row": pa.array(range(row, row + len(texts)), pa.int64()), "id": batch.column("id"), "n_a": pa.array(n_a, pa.int64()),
                    "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
                    "n_links": pa.array([len(x[4]) for x in found], pa.int64()),
                    "groups_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]),
                    "pairs": pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate([p for p, _ in tallies])),
                    "times": pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate([t for _, t in tallies])),
                    "groups": pa.array(groups if keep_groups else [None] * len(texts), pa.string())}
                row += len(texts)
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        align, f"row bigint, id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
               "pairs array<bigint>, times array<bigint>, groups string")
    return store(rows, "aligned"), PieceTokenizer(right).processor.get_piece_size()


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in each batch."""
    for batch in batches:
        pairs, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
        n = np.zeros(len(pairs), np.int64)
        np.add.at(n, place, batch.column("times").flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _frequent(counts: DataFrame, held_pairs: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The count from which at most ``held_pairs`` pairs reach up, and those pairs with their counts."""
    sizes = {r.level: r["count"] for r in counts.groupBy(F.length(F.bin("n")).alias("level")).count().collect()}    # 63 levels at most
    level = max(sizes, default=0) + 1
    while level > 1 and sum(size for i, size in sizes.items() if i >= level - 1) <= held_pairs:
        level -= 1
    least = 2 ** (level - 1)
    table = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    return least, table["pair"].to_numpy(), table["n"].to_numpy()


def align_tokenizers(documents: DataFrame, left_file: str | None = None, right_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", held_pairs: int = HELD_PAIRS, keep_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary with those of a SentencePiece model, text by text.

    Both encode a space and the text.  Returns per document the id, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (shortest stretches that end
    with a token on both sides), ``n_links`` (pairs of tokens with bytes in common), ``n_best`` (links whose pair of ids is
    linked as often as any other with the same right id, over all documents), ``count_sum`` (how often each link's pair is linked in all
    documents, added up), ``groups_sha256`` and, with ``keep_groups``, the groups as text: ids with commas, sides with ``|``, groups with ``;``.
    A null or empty text, or one that the tokens of a side do not spell exactly, has no tokens: zeros and ''.  Only the two
    named columns are read, and repeated rows count each.  The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names.
    """
    left_file = left_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    right_file = right_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows, right_ids = _aligned(documents, left_file, right_file, id_col, text_col, keep_groups)
    counts = store(rows.select("pairs", "times").mapInArrow(_tally, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    best = np.zeros(right_ids, np.int64)       # one number for each id of the right vocabulary
    for r in counts.groupBy((F.col("pair") % right_ids).alias("id")).agg(F.max("n").alias("n")).collect():
        best[r["id"]] = r["n"]
    least, held, held_counts = _frequent(counts, held_pairs)
    shared = documents.sparkSession.sparkContext.broadcast((held, held_counts, best))

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Row in the batch, pair, times, count (0 where it is not held) of every different pair of each document."""
        held, held_counts, _ = shared.value
        pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
        row = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(held, pairs), max(0, len(held) - 1))
        count = np.where(held[place] == pairs, held_counts[place], 0) if len(held) else np.zeros(len(pairs), np.int64)
        return row, pairs, times, count

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs, times, count = look_up(batch)
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(n_best, row, np.where((count > 0) & (count == shared.value[2][pairs % right_ids]), times, 0))
            np.add.at(count_sum, row, times * count)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_best), pa.array(count_sum)], ["row", "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs, times, count = look_up(batch)
            rare = count == 0
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(row[rare])), pa.array(pairs[rare]), pa.array(times[rare]),
                                              pa.array(shared.value[2][pairs[rare] % right_ids])], ["row", "pair", "times", "best"])

    links = rows.select("row", "pairs", "times")
    frequent = links.mapInArrow(add_up, "row bigint, n_best bigint, count_sum bigint")
    rare = (links.mapInArrow(others, "row bigint, pair bigint, times bigint, best bigint").join(counts.where(F.col("n") < least), "pair")
            .select("row", F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    sums = frequent.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *(["groups"] if keep_groups else []))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    return align_tokenizers(read_documents(spark, folder))
