"""Removal of long passages that occur more than once, found with a logarithmic family of suffix arrays.

A passage of ``length`` bytes is a window.  Each window is tied to the string of ``ANCHOR``
bytes in it that has the smallest hash, its anchor, so equal windows have equal anchors wherever
they stand.  Neighbouring windows with the same anchor form a stretch.  Most stretches are
settled by counting: an anchor found once has no repeated window, and a stretch found twice is
repeated as a whole.  The rest are stretches that share an anchor but not all of their bytes, as at
the edge of a shared passage.  They are dealt to tasks by anchor, where each new batch gets a
suffix array, which is merged against the arrays of earlier batches to find equal windows.
Arrays of about the same size are merged, so their number grows with the logarithm of
the batches.  Only equality of the first ``length`` bytes matters, so suffixes are
ordered by the 64-bit hash of these bytes instead of by alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.hashing import StringHashes
from qaflow.llm.text import read_documents, store

LENGTH = 400
ANCHOR = 100
BLOCK = 1 << 20             # windows of one text that are hashed at once
GROUP_STRETCHES = 20_000    # an anchor with more different stretches is settled window by window
TASK_STRETCHES = 40_000
BATCH_STRETCHES = 4_000
_PLACE_BITS = np.uint64((1 << 22) - 1)


def _least_in_runs(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:len(values) - width + 1], to_here[width - 1:len(values)])


def stretches(text: bytes, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of the text's stretches: anchor hash, hash of all bytes, first window, number of windows."""
    for at in range(0, len(text) - length + 1, BLOCK):
        hashes = StringHashes(np.frombuffer(text, np.uint8)[at:at + BLOCK + length - 1])
        values = hashes.of_length(anchor)
        # The low bits hold the place, so that of equal hashes in a window the first is taken.
        places = _least_in_runs((values & ~_PLACE_BITS) | np.arange(len(values), dtype=np.uint64), length - anchor + 1) & _PLACE_BITS
        starts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        ends = np.append(starts[1:], len(places))
        yield values[places[starts]], hashes.between(starts, ends + length - 1), starts + at, ends - starts


class SuffixArrays:
    """Sorted arrays of window hashes with the windows' numbers, each much larger than the next newer one."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _sorted(hashes: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One entry per different hash, and the windows that share theirs."""
        order = np.argsort(hashes, kind="stable")
        hashes, windows = hashes[order], windows[order]
        same = hashes[1:] == hashes[:-1]
        new = np.concatenate([[True], ~same])[:len(hashes)]
        return hashes[new], windows[new], np.concatenate([windows[1:][same], windows[:-1][same]])

    def add(self, hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Take in a batch; return the windows, old and new, that are now known to be repeated."""
        hashes, windows, repeated = self._sorted(hashes, windows)
        found = [repeated]
        for old_hashes, old_windows in self.levels:
            place = np.minimum(np.searchsorted(old_hashes, hashes), len(old_hashes) - 1)
            equal = old_hashes[place] == hashes
            found += [windows[equal], old_windows[place[equal]]]
        if len(hashes):
            self.levels.append((hashes, windows))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            newer, older = self.levels.pop(), self.levels.pop()
            self.levels.append(self._sorted(*map(np.concatenate, zip(older, newer, strict=True)))[:2])
        return np.concatenate(found)


def _window_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of the texts, and each text's number of windows."""
    hashes = StringHashes(np.frombuffer(b"".join(texts), np.uint8)).of_length(length)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    inside = np.arange(len(hashes)) + length <= np.repeat(np.cumsum(sizes), sizes)[:len(hashes)]
    return hashes[inside], sizes - length + 1


def _match_stretches(length: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, places, firsts, counts, repeated, used = SuffixArrays(), [], [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_STRETCHES):
                part = batch.slice(at, BATCH_STRETCHES)
                hashes, n = _window_hashes(part.column("bytes").to_pylist(), length)
                repeated.append(arrays.add(hashes, np.arange(used, used + len(hashes))))
                used += len(hashes)
                places.append(part.column("place").to_numpy())
                firsts.append(part.column("first").to_numpy())
                counts.append(n)
        if not used:
            return
        hit = np.zeros(used, np.int8)
        hit[np.concatenate(repeated)] = 1
        count = np.concatenate(counts)
        begins = np.cumsum(count) - count
        before = np.concatenate([[0], hit[:-1]])
        before[begins] = 0                      # runs end where their stretch ends
        after = np.append(hit[1:], 0)
        after[begins + count - 1] = 0
        starts, ends = np.flatnonzero((hit == 1) & (before == 0)), np.flatnonzero((hit == 1) & (after == 0))
        row = np.searchsorted(begins, starts, side="right") - 1
        shift = np.concatenate(firsts)[row] - begins[row]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)[row]), pa.array(starts + shift),
                                          pa.array(ends + shift + length)], ["place", "start", "end"])
    return match


def _single_windows(length: int):
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_STRETCHES):
                part = batch.slice(at, BATCH_STRETCHES)
                hashes, n = _window_hashes(part.column("bytes").to_pylist(), length)
                start = np.repeat(part.column("first").to_numpy() - np.cumsum(n) + n, n) + np.arange(len(hashes))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column("place").to_numpy(), n)), pa.array(start),
                                                  pa.array(hashes.view(np.int64))], ["place", "start", "window"])
    return single


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, bytes, and ``place``, by which stretches find their text again; equal rows share it."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return documents.select(F.col(id_col).alias("id"), text.cast("binary").alias("bytes"), F.xxhash64(F.col(id_col), text).alias("place"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """place, start, end: spans of bytes in windows that also start elsewhere; spans may overlap.

    ``texts`` has the columns ``place`` and ``bytes``.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(place, *arrays) for place, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                     for arrays in stretches(text.as_py(), length, anchor)]
            if not found:
                continue
            places, anchors, wholes, firsts, counts = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array(places, np.int64), [len(a) for a in anchors])), pa.array(np.concatenate(anchors).view(np.int64)),
                pa.array(np.concatenate(wholes).view(np.int64)), pa.array(np.concatenate(firsts)), pa.array(np.concatenate(counts))],
                ["place", "anchor", "whole", "first", "windows"])

    marks = store(texts.select("place", "bytes").mapInArrow(
        mark, "place bigint, anchor bigint, whole bigint, first bigint, windows bigint"), "stretches")
    # Stored tables join as they are, so that Spark can split a join's hot keys, which it can't behind a grouping.
    anchors = store(marks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ")).where("n > 1"), "shared-anchors")
    shared = store(marks.join(anchors.select("anchor", "differ"), "anchor"), "shared-stretches")
    differing = shared.where("differ")
    forms = store(differing.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "first", "windows")).alias("at")).select("anchor", "whole", "n", "at.*"), "forms")
    repeated = shared.where("not differ").unionByName(differing.join(forms.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]))
    whole = repeated.select("place", F.col("first").alias("start"), (F.col("first") + F.col("windows") + (length - 1)).alias("end"))

    cut = F.expr(f"substring(bytes, cast(first + 1 as int), cast(windows + {length - 1} as int))")
    crowded = forms.groupBy("anchor").count().where(F.col("count") > group_stretches).select("anchor", F.lit(True).alias("crowded"))
    open_forms = store(forms.join(texts.select("place", "bytes"), "place")
                       .select("anchor", "place", "first", cut.alias("bytes")).join(crowded, "anchor", "left"), "open-stretches")
    tasks = max(open_forms.sparkSession.sparkContext.defaultParallelism, -(-open_forms.count() // TASK_STRETCHES))
    matched = open_forms.where("crowded is null").repartition(tasks, "anchor").select("place", "first", "bytes").mapInArrow(
        _match_stretches(length), "place bigint, start bigint, end bigint")

    windows = open_forms.where("crowded").select("place", "first", "bytes").mapInArrow(_single_windows(length), "place bigint, start bigint, window bigint")
    twice = store(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    single = windows.join(twice, "window").select("place", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(matched).unionByName(single)


def remove_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, group_stretches: int = GROUP_STRETCHES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte out of the texts that lies in a string of ``length`` bytes found elsewhere too.

    "Elsewhere" is any other place in any text, the same text included, and the copies
    may overlap; all of them are cut.  Returns one row per document: the id, ``n_bytes``, ``removed``
    (the longest runs of cut bytes, as start and end) and ``kept``, the bytes that stay, in order.
    Only the two named columns are read.  A null text counts as empty, and a text shorter than ``length``
    stays whole.  Repeated rows are copies of each other.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column("bytes"), batch.column("spans"), strict=True):
                data, runs = text.as_py(), []
                for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                    if runs and span[0] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span[1])
                    else:
                        runs.append({"start": span[0], "end": span[1]})
                edges = [0, *(edge for run in runs for edge in run.values()), len(data)]
                removed.append(runs)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, batch.column("bytes").to_pylist()), pa.int64()),
                                              pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    texts = _texts(documents, id_col, text_col)
    spans = repeated_spans(texts, length, anchor, group_stretches).groupBy("place").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = documents.schema[id_col].dataType.simpleString()
    return texts.join(spans, "place", "left").select("id", "bytes", "spans").mapInArrow(
        cut, f"id {kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stays when passages of 400 bytes or more that occur again are cut, and the checksum of what stays."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
