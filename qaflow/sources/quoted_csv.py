"""Reading one large CSV file with many tasks, although quoted fields may hold line breaks.

Spark cuts a text file into splits at line breaks, without knowing whether a break lies inside quotes.
A line starts a record if the number of quotes before it is even.  So each split is first
counted on its own: its quotes, and its record starts for both cases.  Running sums over the splits, one
row each, then tell every split how it begins, and a second pass puts the lines together.  Only
records that cross a split's border travel between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, bool]]:
    """split, its next lines, the quotes before each line (and before the next portion) within the split, whether the split begins."""
    current, quotes = None, 0
    for batch in batches:
        splits = batch.column("split").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(splits)) + 1), len(splits)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            begins = splits[a] != current
            current, quotes = splits[a], 0 if begins else quotes
            lines = batch.column("value").slice(a, b - a)
            before = quotes + np.concatenate([[0], np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))])
            quotes = int(before[-1])
            yield int(current), lines, before, begins


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes of each portion, and its record starts if the split begins outside and inside quotes."""
    for split, _, before, _ in _portions(batches):
        odd = int((before[:-1] % 2).sum())
        yield pa.RecordBatch.from_pylist([{"split": split, "quotes": int(before[-1] - before[0]), "outside": len(before) - 1 - odd, "inside": odd}])


def _joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """The lines from each start to the next as one text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts, len(lines)], pa.int32()), lines), "\n")


def _cut(begins: dict[int, tuple[bool, int, bool]], whole: bool):
    """Records that lie in one split (``whole``), or the pieces of those that cross a border."""
    def rows(numbers: list[int], split: int, texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([split] * len(numbers), pa.int64()), texts.cast(pa.string())],
                                          ["record_no", "split", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []        # the lines of the record that is not complete yet
        split, number, crossing = None, 0, False

        def finish(last_of_split: bool) -> Iterator[pa.RecordBatch]:
            if held and (crossing or (last_of_split and begins[split][2])) != whole:
                yield rows([number], split, pa.array(["\n".join(held)]))

        for at, lines, before, new_split in _portions(batches):
            if new_split:
                yield from finish(True)
                inside, first, _ = begins[at]
                split, number, crossing, held = at, first - 1, inside, []
            starts = np.flatnonzero((before[:-1] + begins[at][0]) % 2 == 0)
            if not len(starts):
                held += lines.to_pylist()
                continue
            held += lines.slice(0, starts[0]).to_pylist()
            yield from finish(False)
            if whole and len(starts) > 1:
                yield rows(range(number + 1, number + len(starts)), split, _joined(lines.slice(0, starts[-1]), starts[:-1]))
            number, crossing, held = number + len(starts), False, lines.slice(starts[-1]).to_pylist()
        yield from finish(True)

    return cut


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """record_no (from 0) and text of every CSV record of one file, without the line break that ends it."""
    # Only the line feed ends a line: a carriage return may be part of a field.
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("split"))
    counted = lines.mapInArrow(_count, "split bigint, quotes bigint, outside bigint, inside bigint").groupBy("split").agg(
        F.sum("quotes").alias("quotes"), F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
    begins, inside, first = {}, False, 0
    for r in sorted(counted.collect(), key=lambda r: r.split):      # one row per split
        ends_inside = (r.quotes + inside) % 2 == 1
        begins[r.split] = (inside, first, ends_inside)
        first += r.inside if inside else r.outside
        inside = ends_inside
    kind = "record_no bigint, split bigint, text string"
    pieces = lines.mapInArrow(_cut(begins, whole=False), kind).groupBy("record_no").agg(F.array_sort(F.collect_list(F.struct("split", "text"))).alias("parts"))
    crossing = pieces.select("record_no", F.array_join("parts.text", "\n").alias("text"))
    return lines.mapInArrow(_cut(begins, whole=True), kind).select("record_no", "text").unionByName(crossing)
