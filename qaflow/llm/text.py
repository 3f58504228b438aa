"""Helpers shared by the document operators: reading tables, Arrow columns, bounded samples, word memos."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.session import new_work_dir
from qaflow.sources.tables import spread, table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder, scanned by all cores."""
    return spread(spark.read.parquet(table_path(folder, "documents")))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    What is computed from it later no longer depends on executors that may be lost.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a split that any tool can repeat."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(divisor))


def hashed_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, all of them if it has no more: those whose hashed id is small.

    The same ids are drawn whatever the partitions, and no row is moved.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 20
    return df.where(F.pmod(F.xxhash64(id_col), F.lit(buckets)) < F.lit(max(1, buckets * rows // total)))


def strings(column: pa.Array) -> list[str]:
    """The column's texts, a null as an empty text."""
    return [t or "" for t in column.to_pylist()]


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8, a null as an empty text."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


class WordMemo(dict):
    """word -> row number of ``table``; a new word's row is computed once and kept.

    At most ``room`` computed words are kept: then they are forgotten, and the
    words given at the start stay.  Call ``trim`` between texts only, since row
    numbers taken before it are void.
    """

    def __init__(self, words: dict[str, int], table: np.ndarray, compute: Callable[[str], np.ndarray],
                 room: int = 200_000):
        super().__init__(words)
        self.words, self.compute, self.fixed, self.room = words, compute, len(table), room
        self.table = np.zeros((len(table) + room, table.shape[1]), table.dtype)
        self.table[: self.fixed] = table
        self.used = self.fixed

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros((self.room, self.table.shape[1]), self.table.dtype)])
        row = self.used
        self.table[row] = self.compute(word)
        self.used += 1
        self[word] = row
        return row

    def rows(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def trim(self) -> None:
        if self.used - self.fixed >= self.room:
            self.clear()
            self.update(self.words)
            self.used = self.fixed
            self.table = self.table[: self.fixed + self.room]


def record_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows."""
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
