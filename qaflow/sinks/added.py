"""A stored table that grows by added files: an update writes its own rows, not the table again.

Each commit is a folder ``rows=<first>-<last>`` under the table's root, numbered by the commits it
holds; Spark's commit protocol leaves ``_SUCCESS`` in it only when every task has committed.
The listing of these folders is the table's state, so a job stopped halfway leaves no trace for
readers, and its rerun writes the same number again.  ``merge_small`` replaces neighbouring
commits of about the same size by one folder that covers their numbers; readers take the
widest complete folder for each number, so it can stop at any point too.  Covered folders are left
in place for readers that still use them.  One writer at a time is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from qaflow import fs

_ROWS = re.compile(r"^rows=(\d+)-(\d+)$")


@dataclass(frozen=True)
class Commit:
    first: int
    last: int
    path: str


def commits(spark: SparkSession, root: str) -> list[Commit]:
    """The folders that make up the table now, in commit order."""
    found: dict[int, Commit] = {}
    for st in fs.list_dir(spark, root):
        numbers = _ROWS.match(st.name)
        if st.is_dir and numbers and fs.exists(spark, f"{st.path}/_SUCCESS"):
            commit = Commit(int(numbers[1]), int(numbers[2]), st.path)
            if commit.first not in found or found[commit.first].last < commit.last:
                found[commit.first] = commit
    current, number = [], 1
    while number in found:
        current.append(found[number])
        number = found[number].last + 1
    return current


def _write(root: str, rows: DataFrame, first: int, last: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/rows={first:08d}-{last:08d}")


def read(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows added so far, or None before the first commit."""
    paths = [commit.path for commit in commits(spark, root)]
    return spark.read.parquet(*paths) if paths else None


def add(spark: SparkSession, root: str, rows: DataFrame) -> None:
    current = commits(spark, root)
    number = current[-1].last + 1 if current else 1
    _write(root, rows, number, number)


def merge_small(spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge the newest commits while an older one is less than twice as large as all newer ones together.

    The number of folders to read then grows with the logarithm of the table, and each row is
    rewritten about as often.  ``combine`` reduces the rows of the merged commits.
    """
    current = commits(spark, root)
    size = lambda commit: sum(st.length for st in fs.list_dir(spark, commit.path))
    at, held = len(current) - 1, size(current[-1]) if current else 0
    while at > 0 and size(current[at - 1]) < 2 * held:
        at -= 1
        held += size(current[at])
    if current and at < len(current) - 1:
        merged = spark.read.parquet(*[commit.path for commit in current[at:]])
        _write(root, combine(merged), current[at].first, current[-1].last)
