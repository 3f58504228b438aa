"""Plain-Python versions of the merge rules, used to check the Spark jobs on small tables.

They read the Parquet tables with pandas and apply the rules one record at a
time with the ``csv`` module, which is slow but obviously right.
"""

from __future__ import annotations

import csv
import datetime as dt
import fnmatch
import io
import json
import os
import re

import pandas as pd

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
INTS = ["question_id", "creation_date", "score", "answer_count", "view_count", "favorite_count"]
NINE = ["question_id", "title", "body", "tags", "creation_date", "score", "answer_count", "view_count",
        "favorite_count"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def split(text: str) -> list[str]:
    if text.endswith("\r"):
        text = text[:-1]
    rows = list(csv.reader(io.StringIO(text, newline=""), strict=False))
    if not rows:
        return [""]
    return rows[0]


def to_int(cell):
    if cell is None or not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", cell):
        return None
    return int(cell.split(".")[0])


def matched_files(folder: str) -> list[str]:
    files = table(folder, "snapshot_files")
    keyed = []
    for path in files["path"]:
        if "/" not in path:
            rank, name = 0, path
        elif path.startswith("data/") and "/" not in path[5:]:
            rank, name = 1, path[5:]
        else:
            continue
        if fnmatch.fnmatchcase(name, "*qa_raw_*.csv"):
            keyed.append((rank, name.encode("utf-8"), path))
    return [p for _, _, p in sorted(keyed)]


def copies(folder: str) -> list[dict]:
    """Every accepted data record as a dict of the nine typed columns plus provenance."""
    recs = table(folder, "snapshot_records")
    order = matched_files(folder)
    out = []
    for file_no, path in enumerate(order):
        rows = recs[recs["path"] == path].sort_values("record_no")
        head = rows[rows["record_no"] == 0]["text"].tolist()
        if not head or head[0].rstrip("\r") == "":
            continue
        header = split(head[0])
        for rec_no, text in zip(rows["record_no"], rows["text"]):
            if rec_no == 0:
                continue
            cells = [None if c in MISSING else c for c in split(text)]
            if len(cells) > len(header):
                continue
            values = {}
            for name in NINE:
                cell = cells[header.index(name)] if name in header and header.index(name) < len(cells) else None
                values[name] = to_int(cell) if name in INTS else cell
            values.update(path=path, record_no=int(rec_no), file_no=file_no, name=path.rsplit("/", 1)[-1])
            out.append(values)
    return out


def first_copies(items: list[dict]) -> dict:
    best = {}
    for c in sorted(items, key=lambda c: (c["file_no"], c["record_no"])):
        best.setdefault(c["question_id"], c)
    return best


def capture_time(name: str):
    m = re.search(r"qa_raw_[0-9]+_([0-9]{8}_[0-9]{4})\.csv$", name)
    if not m:
        return None
    local = dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M")
    return local - dt.timedelta(hours=3)


def positions(rows: dict) -> dict:
    """question_id -> 1-based place, creation_date descending (nulls last), ties by id (null last)."""
    def key(item):
        qid, row = item
        d = row["creation_date"]
        return (d is None, -(d or 0), qid is None, qid or 0)
    return {qid: i + 1 for i, (qid, _) in enumerate(sorted(rows.items(), key=key))}


def parse_tags(cell):
    if cell is None:
        return None
    text = cell.strip()
    if not (text.startswith("[") and text.endswith("]")):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        import ast
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
    if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
        return None
    return value
