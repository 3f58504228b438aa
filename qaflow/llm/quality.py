"""A text quality classifier on random-indexing word vectors.

Every token has a fixed sparse random index vector, derived from its spelling.  A
token's word vector is the sum of the index vectors met around it in training
texts.  A document is the mean vector of its tokens; a two-layer network turns it
into a probability, which a temperature fitted on rows kept aside calibrates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.hashing import in_portions
from qaflow.llm.text import WordMemo, crc32_remainder, hashed_sample, read_documents, strings
from qaflow.sources.tables import table_path

WIDTH = 48          # length of the vectors
_NONZERO = 6        # entries of an index vector that are +1 or -1
_WINDOW = 2         # neighbours on either side
KEEP_FROM = 0.3     # documents at or above this score count as good
_TOKENS = re.compile(r"[^\W_]+|[^\w\s]+|_+")


def index_vector(token: str) -> np.ndarray:
    draw = np.random.Generator(np.random.PCG64(zlib.crc32(token.encode("utf-8", "replace"))))
    vector = np.zeros(WIDTH, np.int64)
    vector[draw.choice(WIDTH, _NONZERO, replace=False)] = draw.choice((-1, 1), _NONZERO)
    return vector


def shape(token: str) -> str:
    """What stands for a token that training did not keep: its kind, case and rough length."""
    kind = "A" if token.isupper() else "a" if token.islower() else "Aa" if token.isalpha() else "0" if token.isdigit() else "."
    return f"\0{kind}{min(len(token), 20) // 4}"


_EMPTY = "\0empty"  # the only token of a text without any


def tokens(text: str) -> list[str]:
    return _TOKENS.findall(text) or [_EMPTY]


def context_sums(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """For each token of the texts: its occurrences and the sum of its neighbours' index vectors."""
    memo = WordMemo({}, np.zeros((0, WIDTH), np.int32), index_vector, room=10_000)
    counts, sums = np.zeros(0, np.int64), np.zeros((0, WIDTH), np.int32)
    for a, b in in_portions(texts, 1 << 18):
        rows = [memo.rows(tokens(text)) for text in texts[a:b]]
        flat, text_of = np.concatenate(rows), np.repeat(np.arange(b - a), [len(r) for r in rows])
        around = np.zeros((len(flat), WIDTH), np.int32)
        for step in range(1, _WINDOW + 1):
            same = (text_of[step:] == text_of[:-step])[:, None]
            around[step:] += memo.table[flat[:-step]] * same
            around[:-step] += memo.table[flat[step:]] * same
        order = np.argsort(flat, kind="stable")
        starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
        new = len(memo) - len(counts)
        counts = np.concatenate([counts, np.zeros(new, np.int64)]) + np.bincount(flat, minlength=len(memo))
        sums = np.concatenate([sums, np.zeros((new, WIDTH), np.int32)])
        sums[flat[order][starts]] += np.add.reduceat(around[order], starts, axis=0)
    return list(memo), counts, sums


def with_shapes(names: list[str], counts: np.ndarray, sums: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The tokens met more than once, and the shapes of all tokens with the sums over theirs."""
    place: dict[str, int] = {}
    shape_of = np.fromiter((place.setdefault(shape(name), len(place)) for name in names), np.int64, len(names))
    shape_sums = np.zeros((len(place), WIDTH), np.int64)
    np.add.at(shape_sums, shape_of, sums)
    often = np.flatnonzero(counts > 1)
    return ([*(names[i] for i in often), *place], np.concatenate([counts[often], np.bincount(shape_of, counts, len(place)).astype(np.int64)]),
            np.concatenate([sums[often], shape_sums]))


@dataclass(frozen=True)
class QualityModel:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float

    def memo(self) -> WordMemo:
        none = np.zeros(WIDTH, np.float32)
        return WordMemo(self.vocabulary, self.vectors,
                        lambda token: self.vectors[row] if (row := self.vocabulary.get(shape(token))) is not None else none)

    def features(self, memo: WordMemo, text: str) -> np.ndarray:
        """The mean token vector, the spread of the tokens' vectors and the share of tokens that repeat the one before."""
        rows = memo.rows(tokens(text))
        vectors = memo.table[rows]
        repeated = float(np.mean(rows[1:] == rows[:-1])) if len(rows) > 1 else 0.0
        memo.trim()
        return np.concatenate([vectors.mean(axis=0), vectors.std(axis=0), [repeated]])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        hidden, bias, out, out_bias = self.layers
        x = np.maximum((features - self.centre) / self.scale @ hidden + bias, 0)
        return 1 / (1 + np.exp(-np.clip((x @ out + out_bias) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 400, seed: int = 7):
    """Weights of the two layers, by full-batch Adam on the log loss."""
    draw = np.random.default_rng(seed)
    p = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, 0.1, hidden), np.zeros(1)]
    first, second = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, rounds + 1):
        inner = np.maximum(x @ p[0] + p[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ p[2] + p[3], -30, 30))) - y) / len(y)
        back = np.outer(error, p[2]) * (inner > 0)
        slopes = [x.T @ back + 5e-3 * p[0], back.sum(axis=0), inner.T @ error + 5e-3 * p[2], error.sum(keepdims=True)]
        for a, g, m, v in zip(p, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return p[0], p[1], p[2], float(p[3][0])


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the rows kept aside are likeliest."""
    grid = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, logits / t) - y * logits / t) for t in grid]
    return float(grid[int(np.argmin(loss))]) if len(y) else 1.0


def train(documents: DataFrame, labels: DataFrame, rows: int = 8_000, words: int = 12_000) -> QualityModel:
    """Learn ``labels.quality`` (1 good, 0 bad) from about ``rows`` labelled documents, drawn by a hash of their id.

    ``words`` bounds the vocabulary.  Labels that are null or neither 0 nor 1 are left
    out.  Without both kinds of label every document gets the share of good ones (0.5 without any).
    """
    marks = hashed_sample(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id", rows)
    # ``rows`` bounds this broadcast.
    sample = (documents.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
              .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "quality", F.crc32(F.col("doc_id").cast("string").cast("binary")).alias("draw")).cache())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts, vectors = with_shapes(*context_sums(strings(batch.column(0))))
            around = pa.FixedSizeListArray.from_arrays(pa.array(vectors.astype(np.int64).ravel()), WIDTH).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts), around], ["token", "n", "around"])

    found = (sample.select("text").mapInArrow(sums, "token string, n bigint, around array<bigint>").groupBy("token")
             .agg(F.sum("n").alias("n"), *[F.sum(F.col("around")[i]).cast("float").alias(f"v{i}") for i in range(WIDTH)])
             .orderBy(F.desc("n"), "token").limit(words).toArrow())
    vectors = np.stack([found.column(f"v{i}").to_numpy() for i in range(WIDTH)], axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    width = 2 * WIDTH + 1
    blank = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0)
    model = QualityModel({token: i for i, token in enumerate(found.column("token").to_pylist())}, vectors, blank, np.zeros(width), np.ones(width), 1.0)
    rows_seen = _features(sample, model, ["quality", "draw"]).collect()  # at most about ``rows`` short rows
    sample.unpersist()
    rows_seen.sort(key=lambda r: (r.draw, r.features))
    x, y = np.array([r.features for r in rows_seen]).reshape(-1, width), np.array([r.quality for r in rows_seen], float)
    if len(set(y)) < 2:
        share = min(max(y.mean(), 1e-6), 1 - 1e-6) if len(y) else 0.5
        return QualityModel(model.vocabulary, vectors, (*blank[:3], float(np.log(share / (1 - share)))), np.zeros(width), np.ones(width), 1.0)
    aside = np.arange(len(y)) % 5 == 0
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    layers = fit_network((x[~aside] - centre) / scale, y[~aside])
    raw = np.maximum((x[aside] - centre) / scale @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    return QualityModel(model.vocabulary, vectors, layers, centre, scale, fit_temperature(raw, y[aside]))


def _features(rows: DataFrame, model: QualityModel, others: list[str]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = shared.value.memo()
        for batch in batches:
            found = [shared.value.features(memo, text).tolist() for text in strings(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), *batch.columns[1:]], ["features", *others])

    schema = ", ".join(["features array<double>"] + [f"{c} {dict(rows.dtypes)[c]}" for c in others])
    return rows.select("text", *others).mapInArrow(features, schema)


def score_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability that the text is good.

    Only the two named columns are read.  Null and empty texts are scored as a text without tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        memo = learned.memo()
        for batch in batches:
            found = np.array([learned.features(memo, text) for text in strings(batch.column(1))]).reshape(batch.num_rows, -1)
            scores = learned.probabilities(found) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = documents.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(score, f"{id_col} bigint, score double")


def held_out(id_col: str = "doc_id"):
    """The fifth of the documents whose labels no quality model learns from."""
    return crc32_remainder(id_col, 5) == 0


def train_on_tables(spark: SparkSession, documents: DataFrame, folder: str) -> QualityModel:
    return train(documents, spark.read.parquet(table_path(folder, "labels")).where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    documents = read_documents(spark, folder)
    scored = score_quality(documents, train_on_tables(spark, documents, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
