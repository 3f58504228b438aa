"""A probabilistic suffix tree over the bytes of texts, and the log probability it gives them.

Contexts of up to five bytes are counted over all training texts.  A context stays in
the tree if its next-byte distribution diverges enough from that of its next shorter
context; each distribution is smoothed with the shorter one's.  A text is scored byte by byte, each
under the longest context of the tree that precedes it.  White space counts as one
space, and every text is closed by an end symbol.

Beside it stands the unigram score of a text's words, from exact counts over all
training texts.

Neither model ever meets in one place, so both can grow with the texts: each block of texts sends its
distinct words and codes (a byte with the five before it) to be counted, and gets back the words' counts and
the codes' log probabilities.  Only contexts of up to two bytes, whose number is bounded, are known everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaflow.llm.hashing import TEXT_END, in_portions, joined, word_hashes
from qaflow.llm.text import crc32_remainder, read_documents, store, utf8

DEPTH = 5
SHORT = 2                     # bytes of the contexts that every task knows
_SHORT_CODE = ((1 << 8 * SHORT) - 1 << 8 * (DEPTH + 1 - SHORT)) | 255      # the bits of a code that a short context and the next byte take
_BLOCK = 32 << 20             # bytes of the texts that are scored together
_KEYS = 2_000_000             # different words and codes of these texts, about
_ROWS = 1 << 18               # codes that are looked at together
_SMOOTHING = 4.0
_END_WORD = np.uint64(0)      # stands for the end of a text among the hashes of words


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Each byte lowest, above it the DEPTH bytes before it, the latest highest; before a text's start stand end symbols.

    So the codes that share a context of any size follow each other when sorted.
    """
    codes = data.astype(np.int64)
    open_ = np.ones(len(data), bool)      # whether the text is still the same so many bytes back
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(data), TEXT_END, np.int64)
        earlier[back:] = data[:-back]
        open_ &= earlier != TEXT_END
        codes |= np.where(open_, earlier, TEXT_END) << 8 * (DEPTH + 1 - back)
    return codes


class Counts:
    """Counts by 64-bit key, added up from many portions in memory for little more than the distinct keys."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.distinct = self.waiting = 0

    def add(self, keys: np.ndarray, counted: np.ndarray) -> None:
        """Count each of the keys where ``counted`` is true; the others become known, if only with 0."""
        found, n = np.unique(keys[counted], return_counts=True)
        others = np.unique(keys[~counted])
        self.parts += [(found, n), (others, np.zeros(len(others), np.int64))]
        self.waiting += len(found) + len(others)
        if self.waiting >= max(_ROWS, self.distinct):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys and their counts."""
        if self.waiting:
            keys, n = map(np.concatenate, zip(*self.parts, strict=True))
            keys, n = _by_key(keys, n)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            self.parts = [(keys[first], np.add.reduceat(n, first))]
            self.distinct, self.waiting = len(first), 0
        return self.parts[0]


def count_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of documents as rows of three kinds, from ``doc_id, text, learn``.

    Documents carry their number of words and their text as ``joined`` gives it; words carry their hash and
    grams their code, both with their count in training texts, which can be 0.  A block ends with the task, or when it
    has _BLOCK bytes or _KEYS different words and codes: the larger it is, the fewer of them repeat in other blocks.
    """
    names = ["block", "kind", "key", "n", "text"]
    kinds = ("bigint", "string", "bigint", "bigint", "binary")

    def rows_of(block: int, kind: str, key: pa.Array, n: np.ndarray, text: pa.Array | None = None) -> pa.RecordBatch:
        rows = len(n)
        return pa.RecordBatch.from_arrays([pa.array(np.full(rows, block)), pa.array([kind] * rows, pa.string()), key, pa.array(n),
                                           text or pa.nulls(rows, pa.binary())], names)

    def counted(block: int, words: Counts, grams: Counts) -> Iterator[pa.RecordBatch]:
        for kind, counts in (("word", words), ("gram", grams)):
            keys, n = counts.merged()
            for i in range(0, len(keys), _ROWS):
                yield rows_of(block, kind, pa.array(keys[i:i + _ROWS]), n[i:i + _ROWS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, words, grams = TaskContext.get().partitionId() << 32, 0, Counts(), Counts()
        for batch in batches:
            texts, learn = list(utf8(batch.column(1))), batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for a, b in in_portions(texts):
                data = joined(texts[a:b])
                hashes, sizes = word_hashes(data)
                words.add(np.concatenate([hashes, np.full(b - a, _END_WORD)]).view(np.int64), np.concatenate([np.repeat(learn[a:b], sizes), learn[a:b]]))
                ends = np.flatnonzero(data == TEXT_END) + 1
                grams.add(gram_codes(data), np.repeat(learn[a:b], np.diff(ends, prepend=0)))
                held = pa.array([data[i:j].tobytes() for i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)], pa.binary())
                yield rows_of(block, "document", batch.column(0)[a:b], sizes + 1, held)
                size += len(data)
                if size >= _BLOCK or words.distinct + grams.distinct >= _KEYS:
                    yield from counted(block, words, grams)
                    block, size, words, grams = block + 1, 0, Counts(), Counts()
        if size:
            yield from counted(block, words, grams)

    return documents.mapInArrow(count, ", ".join(f"{n} {t}" for n, t in zip(names, kinds, strict=True)))


@dataclass(frozen=True)
class Level:
    """The contexts of one size in sorted codes: where each begins, and whether it diverges; for every code its context's place and counts."""

    starts: np.ndarray
    diverges: np.ndarray
    place: np.ndarray
    n: np.ndarray
    total: np.ndarray


def levels_of(codes: np.ndarray, n: np.ndarray, sizes: range, shorter_n: np.ndarray, shorter_total: np.ndarray, least: int,
              divergence: float) -> list[Level]:
    """The contexts of these sizes, from sorted codes with their counts and those of the next shorter context."""
    levels = []
    for size in sizes:
        starts = np.flatnonzero(np.diff(codes >> 8 * (DEPTH + 1 - size), prepend=-1))
        place = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(codes)))
        _, first, pair = np.unique(place << 8 | codes & 255, return_index=True, return_inverse=True)
        times, totals = np.bincount(pair, n), np.add.reduceat(n, starts)
        met = times > 0
        at, times_met = first[met], times[met]
        gain = np.bincount(place[at], times_met * np.log(times_met / totals[place[at]] * shorter_total[at] / shorter_n[at]), len(starts))
        shorter_n, shorter_total = times[pair], totals[place]
        levels.append(Level(starts, (totals >= least) & (gain >= divergence), place, shorter_n, shorter_total))
    return levels


def smoothed(levels: list[Level], probability: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code's probability under its longest context in the tree, and whether the tree has its shortest one of these levels.

    ``probability`` is the one under the next shorter context; ``needed`` tells for which codes the tree has a longer one than these.
    """
    kept = []
    for level in reversed(levels):       # every shorter context of a kept one is needed to smooth it
        needed = (level.diverges | np.logical_or.reduceat(needed, level.starts))[level.place]
        kept.append(needed)
    for level, own in zip(levels, reversed(kept), strict=True):
        probability = np.where(own, (level.n + _SMOOTHING * probability) / (level.total + _SMOOTHING), probability)
    return probability, needed


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted codes and counts in portions that end where a context of SHORT + 1 bytes does."""
    held, rows, room = [], 0, _ROWS
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        rows += batch.num_rows
        if rows >= room:
            codes, n = map(np.concatenate, zip(*held, strict=True))
            contexts = codes >> 8 * (DEPTH - SHORT)
            cut = int(np.searchsorted(contexts, contexts[-1]))
            if cut:
                yield codes[:cut], n[:cut]
            held, rows = [(codes[cut:], n[cut:])], len(codes) - cut
            room = max(_ROWS, 2 * rows)
    if rows:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def grow_tree(grams: DataFrame, least: int = 50, divergence: float = 20.0) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The log10 probabilities of all codes, from distinct codes ``key`` and their counts ``n`` in training texts.

    A context met less than ``least`` times, or whose log-likelihood gain over the next shorter one is below
    ``divergence``, is dropped unless a longer one needs it; all others are kept.  Returns a table ``key, value`` of the codes with
    a context of more than SHORT bytes in the tree, and for the others the sorted short codes with theirs.
    """
    spark = grams.sparkSession
    found = grams.groupBy(F.col("key").bitwiseAND(F.lit(_SHORT_CODE)).alias("key")).agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    short, n = found.column("key").to_numpy(), found.column("n").to_numpy()
    once = np.bincount(short & 255, n, 256)[short & 255]
    total = np.full(len(short), n.sum())
    root = (once + 0.5) / (total + 0.5 * 256)
    levels = levels_of(short, n, range(1, SHORT + 1), once, total, least, divergence)
    known = spark.sparkContext.broadcast((short, levels[-1].n, levels[-1].total, smoothed(levels, root, np.ones(len(short), bool))[0]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, times in _whole_contexts(batches):
            at = np.searchsorted(known.value[0], codes & _SHORT_CODE)
            shorter_n, shorter_total, probability = (column[at] for column in known.value[1:])
            longer = levels_of(codes, times, range(SHORT + 1, DEPTH + 1), shorter_n, shorter_total, least, divergence)
            probability, kept = smoothed(longer, probability, np.zeros(len(codes), bool))
            yield pa.RecordBatch.from_arrays([pa.array(codes[kept]), pa.array(np.log10(probability[kept]).astype(np.float32))], ["key", "value"])

    context = F.shiftright("key", 8 * (DEPTH - SHORT))
    table = store(grams.select("key", "n").repartition(context).sortWithinPartitions("key").mapInArrow(predict, "key bigint, value float"), "suffix-tree")
    above = 8 * (DEPTH + 1 - SHORT)
    longer = table.select(F.shiftright("key", above).alias("context")).distinct().toArrow().column("context").to_numpy()
    return table, short, np.log10(smoothed(levels, root, np.isin(short >> above, longer))[0])


def score_texts(documents: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and ``score``.

    ``learn`` is a condition on the rows: those that meet it train both models.  Only the id, the
    text and the columns of ``learn`` are read.  A null text counts as empty: it has its end as
    only token.  Ids must be distinct.  Without training texts all bytes are equally likely.
    """
    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = store(count_blocks(rows), "counted-blocks")
    words, grams = (blocks.where(F.col("kind") == kind).select("block", "key", "n") for kind in ("word", "gram"))
    # A word has one row for each block, so that even the most frequent one has few.
    same_word = Window.partitionBy("key")
    totals = store(words.select("block", "key", F.sum("n").over(same_word).alias("total"), (F.min("block").over(same_word) == F.col("block")).alias("first"))
                   .where("total > 0"), "word-counts")
    tokens, distinct = totals.where("first").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    table, *short = grow_tree(store(grams.groupBy("key").agg(F.sum("n").alias("n")), "gram-counts"))
    shared = rows.sparkSession.sparkContext.broadcast(short)
    told = (totals.select("block", F.lit(True).alias("is_word"), "key", F.col("total").cast("double").alias("value"))
            .unionByName(grams.select("block", "key").join(table, "key").select("block", F.lit(False).alias("is_word"), "key", F.col("value").cast("double"))))

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        of_words = told.column("is_word").to_numpy()
        keys, values = told.column("key").to_numpy(), told.column("value").to_numpy()
        word_counts, gram_logs = _by_key(keys[of_words], values[of_words]), _by_key(keys[~of_words], values[~of_words])
        held = texts.column("text").to_pylist()
        scored = [portion(held[a:b], word_counts, gram_logs) for a, b in in_portions(held)]
        n_known, base, log_p = map(np.concatenate, zip(*scored, strict=True))
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": texts.column("n_tokens"), "n_known": pa.array(n_known),
                         "train_tokens": pa.array(np.full(len(held), tokens, np.int64)), "base_score": pa.array(base), "score": pa.array(log_p)})

    def portion(texts: list[bytes], word_counts: tuple, gram_logs: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known words, word score and tree score of some texts."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        hashes, sizes = word_hashes(data)
        ends = np.flatnonzero(data == TEXT_END) + 1
        count = _looked_up(np.append(hashes, _END_WORD).view(np.int64), *word_counts)
        logs = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
        text_of, rows = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
        codes = gram_codes(data)
        log_p = _looked_up(codes, *gram_logs, np.nan)
        others = np.flatnonzero(np.isnan(log_p))
        log_p[others] = shared.value[1][np.searchsorted(shared.value[0], codes[others] & _SHORT_CODE)]
        return (np.bincount(text_of, count[:-1] > 0, rows).astype(np.int64) + int(count[-1] > 0), np.bincount(text_of, logs[:-1], rows) + logs[-1],
                np.add.reduceat(log_p, np.concatenate([[0], ends[:-1]])))

    texts = blocks.where("kind = 'document'").select(F.col("block").alias("of_block"), F.col("key").alias("doc_id"), F.col("n").alias("n_tokens"), "text")
    return (texts.groupBy("of_block").cogroup(told.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))


def _by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order]


def _looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: float = 0.0) -> np.ndarray:
    """The value of each wanted key, from sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing)
    order = np.argsort(wanted)      # sorted ones are found several times faster
    ascending = wanted[order]
    place = np.minimum(np.searchsorted(keys, ascending), len(keys) - 1)
    found = np.empty(len(wanted))
    found[order] = np.where(keys[place] == ascending, values[place], missing)
    return found


def held_out(id_col: str = "doc_id"):
    """The fifth of the documents that no language model learns from."""
    return crc32_remainder(id_col, 5) == 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the suffix tree and under word counts, learned from four fifths of them."""
    found = score_texts(read_documents(spark, folder), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
