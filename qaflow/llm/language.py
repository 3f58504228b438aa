"""Language identification by known words, with character n-grams for the words never seen.

A known word adds its log frequency in each language.  An unseen word is read from
left to right: at each place the longest character n-gram that training saw counts,
down to single letters.  Words are runs of letters, lower-cased.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaflow.llm.text import WordMemo, crc32_remainder, hashed_sample, read_documents, strings

UNKNOWN = "und"
LONGEST_GRAM = 4
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    words: dict[str, int]        # word -> row of word_scores
    word_scores: np.ndarray      # log frequency by language
    grams: dict[str, int]
    gram_scores: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        """Mean log frequency of the n-grams that cover the word, each the longest known at its place."""
        padded, at, rows = f"<{word}>", 0, []
        while at < len(padded):
            for n in range(min(LONGEST_GRAM, len(padded) - at), 0, -1):
                row = self.grams.get(padded[at:at + n])
                if row is not None:
                    rows.append(row)
                    break
            at += 1
        return np.add.reduce(self.gram_scores.take(rows, axis=0)) / len(rows) if rows else np.zeros(len(self.languages))

    def scorer(self) -> WordMemo:
        return WordMemo(self.words, self.word_scores, self.unseen)


def predict(model: LanguageModel, memo: WordMemo, text: str) -> tuple[str, float]:
    """The likeliest language and its share of belief; ``und`` and 0 for a text without letters.

    Neighbouring words are no independent evidence, so the sum over n words counts as that of sqrt(n).
    """
    words = _LETTERS.findall(text.lower())
    if not words or not model.languages:
        return UNKNOWN, 0.0
    rows = memo.rows(words)     # first, since new words can enlarge the table
    total = memo.table[rows].sum(axis=0) / math.sqrt(len(words))
    memo.trim()
    belief = np.exp(total - total.max())
    best = int(belief.argmax())
    return model.languages[best], float(belief[best] / belief.sum())


def _frequencies(counts: DataFrame, key: str, languages: list[str], most: int) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequency of each key by language, for the ``most`` frequent keys of every language."""
    ranked = counts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key)))
    kept = ranked.where(F.col("place") <= most).select(key).distinct()
    cells = counts.join(kept, key).select(key, "lang", "n").toArrow()
    table: dict[str, int] = {}
    rows = [table.setdefault(k, len(table)) for k in cells.column(key).to_pylist()]
    columns = [languages.index(lang) for lang in cells.column("lang").to_pylist()]
    frequency = np.full((len(table), len(languages)), 0.5)
    np.add.at(frequency, (rows, columns), cells.column("n").to_numpy())
    totals = np.array([dict(counts.groupBy("lang").agg(F.sum("n")).collect()).get(lang, 0) for lang in languages], float)
    return table, np.log(frequency / (totals + 0.5 * max(1, len(table)))).astype(np.float32)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows: int = 12_000, words: int = 50_000, grams: int = 20_000) -> LanguageModel:
    """Learn from about ``rows`` labelled documents, drawn by a hash of their id.

    ``words`` and ``grams`` bound what is kept for each language, so the model's size
    does not depend on the number of documents.  Rows without text or language are left out.
    """
    sample = hashed_sample(labelled.select(id_col, text_col, F.col(lang_col).alias("lang"))
                           .where(F.col(text_col).isNotNull() & F.col("lang").isNotNull()), id_col, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, lang in zip(strings(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                seen.setdefault(lang, Counter()).update(_LETTERS.findall(text.lower()))
            for lang, found in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(list(found), pa.string()),
                                                  pa.array(list(found.values()), pa.int64())], ["lang", "word", "n"])

    counts = (sample.select(F.col(text_col).cast("string"), F.col("lang").cast("string"))
              .mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")).cache())
    padded = F.concat(F.lit("<"), "word", F.lit(">"))
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - size + 1)), lambda at: F.substring(padded, at, size))))
    grams_seen = (counts.select("lang", F.explode(pieces).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n")).cache())
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    model = LanguageModel(languages, *_frequencies(counts, "word", languages, words), *_frequencies(grams_seen, "gram", languages, grams))
    counts.unpersist()
    grams_seen.unpersist()
    return model


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1).

    Only the two named columns are read.  A null text, and one without any letter,
    is ``und`` with score 0, as is every text if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        memo = learned.scorer()
        for batch in batches:
            found = [predict(learned, memo, text) for text in strings(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], [id_col, "lang_pred", "score"])

    rows = documents.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(identify, f"{id_col} bigint, lang_pred string, score double")


def held_out(id_col: str = "doc_id"):
    """The quarter of the documents that no language model learns from."""
    return crc32_remainder(id_col, 4) == 2


def train_on_table(documents: DataFrame) -> LanguageModel:
    return train(documents.where(~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the documents that name theirs."""
    documents = read_documents(spark, folder)
    found = identify_languages(documents, train_on_table(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
