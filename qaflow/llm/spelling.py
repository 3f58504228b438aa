"""Grouping of spelling variants: words that differ by one edit, tied to a far more frequent form.

Two words one edit apart agree up to the edit and after it.  Words are therefore dealt by
the state that their shared beginning leads to and by their shared end, once for edits in the first half of
the shorter word and once for edits in the second half.  Within each part, the words become a minimised
acceptor; it is composed with a transducer that inserts or replaces one letter, and with
the acceptor again, and the pairs that this accepts are the near words.  A part with
too many words is dealt anew by narrower places of the edit, down to a single place, where a part holds
no more words than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.text import read_documents, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10          # a form is at least so many times as frequent as its variant
PART_WORDS = 20_000
DAMAGE_EVERY = 31


def count_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", damage_every: int = DAMAGE_EVERY) -> DataFrame:
    """word, n: words of ``MIN_LETTERS`` letters or more that occur ``MIN_COUNT`` times or more.

    One run of letters in ``damage_every``, chosen by a hash of document and run, loses one letter,
    so that the texts hold misspellings whose right form is known; 0 leaves all as they are.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}"), F.lit(0))
    words = documents.select(F.col(id_col).alias("id"), F.explode(runs).alias("run")).select("id", F.translate("run", UPPER, LOWER).alias("run"))
    if damage_every:
        draw = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
        at = (F.col("draw") % F.length("run")).cast("int")
        shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
        words = words.withColumn("draw", draw).withColumn("run", F.when(F.col("draw") % damage_every == 0, shorter).otherwise(F.col("run")))
    return (words.where(F.length("run") >= MIN_LETTERS).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def _dealt(roles: DataFrame, places: Column) -> DataFrame:
    """word, n, short, low, high, part: one row for each range of edit places in the array ``places``.

    ``short`` is the length of the shorter word of a pair.  Words of one part are equal before ``low``, and after
    ``high`` as counted in the shorter word.
    """
    tail = F.when(F.col("short") > F.col("high"), F.expr("right(word, short - high)")).otherwise("")
    key = F.xxhash64("short", "low", "high", F.substring("word", F.lit(1), F.col("low")), tail)
    return roles.select("word", "n", "short", F.inline(places)).withColumn("part", key)


def _halves(low: Column, high: Column) -> Column:
    middle = F.floor((low + high) / 2).cast("int")
    return F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))


def parts(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """The words' parts, each of at most ``part_words`` words or for a single place of the edit."""
    short = F.explode(F.array(F.length("word"), F.length("word") - 1))      # a word is the shorter or the longer one of a pair
    waiting, ready = _dealt(words.withColumn("short", short), _halves(F.lit(0), F.col("short") + 1)), None
    while True:
        crowded = store(waiting.where("high - low > 1").groupBy("part").count().where(F.col("count") > part_words).select("part"), "crowded-parts")
        small = waiting.join(crowded, "part", "left_anti") if not crowded.isEmpty() else waiting
        ready = small if ready is None else ready.unionByName(small)
        if small is waiting:
            return ready
        waiting = store(_dealt(waiting.join(crowded, "part", "left_semi"), _halves(F.col("low"), F.col("high"))), "narrower-parts")


class Acceptor:
    """Minimised acceptors over one table of states: states that accept the same endings are one.

    A state is its arcs, letter to state; the letter '' marks that a word may end.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.known: dict[tuple, int] = {}
        self.composed: dict[tuple[int, int | None], list[tuple[bool, str, list[str]]]] = {}

    def state(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts the endings from ``depth`` on of sorted, different ``words`` with one beginning."""
        arcs, at = {}, 0
        if len(words[0]) == depth:
            arcs[""], at = -1, 1
        while at < len(words):
            letter, begin = words[at][depth], at
            while at < len(words) and words[at][depth] == letter:
                at += 1
            arcs[letter] = self.state(words[begin:at], depth + 1)
        key = tuple(arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self.known[key]

    def common_endings(self, ways: list[tuple[str, int]], added: bool, ending: str = "") -> Iterator[tuple[str, list[str]]]:
        """Endings that several states accept, with the letters that lead to these.

        With ``added``, the first way is the one without a letter, and only endings that it accepts count.
        """
        onward: dict[str, list[tuple[str, int]]] = {}
        for letter, state in ways:
            for following, after in self.arcs[state].items():
                onward.setdefault(following, []).append((letter, after))
        for following, met in onward.items():
            if added:
                if met[0][0]:
                    continue
                if following and not ending:    # adding the letter that follows anyway is the same edit one place later
                    met = [way for way in met if way[0] != following]
            if len(met) > 1:
                if following:
                    yield from self.common_endings(met, added, ending + following)
                else:
                    yield ending, [letter for letter, _ in met]

    def edits(self, short: int, long: int | None) -> list[tuple[bool, str, list[str]]]:
        """What one edit right here makes of the words accepted from ``short``: added or replaced, common ending, letters.

        ``long`` is the state that the same beginning leads to among the words that are one letter longer.
        """
        if (short, long) not in self.composed:
            ways = [(letter, state) for letter, state in self.arcs[short].items() if letter]
            found = [(False, *x) for x in self.common_endings(ways, False)] if len(ways) > 1 else []
            if long is not None:
                longer = [(letter, state) for letter, state in self.arcs[long].items() if letter]
                found += [(True, *x) for x in self.common_endings([("", short), *longer], True)]
            self.composed[short, long] = found
        return self.composed[short, long]


def near_words(counts: dict[str, int], short: int, low: int, high: int) -> dict[str, list]:
    """word -> [number of near words, the most frequent one's negative count, that word], within one part."""
    found: dict[str, list] = {}
    some = next(iter(counts))
    head, tail = some[:low], some[len(some) - max(0, short - high):]
    middles = sorted(word[low:len(word) - len(tail)] for word in counts)
    length = short - low - len(tail)
    shorter, longer = [w for w in middles if len(w) == length], [w for w in middles if len(w) > length]
    if not shorter:
        return found
    acceptor = Acceptor()
    waiting = [(head, acceptor.state(shorter), acceptor.state(longer) if longer else None)]

    def meet(word: str, others: int, best: tuple[int, str]) -> None:
        entry = found.get(word)
        if entry is None:
            found[word] = [others, *best]
        else:
            entry[0] += others
            entry[1:] = min((entry[1], entry[2]), best)

    while waiting:
        beginning, at, beside = waiting.pop()
        for added, ending, letters in acceptor.edits(at, beside):
            words = [beginning + letter + ending + tail for letter in letters]
            ranked = sorted((-counts[word], word) for word in words[added:])
            if added:
                meet(words[0], len(ranked), ranked[0])
                for word in words[1:]:
                    meet(word, 1, (-counts[words[0]], words[0]))
            else:
                for word in words:
                    meet(word, len(words) - 1, ranked[ranked[0][1] == word])
        if len(beginning) + 1 < high:
            arcs = acceptor.arcs[beside] if beside is not None else {}
            waiting += [(beginning + letter, state, arcs.get(letter)) for letter, state in acceptor.arcs[at].items() if letter]
    return found


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every part; the rows of a part stand together."""
    def results(part: dict[tuple, dict[str, int]]) -> Iterator[tuple]:
        for (short, low, high, _, _), counts in part.items():
            if len(counts) > 1:
                yield from ((word, *entry) for word, entry in near_words(counts, short, low, high).items())

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["word", "near", "rank", "form"])

    current, part, rows = None, {}, []
    for batch in batches:
        for key, word, n, short, low, high in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != current:
                rows.extend(results(part))
                current, part = key, {}
                if len(rows) > 20_000:
                    yield packed(rows)
                    rows = []
            part.setdefault((short, low, high, word[:low], word[len(word) - max(0, short - high):]), {})[word] = n
    rows.extend(results(part))
    if rows:
        yield packed(rows)


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of each word's chain of forms.

    Counts grow along a chain, so it is short; each round doubles the steps taken.
    """
    reached = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = store(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def group_variants(words: DataFrame, dominance: int = DOMINANCE, part_words: int = PART_WORDS) -> DataFrame:
    """Tie each word to its usual form, if a near word is at least ``dominance`` times as frequent.

    ``words`` has different, non-null words in ``word`` and their counts in ``n``; other columns are not read.  Two words are near
    if one added, deleted or replaced letter makes one of the other.  Returns word, form (the most frequent near word, of
    equal ones the first in code-point order; null if it is not frequent enough), root (the last of the forms' chain, or the word
    itself), n, n_near and form_n.
    """
    words = words.select("word", F.col("n").cast("bigint").alias("n"))
    dealt = parts(words, part_words).select("part", "word", "n", "short", "low", "high").repartition("part").sortWithinPartitions("part")
    found = dealt.mapInArrow(_compose, "word string, near bigint, rank bigint, form string")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    frequent = -F.col("best.rank") >= F.col("n") * dominance
    tied = store(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "variants")
    return tied.join(_roots(tied.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the documents, some of which are misspelt on purpose."""
    return group_variants(store(count_words(read_documents(spark, folder)), "words"))
