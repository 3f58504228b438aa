"""Near-duplicate documents: every pair whose word shingles overlap enough, joined into groups.

Two sets of a given Jaccard similarity share a known least number of shingles.  Each
document's shingles are put in one order, rare before frequent, and only the first of
them (its prefix) go into inverted lists: linked documents always meet in one.  The
lists are merged by counting how often each pair meets.  The frequent shingles' long
lists are never merged: a pair whose count can still reach the required overlap is
settled by binary search of one sorted set in the other.  Shingles that the same sets
share have equal lists, which are kept as one with the number of its shingles.

Documents with equal sets are compared as one.  Every set has a sketch, the parity of the
number of shingles in each of 512 slots, so two sets differ in at least as many shingles as
their sketches do in bits.  Entries of sets that are far from all others of their list are
dropped.  Two rounds of comparisons with one likely partner each gather
the groups; they pass over pairs that a second sketch, of a sample of the shingles, shows to be hardly linked.
Only documents that this leaves in different groups are then compared with each other, and of those all whose
sketches allow a link.  A large group has many such pairs that just miss a link, so here and in the second round a sketch of
4096 slots decides as well, before a pair leaves its list.  Whole sets are large, so each round works out anew those that its pairs
need, and none are stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.hashing import in_portions, mixed, shingle_sets
from qaflow.llm.text import read_documents, store, utf8
from qaflow.operators.graph import component_stars

SHINGLE_WORDS = 5
LEAST_PERCENT = 75          # 100 * intersection >= LEAST_PERCENT * union
FREQUENT = 100_000          # shingles that the order knows as frequent; it bounds a broadcast, not the result
_PAIRS = 250_000            # about as many are held at a time
_LEADERS = 64               # of a list, that its sets are compared with in one round
_BITS = 1 << 26             # of the map of documents whose sets are needed again
_SKETCH = [f"s{i}" for i in range(8)]   # columns of 64 bits that hold a set's sketch
_SAMPLED = [f"t{i}" for i in range(8)]  # the same for one in ``_SAMPLE`` of its shingles, which tells large sets apart
_SAMPLE = 8
_OUTLINE = 4096             # slots of the finer sketch, the column ``outline``


def required_overlap(a, b, percent: int = LEAST_PERCENT):
    """Shingles that sets of ``a`` and ``b`` shingles must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_size(n, percent: int = LEAST_PERCENT):
    """First shingles of a set of ``n``, one of which any linked set has among its own first ones."""
    return n - -(-percent * n // 100) + 1


def sketch(shingles: np.ndarray, slots: int = 64 * len(_SKETCH)) -> np.ndarray:
    """The parity of the number of shingles in each slot, as 64-bit words; ``slots`` is a power of two."""
    odd = np.bincount((shingles >> np.uint64(65 - slots.bit_length())).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    for first in range(0, batch.num_rows, 500):
        some = batch.slice(first, 500)
        ids, texts = some.column(0).to_pylist(), list(utf8(some.column(1)))
        for a, b in in_portions(texts, 1 << 18):
            yield ids[a:b], shingle_sets(texts[a:b], words)


def _frequent(sets: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles that at least three of the sorted sets hold, with their counts; one range of hashes is held at a time."""
    bounds = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)
    for parts in zip(*(np.split(s, np.searchsorted(s, bounds)) for s in sets), strict=True):
        shingles, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield shingles[counts >= 3], counts[counts >= 3]


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set: equal for equal sets only, as far as 64 bits can tell."""
    return int((mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)).view(np.int64))


def describe_sets(documents: DataFrame, words: int) -> DataFrame:
    """Per document ``id, size, set_id``; and, under a null size, shingles frequent in a batch with their count."""
    names = ["id", "size", "set_id"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, set_ids, all_sets = [], [], [], {}
            for some, sets in _sets(batch, words):
                ids += some
                sizes += map(len, sets)
                own = [_set_id(s) if len(s) else None for s in sets]
                set_ids += own
                all_sets.update(zip(own, sets, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64())], names)
            for shingles, counts in _frequent(all_sets.values()):
                yield pa.RecordBatch.from_arrays([pa.array(counts), pa.nulls(len(counts), pa.int64()), pa.array(shingles.view(np.int64))], names)

    return documents.mapInArrow(describe, "id bigint, size bigint, set_id bigint")


def list_entries(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray], words: int, percent: int) -> DataFrame:
    """``shingle, set_id, size`` for the prefix of every distinct set of a task."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        seen: set[int] = set()
        for batch in batches:
            for _, sets in _sets(batch, words):
                new = {number: s for s in sets if len(s) and (number := _set_id(s)) not in seen}
                if not new:
                    continue
                seen.update(new)
                sizes = np.array([len(s) for s in new.values()])
                flat, set_of = np.concatenate(list(new.values())), np.repeat(np.arange(len(sizes)), sizes)
                count = np.zeros(len(flat), np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                    count = np.where(known[place] == flat, times[place], 0)
                # Sets are sorted by shingle already; only those with frequent shingles need another order.
                order = np.lexsort((flat, count, set_of)) if count.any() else np.arange(len(flat))
                rank = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                first = order[rank < prefix_size(sizes, percent)[set_of]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[first].view(np.int64)), pa.array(np.array(list(new), np.int64)[set_of[first]]),
                     pa.array(sizes[set_of[first]].astype(np.int32))], ["shingle", "set_id", "size"])

    return documents.mapInArrow(entries, "shingle bigint, set_id bigint, size int")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of whole lists, from batches sorted by their first column."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.flatten().to_numpy().reshape(len(c), _OUTLINE // 64) if pa.types.is_list(c.type) else c.to_numpy() for c in batch.columns]
        held = columns if held is None else [np.concatenate(x) for x in zip(held, columns, strict=True)]
        last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
        if last:
            yield tuple(c[:last] for c in held)
            held = [c[last:] for c in held]
    if held is not None and len(held[0]):
        yield tuple(held)


def _lists(columns: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts, and its length."""
    starts = np.flatnonzero(np.concatenate([[True], np.diff(columns[0]) != 0]))
    return starts, np.diff(starts, append=len(columns[0]))


def shared_entries(entries: DataFrame) -> DataFrame:
    """``list, set_id, size, times``: the lists that hold at least two different sets, each set once.

    A list is named by a hash of its sets, so that equal lists become one; ``times`` counts them.  Should different lists get
    one name, their union only brings more sets together.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _runs(batches):
            new = np.concatenate([[True], (np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)])
            shingles, sets, sizes = (c[new] for c in columns)
            starts, lengths = _lists((shingles,))
            names = np.add.reduceat(mixed(sets.view(np.uint64)), starts).view(np.int64)
            shared = np.flatnonzero(lengths > 1)
            _, first, times = np.unique(names[shared], return_index=True, return_counts=True)
            count = np.zeros(len(starts), np.int64)
            count[shared[first]] = times
            count = np.repeat(count, lengths)
            kept = count > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (np.repeat(names, lengths), sets, sizes, count)],
                                             ["list", "set_id", "size", "times"])

    return (entries.repartition("shingle").sortWithinPartitions("shingle", "set_id")
            .mapInArrow(keep, "list bigint, set_id bigint, size int, times bigint")
            .groupBy("list", "set_id").agg(F.min("size").alias("size"), F.sum("times").alias("times")))


def likely_entries(entries: DataFrame, percent: int) -> DataFrame:
    """The entries of sets that, by their sketches, may be linked with another set of the same list.

    In every list the first set leads: all others are compared with it.  The first one that is not close to a leader
    leads next, and so on.  Sets that found a leader carry it as ``leader``, with the ``share`` of differing bits.  Sets that
    had no turn after ``_LEADERS`` leaders are kept.  ``entries`` has ``list, set_id, size, times`` and the columns of the sketch.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _runs(batches):
            names, sets, sizes, _, *sketches = columns
            starts, lengths = _lists((names,))
            list_of, members = np.repeat(np.arange(len(starts)), lengths), np.arange(len(sets))
            waiting, likely = np.ones(len(sets), bool), np.zeros(len(sets), bool)
            leader, share = np.full(len(sets), -1), np.zeros(len(sets))
            for _ in range(_LEADERS):
                left = np.flatnonzero(waiting)
                if not len(left):
                    break
                open_lists, first = np.unique(list_of[left], return_index=True)
                leads = np.full(len(starts), -1)
                leads[open_lists] = left[first]
                members = members[leads[list_of[members]] >= 0]
                own = leads[list_of[members]]
                fits, differing = _may_link(own, members, sizes, sketches, percent)
                fits &= own != members
                near, by = members[fits], own[fits]
                likely[near] = likely[by] = True
                new = waiting[near] & (near != by)
                leader[near[new]] = by[new]
                share[near[new]] = differing[fits][new] / (sizes[near[new]] + sizes[by[new]])
                waiting[near] = waiting[left[first]] = False
            kept = np.flatnonzero(likely | waiting)
            yield pa.RecordBatch.from_arrays([*(pa.array(c[kept]) for c in columns[:4]), pa.array(sets[leader[kept]], mask=leader[kept] < 0),
                                              pa.array(share[kept])], ["list", "set_id", "size", "times", "leader", "share"])

    return (entries.select("list", "set_id", "size", "times", *_SKETCH).repartition("list").sortWithinPartitions("list", "set_id")
            .mapInArrow(keep, "list bigint, set_id bigint, size int, times bigint, leader bigint, share double"))


def leader_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """For each set ``b`` that found leaders the closest of them, ``a``."""
    return _closest(entries.where("leader is not null").select(F.col("leader").alias("a"), F.col("set_id").alias("b"), "share"))


def _may_link(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the sizes and sketches of the sets at these places allow a link, and in how many bits the sketches differ."""
    a, b = sizes[left].astype(np.int64), sizes[right].astype(np.int64)
    differing = np.zeros(len(left), np.int64)
    for word in sketches:
        differing += np.bitwise_count((word[left] ^ word[right]).view(np.uint64))
    return (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (differing <= a + b - 2 * required_overlap(a, b, percent)), differing


def _between_classes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Places of pairs of different classes in a list whose sizes and sketches allow a link, with the sets, sizes, times and share of differing bits."""
    for names, group, sets, sizes, times, outlines, *sketches in _runs(batches):
        starts, lengths = _lists((names,))
        fine = list(np.ascontiguousarray(outlines.T))
        end = np.repeat(starts + lengths, lengths)
        # A set meets those behind the last set of its own class, up to the end of the list.
        own = np.flatnonzero(np.concatenate([[True], (np.diff(names) != 0) | (np.diff(group) != 0)]))
        behind = np.repeat(np.append(own[1:], len(sets)), np.diff(own, append=len(sets)))
        partners = end - behind
        before, total = np.cumsum(partners) - partners, int(partners.sum())
        for first in range(0, total, _PAIRS):
            number = np.arange(first, min(first + _PAIRS, total))
            left = np.searchsorted(before, number, side="right") - 1
            right = number - before[left] + behind[left]
            fits, _ = _may_link(left, right, sizes, sketches, percent)
            left, right = left[fits], right[fits]
            fits, differing = _may_link(left, right, sizes, fine, percent)
            left, right = left[fits], right[fits]
            yield left, right, sets, sizes, times, differing[fits] / (sizes[left] + sizes[right])


def _by_class(entries: DataFrame) -> DataFrame:
    return (entries.select("list", "class", "set_id", "size", "times", "outline", *_SKETCH).repartition("list")
            .sortWithinPartitions("list", "class", "set_id"))


def closest_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """For each set ``b`` at most one set ``a``: of those in its lists but not in its class the one of the closest sketch."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, sets, _, _, share in _between_classes(batches, percent):
            one, other, share = np.append(left, right), np.append(right, left), np.append(share, share)
            order = np.lexsort((sets[other], share, sets[one]))
            best = order[np.flatnonzero(np.diff(sets[one][order], prepend=sets[one][order][:1] - 1))]
            yield pa.RecordBatch.from_arrays([pa.array(sets[other[best]]), pa.array(sets[one[best]]), pa.array(share[best])], ["a", "b", "share"])

    return _closest(_by_class(entries).mapInArrow(pair, "a bigint, b bigint, share double"))


def _closest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("b").agg(F.min(F.struct("share", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")


def meeting_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets ``a < b`` of different classes that meet in a list and may be linked, as far as their sizes,
    sketches and number of meetings tell.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, sets, sizes, times, _ in _between_classes(batches, percent):
            swap = sets[left] > sets[right]
            yield from _met(np.where(swap, right, left), np.where(swap, left, right), sets, sizes, times)

    met = (_by_class(entries).mapInArrow(pair, "a bigint, b bigint, size_a int, size_b int, met bigint")
           .groupBy("a", "b", "size_a", "size_b").agg(F.sum("met").alias("met")))
    # Shingles beyond both prefixes' common part number at most this; the rest must have met in lists.
    rest = lambda size: F.ceil(F.col(size) * percent / 100) - 1
    required = F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent))
    return met.where(F.col("met") + F.greatest(rest("size_a"), rest("size_b")) >= required).select("a", "b")


def _met(left: np.ndarray, right: np.ndarray, sets: np.ndarray, sizes: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of places as pairs of sets, each with the number of shingles in whose lists they meet."""
    if len(left):
        a, b = sets[left], sets[right]
        order = np.lexsort((b, a))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)]))
        one = order[new]
        yield pa.RecordBatch.from_arrays([pa.array(a[one]), pa.array(b[one]), pa.array(sizes[left[one]]), pa.array(sizes[right[one]]),
                                          pa.array(np.add.reduceat(np.maximum(times[left], times[right])[order], new))], ["a", "b", "size_a", "size_b", "met"])


def sets_again(documents: DataFrame, wanted: DataFrame, words: int, sketched: bool = False) -> DataFrame:
    """The rows of ``wanted`` (with ``id, set_id``) with the ``shingles`` of that document's set, or its sketches instead.

    Texts are found by a map of bits of a fixed size.  With very many documents it lets others through too, which the join then drops.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(_BITS))
    bits = np.zeros(_BITS // 8, np.uint8)
    packed = wanted.select(slot.alias("slot")).distinct().groupBy(F.floor(F.col("slot") / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("mask")).toArrow()
    bits[packed.column("byte").to_numpy()] = packed.column("mask").to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            chosen = batch.filter(pa.array(shared.value[slots // 8] >> (slots % 8).astype(np.uint8) & 1 == 1))
            for ids, sets in _sets(chosen, words):
                if sketched:
                    both = [np.append(sketch(s), sketch(s[s % np.uint64(_SAMPLE) == 0])) for s in sets]
                    outlines = np.concatenate([sketch(s, _OUTLINE) for s in sets])
                    found = [*map(pa.array, np.array(both, np.int64).T.copy()),
                             pa.FixedSizeListArray.from_arrays(pa.array(outlines), _OUTLINE // 64).cast(pa.list_(pa.int64()))]
                else:
                    found = [pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(map(_set_id, sets), pa.int64()), *found],
                                                 ["id", "set_id", *columns])

    columns = dict.fromkeys(_SKETCH + _SAMPLED, "bigint") | {"outline": "array<bigint>"} if sketched else {"shingles": "binary"}
    found = documents.select("id", "text", slot.alias("slot")).where(F.col("id").isNotNull()).mapInArrow(
        again, ", ".join(["id bigint", "set_id bigint", *map(" ".join, columns.items())]))
    return found.join(wanted, ["id", "set_id"])


def usual_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sampled sketches differ in no more bits than is usual for linked sets: nearly all links, and few others."""
    of = lambda name: sketches.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), *(F.col(t).alias(f"{name}_{t}") for t in _SAMPLED))
    differing = sum((F.bit_count(F.col(f"a_{t}").bitwiseXOR(F.col(f"b_{t}"))) for t in _SAMPLED), F.lit(0))
    # Shingles that only one of two barely linked sets holds turn a random bit each.
    single, bits = (F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent) / _SAMPLE, 64 * len(_SAMPLED)
    usual = bits / 2 * (1 - F.exp(-2 * single / bits))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(differing <= usual + 3 * F.sqrt(usual + 1)).select("a", "b")


def linked_pairs(pairs: DataFrame, documents: DataFrame, listed: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets really overlap enough; ``listed`` names a document for every set."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                small, large = sorted((np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)), key=len)
                place = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int(np.count_nonzero(large[place] == small))
                kept.append(100 * common >= percent * (len(small) + len(large) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set_id")).join(listed, "set_id")
    both = sets_again(documents, ends, words).groupBy("a", "b").agg(F.collect_list("shingles").alias("both"))
    # The sets of a pair differ, so the least and the greatest are both of them, even if a document is given twice.
    return both.select("a", "b", F.array_min("both"), F.array_max("both")).mapInArrow(settle, "a bigint, b bigint")


def near_copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                     percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A document's set holds its distinct runs of ``words`` white-space separated words, A-Z lower-cased; with
    fewer words it is the whole text as one.  A text that is null or has no word has an empty
    set and links with nothing.  Only the two named columns are read; ids must be distinct.
    """
    given = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = store(describe_sets(given, words), "sets")
    often = (described.where("size is null").groupBy("set_id").agg(F.sum("id").alias("n")).orderBy(F.desc("n"), "set_id").limit(FREQUENT).toArrow())
    shingles, times = often.column("set_id").to_numpy().view(np.uint64), often.column("n").to_numpy()
    order = np.argsort(shingles)
    rows = described.where("size is not null")

    entries = store(shared_entries(list_entries(given, (shingles[order], times[order]), words, percent)), "lists")
    listed = store(rows.groupBy("set_id").agg(F.min("id").alias("id"), F.min("size").alias("size")).join(entries.select("set_id").distinct(), "set_id"), "listed-sets")
    described = store(sets_again(given, listed, words, sketched=True), "sketches")
    # Joined where needed, since they are wide beside a list's entries, and never broadcast: no executor holds them all.
    sketches = described.select("set_id", *_SKETCH, "outline").hint("merge")
    entries = store(likely_entries(entries.join(sketches, "set_id"), percent), "likely-lists")
    classed, links = entries, None
    for candidates in (leader_pairs, closest_pairs, meeting_pairs):
        pairs = candidates(classed, percent)
        if candidates is not meeting_pairs:
            pairs = usual_pairs(pairs, described, percent)
        found = store(linked_pairs(store(pairs, "candidates"), given, listed, words, percent), "links")
        links = found if links is None else links.unionByName(found)
        stars = component_stars(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        classes = stars.select(F.col("src").alias("set_id"), F.col("dst").alias("class"))
        if candidates is not meeting_pairs:
            # Lists within one class can show no new link.  The others are stored, since a skewed join by
            # list would be split and its parts then pass for whole lists.
            classed = entries.join(classes, "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
            several = classed.groupBy("list").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
            classed = store(classed.join(several.select("list"), "list"), "open-lists").join(sketches, "set_id")
    grouped = rows.join(classes, "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
    least = grouped.where("class is not null").groupBy("class").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("members")).where("members > 1")
    return grouped.join(least, "class", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, a Jaccard similarity of 0.75 or more."""
    return near_copy_groups(read_documents(spark, folder))
