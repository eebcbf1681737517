"""Phrases whose words belong together, by suffix trees built in independent parts.

Every word starts a suffix of a few words. Suffixes with a common prefix lie in
one subtree of the suffix tree. Prefixes are lengthened until what follows them
fits into a task's memory, and dealt to groups; each group sorts its suffixes
and reads off how often every phrase occurs, as the sum of the leaves below
its node. A suffix ends before its first pair of neighbours that is too rare
to lie in any phrase asked for, so most suffixes are short and many are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tally import Tally
from starload.llm.words import Texts, Words, mix, pieces
from starload.llm.work import written

# Bytes that end a run of words, and those that part words within one.
ENDING = np.zeros(256, bool)
ENDING[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
PARTING = ENDING.copy()
PARTING[[0x09, 0x20]] = True

# Distinct suffixes below one prefix, and in one group of prefixes.
PREFIX_ROWS = 200_000
GROUP_ROWS = 1_000_000
# Bits of a sieve, which has a fixed size; a power of two. What it lets through by chance is only counted in vain.
SIEVE_BITS = 1 << 27
_BLOCK = 1 << 15
# Bytes of text of which equal words or suffixes are joined at once.
_AT_ONCE = 8 << 20


class _Run:
    """The words of some texts: ``id``, equal for equal words of one group, and whether the next word follows in the same run."""

    def __init__(self, batch: pa.RecordBatch):
        self.texts = Texts.of(batch.column("text")).lower()
        self.words = Words.of(self.texts, PARTING)
        salt = batch.column("salt").to_numpy().view(np.uint64)
        self.id = mix(self.words.hash + salt[self.words.text])
        ends = np.cumsum(np.concatenate(([0], ENDING[self.texts.data])))
        last, first = self.words.end[:-1], self.words.start[1:]
        self.follows = (ends[last] == ends[first]) & (self.words.text[1:] == self.words.text[:-1])

    def pairs(self) -> np.ndarray:
        """An id for each word with its next."""
        return mix(self.id[:-1] * np.uint64(3) + self.id[1:])


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each group holds each word: (group, word, id, count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=_AT_ONCE):
            own = _Run(batch)
            ids, at, counts = np.unique(own.id, return_index=True, return_counts=True)
            # Every second slice between these offsets is a word; the others are what lies between.
            order = np.argsort(at)
            ids, at, counts = ids[order], at[order], counts[order]
            offsets = np.append(np.stack([own.words.start[at], own.words.end[at]], 1).ravel(), len(own.texts.data))
            slices = pa.Array.from_buffers(pa.large_string(), 2 * len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(own.texts.data)])
            words = slices.take(pa.array(np.arange(0, 2 * len(at), 2))).cast(pa.string())
            group = batch.column("group").take(pa.array(own.words.text[at]))
            yield pa.RecordBatch.from_arrays([group, words, pa.array(ids.view(np.int64)), pa.array(counts)], ["group", "word", "id", "count"])

    found = docs.mapInArrow(run, "group string, word string, id long, count long")
    return found.groupBy("group", "word", "id").agg(F.sum("count").alias("count"))


def _sieve(ids: DataFrame) -> np.ndarray:
    """A bit for each possible remainder of an id, set for those of ``ids``: of a fixed size, whatever it holds."""
    at = F.pmod(F.col("id"), F.lit(SIEVE_BITS))
    blocks = ids.groupBy(F.floor(at / _BLOCK).alias("block")).agg(F.bitmap_construct_agg(at % _BLOCK).alias("bits")).toArrow()
    sieve = np.zeros((SIEVE_BITS // _BLOCK, _BLOCK // 8), np.uint8)
    if blocks.num_rows:
        sieve[blocks.column("block").to_numpy()] = np.frombuffer(b"".join(blocks.column("bits").to_pylist()), np.uint8).reshape(-1, _BLOCK // 8)
    return sieve.ravel()


def _passes(ids: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(SIEVE_BITS - 1)
    return (sieve[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pair_counts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """How often each pair of neighbouring frequent words occurs: (id, count)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        sums = lambda found: pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["id", "count"])
        for batch in pieces(batches):
            own = _Run(batch)
            good = _passes(own.id, shared.value)
            full = tally.add(own.pairs()[good[:-1] & good[1:] & own.follows])
            if full is not None:
                yield sums(full)
        yield sums(tally.rest())

    return docs.mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _suffixes(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, longest: int) -> DataFrame:
    """Suffixes of at most ``longest`` words, cut where a word or pair is rare, and how often each occurs: (words, count)."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        for batch in pieces(batches, size=_AT_ONCE):
            own = _Run(batch)
            n = len(own.id)
            joined = np.zeros(n + longest, bool)
            joined[: max(0, n - 1)] = own.follows & _passes(own.pairs(), pairs)
            length = np.ones(n, np.int64)
            key, going = own.id.copy(), np.ones(n, bool)
            padded = np.concatenate((own.id, np.zeros(longest, np.uint64)))
            for step in range(1, longest):
                going &= joined[step - 1 : step - 1 + n]
                length += going
                key[going] = mix(key[going] * np.uint64(3) + padded[step : step + n][going])
            good = np.flatnonzero(_passes(own.id, words))
            _, at, counts = np.unique(key[good] ^ length[good].astype(np.uint64), return_index=True, return_counts=True)
            at = good[at]
            offsets = np.concatenate(([0], np.cumsum(length[at])))
            within = np.repeat(at - offsets[:-1], length[at]) + np.arange(offsets[-1])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(own.id[within].view(np.int64)))
            yield pa.RecordBatch.from_arrays([lists, pa.array(counts)], ["words", "count"])

    return docs.mapInArrow(run, "words array<long>, count long").groupBy("words").agg(F.sum("count").alias("count"))


def _with_prefixes(suffixes: DataFrame, longest: int) -> DataFrame:
    """Add ``depth``, the fewest words to share for which no more than PREFIX_ROWS suffixes do, and these words as ``prefix``."""
    rows = suffixes.select("*", F.lit(1).alias("depth"), F.slice("words", 1, 1).alias("prefix"))
    for depth in range(1, longest):
        # There are fewer of these than suffixes by a factor of PREFIX_ROWS.
        heavy = rows.where(F.col("depth") == depth).groupBy("prefix").count().where(F.col("count") > PREFIX_ROWS)
        heavy = written(heavy.select("prefix", F.lit(1).alias("more")), "heavy-prefixes")
        if heavy.isEmpty():
            break
        rows = rows.join(heavy, "prefix", "left").withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0)))
        rows = rows.drop("more").withColumn("prefix", F.slice("words", F.lit(1), F.col("depth")))
    return rows


def _subtrees(least: int, longest: int):
    """Read the count of every node off a group's suffixes; nodes above a prefix get the group's part of their count."""

    def run(group: pa.Table) -> pa.Table:
        lists = group.column("words").combine_chunks()
        offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
        length, at = np.diff(offsets), offsets[:-1]
        words = np.zeros((longest, len(length)), np.int64)
        for depth in range(longest):
            has = length > depth
            words[depth, has] = flat[at[has] + depth]
        prefix, count = group.column("depth").to_numpy(), group.column("count").to_numpy()
        order = np.lexsort(words[::-1])
        words, length, prefix, count = words[:, order], length[order], prefix[order], count[order]
        new, found, totals = np.zeros(len(count), bool), [], []
        new[:1] = True
        for depth in range(1, longest + 1):
            new[1:] |= words[depth - 1, 1:] != words[depth - 1, :-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(count, first)
            kept = (length[first] >= depth) & ((total >= least) | (prefix[first] > depth))
            found += words[:depth, first[kept]].T.tolist()
            totals.append(total[kept])
        return pa.table({"words": pa.array(found, pa.list_(pa.int64())), "count": pa.array(np.concatenate(totals))})

    return run


def phrase_counts(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases that occur at least ``least`` times, and of all words.

    ``docs`` has group, salt and text. Returns (words, count), with words by
    their ids, and (group, word, id, count).
    """
    words = written(_word_counts(docs), "words")
    frequent = _sieve(words.where(F.col("count") >= least))
    pairs = _sieve(written(_pair_counts(docs, frequent).where(F.col("count") >= least), "pairs"))
    suffixes = written(_suffixes(docs, frequent, pairs, longest), "suffixes")
    groups = -(-suffixes.count() // GROUP_ROWS) or 1
    rows = _with_prefixes(suffixes, longest).select(
        "words", "count", "depth", F.pmod(F.xxhash64("prefix"), F.lit(groups)).alias("group")
    )
    nodes = rows.groupBy("group").applyInArrow(_subtrees(least, longest), "words array<long>, count long")
    return written(nodes.groupBy("words").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "phrases"), words


def collocations(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each group whose parts meet far more often than by chance: (group, rank, phrase, a, l, r, n, score).

    A phrase is a run of 2 to ``longest`` words, with A to Z as a to z, between
    marks and line ends; ``a`` counts its occurrences, at least ``least``, and
    ``n`` those of all words of the group. Cut in two, with ``l`` and ``r``
    occurrences of the parts, it scores 1000 * a * n / (l * r), rounded down;
    the cut with the lowest score counts, the first of equal ones. A phrase that
    only occurs within a longer one is left out. The ``top`` best are returned,
    equal scores by falling ``a``, then by phrase. A null group is ``und``; null
    texts have no words. Rows may repeat; other columns are ignored.
    """
    name = F.coalesce(F.col(group), F.lit("und"))
    docs = docs.select(name.alias("group"), F.xxhash64(name).alias("salt"), F.col(text).alias("text"))
    counts, words = phrase_counts(docs, least, longest)
    totals = words.groupBy("group").agg(F.sum("count").alias("n"))
    frequent = words.where(F.col("count") >= least).select("group", "word", "id")

    longer, size = counts.where("size(words) > 2"), F.size("words")
    within = longer.select(F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "count")
    own = counts.where("size(words) > 1").join(within.distinct(), ["words", "count"], "left_anti")
    parts = own.select("words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = parts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size))
    parts = parts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")

    texts = own.select("words", F.posexplode("words").alias("at", "id")).join(frequent, "id").groupBy("words", "group")
    texts = texts.agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word"))).word, " ").alias("phrase"))
    # Products of counts may have more than 64 bits.
    exact = "(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    scored = parts.join(texts, "words").join(totals, "group").withColumn("score", F.expr(exact))
    best = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= top).select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")
