"""A word pair model of each language, smoothed by the modified Kneser-Ney method.

Spark counts which word follows which in all texts, and works out for every
pair by how many bits its second word is likelier after the first than after
any. Each word and each pair counts as itself, however rare. Words and pairs
are named by hashes. The most frequent pairs go to all tasks in sorted arrays,
and the other pairs of a text are joined with the table of all pairs, so the
result is that of the whole model and no task holds more than a part of it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import Texts, Words, mix, pieces
from starload.llm.work import written

# Pairs that make up one of this many words of the corpus go to all tasks; so this is also their largest number.
PAIRS = 1 << 21
# Words whose pairs a task counts before it passes them on.
HELD = 1_000_000


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many counts of 1 to 4 there are."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.9])


def spoken(languages: pa.Array) -> np.ndarray:
    """A number for each row's language; null is a language of its own."""
    coded = pc.fill_null(languages.cast(pa.string()), "").dictionary_encode()
    numbers = np.array([zlib.crc32(name.encode()) for name in coded.dictionary.to_pylist()], np.uint64)
    return numbers[coded.indices.to_numpy()]


def word_pairs(words: Words, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the name of its pair, of the word before it (or of the start of a text) and of itself."""
    word = mix(words.hash + mix(language + np.uint64(1))[words.text])
    first = np.concatenate(([True], words.text[1:] != words.text[:-1]))[: len(word)]
    before = np.where(first, mix(~language)[words.text], np.roll(word, 1))
    return tuple(x.view(np.int64) for x in ((before << np.uint64(1)) ^ word, before, word))


def _counted(docs: DataFrame, text: str, language: str) -> DataFrame:
    """How often each pair occurs in all texts: (before, word, n)."""

    def sums(held: list) -> pa.RecordBatch:
        pair, before, word = map(np.concatenate, zip(*held))
        _, at, n = np.unique(pair, return_index=True, return_counts=True)
        order = np.argsort(before[at])  # equal values in a row are compressed when they are sent
        return pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (before[at], word[at], n)], ["before", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in pieces(batches, text):
            held.append(word_pairs(Words.of(Texts.of(batch.column(text))), spoken(batch.column(language))))
            size += len(held[-1][0])
            if size >= HELD:
                yield sums(held)
                held, size = [], 0
        if held:
            yield sums(held)

    found = docs.select(text, language).mapInArrow(run, "before long, word long, n long")
    return found.groupBy("before", "word").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The model of all texts, a row for each pair that occurs: (pair, before, word, n, alone, free, bits).

    ``alone`` is the probability of the word after any other, by the different
    words before it. After ``before``, words that never follow it share ``free``
    in proportion to that. ``bits`` is what knowing ``before`` saves. A pair that
    occurs once gives all its count to ``free``: it would only tell a text from itself.
    """
    pairs = written(_counted(docs, text, language), "word-pairs")
    every, *few = pairs.agg(F.count("*"), *[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
    off, n = discounts(*few), F.col("n")
    taken = F.when(n == 1, F.lit(1.0)).when(n == 2, F.lit(float(off[2]))).otherwise(F.lit(float(off[3])))
    before = pairs.groupBy("before").agg(F.sum("n").alias("count"), (F.sum(taken) / F.sum("n")).alias("free"))
    word = pairs.groupBy("word").agg((F.count("*") / F.lit(float(max(every, 1)))).alias("alone"))
    bits = F.log2((n - taken) / (F.col("count") * F.col("alone")) + F.col("free"))
    # Written, so that Spark knows the sizes of these tables and moves the pairs only if they are large.
    known = pairs.join(written(before, "words-before"), "before").join(written(word, "words-alone"), "word")
    pair = F.shiftleft("before", 1).bitwiseXOR(F.col("word"))
    return known.select(pair.alias("pair"), "before", "word", "n", "alone", "free", bits.cast("float").alias("bits"))


@dataclass
class FrequentPairs:
    """The sorted names of pairs, and their bits."""

    pairs: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, model: DataFrame) -> FrequentPairs:
        """The most frequent pairs of a model."""
        total = model.agg(F.sum("n")).first()[0] or 0
        found = model.where(F.col("n") >= math.ceil(total / PAIRS)).select("pair", "bits").toArrow()
        pairs = found["pair"].to_numpy()
        order = np.argsort(pairs)
        return cls(pairs[order], found["bits"].to_numpy()[order])

    def saved(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of each of these pairs, 0 if it is not among the frequent ones, and whether it is."""
        if not len(self.pairs):
            return np.zeros(len(pairs)), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[at] == pairs
        return np.where(known, self.bits[at], 0), known


def with_rare_pairs(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Add to ``saved`` the bits of the pairs that each row lists in ``rare``, which is dropped."""
    rows = written(measured.withColumn("__row", F.monotonically_increasing_id()), "frequent-pairs")
    rare = rows.select("__row", F.explode("rare").alias("pair"))
    more = rare.join(model.select("pair", "bits"), "pair").groupBy("__row").agg(F.sum("bits").alias("__more"))
    added = rows.drop("rare").join(more, "__row", "left").withColumn("saved", F.col("saved") + F.coalesce("__more", F.lit(0.0)))
    return added.drop("__row", "__more")
