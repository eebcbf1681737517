"""Quality rules on whole texts: fixed limits on repetition, and perplexity bands.

Two models judge a text, both counted by Spark over all documents and smoothed
by the modified Kneser-Ney method. One predicts each UTF-8 byte from the two
before it and so knows how the words of a language are spelled. A document
passes if its perplexity by this model lies between its language's lower band,
below which texts repeat themselves, and its upper band, above which they are
not ordinary text. The other predicts each word from the one before it. In a
real text that makes words much likelier than they are alone; where it hardly
does, for the language, real words stand in no order, and the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tally import Tally, summed
from starload.llm.word_order import FrequentPairs, discounts, learn, spoken, with_rare_pairs, word_pairs
from starload.llm.words import BYTE, SPACE, Texts, Words, mix, pieces, segment_hashes
from starload.llm.work import written

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 5


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every three bytes in a row within a text, as one number, and their text."""
    if len(texts.data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = texts.data.astype(np.int64)
    of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    same = of[2:] == of[:-2]
    return ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:])[same], of[2:][same]


def count_trigrams(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each byte trigram occurs in each language: (language, trigram, count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        tally = Tally()

        def out(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            spoken = pa.array(list(names), pa.string()).take(pa.array(keys >> 24))
            return pa.RecordBatch.from_arrays([spoken, pa.array(keys & 0xFFFFFF), pa.array(counts)], ["language", "trigram", "count"])

        for batch in pieces(batches, text):
            place = np.array([names.setdefault(x or "", len(names)) for x in batch.column(language).to_pylist()])
            grams, of = _trigrams(Texts.of(batch.column(text)))
            if full := tally.add((place[of] << 24) | grams):
                yield out(*full)
        if names:
            yield out(*tally.rest())

    counted = docs.select(F.col(language).cast("string").alias(language), text).mapInArrow(run, "language string, trigram long, count long")
    return counted.groupBy("language", "trigram").agg(F.sum("count").alias("count"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many there are of each."""
    return discounts(*(float((counts == i).sum()) for i in range(1, 5)))


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Distributions in the last axis from counts, with what the discounts free given by ``lower``."""
    off = _discounts(counts)[np.minimum(counts, 3)]
    total = counts.sum(-1, keepdims=True)
    seen = np.divide(counts - off, total, out=np.zeros(counts.shape), where=total > 0)
    free = np.divide(off.sum(-1, keepdims=True), total, out=np.ones(total.shape), where=total > 0)
    return seen + free * lower


@dataclass
class TrigramModel:
    """Log probabilities of all languages: sorted keys of seen trigrams, and tables of what others fall back to."""

    languages: dict[str, int]
    keys: np.ndarray
    log_seen: np.ndarray
    log_fallback: np.ndarray
    log_pairs: np.ndarray

    @classmethod
    def of(cls, counted: pa.Table) -> TrigramModel:
        """From the result of ``count_trigrams``."""
        names = {x: i for i, x in enumerate(sorted(set(counted["language"].to_pylist())))}
        place = np.array([names[x] for x in counted["language"].to_pylist()], np.int64)
        keys, counts = summed((place << 24) | counted["trigram"].to_numpy(), counted["count"].to_numpy())
        log_seen, fallback, pairs = np.zeros(len(keys), np.float32), [], []
        for i in range(len(names)):
            own = slice(*np.searchsorted(keys, [i << 24, (i + 1) << 24]))
            gram, n = keys[own] & 0xFFFFFF, counts[own]
            before, last_two = gram >> 8, gram & 0xFFFF
            # Lower orders count the different bytes before, not the occurrences.
            kinds = np.bincount(last_two, minlength=1 << 16).reshape(256, 256)
            pair = _smoothed(kinds, _smoothed((kinds > 0).sum(0), np.full(256, 1 / 256))).ravel()
            off = _discounts(n)[np.minimum(n, 3)]
            total = np.bincount(before, n, 1 << 16)
            free = np.divide(np.bincount(before, off, 1 << 16), total, out=np.ones(1 << 16), where=total > 0)
            log_seen[own] = np.log2((n - off) / total[before] + free[before] * pair[last_two])
            fallback.append(np.log2(np.maximum(free, 1e-12)))
            pairs.append(np.log2(pair))
        shape = (len(names), 1 << 16)
        return cls(names, keys, log_seen, np.array(fallback, np.float32).reshape(shape), np.array(pairs, np.float32).reshape(shape))

    def log2(self, language: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """The log probability of each trigram's last byte after the first two."""
        keys = (language << 24) | grams
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        out = self.log_seen[at]
        other = np.flatnonzero(self.keys[at] != keys)
        if len(other):
            spoken, gram = language[other], grams[other]
            out[other] = self.log_fallback[spoken, gram >> 8] + self.log_pairs[spoken, gram & 0xFFFF]
        return out


def _distinct_in_text(of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one comes earlier in its text, and whether one exists at all."""
    keys = hashes ^ mix(of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] |= same
    any_other[order[:-1]] |= same
    return earlier, any_other


def text_statistics(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Of each text: its words, their code points, symbols, repeated lines, and words in repeated windows."""
    n, data = len(texts), texts.data
    of = np.repeat(np.arange(n), np.diff(texts.offsets))
    per_text = lambda mask: np.bincount(of[mask], minlength=n)
    # Lines start at texts and after line feeds; only those with a word count.
    starts = np.flatnonzero(texts.edges()[:-1] | np.concatenate(([False], data == 10))[: len(data)])
    line_of = np.searchsorted(starts, words.start, side="right") - 1
    with_word = np.unique(line_of)
    lines = segment_hashes(np.where(data == 10, np.uint64(0), BYTE[data]), starts)[with_word]
    dup_lines, _ = _distinct_in_text(of[starts[with_word]], lines)
    # A window is named by the hashes of its words in order.
    count = max(0, len(words.hash) - WINDOW + 1)
    window = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        window = mix(window + words.hash[i : i + count])
    whole = words.text[:count] == words.text[WINDOW - 1 :]
    repeated = np.zeros(count, bool)
    repeated[whole] = _distinct_in_text(words.text[:count][whole], window[whole])[1]
    covered = np.zeros(len(words.hash), bool)
    for i in range(WINDOW):
        covered[i : i + count] |= repeated
    return {
        "n_words": words.counts(texts),
        "word_chars": per_text(~SPACE[data] & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(of[starts[with_word]][dup_lines], minlength=n),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    }


def measure(
    docs: DataFrame, model: TrigramModel, order: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang"
) -> DataFrame:
    """Statistics of every whole text, with what the models make of it; ``order`` is that of word pairs.

    Returns the key, the language, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_bytes scored, bits needed for each of them (null for texts
    under three bytes), and order_bits, by which a word gets cheaper once the one
    before it is known (null for texts without words).
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, FrequentPairs.of(order)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = shared.value
        for batch in pieces(batches, text):
            texts = Texts.of(batch.column(text))
            words = Words.of(texts)
            names = np.array([model.languages.get(x or "", 0) for x in batch.column(language).to_pylist()], np.int64)
            grams, of = _trigrams(texts)
            scored = np.bincount(of, minlength=len(texts))
            total = np.bincount(of, model.log2(names[of], grams), len(texts)) if len(of) else np.zeros(len(texts))
            bits = pa.array(-total / np.maximum(scored, 1), mask=scored == 0)
            columns = {**text_statistics(texts, words), "n_bytes": scored}
            pairs = word_pairs(words, spoken(batch.column(language)))[0]
            each, known = frequent.saved(pairs)
            saved = np.bincount(words.text, each, len(texts)).astype(float)
            offsets = np.searchsorted(words.text[~known], np.arange(len(texts) + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs[~known]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column(language), *(pa.array(c.astype(np.int64)) for c in columns.values()), bits, pa.array(saved), rare],
                [key, language, *columns, "bits", "saved", "rare"],
            )

    kind = docs.schema[key].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes"]
    schema = f"`{key}` {kind}, `{language}` string, {', '.join(f'{n} long' for n in names)}, bits double, saved double, rare array<long>"
    found = docs.select(key, F.col(language).cast("string").alias(language), text).mapInArrow(run, schema)
    order_bits = F.when(F.col("n_words") > 0, F.col("saved") / F.col("n_words"))
    return with_rare_pairs(found, order).withColumn("order_bits", order_bits).drop("saved")


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", width: float = 0.5, slack: float = 6.0) -> DataFrame:
    """Statistics and verdict of every document, learned from all of them.

    ``base_failed``: under 10 words, or over a fifth of the words lie in
    windows of five that occur again in the text. ``kept``: it did not fail,
    and both models accept it. Its bits per byte are in its language's band: the
    quartiles, moved out by ``width`` times their distance and by ``slack`` bits over
    the root of the length, as short texts vary more. Its order_bits are not below
    the lower quartile by more than 1.5 times that quartile's distance from the
    median (copies push the upper one up) and 4 bits over the root of its words.
    Null languages form one of their own. Repeated keys are judged row by row.
    """
    counted = written(count_trigrams(docs, text, language), "trigrams")
    model = TrigramModel.of(counted.toArrow())
    order = written(learn(docs, text, language).select("pair", "n", "bits"), "pair-bits")
    measured = written(measure(docs, model, order, key, text, language), "text-measures")
    quartiles = lambda c: F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000))
    # Written, so that Spark knows the size of this table and sends it to all tasks only if it is small.
    bands = written(measured.groupBy(F.col(language).alias("spoken")).agg(quartiles("bits").alias("q"), quartiles("order_bits").alias("o")), "bands")
    low, high = F.col("q")[0], F.col("q")[2]
    root = lambda n: F.sqrt(F.greatest(n, F.lit(1)))
    out = width * (high - low) + slack / root("n_bytes")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ordered = F.col("order_bits") >= F.col("least_order")
    return (
        measured.join(bands, F.col(language).eqNullSafe(F.col("spoken")))
        .withColumns({"lower_band": low - out, "upper_band": high + out, "base_failed": failed})
        .withColumn("least_order", F.col("o")[0] - 1.5 * (F.col("o")[1] - F.col("o")[0]) - 4 / root("n_words"))
        .withColumn("kept", ~failed & F.coalesce(F.col("bits").between(F.col("lower_band"), F.col("upper_band")) & ordered, F.lit(True)))
        .drop("q", "o", "spoken")
    )
