"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts the class of a token from the classes of the two before
it. Frequent words are classes of their own; all others share classes by their
last letters, and within a class a word's probability follows from its count.
Spark counts words and class triples over the whole corpus; the counts of
triples, whose number is bounded, are what the model learns from. In scoring,
matrix products over the contexts of a batch give normalised probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tally import Tally
from starload.llm.words import Texts, Words, pieces
from starload.llm.work import written

CLASSES = 256
ENDINGS = 128  # classes of rare words by their endings
END = CLASSES - 1  # the end of a text, also what stands before its start
FREQUENT = CLASSES - ENDINGS - 1
# Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 1 << 20
SIZE, ROUNDS, BATCH, NOISE = 32, 3, 256, 64
# Different triples for each learner, about; a larger corpus has more of them and so more learners.
PART = 1 << 18


def _keys(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words in lower case, each with a key: a hash whose low seven bits are the class of its ending."""
    texts = texts.lower()
    words = Words.of(texts)
    last = texts.data[words.end - 1].astype(np.int64)
    second = np.where(words.end - words.start > 1, texts.data[words.end - 2], 0).astype(np.int64)
    ending = (last * 37 + second * 101) % ENDINGS
    return words, ((words.hash.view(np.int64) & ~np.int64(ENDINGS - 1)) | ending)


@dataclass
class Vocabulary:
    """Counts of the training tokens; ``keys`` and ``counts`` hold those of at least ``least`` occurrences."""

    keys: np.ndarray
    counts: np.ndarray
    least: int
    tokens: int
    kinds: int
    ends: int
    frequent: np.ndarray
    rare_log10: np.ndarray

    def classes(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1) if len(self.frequent) else np.zeros(len(keys), int)
        known = self.frequent[at] == keys if len(self.frequent) else np.zeros(len(keys), bool)
        return np.where(known, at, FREQUENT + (keys & (ENDINGS - 1)))


def _count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often each word occurs: (key, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        out = lambda sums: pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["key", "n"])
        for batch in pieces(batches, text):
            if full := tally.add(_keys(Texts.of(batch.column(text)))[1]):
                yield out(full)
        yield out(tally.rest())

    return docs.select(text).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """What the model needs to know of the word counts of ``texts`` training texts."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*"), F.sum("n")).collect()
    least, held = 1, sum(r[1] for r in sizes)
    for power, kinds, _ in sorted(map(tuple, sizes)):
        if held <= HELD_WORDS:
            break
        least, held = 2 << power, held - kinds
    top = counts.where(F.col("n") >= least).toArrow()
    keys, n = top["key"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    frequent = np.sort(keys[np.argsort(-n, kind="stable")[:FREQUENT]])
    rare = counts.where(~F.col("key").isin(frequent.tolist())) if len(frequent) else counts
    by_class = rare.groupBy(F.col("key").bitwiseAND(ENDINGS - 1).alias("ending")).agg((F.sum("n") + F.count("*")).alias("mass"))
    mass = np.zeros(ENDINGS)
    for ending, total in by_class.collect():
        mass[ending] = total
    tokens, kinds = sum(r[2] for r in sizes) + texts, sum(r[1] for r in sizes) + (texts > 0)
    return Vocabulary(keys, n, least, tokens, kinds, texts, frequent, np.log10(mass + 1))


def _sequence(words: Words, classes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token's class with those of the two before it, and its text; each text ends with END."""
    ends = np.cumsum(np.bincount(words.text, minlength=texts))
    tokens = np.insert(classes, ends, END)
    text = np.insert(words.text, ends, np.arange(texts))
    before = np.concatenate(([END], tokens[:-1]))
    second = np.concatenate(([END], before[:-1]))
    return tokens, before, np.where(before == END, END, second), text


def _count_triples(docs: DataFrame, text: str, known: Vocabulary) -> DataFrame:
    """How often each class follows two others: (triple, n)."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        out = lambda sums: pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["triple", "n"])
        for batch in pieces(batches, text):
            words, keys = _keys(Texts.of(batch.column(text)))
            token, before, second, _ = _sequence(words, shared.value.classes(keys), batch.num_rows)
            if full := tally.add((second * CLASSES + before) * CLASSES + token):
                yield out(full)
        yield out(tally.rest())

    return docs.select(text).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))


@dataclass
class LogBilinear:
    """Vectors of the classes as context and as target, the weight of each place in the context, and biases."""

    context: np.ndarray
    place: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        draw = np.random.default_rng(1).normal(0, 0.1, (2, CLASSES, SIZE))
        return cls(draw[0], np.ones((2, SIZE)), draw[1], np.log(shares))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.place, self.target, self.bias]

    def log10(self, before: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Log probabilities of all classes after each context; each row's probabilities sum to 1."""
        expected = self.context[before] * self.place[0] + self.context[second] * self.place[1]
        scores = (expected.astype(np.float32) @ self.target.T.astype(np.float32)) + self.bias.astype(np.float32)
        scores -= scores.max(1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.float32(np.log(10))

    def learn(self, triples: np.ndarray, n: np.ndarray, shares: np.ndarray, seed: int) -> LogBilinear:
        """Tell all the counted triples from classes drawn at random, in steps of Adagrad.

        Each triple takes part, frequent ones several times, and all its counts weigh in.
        """
        rng, mean = np.random.default_rng(seed), n.mean()
        times = 1 + (n // mean).astype(np.int64)
        order = rng.permutation(np.repeat(np.arange(len(n)), times))
        weights = n / times / mean
        values = [a.copy() for a in self.arrays()]
        context, place, target, bias = values
        moved = [np.full(a.shape, 1e-2) for a in values]
        noise_ends, expected_noise = np.cumsum(shares), np.log(NOISE * shares)
        rows = lambda at, grad: np.bincount((at[:, None] * SIZE + np.arange(SIZE)).ravel(), grad.ravel(), CLASSES * SIZE).reshape(CLASSES, SIZE)
        sigmoid = lambda x: 1 / (1 + np.exp(-x))
        for start in range(0, len(order), BATCH):
            drawn = order[start : start + BATCH]
            triple, weight = triples[drawn], weights[drawn]
            second, before, token = triple // CLASSES**2, triple // CLASSES % CLASSES, triple % CLASSES
            noise = np.minimum(np.searchsorted(noise_ends, rng.random(NOISE)), CLASSES - 1)
            guess = context[before] * place[0] + context[second] * place[1]
            real = weight * (1 - sigmoid((guess * target[token]).sum(1) + bias[token] - expected_noise[token]))
            false = -weight[:, None] * sigmoid(guess @ target[noise].T + bias[noise] - expected_noise[noise])
            pull = real[:, None] * target[token] + false @ target[noise]
            gradients = [
                rows(before, pull * place[0]) + rows(second, pull * place[1]),
                np.stack([(pull * context[before]).sum(0), (pull * context[second]).sum(0)]),
                rows(token, real[:, None] * guess) + rows(noise, false.T @ guess),
                np.bincount(token, real, CLASSES) + np.bincount(noise, false.sum(0), CLASSES),
            ]
            for value, square, gradient in zip(values, moved, gradients):
                gradient = gradient / weight.sum()
                square += gradient**2
                value += 0.1 * gradient / np.sqrt(square)
        return LogBilinear(*values)


def _round(parts: DataFrame, model: LogBilinear, shares: np.ndarray, seed: int) -> LogBilinear:
    """The mean of what the learners make of the model, each on its part."""

    def run(part: pa.Table) -> pa.Table:
        n = part["n"].to_numpy()
        learned = model.learn(part["triple"].to_numpy(), n, shares, seed + part["learner"][0].as_py())
        return pa.table({"n": [float(n.sum())], "values": [np.concatenate([a.ravel() for a in learned.arrays()])]})

    learned = parts.groupBy("learner").applyInArrow(run, "n double, values array<double>").collect()
    flat = np.average([r["values"] for r in learned], axis=0, weights=[r["n"] for r in learned])
    cuts = np.cumsum([a.size for a in model.arrays()])[:-1]
    return LogBilinear(*(v.reshape(a.shape) for v, a in zip(np.split(flat, cuts), model.arrays())))


def train(triples: DataFrame) -> LogBilinear:
    """Learn from counted triples: learners go through equal parts of them, and start each round from their mean."""
    counted = written(triples, "triples")
    learners = counted.count() // PART + 1
    parts = counted.withColumn("learner", F.pmod(F.xxhash64("triple"), F.lit(learners)))
    shares = np.full(CLASSES, 0.5)
    totals = parts.groupBy((F.col("triple") % CLASSES).alias("token")).agg(F.sum("n")).collect()
    for token, n in totals:
        shares[token] += n
    shares /= shares.sum()
    model = LogBilinear.start(shares)
    for turn in range(ROUNDS if totals else 0):
        model = _round(parts, model, shares, turn * learners)
    return model


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities of every whole text, learned from the texts for which ``training`` holds.

    Returns (key, n_tokens, n_known, train_tokens, base_score, score). Tokens
    are the words in lower case and one end; a null text is an empty one.
    ``base_score`` takes every token by its count alone, with one added. Both scores share out their probability
    over the known tokens and unknown ones. Without training texts all tokens are unknown.
    Keys are not compared, so repeated ones are scored row by row.
    """
    learned = docs.where(training).select(text)
    counts = written(_count_words(learned, text), "word-counts")
    known = vocabulary(counts, learned.count())
    model = train(_count_triples(learned, text, known))
    shared = docs.sparkSession.sparkContext.broadcast((known, model))
    unit, end_log10 = float(np.log10(known.tokens + known.kinds + 1)), float(np.log10(known.ends + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        for batch in pieces(batches, text):
            n = batch.num_rows
            words, keys = _keys(Texts.of(batch.column(text)))
            at = np.minimum(np.searchsorted(known.keys, keys), max(0, len(known.keys) - 1))
            held = known.keys[at] == keys if len(known.keys) else np.zeros(len(keys), bool)
            log_count = np.where(held, np.log10(known.counts[at] + 1.0), 0.0) if len(known.keys) else np.zeros(len(keys))
            classes = known.classes(keys)
            token, before, second, of = _sequence(words, classes, n)
            contexts, place = np.unique(second * CLASSES + before, return_inverse=True)
            predicted = model.log10(contexts % CLASSES, contexts // CLASSES)[place, token].astype(np.float64)
            rare = classes >= FREQUENT
            within = np.where(rare, log_count - known.rare_log10[keys & (ENDINGS - 1)], 0.0)
            sums = lambda values, where: np.bincount(where, values, n)
            size = words.counts(Texts.of(batch.column(text))) + 1
            other = ~held
            offsets = np.concatenate(([0], np.cumsum(np.bincount(words.text[other], minlength=n)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    pa.array(size),
                    pa.array(np.bincount(words.text[held], minlength=n) + int(known.ends > 0)),
                    pa.array(sums(log_count, words.text) + end_log10 - size * unit),
                    pa.array(sums(predicted, of) + sums(within, words.text)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[other])),
                ],
                [key, "n_tokens", "n_known", "base_score", "score", "others"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double, others array<long>"
    scored = docs.select(key, text).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    scored = written(scored, "scores")
    if known.least > 1:  # the counts of the words that tasks do not hold
        others = scored.select("row", F.explode("others").alias("key")).join(counts.where(F.col("n") < known.least), "key")
        more = others.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log_count"))
        scored = scored.join(more, "row", "left").fillna(0, ["more", "log_count"])
        scored = scored.withColumns(
            {"n_known": F.col("n_known") + F.col("more"), **{c: F.col(c) + F.col("log_count") for c in ("base_score", "score")}}
        )
    return scored.select(key, "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
