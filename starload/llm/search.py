"""Ranked lexical search by pipelined term partitioning.

The terms of all items are dealt to a few owners, rarest first, each with
about the same number of postings. A bundle of items visits the owners in turn,
in parallel for each slice of the documents: it arrives with the scores that
documents have so far, adds what the owner's postings contribute, and goes on
with those documents that can still be among an item's best of the slice. All
sums are of integers, so their order does not matter and the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import Texts, Words, pieces
from starload.llm.work import written

# Bytes that part terms: all of ASCII but digits and letters.
PARTING = np.zeros(256, bool)
PARTING[[b for b in range(128) if chr(b) not in string.ascii_letters + string.digits]] = True

OWNERS = 3
# Items that travel together, and documents in a slice: they bound the scores that a bundle carries.
BUNDLE = 256
SLICE = 10_000
# Scores in one row of a bundle: readers hold some thousand rows at once, so rows must stay small.
ROW_SCORES = 512
# Contributions of postings to items that are worked out at once.
CONTRIBUTIONS = 1_000_000
# Most terms of items that are sent to all tasks, so that other terms need not leave them.
SHARED_TERMS = 4_000_000

_CARRIED = "bundle long, slice long, items array<int>, rows array<long>, scores array<long>"


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms in each text, then text, term and occurrences of each distinct one."""
    texts = Texts.of(texts).lower()
    words = Words.of(texts, PARTING)
    order = np.lexsort((words.hash, words.text))
    of, term = words.text[order], words.hash[order].view(np.int64)
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (term[1:] != term[:-1])
    new = np.flatnonzero(new)
    return words.counts(texts), of[new], term[new], np.diff(new, append=len(of))


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """How often each item holds each of its terms: (item, term, repeats)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            _, of, term, repeats = _counted(batch.column(text))
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(of)), pa.array(term), pa.array(repeats)], ["item", "term", "repeats"])

    found = items.select(key, text).mapInArrow(run, f"item {items.schema[key].dataType.simpleString()}, term long, repeats long")
    return found.groupBy("item", "term").agg(F.sum("repeats").alias("repeats"))


def _documents(docs: DataFrame, text: str, chosen: np.ndarray | None) -> DataFrame:
    """Each document's number of terms, n, and its chosen terms with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = shared.value
        for batch in pieces(batches, text):
            n, of, term, times = _counted(batch.column(text))
            if chosen is not None:
                own = np.isin(term, chosen)
                of, term, times = of[own], term[own], times[own]
            offsets = pa.array(np.searchsorted(of, np.arange(len(n) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n), *lists], [*batch.schema.names[:-1], "n", "terms", "times"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema[:-1])
    return docs.mapInArrow(run, f"{kinds}, n long, terms array<long>, times array<long>")


def _owners(terms: DataFrame) -> DataFrame:
    """Deal terms to owners, those of the highest weight to the first: adds ``owner``."""
    # There are at most some ten thousand different weights, however many terms.
    held = terms.groupBy("weight").agg(F.sum("df").alias("df")).orderBy(F.desc("weight")).collect()
    before = np.cumsum([0, *(r.df for r in held)])
    owner = [int(b * OWNERS // before[-1]) for b in before[:-1]]
    last = [min((r.weight for r, o in zip(held, owner) if o <= i), default=0) for i in range(OWNERS - 1)]
    return terms.withColumn("owner", sum((F.col("weight") < w).cast("int") for w in last))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All numbers of a column of lists."""
    return column.combine_chunks().flatten().to_numpy().astype(np.int64)


def _visit(bundle: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Add an owner's contributions for one bundle in one slice to the scores that it carries.

    One row of ``bundle`` holds its terms, the others the scores, some in each.
    ``later`` is the most that the owners after this one can add to an item.
    A document whose score and that stay below the k-th score so far is left behind.
    """
    items, rows, scores = (_numbers(bundle.column(c)) for c in ("items", "rows", "scores"))
    item, term, factor, later = (_numbers(bundle.column(c)) for c in ("item", "term", "factor", "later"))
    row, posted, times, length = (postings.column(c).to_numpy() for c in ("row", "term", "times", "length"))
    order = np.argsort(term, kind="stable")
    item, term, factor = item[order], term[order], factor[order]
    worth = 1_000_000_000 * times // (1000 * times + 12 * length)
    first = np.searchsorted(term, posted, "left")
    shared = np.searchsorted(term, posted, "right") - first
    every = np.unique(np.concatenate((rows, row)))
    table = np.zeros((len(later), len(every)), np.int64)
    table[items, np.searchsorted(every, rows)] = scores
    column = np.searchsorted(every, row)
    cuts = np.flatnonzero(np.diff(np.cumsum(shared) // CONTRIBUTIONS, prepend=0))
    for a, b in zip([0, *cuts], [*cuts, len(shared)]):
        n = shared[a:b]
        use = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        np.add.at(table, (item[use], np.repeat(column[a:b], n)), factor[use] * np.repeat(worth[a:b], n))
    least = np.ones(len(later), np.int64)
    if len(every) > k:
        least = np.maximum(least, np.partition(table, -k, axis=1)[:, -k] - later)
    items, at = np.nonzero(table >= least[:, None])
    ends = pa.array(np.append(np.arange(0, len(items), ROW_SCORES), len(items)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (items.astype(np.int32), every[at], table[items, at])]
    names = [pa.repeat(bundle.column(c)[0], len(ends) - 1) for c in ("bundle", "slice")]
    return pa.Table.from_arrays([*names, *lists], ["bundle", "slice", "items", "rows", "scores"])


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: (item_key, rank from 1, key, score).

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z
    as a to z. A term weighs more the fewer documents hold it; more occurrences
    in a document count less and less, and those in long documents less. Equal
    scores go by the smaller key. Documents without a common term are not
    returned. Every row of ``docs`` is a document of its own, also if it repeats
    a key or has none; rows that repeat an item's key are one item with the
    terms of all. Null texts have no terms. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = written(_item_terms(items, item_key, item_text), "item-terms")
    terms = asked.select("term").distinct()
    chosen = np.sort(terms.toArrow().column(0).to_numpy()) if terms.count() <= SHARED_TERMS else None
    # The number of a row holds once the table is written.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    rows = written(_documents(rows, "text", chosen), "document-terms")
    n_docs, n_terms = rows.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    postings = rows.where("n > 0").select(
        "row", (75 + F.expr(f"(25 * n * {n_docs}L) div {max(n_terms, 1)}L")).alias("length"), F.explode(F.arrays_zip("terms", "times")).alias("of")
    ).select("row", "length", "of.terms", "of.times").withColumnRenamed("terms", "term")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    held = postings.groupBy("term").agg(F.count("*").alias("df")).join(terms, "term", "left_semi")
    held = written(held.withColumn("weight", weight).where("weight > 0"), "term-weights")
    if held.isEmpty():
        return _ranked(spark.createDataFrame([], f"item {asked.schema['item'].dataType.simpleString()}, row long, score long"), rows, k, key, item_key)
    held = written(_owners(held), "term-owners")

    # Items are numbered within bundles of a bounded size.
    n_bundles = -(-asked.select("item").distinct().count() // BUNDLE)
    numbered = asked.select("item").distinct().withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(n_bundles)))
    numbered = numbered.withColumn("number", F.row_number().over(Window.partitionBy("bundle").orderBy("item")) - 1)
    numbered = written(numbered, "bundles")
    asked = written(
        asked.join(numbered, "item").join(held, "term").select("bundle", "number", "term", "owner", (F.col("repeats") * F.col("weight")).alias("factor")),
        "bundle-terms",
    )
    slice_of = F.pmod(F.xxhash64("row"), F.lit(-(-n_docs // SLICE)))
    visited = asked.select("term", "bundle", "owner").distinct()
    postings = written(postings.join(visited, "term").withColumn("slice", slice_of), "postings")

    slices = F.explode(F.sequence(F.lit(0), F.lit(-(-n_docs // SLICE) - 1)).cast("array<long>"))
    carried = spark.createDataFrame([], _CARRIED)
    for owner in range(OWNERS):
        own = asked.where(F.col("owner") == owner).groupBy("bundle").agg(F.collect_list(F.struct("number", "term", "factor")).alias("own"))
        # A posting is worth less than a million times its weight.
        later = numbered.join(asked.where(F.col("owner") > owner), ["bundle", "number"], "left")
        later = later.groupBy("bundle", "number").agg(F.coalesce(F.sum("factor") * 1_000_000, F.lit(0)).alias("later"))
        later = later.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("number", "later"))).alias("later"))
        bundles = later.join(own, "bundle", "left").select(
            "bundle", slices.alias("slice"), F.col("later.later").alias("later"),
            F.col("own.number").alias("item"), F.col("own.term").alias("term"), F.col("own.factor").alias("factor"),
        ).unionByName(carried, allowMissingColumns=True)
        here = postings.where(F.col("owner") == owner).drop("owner")
        carried = written(
            bundles.groupBy("bundle", "slice").cogroup(here.groupBy("bundle", "slice")).applyInArrow(lambda a, b: _visit(a, b, k), _CARRIED), "scores"
        )
    found = carried.select("bundle", F.explode(F.arrays_zip("items", "rows", "scores")).alias("of"))
    found = found.select("bundle", F.col("of.items").alias("number"), F.col("of.rows").alias("row"), F.col("of.scores").alias("score"))
    return _ranked(found.join(numbered, ["bundle", "number"]).select("item", "row", "score"), rows, k, key, item_key)


def _ranked(found: DataFrame, rows: DataFrame, k: int, key: str, item_key: str) -> DataFrame:
    """The best ``k`` of the documents found for each item."""
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "key", "row")
    found = found.join(rows.select("row", "key"), "row").withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")
