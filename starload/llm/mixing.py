"""Mix the documents of several sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual time is the number of its source's tokens up to it, divided by the
source's target; all queues together are served in the order of virtual time
until the token budget is spent. A source whose target exceeds its size is
served again from the start, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.work import written

# Rows that one task puts in order, at most about; they hold keys and sizes, never texts.
ROWS_PER_GROUP = 100_000


def _running(rows: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add the running sum of ``size`` over rows in the order of ``group``, then ``order``, within ``keys``.

    Whole groups are summed first and those sums added up, so that no task
    orders more than one group, however many rows a key has.
    """
    before = Window.partitionBy(*keys).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "group").agg(F.sum("size").alias("sum"))
    totals = totals.select(*keys, "group", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*keys, "group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(totals, [*keys, "group"]).withColumn(out, F.col("before") + F.sum("size").over(inside)).drop("before")


def targets(sizes: DataFrame, weights: list[float], max_repeats: int, share: float) -> DataFrame:
    """Tokens to take of each source: (source, queue, source_size, target).

    Sources in the order of their names, null last, get the weights in turn.
    A target stops at ``max_repeats`` times its source's size, and the excess
    goes to the others by weight. That is one common level of
    tokens per weight, cut at each source's limit: with the sources ordered by
    the level at which they reach their limits, it is the highest of the
    levels that follow from taking the first 0, 1, 2, ... sources as full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    order = Window.orderBy("__limit_level", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("__limit").over(earlier), F.lit(0))) / F.sum(
        "__weight"
    ).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("queue", place)
        .withColumn("__weight", weight)
        .withColumn("__limit", F.col("source_size") * float(max_repeats))
        .withColumn("__limit_level", F.col("__limit") / F.col("__weight"))
        .withColumn("__level", level)
        .withColumn("__level", F.max("__level").over(every))
        .select(
            "source",
            "queue",
            "source_size",
            F.least("__limit", F.col("__level") * F.col("__weight")).alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    size: Column,
    weights: list[float],
    key: str = "doc_id",
    source: str = "source",
    max_repeats: int = 3,
    share: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document: (key, source, size, source_size, target, copies).

    ``size`` counts a document's tokens; null counts as 0. ``share`` is the
    budget as a share of all tokens. A document is served when half of its
    tokens are due, so that a source misses its target by about half a
    document at most. A document without tokens is taken as often as its place
    in the queue comes up. Reruns agree: the order is a hash of the key and
    ``seed``. Rows equal in key, source and size come back as one row with the
    copies of all. No documents give no rows; other columns are ignored.
    """
    sizes = written(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.col(key), F.lit(seed)).alias("draw"),
        ),
        "mix-sizes",
    )
    groups = max(64, sizes.count() // ROWS_PER_GROUP)
    plan = written(targets(sizes, weights, max_repeats, share), "mix-targets")
    queued = sizes.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # A document's place in its queue; the groups part the range of the draws evenly.
    queued = queued.withColumn("group", F.floor(F.shiftrightunsigned("draw", 11) / F.lit(2.0**53) * groups))
    queued = _running(queued, ["queue"], ["draw", "key"], "served")

    # One row for each turn in which a document can be due; sources without tokens are spread over the whole time.
    due = (F.col("turn") * F.col("source_size") + F.col("served") - F.col("size") / 2) / F.nullif("target", F.lit(0.0))
    turns = F.greatest(F.lit(1), F.ceil(F.col("target") / F.nullif("source_size", F.lit(0)))).cast("int")
    timed = (
        queued.withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1)))
        .withColumn("time", F.coalesce(due, F.col("group") / groups))
        .withColumn("group", F.floor(F.col("time") * groups))
    )
    timed = _running(timed, [], ["time", "draw", "key", "turn"], "spent")
    budget = plan.agg(F.sum("target")).first()[0] or 0.0
    served = (F.col("spent") - F.col("size") / 2 <= budget).cast("long")
    return (
        timed.groupBy(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target")
        .agg(F.sum(served).alias("copies"))
    )
