"""From raw documents to token ids for training, in five stages.

Documents of low quality go, one of each group of near copies stays, repeated
passages are cut out, sources are mixed to target weights, and the texts are
encoded. Each stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import bpe, mixing, nearcopies, passages, rules
from starload.llm.queries import SOURCE_WEIGHTS
from starload.llm.words import WORD
from starload.llm.work import scratch, table, written
from starload.operators.lookups import sized_broadcast

# Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is not among ``ids``, which travel to the texts if they are not too many."""
    return docs.join(sized_broadcast(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules learned from the labels do not reject.

    Rows that share a doc_id go if one of them is rejected; rows without one stay.
    """
    measured = rules.with_statistics(docs.select("doc_id", "text")).drop("text")
    measured = written(measured, "quality-statistics")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = rules.fit(written(measured.join(labels, "doc_id"), "labelled"))
    return _without(docs, written(measured.where(model.score() < LEAST_QUALITY).select("doc_id").distinct(), "rejected"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and one row of each doc_id; rows without a doc_id stay."""
    groups = written(nearcopies.near_copies(docs).select("doc_id", "kept"), "kept-copies")
    kept = _without(docs, groups.where(~F.col("kept")).distinct())
    repeated = written(groups.where("kept").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    one = kept.join(sized_broadcast(repeated.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(kept, repeated).union(one.select(docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that occur in earlier documents; ``n_chars`` follows."""
    cut = passages.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; rows without a doc_id, which cannot be told apart, once."""
    taken = mixing.mix(docs.select("doc_id", "source", "text"), F.regexp_count("text", F.lit(WORD)), SOURCE_WEIGHTS)
    taken = written(taken.where("doc_id is not null").select("doc_id", F.col("copies").alias("__copies")), "copies")
    times = F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce("__copies", F.lit(0)))
    joined = docs.join(sized_broadcast(taken.where("__copies > 0")), "doc_id", "left")
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs.select("doc_id", "source", "lang", "text"), ranks, keep_text=False)


STAGES = [
    ("quality classifier", good_quality),
    ("near copies", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder. The result of each stage stays; what it needed on the way goes."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        with scratch():
            docs = written(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
