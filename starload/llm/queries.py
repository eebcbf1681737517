"""The operators applied to the tables of a folder, with production parameters.

Every function takes the session and the folder and returns the operator's
whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    bpe,
    language_model,
    merges,
    mixing,
    nearcopies,
    nearest,
    pages,
    passages,
    perplexity,
    phrases,
    rules,
    search,
    sharding,
)
from starload.llm.words import WORD
from starload.llm.work import table, written

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(table(spark, folder, "documents"), F.regexp_count("text", F.lit(WORD)), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 24, and among 25, by a hash tree over its id."""
    text = F.coalesce("text", F.lit(""))
    rows = written(
        table(spark, folder, "documents").select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
        ),
        "shard-rows",
    )
    shards = sharding.tree(regions=3, racks=2, shards=4)
    placed = rows.select(
        "*",
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), shards).cast("int").alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.grown(shards, 24)).cast("int").alias("grown_shard"),
    )
    return sharding.with_slots(placed, total=rows.count()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's BPE tokens, and digest of the text decoded from them."""
    ranks = bpe.read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks, keep_text=False)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by rules learned from the labelled documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = rules.with_statistics(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    docs = written(docs.withColumn("held_out", held_out), "quality-statistics")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = rules.fit(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = docs.withColumn("score", model.score())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes the limits and its language's perplexity band."""
    return perplexity.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "bits", "n_bytes", "lower_band", "upper_band", "order_bits", "least_order"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are alike by four fifths."""
    return nearcopies.near_copies(table(spark, folder, "documents"), size=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that occur earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others, by inner product, of every fiftieth embedding."""
    rows = table(spark, folder, "embeddings").where(nearest.usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    items = rows.select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = nearest.largest_products(items, items.where(F.col("id") % 50 == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model that has not seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def lexical_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    return search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens by a tokenizer file, and digest of the text decoded from them."""
    tokenizer = merges.read_tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = merges.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer, keep_text=False)
    # Each id as the hexadecimal digits of its four bytes, the lowest first.
    byte = lambda x, i: F.shiftleft(F.shiftright(x, 8 * i).bitwiseAND(255), 24 - 8 * i)
    digits = F.transform("ids", lambda x: F.lpad(F.hex(sum((byte(x.cast("long"), i) for i in (1, 2, 3)), byte(x.cast("long"), 0))), 8, "0"))
    return merges.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.unhex(F.array_join(digits, "")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
