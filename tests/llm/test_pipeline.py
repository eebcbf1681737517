"""The corpus pipeline over odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from starload.sources.sinks import work_dir


def test_pipeline_keeps_clean_documents_of_odd_tables(spark, data_dir, tmp_path):
    labels = spark.read.parquet(str(data_dir / "odd" / "labels.parquet"))
    docs = spark.read.parquet(str(data_dir / "odd" / "documents.parquet")).withColumn("copies", F.lit(7))
    prose = "a quiet paragraph about rivers and the towns beside them, written for this test. " * 3
    made = [(None, prose + "first", "en", "s1", 1, 7), (None, prose * 2, "en", None, 1, 7), (None, None, None, None, None, 7)]
    again = docs.where("doc_id % 50 = 3")  # rows that repeat a doc_id
    docs.union(again).union(spark.createDataFrame(made, docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    rows, count = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, rows, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
        count[name] = rows.count()
        assert rows.where("doc_id is null").count() == 3 or name == "quality classifier", name
    near = spark.read.parquet(str(tmp_path / "near copies")).where("doc_id is not null")
    assert near.count() == near.select("doc_id").distinct().count()
    good = labels.where("quality = 1")
    first = spark.read.parquet(str(tmp_path / "quality classifier"))
    assert first.join(good, "doc_id", "left_semi").select("doc_id").distinct().count() > 0.9 * docs.join(good, "doc_id", "left_semi").select("doc_id").distinct().count()
    assert first.count() > count["near copies"] >= count["repeated passages"] > 0

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "lang", "ids"] and encoded.count() == count["source mix"]
    left = os.listdir(work_dir(spark).removeprefix("file:") + "/starload/quality-statistics")
    assert len(left) == 1  # that of the stages called above; the run has removed its own
