"""Approximate reports against exact answers computed here."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.functions.text import clean
from starload.plans import source_reports
from starload.plans.facts import usage_feeds
from starload.sources.readers import Sources


def test_distinct_tariffs_within_five_percent_and_exact_when_small(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.01"))
    est = source_reports.approx_distinct_tariffs(s)
    exact = usage_feeds(s).groupBy(clean("id_operador").alias("code")).agg(F.countDistinct("id_tarifa_aplicada").alias("n"))
    j = est.join(exact, est.code.eqNullSafe(exact.code))
    bad = j.where(
        ((F.col("n") < 10) & (F.col("est_distinct_tariffs") != F.col("n")))
        | ((F.col("n") >= 10) & (F.abs(F.col("est_distinct_tariffs") - F.col("n")) > 0.05 * F.col("n")))
    )
    assert j.count() == exact.count() and bad.count() == 0


def test_heavy_hitters_hold_every_code_above_one_percent(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.01"))
    got = {(r.feed, r.code): r.est_share for r in source_reports.approx_top_operators(s).collect()}
    feeds = usage_feeds(s).select("feed", clean("id_operador").alias("code"))
    counts = feeds.groupBy("feed", "code").count().withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("feed")))
    for r in counts.where(F.col("code").isNotNull()).collect():
        if r.share >= 0.01:
            assert abs(got[(r.feed, r.code)] - r.share) <= 0.001
        elif r.share < 0.009:
            assert (r.feed, r.code) not in got


def test_volume_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.01"))
    q = source_reports.approx_volume_quantiles(s)
    vols = source_reports.deduplicated_usage_with_volume(s).select("code", F.col("volumen_kb").cast("double").alias("v"))
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        j = vols.join(q.select("code", "n_sessions", F.col(col).alias("x")), vols.code.eqNullSafe(q.code)).groupBy(q.code, "n_sessions", "x").agg(
            F.count_if(F.col("v") < F.col("x")).alias("lt"), F.count_if(F.col("v") <= F.col("x")).alias("le")
        )
        off = j.where((F.col("le") < p * F.col("n_sessions") - 0.01 * F.col("n_sessions") - 1)
                      | (F.col("lt") > p * F.col("n_sessions") + 0.01 * F.col("n_sessions")))
        assert off.count() == 0, col
