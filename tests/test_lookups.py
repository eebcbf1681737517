"""Temporal lookups and key numbering against brute-force answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starload.operators.keys import assign_keys, text_prefix_bucket, with_day_parts
from starload.operators.lookups import asof_segments, closed_interval_segments, range_lookup

T = dt.datetime


def test_asof_worked_case(spark):
    rates = spark.createDataFrame([(1, T(2024, 1, 2)), (2, T(2024, 1, 5))], "sk int, start timestamp_ntz")
    events = spark.createDataFrame(
        [(1, T(2024, 1, 1)), (2, T(2024, 1, 2)), (3, T(2024, 1, 4, 23, 59)), (4, T(2024, 1, 5)), (5, None)],
        "id int, t timestamp_ntz",
    )
    got = range_lookup(events, F.col("t"), asof_segments(rates, "start", "sk"), ["sk"])
    assert sorted((r.id, r.sk) for r in got.collect()) == [(1, None), (2, 1), (3, 1), (4, 2), (5, None)]


def test_interval_gap_and_overlap_cases(spark):
    gap = spark.createDataFrame(
        [(1, T(2024, 1, 1), T(2024, 1, 15)), (2, T(2024, 1, 16), T(2024, 1, 20))], "sk int, s timestamp_ntz, e timestamp_ntz"
    )
    ev = spark.createDataFrame([(1, T(2024, 1, 15)), (2, T(2024, 1, 15, 12)), (3, T(2024, 1, 16))], "id int, t timestamp_ntz")
    segs = closed_interval_segments(gap, "s", "e", "sk", unit="micro")
    assert sorted((r.id, r.sk) for r in range_lookup(ev, F.col("t"), segs, ["sk"]).collect()) == [(1, 1), (2, None), (3, 2)]
    over = spark.createDataFrame(
        [(1, T(2024, 1, 1), T(2999, 12, 31)), (2, T(2024, 1, 5), T(2024, 1, 7))], "sk int, s timestamp_ntz, e timestamp_ntz"
    )
    ev2 = spark.createDataFrame([(1, T(2024, 1, 6)), (2, T(2024, 1, 9))], "id int, t timestamp_ntz")
    segs2 = closed_interval_segments(over, "s", "e", "sk", unit="micro")
    assert sorted((r.id, r.sk) for r in range_lookup(ev2, F.col("t"), segs2, ["sk"]).collect()) == [(1, 2), (2, 1)]


def test_interval_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    base = T(2024, 1, 1)
    rates = []
    for k in range(1, 40):
        s = base + dt.timedelta(hours=rnd.randint(-200, 4000))
        e = s + dt.timedelta(hours=rnd.randint(-30, 400))  # some inverted on purpose
        rates.append((k, s, e))
    rates.append((99, T(2035, 1, 1), T(2999, 12, 31)))  # starts after the bucketing span
    events = [(i, base + dt.timedelta(minutes=rnd.randint(-20000, 300000))) for i in range(400)]
    events += [(1000, None), (1001, T(2040, 6, 1)), (1002, T(2019, 1, 1))]
    r_df = spark.createDataFrame(rates, "sk int, s timestamp_ntz, e timestamp_ntz")
    e_df = spark.createDataFrame(events, "id int, t timestamp_ntz")
    segs = closed_interval_segments(r_df, "s", "e", "sk", unit="micro")
    got = {r.id: r.sk for r in range_lookup(e_df, F.col("t"), segs, ["sk"]).collect()}
    for i, t in events:
        covering = [k for k, s, e in rates if t is not None and s <= e and s <= t <= e]
        assert got[i] == (max(covering) if covering else None), (i, t)


def test_assign_keys_is_dense_ordered_and_partition_independent(spark):
    rows = [(f"K{i % 37:03d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    for parts in (1, 7):
        keyed = assign_keys(df.repartition(parts), "sk", [F.col("k"), F.col("v")], text_prefix_bucket(F.col("k"), 3))
        got = sorted((r.k, r.v, r.sk) for r in keyed.collect())
        assert [g[2] for g in got] == list(range(1, 501))


def test_a_busy_day_is_numbered_in_bounded_parts(spark):
    day = F.when(F.col("id") < 4000, 3).when(F.col("id") < 4100, 1).otherwise(None)
    df = with_day_parts(spark.range(4200).select("id", day.alias("day")), "day", rows=100)
    assert {(r.day, r["__parts"]) for r in df.select("day", "__parts").distinct().collect()} == {(3, 40), (1, 1), (None, 1)}
    part = F.struct("day", F.pmod(F.xxhash64("id"), "__parts").alias("part"))
    assert df.groupBy(part).count().agg(F.max("count")).first()[0] < 200
    keyed = assign_keys(df, "n", [F.col("id")], part, start=11, key_type="long")
    assert sorted(r.n for r in keyed.collect()) == list(range(11, 4211))
