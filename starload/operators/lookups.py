"""Key lookups from facts into dimensions.

Every lookup keeps each fact row exactly once and gives -1 on a miss. The
work is done on the dimension side, which is small: versions are first cut
into disjoint segments that each name one winning key, so a single left join
can never duplicate a fact.

Temporal lookups without an equality key (exchange rates) would plan as a
nested-loop join. Here the segments are exploded into day buckets, clamped to
a fixed span so that an open end does not explode into centuries of days,
and the facts join on their (clamped) day: a hash join with a range check.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.config import BROADCAST_MAX_ROWS, CALENDAR_END, CALENDAR_START, UNKNOWN_KEY


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small table once, write it to the shared work folder and read it back.

    Used for dimensions, which every lookup and size check reads again. The
    written copy cuts the lineage, survives lost executors and holds no
    memory between jobs; its row count comes from the Parquet footers.
    """
    from starload.sources.sinks import new_run_dir

    path = new_run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    kept = df.sparkSession.read.parquet(path)
    kept._starload_rows = kept.count()
    return kept


def known_rows(df: DataFrame | None) -> int | None:
    """Row count of a table computed by :func:`materialize`, else None."""
    return getattr(df, "_starload_rows", None) if df is not None else None


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: int | None = None) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows, else leave the join to shuffle.

    ``bound`` is an upper limit on the rows of ``df`` known from how it was
    derived (say, a grouping of a materialized dimension); when it is within
    ``max_rows`` no counting job is needed.
    """
    if bound is not None and bound <= max_rows:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _twice(n: int | None) -> int | None:
    return None if n is None else 2 * n + 1


def latest_key_per_nk(dim: DataFrame, nk: str, sk: str) -> DataFrame:
    """Highest surrogate key of every natural key, validity ignored."""
    return dim.groupBy(nk).agg(F.max(sk).alias(sk))


def lookup_key(fact: DataFrame, fact_key: Column, dim: DataFrame, nk: str, sk: str, out: str | None = None) -> DataFrame:
    """Attach the highest ``sk`` of the dimension rows whose ``nk`` equals ``fact_key``; -1 if none."""
    out = out or sk
    table = sized_broadcast(
        latest_key_per_nk(dim, nk, sk).withColumnRenamed(sk, "__sk").withColumnRenamed(nk, "__nk"), bound=known_rows(dim)
    )
    joined = fact.withColumn("__fk", fact_key).join(table, F.col("__fk") == F.col("__nk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__sk"), F.lit(UNKNOWN_KEY)).cast("int")).drop("__fk", "__nk", "__sk")


# ---------------------------------------------------------------- segments


def closed_interval_segments(
    rows: DataFrame,
    start: str,
    end: str,
    sk: str,
    unit: str,
    keys: Sequence[str] = (),
    merge: bool = True,
    bound: int | None = None,
) -> DataFrame:
    """Cut closed intervals ``[start, end]`` into disjoint half-open segments.

    Each output row ``(keys..., seg_start, seg_end, sk)`` names the highest
    ``sk`` among the rows covering ``[seg_start, seg_end)``. ``unit`` is the
    step after a closed end: ``"day"`` for dates, ``"micro"`` for timestamps.
    Inverted rows (end before start) cover nothing. With ``merge``, touching
    segments with the same winner are merged. ``bound`` caps the rows of
    ``rows`` when known, which spares counting them before broadcasting.
    """
    keys = list(keys)
    if unit == "day":
        end_excl = F.date_add(F.col(end), 1)
    else:
        end_excl = F.col(end) + F.expr("INTERVAL 1 MICROSECOND")
    iv = rows.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))).select(
        *keys, F.col(start).alias("__s"), end_excl.alias("__e"), F.col(sk).alias("__sk")
    )
    bounds = iv.select(*keys, F.col("__s").alias("__b")).union(iv.select(*keys, F.col("__e").alias("__b"))).distinct()
    w = Window.partitionBy(*keys).orderBy("__b")
    elementary = bounds.select(*keys, F.col("__b").alias("seg_start"), F.lead("__b").over(w).alias("seg_end")).where(
        F.col("seg_end").isNotNull()
    )
    cond = (F.col("seg_start") >= F.col("__s")) & (F.col("seg_start") < F.col("__e"))
    if keys:
        ivk = iv.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__s", "__e", "__sk")
        cond = cond & F.expr(" AND ".join(f"`{k}` <=> `__k_{k}`" for k in keys))
    else:
        ivk = iv
    covered = (
        elementary.join(sized_broadcast(ivk, bound=bound), cond, "inner")
        .groupBy(*keys, "seg_start", "seg_end")
        .agg(F.max("__sk").alias(sk))
    )
    if not merge:
        return covered
    return merge_touching(covered, sk, keys)


def merge_touching(segments: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Merge consecutive segments that touch and carry the same ``value``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("seg_start")
    prev_end = F.lag("seg_end").over(w)
    prev_val = F.lag(value).over(w)
    starts_island = (prev_end.isNull() | (prev_end != F.col("seg_start")) | ~prev_val.eqNullSafe(F.col(value))).cast("int")
    flagged = segments.withColumn("__new", starts_island)
    islands = flagged.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "__island", value).agg(
        F.min("seg_start").alias("seg_start"), F.max("seg_end").alias("seg_end")
    ).drop("__island")


def asof_segments(rows: DataFrame, start: str, sk: str, keys: Sequence[str] = ()) -> DataFrame:
    """Backward as-of series as segments: each start holds until the next one.

    With ``keys`` each of their values has a series of its own. Among rows with
    equal starts the highest ``sk`` wins; the last segment is open (``seg_end`` null).
    """
    firsts = rows.where(F.col(start).isNotNull()).groupBy(*keys, start).agg(F.max(sk).alias(sk))
    w = Window.partitionBy(*keys).orderBy(start)
    return firsts.select(*keys, F.col(start).alias("seg_start"), F.lead(start).over(w).alias("seg_end"), sk)


def _as_date(d: _dt.date | str) -> str:
    return d.isoformat() if isinstance(d, _dt.date) else d


def range_lookup(
    fact: DataFrame,
    t: Column,
    segments: DataFrame,
    value_cols: Sequence[str],
    span: tuple[_dt.date, _dt.date] = (CALENDAR_START, CALENDAR_END),
    fact_keys: Sequence[Column] = (),
    seg_keys: Sequence[str] = (),
    segments_bound: int | None = None,
) -> DataFrame:
    """Left-join each fact to the segment ``[seg_start, seg_end)`` holding ``t``.

    ``segments`` must be disjoint per ``seg_keys`` (null ``seg_end`` is open).
    Both sides are bucketed by day clamped to ``span``: a segment is exploded
    into the clamped days it touches, which bounds the exploded size by the
    span's days plus the segment count; the fact probes its clamped day. The
    range check on ``t`` keeps the result exact for times outside the span.
    ``segments_bound`` caps the segment count when known (no counting job).
    """
    lo = F.lit(_as_date(span[0])).cast("date")
    hi = F.lit(_as_date(span[1])).cast("date")

    def clamp(d: Column) -> Column:
        return F.least(F.greatest(d, lo), hi)

    seg_start_day = clamp(F.to_date(F.col("seg_start")))
    last_instant = F.col("seg_end") - (
        F.expr("INTERVAL 1 MICROSECOND") if dict(segments.dtypes)["seg_start"].startswith("timestamp") else F.lit(1)
    )
    seg_end_day = F.when(F.col("seg_end").isNull(), hi).otherwise(clamp(F.to_date(last_instant)))
    exploded = segments.where(F.col("seg_end").isNull() | (F.col("seg_end") > F.col("seg_start"))).select(
        *[F.col(k).alias(f"__sk_{i}") for i, k in enumerate(seg_keys)],
        F.col("seg_start").alias("__seg_start"),
        F.col("seg_end").alias("__seg_end"),
        *[F.col(v).alias(f"__v_{v}") for v in value_cols],
        F.explode(F.sequence(seg_start_day, seg_end_day)).alias("__day"),
    )
    staged = fact.withColumn("__t", t).withColumn("__tday", clamp(F.to_date(F.col("__t"))))
    for i, k in enumerate(fact_keys):
        staged = staged.withColumn(f"__fk_{i}", k)
    cond = (F.col("__tday") == F.col("__day")) & (F.col("__t") >= F.col("__seg_start")) & (
        F.col("__seg_end").isNull() | (F.col("__t") < F.col("__seg_end"))
    )
    for i in range(len(fact_keys)):
        cond = cond & (F.col(f"__fk_{i}") == F.col(f"__sk_{i}"))
    bound = None if segments_bound is None else (span[1] - span[0]).days + 1 + 2 * segments_bound
    joined = staged.join(sized_broadcast(exploded, bound=bound), cond, "left")
    for v in value_cols:
        joined = joined.withColumnRenamed(f"__v_{v}", v)
    drop = ["__t", "__tday", "__day", "__seg_start", "__seg_end"]
    drop += [f"__fk_{i}" for i in range(len(fact_keys))] + [f"__sk_{i}" for i in range(len(seg_keys))]
    return joined.drop(*drop)


def version_segments(dim: DataFrame, nk: str, sk: str, start: str, end: str) -> DataFrame:
    """Disjoint day segments of a type-2 dimension per natural key, highest key winning overlaps.

    Columns ``__vk`` (natural key), ``seg_start``, ``seg_end`` (exclusive) and ``__vsk``.
    """
    segs = closed_interval_segments(dim, start, end, sk, unit="day", keys=[nk], merge=True, bound=known_rows(dim))
    out = segs.select(F.col(nk).alias("__vk"), "seg_start", "seg_end", F.col(sk).alias("__vsk"))
    n = known_rows(dim)
    if n is not None:
        out._starload_bound = _twice(n)
    return out


def segment_lookup(fact: DataFrame, fact_key: Column, day: Column, segments: DataFrame, out: str) -> DataFrame:
    """Attach the key of the version segment holding ``day`` for ``fact_key``; -1 if none."""
    staged = fact.withColumn("__fk", fact_key).withColumn("__fday", day)
    cond = (
        (F.col("__fk") == F.col("__vk"))
        & (F.col("__fday") >= F.col("seg_start"))
        & (F.col("__fday") < F.col("seg_end"))
    )
    bound = getattr(segments, "_starload_bound", None) or known_rows(segments)
    joined = staged.join(sized_broadcast(segments, bound=bound), cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("__vsk"), F.lit(UNKNOWN_KEY)).cast("int")).drop(
        "__fk", "__fday", "__vk", "seg_start", "seg_end", "__vsk"
    )


def version_lookup(
    fact: DataFrame,
    fact_key: Column,
    day: Column,
    dim: DataFrame,
    nk: str,
    sk: str,
    start: str,
    end: str,
    out: str | None = None,
) -> DataFrame:
    """Point-in-time lookup: the highest ``sk`` whose ``nk`` equals the fact key and whose
    ``[start, end]`` (dates, both ends included) holds ``day``; -1 if none."""
    return segment_lookup(fact, fact_key, day, version_segments(dim, nk, sk, start, end), out or sk)
