"""Type-2 history on immutable tables.

A refresh is a pure function from (current dimension, cleaned source) to the
next dimension: one join classifies every source key against the open
versions, changed keys get their open versions closed, and new and changed
keys get a new open version with keys above the old maximum. Nothing is
updated in place, so the old snapshot stays readable until the new one is
published.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.config import UNKNOWN_KEY
from starload.operators.keys import assign_keys
from starload.operators.lookups import known_rows, sized_broadcast

NEW, CHANGED, UNCHANGED = "NEW", "CHANGED", "UNCHANGED"


class Scd2Result(NamedTuple):
    dimension: DataFrame
    inserted: DataFrame
    closed: DataFrame


def classify_source(
    source: DataFrame,
    dim: DataFrame,
    nk: str,
    sk: str,
    end: str,
    open_value: Column,
    differs: Callable[[str, str], Column],
    tracked: Sequence[str],
) -> DataFrame:
    """Add ``__class`` (NEW, CHANGED or UNCHANGED) to each source row.

    A key is NEW without an open version (end at ``open_value``, key not the
    unknown member), CHANGED if an open version differs per ``differs(old, new)``.
    ``source`` must hold one row per ``nk``.
    """
    open_rows = dim.where((F.col(end) == open_value) & (F.col(sk) != UNKNOWN_KEY)).select(
        F.col(nk).alias("__onk"), *[F.col(c).alias(f"__old_{c}") for c in tracked]
    )
    cmp = source.select(nk, *[F.col(c).alias(f"__new_{c}") for c in tracked]).join(
        open_rows, F.col(nk) == F.col("__onk"), "inner"
    )
    summary = cmp.groupBy(F.col(nk).alias("__snk")).agg(F.max(differs("__old_", "__new_").cast("int")).alias("__chg"))
    joined = source.join(sized_broadcast(summary, bound=known_rows(dim)), F.col(nk) == F.col("__snk"), "left")
    cls = F.when(F.col("__snk").isNull(), F.lit(NEW)).when(F.col("__chg") == 1, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED))
    return joined.withColumn("__class", cls).drop("__snk", "__chg")


def scd2_refresh(
    dim: DataFrame,
    source: DataFrame,
    *,
    nk: str,
    sk: str,
    start: str,
    end: str,
    open_value: Column,
    valid_from: Column,
    close_at: Column,
    differs: Callable[[str, str], Column],
    tracked: Sequence[str],
    order_bucket: Callable[[Column], Column],
    next_key: int,
) -> Scd2Result:
    """Apply one type-2 refresh and return the next snapshot.

    New keys open a version from ``valid_from`` to ``open_value``; changed keys
    get their open versions closed at ``close_at`` and a new version. Inserted
    rows take keys from ``next_key`` on, new keys first and then changed keys,
    each in ``nk`` order. Other source keys and keys missing from the source
    are left as they are.
    """
    columns = dim.columns
    classified = classify_source(source, dim, nk, sk, end, open_value, differs, tracked)
    to_insert = classified.where(F.col("__class").isin(NEW, CHANGED)).withColumn(
        "__rank", F.when(F.col("__class") == NEW, F.lit(0)).otherwise(F.lit(1))
    )
    inserted = assign_keys(
        to_insert.withColumn(start, valid_from).withColumn(end, open_value),
        key=sk,
        order_by=[F.col("__rank"), F.col(nk)],
        bucket=F.struct(F.col("__rank"), order_bucket(F.col(nk))),
        start=next_key,
    ).select(*columns)
    changed_keys = classified.where(F.col("__class") == CHANGED).select(F.col(nk).alias("__ck")).distinct()
    flagged = dim.join(sized_broadcast(changed_keys, bound=known_rows(dim)), F.col(nk) == F.col("__ck"), "left").withColumn(
        "__closed", F.col("__ck").isNotNull() & (F.col(end) == open_value) & (F.col(sk) != UNKNOWN_KEY)
    )
    updated = flagged.withColumn(end, F.when(F.col("__closed"), close_at).otherwise(F.col(end)))
    closed = updated.where(F.col("__closed")).select(*columns)
    nxt = updated.select(*columns).unionByName(inserted)
    return Scd2Result(nxt, inserted, closed)


def snapshot_diff(
    a: DataFrame,
    b: DataFrame,
    key: str,
    compared: Sequence[str],
) -> DataFrame:
    """Classify keys of two snapshots as NEW, DELETED, CHANGED or UNCHANGED.

    ``a`` and ``b`` hold one row per ``key``. Adds ``changed_columns``: the
    compared columns whose values differ (null-safe), in the given order.
    Output columns of ``a`` are suffixed ``_a`` and those of ``b`` ``_b``.
    """
    left = a.select(F.col(key).alias("__ka"), *[F.col(c).alias(f"{c}_a") for c in compared], F.lit(True).alias("__in_a"))
    right = b.select(F.col(key).alias("__kb"), *[F.col(c).alias(f"{c}_b") for c in compared], F.lit(True).alias("__in_b"))
    j = left.join(right, F.col("__ka") == F.col("__kb"), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("__in_a").isNull(), F.lit("NEW"))
        .when(F.col("__in_b").isNull(), F.lit("DELETED"))
        .when(F.size(diffs) > 0, F.lit("CHANGED"))
        .otherwise(F.lit("UNCHANGED"))
    )
    return j.select(
        F.coalesce(F.col("__ka"), F.col("__kb")).alias(key),
        change.alias("change"),
        F.when(change == "CHANGED", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.col(f"{c}_a") for c in compared],
        *[F.col(f"{c}_b") for c in compared],
    )
