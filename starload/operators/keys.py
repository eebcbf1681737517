"""Dense surrogate keys without a single-task global sort.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
is neither dense nor repeatable. Instead rows are grouped into ordered
buckets (a column that never decreases along the wanted order): the bucket
sizes are counted (a small table), their running totals give each bucket's
first key, and ``row_number`` within the bucket adds the rest. The only
single-partition step runs over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.config import FACT_GROUP_ROWS

_BUCKET = "__key_bucket"
_OFFSET = "__key_offset"


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    bucket: Column,
    start: int = 1,
    key_type: str = "int",
) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in ``order_by`` order.

    ``bucket`` must not decrease along ``order_by`` (a prefix of the leading
    sort column, a day, ...); its distinct values must be few, since their
    counts are broadcast. Rows that tie on every ``order_by`` column get
    consecutive keys in an unspecified order.
    """
    staged = df.withColumn(_BUCKET, bucket)
    counts = staged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _BUCKET,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(F.col(_BUCKET).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    within = Window.partitionBy(_BUCKET).orderBy(*order_by)
    keyed = staged.join(F.broadcast(offsets), staged[_BUCKET].eqNullSafe(offsets[_BUCKET]), "inner").drop(offsets[_BUCKET])
    return keyed.withColumn(
        key, (F.lit(start) + F.col(_OFFSET) + F.row_number().over(within) - 1).cast(key_type)
    ).drop(_BUCKET, _OFFSET)


def text_prefix_bucket(c: Column, width: int = 2) -> Column:
    """Ordered bucket of a text key: its first characters."""
    return F.coalesce(F.substring(c, 1, width), F.lit(""))


def int_range_bucket(c: Column, width: int = 1024) -> Column:
    """Ordered bucket of an integer key: its range of ``width`` values."""
    return F.floor(c / F.lit(width))


def with_day_parts(df: DataFrame, day: str, rows: int | None = None) -> DataFrame:
    """Add ``__parts``: into how many parts a day must be cut for about ``rows`` rows in each.

    Days are few, so their counts travel to the rows; a busy day is numbered by
    many tasks and a quiet one by a single task, whatever the volume.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(rows or FACT_GROUP_ROWS)).alias("__parts")
    days = df.groupBy(F.col(day).alias("__day")).agg(parts)
    return df.join(F.broadcast(days), F.col(day).eqNullSafe(F.col("__day"))).drop("__day")
