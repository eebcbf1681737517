"""One row per key: newest, oldest or first-registered.

``max_by``/``min_by`` over a struct let Spark pre-aggregate on the map side,
so a hot key is reduced inside each task before the shuffle; a ranking window
would instead ship every row of the key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """Digest of a whole row; it tells copies from other rows without shuffling long texts."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """These columns of every row that differs from the others in any column."""
    return df.select(*columns, row_digest(df).alias("__digest")).distinct().drop("__digest")


def first_registered(records: DataFrame, count_as: str | None = None, parts: int | None = None) -> DataFrame:
    """The first-registered row of each usage record, that is of each (feed, id_registro).

    Records hardly ever repeat, so there is next to nothing to reduce before the
    shuffle, and trying would sort every input split whole. Rows go to their
    record's task first and are sorted there once; ``parts`` sets into how many.
    """
    keys = ["feed", "id_registro"]
    dealt = records.repartition(parts, *keys) if parts else records.repartition(*keys)
    return pick_per_key(dealt, keys, [F.col("fecha_registro")], highest=False, count_as=count_as)


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    highest: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest (or least) in ``order``.

    ``order`` is a list of sort expressions compared left to right; nulls sort
    lowest. Ties on the whole order keep an unspecified one of the tied rows,
    so the order should end with a unique column. With ``count_as`` the number
    of rows of the key is added under that name.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(c) for c in others])
    pick = F.max_by(row, rank) if highest else F.min_by(row, rank)
    aggs = [pick.alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "__row.*", *([count_as] if count_as else []))
    return out
