"""Column constraints as data checks, and quarantine of rows that break them.

Parquet enforces none of the warehouse's declared constraints, so every load
checks them before writing: a row that breaks a rule is set aside with the
first reason that applies, in this order:

``NOT_NULL``         a required value is null
``TOO_LONG``         text longer than its declared length
``OUT_OF_RANGE``     a number not representable in its declared decimal
``NOT_IN_CALENDAR``  a date key other than -1 outside the calendar
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.config import CALENDAR_END, CALENDAR_START
from starload.functions.dates import date_key
from starload.sources.schemas import CALENDAR_KEYS, TARGETS, Col

REASONS = ["NOT_NULL", "TOO_LONG", "OUT_OF_RANGE", "NOT_IN_CALENDAR"]

_CAL_LO = int(CALENDAR_START.strftime("%Y%m%d"))
_CAL_HI = int(CALENDAR_END.strftime("%Y%m%d"))


def in_calendar(key: Column) -> Column:
    """True for -1 and for keys of days inside the calendar."""
    return (key == -1) | (
        (key >= _CAL_LO) & (key <= _CAL_HI) & F.try_to_date(key.cast("string"), "yyyyMMdd").isNotNull()
    )


def _out_of_range(c: Col) -> Column | None:
    if isinstance(c.dtype, T.DecimalType):
        v = F.col(c.name)
        # A comparison settles nearly every value; the trial cast costs several times as much.
        most = Decimal(10 ** (c.dtype.precision - c.dtype.scale) - 1)
        return v.isNotNull() & ~v.between(-most, most) & v.try_cast(c.dtype).isNull()
    return None


def rule_checks(
    table: str, columns: Iterable[str] | None = None, real_days: bool = False
) -> dict[str, list[tuple[str, Column]]]:
    """Per rule, the (column, violated) checks of a target table.

    With ``real_days`` every date key is known to be -1 or to name a real day,
    so that its range alone decides, without reading it as a date.
    """
    in_range = lambda key: (key == -1) | key.between(_CAL_LO, _CAL_HI)
    valid_key = in_range if real_days else in_calendar
    cols = [c for c in TARGETS[table] if columns is None or c.name in set(columns)]
    checks: dict[str, list[tuple[str, Column]]] = {r: [] for r in REASONS}
    for c in cols:
        checks["NOT_NULL"].append((c.name, F.col(c.name).isNull()))
        if c.max_len is not None:
            checks["TOO_LONG"].append((c.name, F.coalesce(F.char_length(F.col(c.name)) > c.max_len, F.lit(False))))
        oor = _out_of_range(c)
        if oor is not None:
            checks["OUT_OF_RANGE"].append((c.name, oor))
    for k in CALENDAR_KEYS.get(table, []):
        if columns is None or k in set(columns):
            checks["NOT_IN_CALENDAR"].append((k, F.col(k).isNotNull() & ~valid_key(F.col(k))))
    return checks


def first_violation(
    table: str, columns: Iterable[str] | None = None, skip: Sequence[str] = (), real_days: bool = False
) -> Column:
    """The first failing reason of a row, or null when the row is valid; ``real_days`` as in :func:`rule_checks`."""
    checks = rule_checks(table, columns, real_days)
    expr = None
    for reason in REASONS:
        if reason in skip:
            continue
        tests = [t for _, t in checks[reason]]
        if not tests:
            continue
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def violation_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per (table_name, column_name, rule) with at least one violating row.

    All checks of a table are evaluated in one aggregation pass.
    """
    checks = rule_checks(table, df.columns)
    aggs, labels = [], []
    for reason in REASONS:
        for col_name, test in checks[reason]:
            alias = f"__v{len(labels)}"
            aggs.append(F.count_if(test).alias(alias))
            labels.append((col_name, reason, alias))
    if not aggs:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, n_violations bigint")
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{c}', '{r}', {a}" for c, r, a in labels)
    return counted.selectExpr(f"stack({len(labels)}, {stack}) as (column_name, rule, n_violations)").select(
        F.lit(table).alias("table_name"), "column_name", "rule", F.col("n_violations").cast("long")
    ).where(F.col("n_violations") > 0)


class Split:
    """Rows that pass the checks, and rows set aside with their reason."""

    def __init__(self, staged: DataFrame, reason_col: str = "reason"):
        self.staged = staged
        self.reason_col = reason_col

    @property
    def passed(self) -> DataFrame:
        return self.staged.where(F.col(self.reason_col).isNull()).drop(self.reason_col)

    @property
    def quarantined(self) -> DataFrame:
        return self.staged.where(F.col(self.reason_col).isNotNull())


def split_by_constraints(df: DataFrame, table: str, skip: Sequence[str] = ()) -> Split:
    """Mark each row with its first violation of ``table``'s rules."""
    return Split(df.withColumn("reason", first_violation(table, df.columns, skip)))


def cast_to_target(df: DataFrame, table: str, extra: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the target columns, cast to their declared types."""
    cols = [F.col(c.name).cast(c.dtype).alias(c.name) for c in TARGETS[table] if c.name in df.columns]
    return df.select(*cols, *extra)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def orphan_keys(fact: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact key values with no dimension row, with how many fact rows hold them."""
    from starload.operators.lookups import sized_broadcast

    keys = sized_broadcast(dim.select(F.col(dim_key).alias("__dk")).distinct())
    return (
        fact.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(keys, F.col(key) == F.col("__dk"), "left_anti")
    )


def sk_fecha_of(t: Column) -> Column:
    """Date key of an event time, -1 when null."""
    return date_key(t, -1).cast("int")
