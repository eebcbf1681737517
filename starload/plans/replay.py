"""Replays of the load cycle over the extracts in order.

Each step reads the previous step's written result, applies one refresh and
writes its own result under the run's state folder, so lineage never grows
across steps and a stopped replay resumes after the last completed step.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.config import CALENDAR_END, CALENDAR_START, EMPTY_MARK
from starload.functions.dates import date_key, next_day_start, ntz_lit
from starload.operators.dedup import first_registered
from starload.plans import dimensions as D
from starload.plans.facts import Dims, day_after_mark, shipment_fact_increment, usage_fact_increment, usage_feeds
from starload.plans.parallel import run_concurrently
from starload.operators.quality import first_violation
from starload.plans.repairs import usage_fact_folders, write_usage_facts
from starload.sources.files import done
from starload.sources.readers import Sources
from starload.sources.schemas import target_columns

MONTHLY_RUN_DAYS = [_dt.date(2024, m, 1) for m in range(2, 8)]
FIRST_RUN_DAY = _dt.date(2024, 1, 1)


def _persist(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a step's result once and read it back (a rerun reuses it)."""
    if not done(path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stepwise(
    spark: SparkSession,
    state_dir: str,
    name: str,
    days: Sequence[_dt.date],
    first: Callable[[_dt.date], D.LoadResult],
    step: Callable[[DataFrame, _dt.date], D.RefreshResult],
) -> DataFrame:
    """The dimension after the last day; each step also keeps the rows that it set aside, under ``quarantine``."""
    dim = None
    for i, day in enumerate(days):
        path = f"{state_dir.rstrip('/')}/{name}/step={day.isoformat()}"
        if done(path):
            dim = spark.read.parquet(path)
            continue
        result = first(day) if i == 0 else step(dim, day)
        _persist(spark, result.quarantine, f"{state_dir.rstrip('/')}/quarantine/{name}/step={day.isoformat()}")
        dim = _persist(spark, result.table, path)
    return dim


def extract_days(sources: Sources, table: str) -> list[_dt.date]:
    """Distinct extract days of a master table, ascending (a small collect)."""
    return [r[0] for r in sources.table(table).select("fecha_extraccion").distinct().orderBy("fecha_extraccion").collect()]


def operator_history_replay(sources: Sources, state_dir: str) -> DataFrame:
    """Load the first operator extract, then refresh with every later extract in order.

    The first extract is prepared like a refresh source (one row per carrier),
    so every carrier holds at most one open version throughout.
    """
    days = extract_days(sources, "operadores")
    return _stepwise(
        sources.spark, state_dir, "dim_operador", days,
        lambda d: D.operator_dimension_load(sources, d, one_row_per_key=True),
        lambda dim, d: D.operator_dimension_refresh_from(dim, sources, d, d),
    )


def tariff_history_replay(sources: Sources, state_dir: str) -> DataFrame:
    """Load the first tariff extract, then refresh with every later extract in order."""
    days = extract_days(sources, "tarifas")
    return _stepwise(
        sources.spark, state_dir, "dim_tarifa", days,
        lambda d: D.tariff_dimension_load(sources, d),
        lambda dim, d: D.tariff_dimension_refresh_from(dim, sources, d, d),
    )


def rate_history_replay(
    sources: Sources, state_dir: str, first_day: _dt.date = FIRST_RUN_DAY, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS
) -> DataFrame:
    """Load rates started before ``first_day``, then refresh monthly with rates started before each run day."""
    return _stepwise(
        sources.spark, state_dir, "dim_tasa_cambio", [first_day, *run_days],
        lambda d: D.rate_dimension_load(sources, d),
        lambda dim, d: D.rate_dimension_refresh_from(dim, sources, d, d),
    )


def _fact_batches(spark: SparkSession, state_dir: str, name: str, days: Sequence[_dt.date]) -> DataFrame | None:
    parts = []
    for d in days:
        path = f"{state_dir.rstrip('/')}/{name}/batch={d.isoformat()}"
        if done(path):
            parts.append(spark.read.parquet(path))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ReplayedUsage(NamedTuple):
    """The usage fact with the origin of each row, the folders it lies in, and the last dimensions."""

    facts: DataFrame
    folders: list[str]
    dims: Dims


def usage_monthly_replay(
    sources: Sources, state_dir: str, first_day: _dt.date = FIRST_RUN_DAY, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS
) -> DataFrame:
    """The usage fact that the monthly cycle builds; see :func:`replayed_usage`."""
    return replayed_usage(sources, state_dir, first_day, run_days).facts.select(*target_columns("fact_roaming"))


def replayed_usage(
    sources: Sources, state_dir: str, first_day: _dt.date = FIRST_RUN_DAY, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS
) -> ReplayedUsage:
    """Replay the monthly cycle: dimension refresh, then an incremental usage load, per run day."""
    spark = sources.spark
    sd = state_dir.rstrip("/")
    op = _persist(
        spark, D.operator_dimension_load(sources, first_day, one_row_per_key=True).table, f"{sd}/dim_operador/step={first_day}"
    )
    ta = _persist(spark, D.tariff_dimension_load(sources, first_day).table, f"{sd}/dim_tarifa/step={first_day}")
    ra = _persist(spark, D.rate_dimension_load(sources, first_day).table, f"{sd}/dim_tasa_cambio/step={first_day}")
    for i, r in enumerate(run_days):
        batch = f"{sd}/fact_roaming/batch={r.isoformat()}"
        op, ta, ra = run_concurrently(
            lambda op=op, r=r: _persist(spark, D.operator_dimension_refresh_from(op, sources, r, r).table, f"{sd}/dim_operador/step={r}"),
            lambda ta=ta, r=r: _persist(spark, D.tariff_dimension_refresh_from(ta, sources, r, r).table, f"{sd}/dim_tarifa/step={r}"),
            lambda ra=ra, r=r: _persist(spark, D.rate_dimension_refresh_from(ra, sources, r, r).table, f"{sd}/dim_tasa_cambio/step={r}"),
        )
        if done(batch):
            continue
        fact = _fact_batches(spark, sd, "fact_roaming", run_days[:i])
        res, _ = usage_fact_increment(sources, fact, Dims(op, ta, ra), r, with_origin=True)
        write_usage_facts(res.table, batch)
    folders = [folder for r in run_days for folder in usage_fact_folders(f"{sd}/fact_roaming/batch={r.isoformat()}")]
    return ReplayedUsage(_fact_batches(spark, sd, "fact_roaming", run_days), folders, Dims(op, ta, ra))


def shipment_monthly_replay(
    sources: Sources, state_dir: str, first_day: _dt.date = FIRST_RUN_DAY, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS
) -> DataFrame:
    """Replay monthly incremental shipment loads, refreshing the operator dimension first."""
    spark = sources.spark
    sd = state_dir.rstrip("/")
    op = _persist(
        spark, D.operator_dimension_load(sources, first_day, one_row_per_key=True).table, f"{sd}/dim_operador/step={first_day}"
    )
    for i, r in enumerate(run_days):
        batch = f"{sd}/fact_envio_tap/batch={r.isoformat()}"
        op = _persist(spark, D.operator_dimension_refresh_from(op, sources, r, r).table, f"{sd}/dim_operador/step={r}")
        if done(batch):
            continue
        fact = _fact_batches(spark, sd, "fact_envio_tap", run_days[:i])
        res, _ = shipment_fact_increment(sources, fact, Dims(op), r)
        res.table.write.mode("overwrite").parquet(batch)
    out = _fact_batches(spark, sd, "fact_envio_tap", run_days)
    from starload.sources.schemas import target_schema

    return out if out is not None else spark.createDataFrame([], target_schema("fact_envio_tap"))


# ---------------------------------------------------------- marks without a replay


def _first_run_day(reg, run_days: Sequence[_dt.date]):
    """Index of the first run day strictly after the registration time (null past the last)."""
    expr = None
    for i, d in enumerate(run_days):
        cond = reg < ntz_lit(d)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def usage_with_marks(sources: Sources, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS) -> DataFrame:
    """Feed rows registered before the last run day, with the run step that sees them first,
    why they cannot load, and the high-water mark in force at that step.

    The mark after a step is the largest loadable day among rows registered
    before its run day (a row loads only past the mark, so the running maximum
    equals the fact's maximum), which needs one small per-step aggregate
    instead of replaying the loads. Events before ``__open`` are of days marked
    loaded; comparing times spares working out the day of every row.
    """
    time = F.col("fecha_hora")
    in_calendar = (time >= ntz_lit(CALENDAR_START)) & (time < ntz_lit(CALENDAR_END + _dt.timedelta(days=1)))
    bad_measure = first_violation("fact_roaming", ["volumen_kb", "duracion_min", "monto_sdr", "monto_local_usd"], skip=["NOT_NULL"])
    checked = usage_feeds(sources, run_days[-1]).withColumns(
        {
            "__step": _first_run_day(F.col("fecha_registro"), run_days),
            "__day": date_key(time, None),
            "__bad": F.coalesce(bad_measure, F.when(~in_calendar, F.lit("NOT_IN_CALENDAR"))),
        }
    )
    last = checked.where(time.isNotNull() & F.col("__bad").isNull()).groupBy("__step").agg(F.max(time).alias("__last"))
    # One row per run step: the mark in force when it starts is the largest
    # loadable day of all earlier steps. Marks only grow.
    before = Window.orderBy("__step").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        sources.spark.range(len(run_days))
        .select(F.col("id").cast("int").alias("__step"))
        .join(last, "__step", "left")
        .select("__step", F.max("__last").over(before).alias("__last"))
        .select(
            "__step",
            date_key("__last", EMPTY_MARK).alias("__mark"),
            F.coalesce(next_day_start("__last"), ntz_lit(day_after_mark(EMPTY_MARK))).alias("__open"),
        )
    )
    return checked.join(F.broadcast(marks), "__step", "left")


def late_usage(sources: Sources, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS) -> DataFrame:
    """The first row of each record among those that come after their day was marked loaded, in the shape of the feeds."""
    rows = usage_with_marks(sources, run_days).where(F.col("fecha_hora") < F.col("__open"))
    return first_registered(rows.select(*usage_feeds(sources).columns))


def missed_late_usage(sources: Sources, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS) -> DataFrame:
    """Feed rows the monthly cycle never loads: null event time, or a day already marked loaded."""
    rows = usage_with_marks(sources, run_days)
    reason = F.when(F.col("fecha_hora").isNull(), F.lit("NULL_TIME")).when(
        F.col("fecha_hora") < F.col("__open"), F.lit("LATE")
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "feed", "id_registro", "id_operador", "fecha_hora", "fecha_registro", "reason"
    )


def load_reconciliation(sources: Sources, loaded: DataFrame, run_days: Sequence[_dt.date] = MONTHLY_RUN_DAYS) -> DataFrame:
    """Per event day, source rows against facts loaded by the monthly cycle."""
    src = (
        usage_feeds(sources)
        .where((F.col("fecha_registro") < ntz_lit(run_days[-1])) & F.col("fecha_hora").isNotNull())
        .groupBy(date_key("fecha_hora", -1).cast("int").alias("sk_fecha"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    got = loaded.groupBy("sk_fecha").agg(F.count(F.lit(1)).alias("loaded_rows"))
    j = src.join(got, "sk_fecha", "full_outer")
    s = F.coalesce("source_rows", F.lit(0)).cast("long")
    l_ = F.coalesce("loaded_rows", F.lit(0)).cast("long")
    return j.select("sk_fecha", s.alias("source_rows"), l_.alias("loaded_rows"), (s - l_).alias("missing"))
