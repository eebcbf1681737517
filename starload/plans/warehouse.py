"""Whole-star jobs: the initial load, the refresh, and the publish checks.

Both write dimensions first and read them back, so facts look keys up in
exactly what was written. All tables, and the rows set aside with their
reasons, are written and checked before one publish makes them visible
together; a failure at any step leaves the published star as it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.config import OPEN, OPEN_TS
from starload.operators.quality import duplicate_keys, orphan_keys, violation_counts
from starload.plans import dimensions as D
from starload.plans.facts import (
    Dims,
    high_water_mark_df,
    load_progress,
    shipment_fact_increment,
    shipment_fact_rows,
    usage_fact_increment,
    usage_fact_rows,
)
from starload.plans.parallel import run_concurrently
from starload.plans.star import TABLES, Star, read_star
from starload.sources.readers import Sources
from starload.sources.schemas import target_schema
from starload.sources.sinks import manifest, publish, read_parts, read_table, write_part

PRIMARY_KEYS = {
    "dim_tiempo": "sk_fecha",
    "dim_operador": "sk_operador",
    "dim_tarifa": "sk_tarifa",
    "dim_tasa_cambio": "sk_tasa",
    "fact_roaming": "id_hecho",
    "fact_envio_tap": "id_hecho",
}

# Fact key columns and the dimension (table, key) each refers to.
FACT_REFERENCES = {
    "fact_roaming": [
        ("sk_fecha", "dim_tiempo", "sk_fecha"),
        ("sk_operador", "dim_operador", "sk_operador"),
        ("sk_tarifa", "dim_tarifa", "sk_tarifa"),
        ("sk_tasa", "dim_tasa_cambio", "sk_tasa"),
    ],
    "fact_envio_tap": [
        ("sk_fecha_creacion", "dim_tiempo", "sk_fecha"),
        ("sk_fecha_envio", "dim_tiempo", "sk_fecha"),
        ("sk_operador", "dim_operador", "sk_operador"),
    ],
}


class LoadFailed(RuntimeError):
    """A load step failed; the published star is as it was before."""

    def __init__(self, step: str, detail: str):
        super().__init__(f"{step}: {detail}")
        self.step = step


class InitialLoadParams(NamedTuple):
    operator_extract: _dt.date | None = None
    tariff_extract: _dt.date | None = None
    rates_started_before: _dt.date | None = None
    registered_before: _dt.date | None = None


def key_violations(table: DataFrame, name: str) -> DataFrame:
    """Primary key values held by more than one row."""
    k = PRIMARY_KEYS[name]
    return duplicate_keys(table, k).select(
        F.lit(name).alias("table_name"), F.col(k).cast("long").alias("key_value"), F.col("n_rows").cast("long")
    )


def reference_violations(fact: DataFrame, name: str, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values without a dimension row, per key column."""
    parts = []
    for col, dim_name, dim_key in FACT_REFERENCES[name]:
        o = orphan_keys(fact, col, dims[dim_name], dim_key)
        parts.append(
            o.select(
                F.lit(name).alias("fact_table"),
                F.lit(col).alias("key_column"),
                F.col(col).cast("int").alias("key_value"),
                F.col("n_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check(step: str, violations: DataFrame) -> None:
    if not violations.isEmpty():
        rows = violations.limit(5).collect()
        raise LoadFailed(step, f"constraint violations, e.g. {rows}")


def named_step(name: str, run: Callable[[], Any]) -> Any:
    """Run a step; whatever stops it is reported under its name."""
    try:
        return run()
    except LoadFailed:
        raise
    except Exception as fault:
        raise LoadFailed(name, str(fault)) from fault


def _checked(table: DataFrame, name: str, dims: dict[str, DataFrame]) -> DataFrame:
    """``table`` if its columns, its keys and, for a fact, its references are right."""
    _check(name, violation_counts(table, name))
    _check(name, key_violations(table, name))
    if name in FACT_REFERENCES:
        _check(name, reference_violations(table, name, dims))
    return table


def quarantine(name: str) -> str:
    """The table that holds the rows set aside from another, with their reasons."""
    return f"quarantine/{name}"


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Date key each fact table is partitioned by when written with ``partition_facts``.
FACT_DATE_KEYS = {"fact_roaming": "sk_fecha", "fact_envio_tap": "sk_fecha_creacion"}


def _fact_partitions(name: str, partition_facts: bool) -> list[str] | None:
    return [FACT_DATE_KEYS[name]] if partition_facts and name in FACT_DATE_KEYS else None


def initial_load(
    sources: Sources,
    warehouse: str,
    params: InitialLoadParams = InitialLoadParams(),
    partition_facts: bool = False,
) -> DataFrame:
    """Build and publish the whole star; returns rows loaded and quarantined per table.

    Tables are checked against not null, length, range, key uniqueness and
    reference rules. On failure :class:`LoadFailed` names the step, and the
    star published before stays intact. With ``partition_facts`` the facts
    are written in one folder per date key, straight from the numbering
    shuffle (no extra exchange), so later reads and refreshes prune by day;
    it pays off once each day holds many rows per task.
    """
    spark = sources.spark
    parts: dict[str, list[str]] = {}
    written: dict[str, DataFrame] = {}
    counts: list[tuple[str, int, int]] = []

    def store(name: str, table: DataFrame, aside: DataFrame | None) -> None:
        parts[name] = [write_part(table, warehouse, name, _fact_partitions(name, partition_facts))]
        written[name] = _checked(read_parts(spark, warehouse, parts[name]), name, written)
        n_aside = 0
        if aside is not None:
            parts[quarantine(name)] = [write_part(aside, warehouse, quarantine(name))]
            n_aside = read_parts(spark, warehouse, parts[quarantine(name)]).count()
        counts.append((name, written[name].count(), n_aside))

    built = {
        "dim_tiempo": lambda: (D.calendar_dimension(spark), None),
        "dim_operador": lambda: D.operator_dimension_load(sources, params.operator_extract),
        "dim_tarifa": lambda: D.tariff_dimension_load(sources, params.tariff_extract),
        "dim_tasa_cambio": lambda: D.rate_dimension_load(sources, params.rates_started_before),
    }
    dims = run_concurrently(*[lambda name=name, build=build: named_step(name, build) for name, build in built.items()])
    for name, result in zip(built, dims):
        named_step(name, lambda: store(name, result[0], result[1]))

    keys = Dims(written["dim_operador"], written["dim_tarifa"], written["dim_tasa_cambio"])
    for name, rows in {"fact_roaming": usage_fact_rows, "fact_envio_tap": shipment_fact_rows}.items():

        def load() -> None:
            result = rows(sources, keys, params.registered_before)
            store(name, result.table, result.quarantine)

        named_step(name, load)
    publish(warehouse, parts)
    return _report(spark, counts, "table_name string, rows_loaded bigint, rows_quarantined bigint")


class RefreshParams(NamedTuple):
    extract: _dt.date
    run_day: _dt.date
    rates_started_before: _dt.date
    registered_before: _dt.date


def refresh(
    sources: Sources, warehouse: str, params: RefreshParams, partition_facts: bool = False, log: str | None = None
) -> DataFrame:
    """Refresh the published star: dimensions first, then fact increments.

    Returns rows inserted, versions closed and rows quarantined per table.
    A dimension is rewritten only when something changed. Facts start after
    the high-water mark, so a rerun finds nothing new, and after a stop it
    starts from what was published before. Each run adds the rows that it set
    aside to the quarantine, with its ``run_day``; a row that is still wrong
    in a later run is there once for each. With ``log`` the report is appended to
    the table of that name, in the same publish. On failure :class:`LoadFailed`
    names the step and nothing is published.
    """
    spark = sources.spark
    star = read_star(spark, warehouse)
    before = manifest(warehouse)
    parts: dict[str, list[str]] = {}
    dims = {"dim_tiempo": star.dim_tiempo}

    def set_aside(name: str, rows: DataFrame) -> int:
        table = quarantine(name)
        part = write_part(rows.withColumn("run_day", F.lit(params.run_day)), warehouse, table)
        n = read_parts(spark, warehouse, [part]).count()
        if n:
            parts[table] = [*before.get(table, []), part]
        return n

    def refresh_dimension(name: str, refreshed: Callable[..., D.RefreshResult], *source: Any) -> tuple[str, int, int, int]:
        dims[name] = getattr(star, name)
        result = refreshed(dims[name], sources, *source, params.run_day)
        inserted, closed = result.inserted.count(), result.closed.count()
        if inserted or closed:
            parts[name] = [write_part(result.table, warehouse, name)]
            dims[name] = _checked(read_parts(spark, warehouse, parts[name]), name, dims)
        return name, inserted, closed, set_aside(name, result.quarantine)

    # The three dimensions are independent: refresh them side by side.
    steps = [
        ("dim_operador", D.operator_dimension_refresh_from, params.extract),
        ("dim_tarifa", D.tariff_dimension_refresh_from, params.extract),
        ("dim_tasa_cambio", D.rate_dimension_refresh_from, params.rates_started_before),
    ]
    stats = run_concurrently(*[lambda step=step: named_step(step[0], lambda: refresh_dimension(*step)) for step in steps])
    keys = Dims(dims["dim_operador"], dims["dim_tarifa"], dims["dim_tasa_cambio"])

    def append_increment(name: str, increment: Callable[..., Any]) -> tuple[str, int, int, int]:
        current = getattr(star, name)
        mark, top = load_progress(current, FACT_DATE_KEYS[name])
        result, _ = increment(sources, current, keys, params.registered_before, (mark, top))
        part = write_part(result.table, warehouse, name, _fact_partitions(name, partition_facts))
        rows = read_parts(spark, warehouse, [part])
        inserted = rows.count()
        if inserted:
            _checked(rows, name, dims)
            _check(name, rows.where(F.col(PRIMARY_KEYS[name]) <= top))  # ids of earlier facts
            parts[name] = [*before[name], part]
        return name, inserted, 0, set_aside(name, result.quarantine)

    facts = [("fact_roaming", usage_fact_increment), ("fact_envio_tap", shipment_fact_increment)]
    stats += run_concurrently(*[lambda fact=fact: named_step(fact[0], lambda: append_increment(*fact)) for fact in facts])
    report = _report(spark, stats, "table_name string, rows_inserted bigint, rows_closed bigint, rows_quarantined bigint")
    if log:
        part = write_part(report.select(F.lit(params.run_day).alias("run_day"), "*"), warehouse, log)
        parts[log] = [*before.get(log, []), part]
    publish(warehouse, parts)
    return report


# The table that tells what each run of the monthly cycle changed.
RUNS = "monthly_runs"


def _start_star(sources: Sources, warehouse: str, day: _dt.date) -> None:
    """Publish the star before its first month: the calendar, the dimensions of the first extracts, and empty facts."""
    spark = sources.spark
    parts, written = {}, {}

    def store(name: str, table: DataFrame, aside: DataFrame | None = None) -> None:
        parts[name] = [write_part(table, warehouse, name)]
        written[name] = _checked(read_parts(spark, warehouse, parts[name]), name, written)
        if aside is not None and not aside.isEmpty():
            parts[quarantine(name)] = [write_part(aside.withColumn("run_day", F.lit(day)), warehouse, quarantine(name))]

    loads = {
        "dim_operador": lambda: D.operator_dimension_load(sources, day, one_row_per_key=True),
        "dim_tarifa": lambda: D.tariff_dimension_load(sources, day),
        "dim_tasa_cambio": lambda: D.rate_dimension_load(sources, day),
    }
    named_step("dim_tiempo", lambda: store("dim_tiempo", D.calendar_dimension(spark)))
    for name, load in loads.items():
        named_step(name, lambda: store(name, *load()[:2]))
    for name in FACT_REFERENCES:
        parts[name] = [write_part(spark.createDataFrame([], target_schema(name)), warehouse, name)]
    publish(warehouse, parts)


def monthly_cycle(
    sources: Sources, warehouse: str, first_day: _dt.date, run_days: Sequence[_dt.date], partition_facts: bool = False
) -> DataFrame:
    """Grow the star month by month; returns what each run changed in each table.

    The first star has the dimensions as of ``first_day`` and no facts. Each run
    refreshes it from what the sources held on its day, and is published as a
    whole together with its report. A stopped cycle goes on after the last
    published run; readers see the star of that run until the next is complete.
    """
    if not manifest(warehouse):
        _start_star(sources, warehouse, first_day)
    finished = read_table(sources.spark, warehouse, RUNS)
    known = set() if finished is None else {r[0] for r in finished.select("run_day").distinct().collect()}
    for day in run_days:
        if day not in known:
            refresh(sources, warehouse, RefreshParams(day, day, day, day), partition_facts, log=RUNS)
    return read_table(sources.spark, warehouse, RUNS)


def watermarks(star: Star) -> DataFrame:
    """Largest date key loaded per fact table (19000101 when empty)."""
    return high_water_mark_df(star.fact_roaming, "sk_fecha", "fact_roaming").unionByName(
        high_water_mark_df(star.fact_envio_tap, "sk_fecha_creacion", "fact_envio_tap")
    )


def star_key_check(star: Star) -> DataFrame:
    """Primary key values used more than once in any table of the star."""
    out = None
    for name in TABLES:
        part = key_violations(getattr(star, name), name)
        out = part if out is None else out.unionByName(part)
    return out


DEFAULT_STATE = InitialLoadParams(
    operator_extract=_dt.date(2024, 3, 1),
    tariff_extract=_dt.date(2024, 3, 1),
    rates_started_before=_dt.date(2024, 3, 1),
    registered_before=_dt.date(2024, 3, 1),
)
DEFAULT_REFRESH = RefreshParams(
    extract=_dt.date(2024, 4, 1),
    run_day=_dt.date(2024, 4, 1),
    rates_started_before=_dt.date(2024, 4, 1),
    registered_before=_dt.date(2024, 4, 1),
)

__all__ = [
    "OPEN",
    "OPEN_TS",
    "LoadFailed",
    "InitialLoadParams",
    "RefreshParams",
    "initial_load",
    "refresh",
    "monthly_cycle",
    "watermarks",
    "star_key_check",
    "key_violations",
    "reference_violations",
    "DEFAULT_STATE",
    "DEFAULT_REFRESH",
]
