"""Dimension loads and type-2 refreshes.

Full loads rebuild a dimension from one master extract and number it from 1;
refreshes apply one newer extract as type-2 history without renumbering.
Every job returns the rows to write and the source rows it set aside.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.config import CALENDAR_END, CALENDAR_START, DAWN, DAWN_TS, OPEN, OPEN_TS
from starload.functions.dates import (
    date_key,
    is_month_end,
    ntz_lit,
    is_weekend,
    month_key,
    month_name_es,
    weekday_name_es,
)
from starload.functions.text import clean, clean_or, recode, strip_only
from starload.operators.dedup import pick_per_key
from starload.operators.history import scd2_refresh
from starload.operators.keys import assign_keys, int_range_bucket, text_prefix_bucket
from starload.operators.lookups import materialize
from starload.operators.quality import split_by_constraints
from starload.sources.readers import Sources, source_row
from starload.sources.snapshot import remembered
from starload.sources.schemas import target_columns, target_schema

# Business names of the traffic types in the v2 tariff dimension.
TRAFFIC_NAMES = {
    "GPRS": "GPRS - DATOS MÓVILES",
    "PORTAL": "PORTAL - VOZ",
    "CAMEL": "CAMEL - EVENTOS",
}

# Defaults of the v2 operator dimension for missing source values.
OPERATOR_DEFAULTS = {
    "nombre_operador": "OPERADOR DESCONOCIDO",
    "status": "DESCONOCIDO",
    "nk_id_pais": "N/D",
    "nombre_pais": "PAÍS DESCONOCIDO",
    "prefijo_telefonico": "000",
}

# Unknown members (key -1) of each v2 dimension, in column order.
UNKNOWN_OPERATOR = (-1, "N/A", "DESCONOCIDO", "N/A", "N/A", "DESCONOCIDO", "N/A", DAWN, OPEN)
UNKNOWN_TARIFF = (-1, -1, "N/A", 0, "N/A", DAWN, OPEN)
UNKNOWN_RATE = (-1, -1, "N/A", "N/A", 1, DAWN_TS, OPEN_TS)
UNKNOWN_DAY = (-1, DAWN, 1900, 1, 1, "DESCONOCIDO", "DESCONOCIDO", 0, 190001, False, False)


class LoadResult(NamedTuple):
    """Rows to write and source rows set aside (with a ``reason`` column)."""

    table: DataFrame
    quarantine: DataFrame
    staged: DataFrame | None = None


class RefreshResult(NamedTuple):
    """Next snapshot of a dimension and what the refresh did."""

    table: DataFrame
    inserted: DataFrame
    closed: DataFrame
    quarantine: DataFrame


def _unknown(spark: SparkSession, table: str, row: tuple) -> DataFrame:
    from decimal import Decimal

    schema = target_schema(table)
    values = tuple(
        Decimal(v) if hasattr(f.dataType, "precision") and v is not None else v for v, f in zip(row, schema.fields)
    )
    return spark.createDataFrame([values], schema)


def _with_unknown(df: DataFrame, table: str, row: tuple) -> DataFrame:
    schema = target_schema(table)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return typed.unionByName(_unknown(df.sparkSession, table, row))


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema(table).fields])


def _typed_refresh(res, quarantine: DataFrame, table: str) -> RefreshResult:
    return RefreshResult(
        materialize(_typed(res.dimension, table)), _typed(res.inserted, table), _typed(res.closed, table), quarantine
    )


def latest_extract(df: DataFrame) -> _dt.date:
    """Day of the newest extract in a master table (a one-row aggregate)."""
    return df.agg(F.max("fecha_extraccion")).first()[0]


def _day(d: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def _lit_date(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def _lit_ts(d: _dt.date | _dt.datetime) -> Column:
    return ntz_lit(d)


# ----------------------------------------------------------------- calendar


_CALENDARS: dict[tuple, DataFrame] = {}


def calendar_dimension(
    spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` plus the unknown member (built once per application)."""
    key = (spark.sparkContext.applicationId, start, end)
    if key not in _CALENDARS:
        _CALENDARS[key] = _calendar_dimension(spark, start, end)
    return _CALENDARS[key]


def _calendar_dimension(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    n = (end - start).days + 1
    days = spark.range(n).select(F.date_add(_lit_date(start), F.col("id").cast("int")).alias("fecha"))
    cal = days.select(
        date_key("fecha").cast("int").alias("sk_fecha"),
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
        month_name_es("fecha").alias("nombre_mes"),
        weekday_name_es("fecha").alias("dia_semana"),
        F.quarter("fecha").alias("trimestre"),
        month_key("fecha").cast("int").alias("anio_mes"),
        is_weekend("fecha").alias("es_fin_semana"),
        is_month_end("fecha").alias("es_fin_mes"),
    )
    return materialize(_with_unknown(cal, "dim_tiempo", UNKNOWN_DAY))


# ----------------------------------------------------------------- operators


def cleaned_operators(operadores: DataFrame, pais: DataFrame, extract: _dt.date) -> DataFrame:
    """Operator rows of one extract joined to their country, cleaned and defaulted."""
    ops = operadores.where(F.col("fecha_extraccion") == _lit_date(extract))
    # pais is a small, fixed list of countries (its id is unique).
    joined = ops.join(
        F.broadcast(pais.select(F.col("id_pais").alias("__pid"), "nombre_pais", "prefijo_telefonico")),
        F.col("id_pais") == F.col("__pid"),
        "left",
    )
    return joined.select(
        clean("id_operador").alias("nk_id_operador"),
        clean_or("nombre_operador", OPERATOR_DEFAULTS["nombre_operador"]).alias("nombre_operador"),
        clean_or("status", OPERATOR_DEFAULTS["status"]).alias("status"),
        clean_or("id_pais", OPERATOR_DEFAULTS["nk_id_pais"]).alias("nk_id_pais"),
        clean_or("nombre_pais", OPERATOR_DEFAULTS["nombre_pais"]).alias("nombre_pais"),
        strip_only(F.coalesce(F.col("prefijo_telefonico"), F.lit(OPERATOR_DEFAULTS["prefijo_telefonico"]))).alias(
            "prefijo_telefonico"
        ),
        *source_row(ops),
    )


_OPERATOR_ATTRS = ["nombre_operador", "status", "nk_id_pais", "nombre_pais", "prefijo_telefonico"]


def operator_dimension_load(
    sources: Sources, extract: _dt.date | str | None = None, one_row_per_key: bool = False
) -> LoadResult:
    """Full load of dim_operador from one extract (default: the latest); see ``_operator_dimension_load``."""
    return remembered(
        sources, ["operadores", "pais"], ("dim_operador", str(extract), one_row_per_key),
        lambda: _operator_dimension_load(sources, extract, one_row_per_key),
    )


def _operator_dimension_load(
    sources: Sources, extract: _dt.date | str | None = None, one_row_per_key: bool = False
) -> LoadResult:
    """Full load of dim_operador from one extract (default: the latest).

    Repeated source rows are kept; rows breaking column limits are set aside
    and take no key. Keys follow the natural key, then the other columns.
    With ``one_row_per_key`` the source is prepared as for a refresh instead:
    identical cleaned rows count once and carriers whose rows disagree are set
    aside, so that every carrier starts with a single open version.
    """
    operadores, pais = sources.table("operadores"), sources.table("pais")
    extract = _day(extract) if extract else latest_extract(operadores)
    if one_row_per_key:
        rows, quarantine = operator_source_for_refresh(sources, extract)
    else:
        rows = cleaned_operators(operadores, pais, extract)
    rows = rows.withColumns({"fecha_inicio_vigencia": _lit_date(DAWN), "fecha_fin_vigencia": _lit_date(OPEN)})
    split = split_by_constraints(rows, "dim_operador")
    keyed = assign_keys(
        split.passed,
        key="sk_operador",
        order_by=[F.col("nk_id_operador")] + [F.col(c) for c in _OPERATOR_ATTRS],
        bucket=text_prefix_bucket(F.col("nk_id_operador")),
    )
    aside = quarantine if one_row_per_key else split.quarantined
    return LoadResult(materialize(_with_unknown(keyed, "dim_operador", UNKNOWN_OPERATOR)), aside, rows)


def operator_source_for_refresh(sources: Sources, extract: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Cleaned, de-duplicated source rows of one extract, and the rows set aside.

    Rows breaking column limits are set aside; so are all rows of a carrier
    whose cleaned rows still disagree (reason ``CONFLICT``).
    """
    rows = cleaned_operators(sources.table("operadores"), sources.table("pais"), extract)
    split = split_by_constraints(rows, "dim_operador")
    distinct = split.passed.drop(*source_row(rows)).distinct()
    disputed = distinct.groupBy("nk_id_operador").count().where(F.col("count") > 1).select("nk_id_operador")
    good = distinct.join(disputed, "nk_id_operador", "left_anti")
    conflicts = split.passed.join(disputed, "nk_id_operador", "left_semi").withColumn("reason", F.lit("CONFLICT"))
    return good, split.quarantined.unionByName(conflicts, allowMissingColumns=True)


def _next_key(dim: DataFrame, sk: str) -> int:
    top = dim.agg(F.max(sk)).first()[0]
    return max(int(top or 0), 0) + 1


def operator_dimension_refresh_from(
    dim: DataFrame, sources: Sources, extract: _dt.date, run_day: _dt.date
) -> RefreshResult:
    """Type-2 refresh of an operator dimension with one newer extract.

    Tracks ``status`` only: new carriers open a version on ``run_day``; a status
    change closes the open version the day before and opens a new one.
    """
    source, quarantine = operator_source_for_refresh(sources, extract)
    res = scd2_refresh(
        dim,
        source,
        nk="nk_id_operador",
        sk="sk_operador",
        start="fecha_inicio_vigencia",
        end="fecha_fin_vigencia",
        open_value=_lit_date(OPEN),
        valid_from=_lit_date(run_day),
        close_at=F.date_sub(_lit_date(run_day), 1),
        differs=lambda o, n: ~F.col(f"{o}status").eqNullSafe(F.col(f"{n}status")),
        tracked=["status"],
        order_bucket=text_prefix_bucket,
        next_key=_next_key(dim, "sk_operador"),
    )
    return _typed_refresh(res, quarantine, "dim_operador")


def operator_dimension_refresh(
    sources: Sources,
    base_extract: _dt.date | str = "2024-03-01",
    extract: _dt.date | str = "2024-04-01",
    run_day: _dt.date | str | None = None,
) -> RefreshResult:
    """Load the dimension at ``base_extract``, then refresh it with ``extract``."""
    base = operator_dimension_load(sources, _day(base_extract)).table
    extract = _day(extract)
    return operator_dimension_refresh_from(base, sources, extract, _day(run_day) if run_day else extract)


# ----------------------------------------------------------------- tariffs


def cleaned_tariffs(tarifas: DataFrame, extract: _dt.date, keep_validity: bool = True) -> DataFrame:
    """Tariff rows of one extract, cleaned and recoded; cost rounded to 4 places."""
    rows = tarifas.where(F.col("fecha_extraccion") == _lit_date(extract))
    cols = [
        F.col("id_tarifa").alias("nk_id_tarifa"),
        recode(clean("tipo_trafico"), TRAFFIC_NAMES).alias("tipo_trafico"),
        F.round(F.col("costo_unidad"), 4).alias("costo_unidad"),
        clean_or("moneda", "USD").alias("moneda"),
    ]
    if keep_validity:
        cols += [
            F.col("fecha_inicio_vigencia"),
            F.coalesce(F.col("fecha_fin_vigencia"), _lit_date(OPEN)).alias("fecha_fin_vigencia"),
        ]
    return rows.select(*cols, *source_row(rows))


def tariff_dimension_load(sources: Sources, extract: _dt.date | str | None = None) -> LoadResult:
    """Full load of dim_tarifa from one extract (default: the latest), keeping source validity."""
    return remembered(
        sources, ["tarifas"], ("dim_tarifa", str(extract)), lambda: _tariff_dimension_load(sources, extract)
    )


def _tariff_dimension_load(sources: Sources, extract: _dt.date | str | None = None) -> LoadResult:
    tarifas = sources.table("tarifas")
    extract = _day(extract) if extract else latest_extract(tarifas)
    rows = cleaned_tariffs(tarifas, extract)
    split = split_by_constraints(rows, "dim_tarifa")
    keyed = assign_keys(
        split.passed,
        key="sk_tarifa",
        order_by=[F.col("nk_id_tarifa"), F.col("tipo_trafico"), F.col("costo_unidad"), F.col("moneda")],
        bucket=int_range_bucket(F.col("nk_id_tarifa")),
    )
    return LoadResult(materialize(_with_unknown(keyed, "dim_tarifa", UNKNOWN_TARIFF)), split.quarantined, rows)


def tariff_source_for_refresh(sources: Sources, extract: _dt.date, run_day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Cleaned tariffs of one extract, valid from ``run_day`` on, and the rows that break column limits."""
    rows = cleaned_tariffs(sources.table("tarifas"), extract, keep_validity=False).withColumns(
        {"fecha_inicio_vigencia": _lit_date(run_day), "fecha_fin_vigencia": _lit_date(OPEN)}
    )
    split = split_by_constraints(rows, "dim_tarifa")
    return split.passed.dropDuplicates(["nk_id_tarifa"]), split.quarantined


def tariff_dimension_refresh_from(
    dim: DataFrame, sources: Sources, extract: _dt.date, run_day: _dt.date
) -> RefreshResult:
    """Type-2 refresh of a tariff dimension; tracks traffic type and the 4-place cost."""
    source, quarantine = tariff_source_for_refresh(sources, extract, run_day)
    res = scd2_refresh(
        dim,
        source,
        nk="nk_id_tarifa",
        sk="sk_tarifa",
        start="fecha_inicio_vigencia",
        end="fecha_fin_vigencia",
        open_value=_lit_date(OPEN),
        valid_from=_lit_date(run_day),
        close_at=F.date_sub(_lit_date(run_day), 1),
        differs=lambda o, n: ~F.col(f"{o}tipo_trafico").eqNullSafe(F.col(f"{n}tipo_trafico"))
        | ~F.col(f"{o}costo_unidad").eqNullSafe(F.col(f"{n}costo_unidad")),
        tracked=["tipo_trafico", "costo_unidad"],
        order_bucket=int_range_bucket,
        next_key=_next_key(dim, "sk_tarifa"),
    )
    return _typed_refresh(res, quarantine, "dim_tarifa")


def tariff_dimension_refresh(
    sources: Sources,
    base_extract: _dt.date | str = "2024-03-01",
    extract: _dt.date | str = "2024-04-01",
    run_day: _dt.date | str | None = None,
) -> RefreshResult:
    base = tariff_dimension_load(sources, _day(base_extract)).table
    extract = _day(extract)
    return tariff_dimension_refresh_from(base, sources, extract, _day(run_day) if run_day else extract)


# ----------------------------------------------------------------- exchange rates


def rate_dimension_load(sources: Sources, started_before: _dt.date | str | None = None) -> LoadResult:
    """Full load of dim_tasa_cambio from the rate history, bounds cut to midnight.

    With ``started_before`` only rates whose ``fecha_desde`` is earlier are loaded.
    """
    return remembered(
        sources, ["tasa_de_cambio"], ("dim_tasa_cambio", str(started_before)),
        lambda: _rate_dimension_load(sources, started_before),
    )


def _rate_dimension_load(sources: Sources, started_before: _dt.date | str | None = None) -> LoadResult:
    rates = sources.table("tasa_de_cambio")
    if started_before:
        rates = rates.where(F.col("fecha_desde") < _lit_ts(_day(started_before)))
    rows = rates.select(
        F.col("id_tasa").alias("nk_id_tasa"),
        clean_or("moneda_origen", "N/D").alias("moneda_origen"),
        clean_or("moneda_destino", "USD").alias("moneda_destino"),
        F.col("factor_cambio"),
        F.to_date("fecha_desde").cast("timestamp_ntz").alias("fecha_desde"),
        F.coalesce(F.to_date("fecha_hasta").cast("timestamp_ntz"), _lit_ts(OPEN_TS)).alias("fecha_hasta"),
    )
    split = split_by_constraints(rows, "dim_tasa_cambio")
    keyed = assign_keys(
        split.passed,
        key="sk_tasa",
        order_by=[F.col("nk_id_tasa")],
        bucket=int_range_bucket(F.col("nk_id_tasa")),
    )
    return LoadResult(materialize(_with_unknown(keyed, "dim_tasa_cambio", UNKNOWN_RATE)), split.quarantined, rows)


def latest_rate_per_pair(rates: DataFrame) -> DataFrame:
    """Newest row of each raw currency pair (case, spaces and nulls as stored).

    Newest means latest ``fecha_desde`` with a null start counted newest; ties go
    to the highest ``id_tasa``.
    """
    return pick_per_key(
        rates,
        ["moneda_origen", "moneda_destino"],
        [F.col("fecha_desde").isNull(), F.col("fecha_desde"), F.col("id_tasa")],
    ).select("id_tasa", "moneda_origen", "moneda_destino", "factor_cambio", "fecha_desde", "fecha_hasta", *source_row(rates))


def rate_source_for_refresh(sources: Sources, started_before: _dt.date, run_day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """The newest rate of each pair among those that start before ``started_before``, and those that break column limits."""
    rates = sources.table("tasa_de_cambio").where(F.col("fecha_desde") < _lit_ts(started_before))
    newest = latest_rate_per_pair(rates)
    rows = newest.select(
        F.col("id_tasa").alias("nk_id_tasa"),
        clean("moneda_origen").alias("moneda_origen"),
        clean("moneda_destino").alias("moneda_destino"),
        "factor_cambio",
        _lit_ts(run_day).alias("fecha_desde"),
        _lit_ts(OPEN_TS).alias("fecha_hasta"),
        *source_row(newest),
    )
    split = split_by_constraints(rows, "dim_tasa_cambio")
    return split.passed, split.quarantined


def rate_dimension_refresh_from(
    dim: DataFrame, sources: Sources, started_before: _dt.date, run_day: _dt.date
) -> RefreshResult:
    """Type-2 refresh of the rate dimension with the newest rate of each pair.

    Source rates match open rows on the rate id and track the factor.
    """
    source, quarantine = rate_source_for_refresh(sources, started_before, run_day)
    res = scd2_refresh(
        dim,
        source,
        nk="nk_id_tasa",
        sk="sk_tasa",
        start="fecha_desde",
        end="fecha_hasta",
        open_value=_lit_ts(OPEN_TS),
        valid_from=_lit_ts(run_day),
        close_at=_lit_ts(run_day - _dt.timedelta(days=1)),
        differs=lambda o, n: ~F.col(f"{o}factor_cambio").eqNullSafe(F.col(f"{n}factor_cambio")),
        tracked=["factor_cambio"],
        order_bucket=int_range_bucket,
        next_key=_next_key(dim, "sk_tasa"),
    )
    return _typed_refresh(res, quarantine, "dim_tasa_cambio")


def rate_dimension_refresh(
    sources: Sources,
    base_before: _dt.date | str = "2024-03-01",
    started_before: _dt.date | str = "2024-04-01",
    run_day: _dt.date | str | None = None,
) -> RefreshResult:
    base = rate_dimension_load(sources, _day(base_before)).table
    started_before = _day(started_before)
    return rate_dimension_refresh_from(base, sources, started_before, _day(run_day) if run_day else started_before)
