"""Fact loads: the roaming usage fact and the TAP shipment fact.

Full loads number every passing source row and attach keys by plain
natural-key lookup (validity ignored) plus an as-of SDR rate. Incremental
loads append only days after the fact's high-water mark, with the dimension
version valid on the event day and the SDR-to-USD rate whose interval holds
the event time.

Plan shape: one scan per feed, a union, broadcast lookups into the (small)
dimensions, and one shuffle to number the rows. Quarantine depends only on
source columns, so numbering happens before the lookups and its counting
pass reads just the few columns it needs.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.config import EMPTY_MARK
from starload.functions.dates import date_key, ntz_lit
from starload.functions.text import clean, clean_or
from starload.operators.keys import assign_keys, with_day_parts
from starload.operators.lookups import (
    asof_segments,
    closed_interval_segments,
    known_rows,
    lookup_key,
    materialize,
    range_lookup,
    version_lookup,
)
from starload.operators.quality import first_violation
from starload.sources.readers import Sources, source_row
from starload.sources.schemas import USAGE_FEEDS, target_columns


class FactResult(NamedTuple):
    table: DataFrame
    quarantine: DataFrame
    staged: DataFrame | None = None


class Dims(NamedTuple):
    """The dimensions a fact load looks keys up in."""

    operador: DataFrame
    tarifa: DataFrame | None = None
    tasa: DataFrame | None = None


def _ts(d: _dt.date | _dt.datetime | str) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return ntz_lit(d)


# ----------------------------------------------------------------- usage feeds


def usage_feeds(sources: Sources, registered_before: _dt.date | str | None = None) -> DataFrame:
    """The three usage feeds in one shape, repeats kept, raw values.

    Columns: feed, id_registro, id_operador, id_tarifa_aplicada, fecha_hora,
    volumen_kb, duracion_min, cantidad_eventos, monto_sdr, monto_local_usd,
    fecha_registro. Volume and minutes are the feed's own measure with null as
    0 (0 for the other feeds); events count 1 per event-feed row.
    """
    parts = []
    for feed, table, rid, tcol in USAGE_FEEDS:
        df = sources.table(table)
        if registered_before is not None:
            df = df.where(F.col("fecha_registro") < _ts(registered_before))
        zero2 = F.lit(0).cast("decimal(14,2)")
        vol = F.coalesce(F.col("total_volumen_kb"), zero2) if feed == "GPRS" else zero2
        mins = F.coalesce(F.col("duracion_facturada_min").cast("decimal(14,2)"), zero2) if feed == "PORTAL" else zero2
        parts.append(
            df.select(
                F.lit(feed).alias("feed"),
                F.col(rid).alias("id_registro"),
                "id_operador",
                "id_tarifa_aplicada",
                F.col(tcol).alias("fecha_hora"),
                vol.alias("volumen_kb"),
                mins.alias("duracion_min"),
                F.lit(1 if feed == "CAMEL" else 0).alias("cantidad_eventos"),
                "monto_sdr",
                "monto_local_usd",
                "fecha_registro",
                *source_row(df),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_INGEST_LO = _dt.datetime(2020, 1, 1)
_INGEST_HI = _dt.datetime(2031, 1, 1)


def usage_feed_ingest(sources: Sources) -> FactResult:
    """Conformed staging set of the three feeds, and the rows that cannot load.

    A row fails (first reason wins) with ``BAD_TIME`` for a null event time or
    one outside 2020-2030, ``NO_OPERATOR`` for an operator id that is null or
    empty after cleaning, ``OUT_OF_RANGE`` for amounts, volume or minutes that
    do not fit the warehouse decimals.
    """
    feeds = usage_feeds(sources).withColumn("id_operador", clean("id_operador"))
    t = F.col("fecha_hora")
    amounts_ok = (
        F.coalesce(F.col("monto_sdr").try_cast("decimal(10,4)").isNotNull() | F.col("monto_sdr").isNull(), F.lit(True))
        & (F.col("monto_local_usd").try_cast("decimal(10,4)").isNotNull() | F.col("monto_local_usd").isNull())
        & F.col("volumen_kb").try_cast("decimal(12,2)").isNotNull()
        & F.col("duracion_min").try_cast("decimal(8,2)").isNotNull()
    )
    reason = (
        F.when(t.isNull() | (t < _ts(_INGEST_LO)) | (t >= _ts(_INGEST_HI)), F.lit("BAD_TIME"))
        .when(F.col("id_operador").isNull() | (F.col("id_operador") == ""), F.lit("NO_OPERATOR"))
        .when(~amounts_ok, F.lit("OUT_OF_RANGE"))
    )
    staged = feeds.withColumn("reason", reason)
    passed = staged.where(F.col("reason").isNull()).select(
        "feed",
        "id_registro",
        "id_operador",
        F.col("id_tarifa_aplicada").alias("id_tarifa"),
        "fecha_hora",
        F.col("volumen_kb").cast("decimal(12,2)").alias("volumen_kb"),
        F.col("duracion_min").cast("decimal(8,2)").alias("duracion_min"),
        F.col("cantidad_eventos").cast("int").alias("cantidad_eventos"),
        F.col("monto_sdr").cast("decimal(10,4)").alias("monto_sdr"),
        F.col("monto_local_usd").cast("decimal(10,4)").alias("monto_local_usd"),
        "fecha_registro",
    )
    return FactResult(passed, staged.where(F.col("reason").isNotNull()))


def _usage_measures(feeds: DataFrame) -> DataFrame:
    """Fact measures and date key of feed rows, before any lookup."""
    zero4 = F.lit(0).cast("decimal(14,4)")
    return feeds.withColumns(
        {
            "sk_fecha": date_key("fecha_hora", -1).cast("int"),
            "monto_sdr": F.coalesce(F.col("monto_sdr"), zero4),
            "monto_local_usd": F.coalesce(F.col("monto_local_usd"), zero4),
        }
    )


def number_facts(df: DataFrame, start: int, order: list[str], day: str) -> DataFrame:
    """Number facts day by day; a day is cut into as many parts as its counted rows need."""
    return assign_keys(
        with_day_parts(df, day),
        key="id_hecho",
        order_by=[F.col(c) for c in order],
        bucket=F.struct(day, F.pmod(F.xxhash64(*order), "__parts").alias("part")),
        start=start,
        key_type="long",
    ).drop("__parts")


_USAGE_ORDER = ["feed", "id_registro", "fecha_registro"]


def sdr_rate_asof_segments(tasa: DataFrame) -> DataFrame:
    """As-of segments of the SDR rates (any destination) by start day."""
    return asof_segments(tasa.where(F.col("moneda_origen") == "SDR"), "fecha_desde", "sk_tasa")


def sdr_usd_interval_segments(tasa: DataFrame, merge: bool = True) -> DataFrame:
    """Disjoint segments of the SDR-to-USD rates, highest key winning overlaps."""
    rows = tasa.where((F.col("moneda_origen") == "SDR") & (F.col("moneda_destino") == "USD") & (F.col("sk_tasa") != -1))
    return closed_interval_segments(
        rows, "fecha_desde", "fecha_hasta", "sk_tasa", unit="micro", merge=merge, bound=known_rows(tasa)
    )


def _rate_bound(tasa: DataFrame) -> int | None:
    n = known_rows(tasa)
    return None if n is None else 2 * n + 1


def usage_fact_rows(
    sources: Sources, dims: Dims, registered_before=None, with_ids: bool = True, keep_all: bool = False
) -> FactResult:
    """Full-load usage facts: one per feed row, keys by plain lookup and as-of rate.

    Returns facts cast to the warehouse types and the rows set aside (values
    that overflow the warehouse decimals, days outside the calendar). With
    ``keep_all`` every row is keyed and returned uncast, before quarantine.
    """
    staged = _usage_measures(usage_feeds(sources, registered_before))
    staged = staged.withColumn("reason", first_violation("fact_roaming", ["sk_fecha", "volumen_kb", "duracion_min", "monto_sdr", "monto_local_usd"], skip=["NOT_NULL"], real_days=True))
    passed = staged.drop("reason") if keep_all else staged.where(F.col("reason").isNull()).drop("reason")
    if with_ids and not keep_all:
        passed = number_facts(passed, 1, _USAGE_ORDER, "sk_fecha")
    keyed = lookup_key(passed, clean("id_operador"), dims.operador, "nk_id_operador", "sk_operador")
    keyed = lookup_key(keyed, F.coalesce(F.col("id_tarifa_aplicada"), F.lit(-1)), dims.tarifa, "nk_id_tarifa", "sk_tarifa")
    keyed = range_lookup(
        keyed, F.col("fecha_hora"), sdr_rate_asof_segments(dims.tasa), ["sk_tasa"], segments_bound=_rate_bound(dims.tasa)
    )
    keyed = keyed.withColumn("sk_tasa", F.coalesce(F.col("sk_tasa"), F.lit(-1)).cast("int"))
    if keep_all:
        cols = [c for c in target_columns("fact_roaming") if c != "id_hecho"]
        return FactResult(keyed.select(*cols), staged.where(F.col("reason").isNotNull()), keyed.select(*cols))
    cols = [c for c in target_columns("fact_roaming") if with_ids or c != "id_hecho"]
    fact = keyed.select(*[_cast_fact(c, "fact_roaming") for c in cols])
    return FactResult(fact, staged.where(F.col("reason").isNotNull()))


def _cast_fact(c: str, table: str) -> Column:
    from starload.sources.schemas import TARGETS

    dtype = next(x.dtype for x in TARGETS[table] if x.name == c)
    return F.col(c).cast(dtype).alias(c)


def high_water_mark(fact: DataFrame | None, date_key_col: str) -> int:
    """Largest date key loaded, or 19000101 for an empty or missing table."""
    if fact is None:
        return EMPTY_MARK
    v = fact.agg(F.max(date_key_col)).first()[0]
    return EMPTY_MARK if v is None else int(v)


def high_water_mark_df(fact: DataFrame, date_key_col: str, table_name: str) -> DataFrame:
    """The mark as a one-row DataFrame (no action)."""
    return fact.agg(
        F.coalesce(F.max(date_key_col), F.lit(EMPTY_MARK)).cast("int").alias("high_water_mark")
    ).select(F.lit(table_name).alias("table_name"), "high_water_mark")


def day_after_mark(mark: int) -> _dt.datetime:
    if mark < 19000101:
        return _dt.datetime(1, 1, 1)
    d = _dt.datetime.strptime(str(mark), "%Y%m%d") + _dt.timedelta(days=1)
    return d


def max_id(fact: DataFrame | None) -> int:
    if fact is None:
        return 0
    v = fact.agg(F.max("id_hecho")).first()[0]
    return int(v or 0)


def load_progress(fact: DataFrame | None, date_key_col: str) -> tuple[int, int]:
    """High-water mark and largest fact id, in one pass over the fact."""
    if fact is None:
        return EMPTY_MARK, 0
    mark, top = fact.agg(F.max(date_key_col), F.max("id_hecho")).first()
    return (EMPTY_MARK if mark is None else int(mark)), int(top or 0)


# Violations that set a usage row aside; missing values have defaults.
_USAGE_CHECKED = ["sk_fecha", "volumen_kb", "duracion_min", "monto_sdr", "monto_local_usd"]

# What tells where a usage fact comes from: its feed, record id and carrier code as delivered.
USAGE_ORIGIN = ["feed", "id_registro", "id_operador"]


def new_usage_facts(feeds: DataFrame, dims: Dims, first_id: int, with_origin: bool = False) -> FactResult:
    """Facts of these feed rows with ids from ``first_id`` on, and the rows that cannot load.

    Keys use the raw operator id and the dimension version valid on the event
    day; the rate is the SDR-to-USD row whose closed interval holds the event
    time. ``with_origin`` adds the columns of USAGE_ORIGIN. The checked rows
    are stored first: numbering counts them twice, and each count would search
    all feeds for the few rows that are new.
    """
    staged = _usage_measures(feeds)
    staged = materialize(staged.withColumn("reason", first_violation("fact_roaming", _USAGE_CHECKED, skip=["NOT_NULL"], real_days=True)))
    passed = number_facts(staged.where(F.col("reason").isNull()).drop("reason"), first_id, _USAGE_ORDER, "sk_fecha")
    day = F.to_date("fecha_hora")
    keyed = version_lookup(passed, F.col("id_operador"), day, dims.operador, "nk_id_operador", "sk_operador",
                           "fecha_inicio_vigencia", "fecha_fin_vigencia")
    keyed = version_lookup(keyed, F.coalesce(F.col("id_tarifa_aplicada"), F.lit(-1)), day, dims.tarifa, "nk_id_tarifa",
                           "sk_tarifa", "fecha_inicio_vigencia", "fecha_fin_vigencia")
    keyed = range_lookup(
        keyed, F.col("fecha_hora"), sdr_usd_interval_segments(dims.tasa), ["sk_tasa"], segments_bound=_rate_bound(dims.tasa)
    )
    keyed = keyed.withColumn("sk_tasa", F.coalesce(F.col("sk_tasa"), F.lit(-1)).cast("int"))
    columns = [_cast_fact(c, "fact_roaming") for c in target_columns("fact_roaming")]
    facts = keyed.select(*columns, *(USAGE_ORIGIN if with_origin else []))
    return FactResult(facts, staged.where(F.col("reason").isNotNull()))


def usage_fact_increment(
    sources: Sources,
    fact: DataFrame | None,
    dims: Dims,
    registered_before,
    progress: tuple[int, int] | None = None,
    with_origin: bool = False,
) -> tuple[FactResult, int]:
    """New usage facts for days after the fact's high-water mark.

    Rows whose event day is at or before the mark are never loaded, however
    late they arrive; rows with a null time are never loaded. Keys and rate are
    those of :func:`new_usage_facts`. Ids continue above the fact's largest id.
    Returns the facts and the mark used. ``progress`` is the fact's (mark,
    largest id) when already known.
    """
    mark, top = progress or load_progress(fact, "sk_fecha")
    feeds = usage_feeds(sources, registered_before).where(F.col("fecha_hora") >= ntz_lit(day_after_mark(mark)))
    return new_usage_facts(feeds, dims, top + 1, with_origin), mark


# ----------------------------------------------------------------- shipments


def shipment_log(sources: Sources, registered_before=None) -> DataFrame:
    log = sources.table("byte_envio_tap_log")
    if registered_before is not None:
        log = log.where(F.col("fecha_registro") < _ts(registered_before))
    return log


_SHIP_ORDER = ["id_log", "fecha_registro", "nombre_archivo"]
_SHIP_CHECKED = ["sk_fecha_creacion", "sk_fecha_envio", "estado_envio", "monto_total_sdr"]


def shipment_fact_rows(
    sources: Sources, dims: Dims, registered_before=None, with_ids: bool = True, keep_all: bool = False
) -> FactResult:
    """Full-load shipment facts: one per log row, cleaned status, plain operator lookup.

    With ``keep_all`` every row is keyed and returned uncast, before quarantine.
    """
    log = shipment_log(sources, registered_before)
    staged = log.select(
        *_SHIP_ORDER,
        "id_operador",
        date_key("fecha_creacion", -1).cast("int").alias("sk_fecha_creacion"),
        date_key("fecha_envio_ftp", -1).cast("int").alias("sk_fecha_envio"),
        clean_or("estado_envio", "DESCONOCIDO").alias("estado_envio"),
        F.coalesce("cantidad_cdrs_incluidos", F.lit(0)).alias("cantidad_cdrs_incluidos"),
        F.coalesce("monto_total_sdr", F.lit(0).cast("decimal(14,4)")).alias("monto_total_sdr"),
        F.coalesce("intento_transmision", F.lit(0)).alias("intento_transmision"),
        F.lit(1).alias("cantidad_envios"),
    )
    staged = staged.withColumn("reason", first_violation("fact_envio_tap", _SHIP_CHECKED, skip=["NOT_NULL"], real_days=True))
    passed = staged.drop("reason") if keep_all else staged.where(F.col("reason").isNull()).drop("reason")
    if with_ids and not keep_all:
        passed = number_facts(passed, 1, _SHIP_ORDER, "sk_fecha_creacion")
    keyed = lookup_key(passed, clean("id_operador"), dims.operador, "nk_id_operador", "sk_operador")
    if keep_all:
        cols = [c for c in target_columns("fact_envio_tap") if c != "id_hecho"]
        return FactResult(keyed.select(*cols), staged.where(F.col("reason").isNotNull()), keyed.select(*cols))
    cols = [c for c in target_columns("fact_envio_tap") if with_ids or c != "id_hecho"]
    return FactResult(keyed.select(*[_cast_fact(c, "fact_envio_tap") for c in cols]), staged.where(F.col("reason").isNotNull()))


def shipment_fact_increment(
    sources: Sources, fact: DataFrame | None, dims: Dims, registered_before, progress: tuple[int, int] | None = None
) -> tuple[FactResult, int]:
    """New shipment facts for creation days after the fact's high-water mark.

    Raw operator id and raw status (null as DESCONOCIDO); null attempts count 1;
    the operator version is the one valid on the creation day. ``progress`` is
    the fact's (mark, largest id) when already known.
    """
    mark, top = progress or load_progress(fact, "sk_fecha_creacion")
    first_id = top + 1
    log = shipment_log(sources, registered_before).where(
        F.col("fecha_creacion") >= ntz_lit(day_after_mark(mark))
    )
    staged = log.select(
        *_SHIP_ORDER,
        "id_operador",
        "fecha_creacion",
        date_key("fecha_creacion", -1).cast("int").alias("sk_fecha_creacion"),
        date_key("fecha_envio_ftp", -1).cast("int").alias("sk_fecha_envio"),
        F.coalesce("estado_envio", F.lit("DESCONOCIDO")).alias("estado_envio"),
        F.coalesce("cantidad_cdrs_incluidos", F.lit(0)).alias("cantidad_cdrs_incluidos"),
        F.coalesce("monto_total_sdr", F.lit(0).cast("decimal(14,4)")).alias("monto_total_sdr"),
        F.coalesce("intento_transmision", F.lit(1)).alias("intento_transmision"),
        F.lit(1).alias("cantidad_envios"),
    )
    staged = staged.withColumn("reason", first_violation("fact_envio_tap", _SHIP_CHECKED, skip=["NOT_NULL"], real_days=True))
    passed = number_facts(staged.where(F.col("reason").isNull()).drop("reason"), first_id, _SHIP_ORDER, "sk_fecha_creacion")
    keyed = version_lookup(passed, F.col("id_operador"), F.to_date("fecha_creacion"), dims.operador, "nk_id_operador",
                           "sk_operador", "fecha_inicio_vigencia", "fecha_fin_vigencia")
    out = keyed.select(*[_cast_fact(c, "fact_envio_tap") for c in target_columns("fact_envio_tap")])
    return FactResult(out, staged.where(F.col("reason").isNotNull())), mark
