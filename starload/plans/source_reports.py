"""Reports read straight from the source feeds and master extracts.

They profile what arrives before any load: duplicates, unknown codes,
lateness, traffic shape and heavy hitters. Each is a grouped aggregation
with map-side partial aggregation, so hot carriers are reduced inside every
task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import ntz_lit, wall_micros
from starload.functions.text import clean
from starload.operators.dedup import first_registered, pick_per_key, row_digest
from starload.operators.lookups import sized_broadcast
from starload.plans.dimensions import latest_extract
from starload.plans.facts import usage_feeds
from starload.sources.readers import Sources
from starload.sources.schemas import USAGE_FEEDS

_SPAN = (_dt.datetime(2024, 1, 1), _dt.datetime(2024, 7, 1))


def deduplicated_usage(sources: Sources, parts: int | None = None) -> DataFrame:
    """One row per (feed, record id): the first-registered row, with its number of copies.

    ``parts`` sets into how many partitions records are dealt.
    """
    feeds = usage_feeds(sources).select(
        "feed", "id_registro", "id_operador", "id_tarifa_aplicada", "fecha_hora", "monto_sdr", "monto_local_usd",
        "fecha_registro",
    )
    return first_registered(feeds, count_as="n_copies", parts=parts)


def _in_span(df: DataFrame, t: str = "fecha_hora") -> DataFrame:
    return df.where(
        (F.col(t) >= ntz_lit(_SPAN[0])) & (F.col(t) < ntz_lit(_SPAN[1]))
    )


def hourly_usage_profile(sources: Sources) -> DataFrame:
    """Traffic by hour of day for each feed, over distinct records of the event span."""
    recs = _in_span(deduplicated_usage(sources))
    return recs.groupBy("feed", F.hour("fecha_hora").alias("hora")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("monto_sdr").cast("decimal(24,4)").alias("monto_sdr"),
        (F.sum("monto_sdr").cast("double") / F.count("monto_sdr")).alias("avg_monto_sdr"),
    )


def arrival_lag_profile(sources: Sources) -> DataFrame:
    """How late records land after the event, per feed and event day."""
    recs = _in_span(deduplicated_usage(sources))
    lag = wall_micros("fecha_registro") - wall_micros("fecha_hora")
    hour, day = 3_600_000_000, 86_400_000_000
    return (
        recs.withColumn("__lag", lag)
        .groupBy("feed", F.to_date("fecha_hora").alias("fecha"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("__lag") < hour).alias("lag_under_1h"),
            F.count_if((F.col("__lag") >= hour) & (F.col("__lag") < day)).alias("lag_1h_to_1d"),
            F.count_if((F.col("__lag") >= day) & (F.col("__lag") < 15 * day)).alias("lag_1d_to_15d"),
            F.count_if(F.col("__lag") >= 15 * day).alias("lag_over_15d"),
        )
    )


def _record_tables(sources: Sources) -> list[tuple[str, DataFrame, str, str]]:
    """(table, rows, record id column, event time column) of the feeds and the log."""
    out = [(table, sources.table(table), rid, t) for _, table, rid, t in USAGE_FEEDS]
    out.append(("byte_envio_tap_log", sources.table("byte_envio_tap_log"), "id_log", "fecha_creacion"))
    return out


def duplicate_source_records(sources: Sources) -> DataFrame:
    """Record ids held by more than one row, exact copies told apart from re-deliveries."""
    parts = []
    for table, df, rid, _ in _record_tables(sources):
        # Join copies first, then count per id.
        rows = df.select(F.col(rid).alias("record_id"), "fecha_registro", row_digest(df).alias("__digest"))
        whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_id = whole.groupBy("record_id").agg(
            F.sum("__n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min("fecha_registro").alias("first_registro"),
            F.max("fecha_registro").alias("last_registro"),
        )
        parts.append(per_id.where(F.col("n_rows") > 1).select(F.lit(table).alias("source_table"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source_table", "record_id", F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
        "first_registro", "last_registro",
    )


def unknown_operator_codes(sources: Sources, extract: _dt.date | None = None) -> DataFrame:
    """Carrier codes in the feeds and the log that the latest operator extract does not know."""
    ops = sources.table("operadores")
    extract = extract or latest_extract(ops)
    known = sized_broadcast(
        ops.where(F.col("fecha_extraccion") == F.lit(extract).cast("date"))
        .select(clean("id_operador").alias("__known"))
        .distinct()
    )
    parts = []
    for table, df, _, t in _record_tables(sources):
        codes = df.select(clean("id_operador").alias("code"), F.col(t).alias("__t"))
        unknown = codes.join(known, F.col("code") == F.col("__known"), "left_anti")
        parts.append(
            unknown.groupBy("code").agg(
                F.count(F.lit(1)).alias("n_rows"), F.min("__t").alias("first_seen"), F.max("__t").alias("last_seen")
            ).select(F.lit(table).alias("source_table"), "code", "n_rows", "first_seen", "last_seen")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_key_check(sources: Sources) -> DataFrame:
    """Natural keys that collide after cleaning within one master extract."""

    def cleaned_all(df: DataFrame) -> DataFrame:
        return df.select(*[clean(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

    specs = [
        ("pais", cleaned_all(sources.table("pais")), F.lit(None).cast("date"), F.col("id_pais")),
        ("operadores", cleaned_all(sources.table("operadores")), F.col("fecha_extraccion"), F.col("id_operador")),
        ("tarifas", cleaned_all(sources.table("tarifas")), F.col("fecha_extraccion"), F.col("id_tarifa").cast("string")),
        ("tasa_de_cambio", cleaned_all(sources.table("tasa_de_cambio")), F.lit(None).cast("date"), F.col("id_tasa").cast("string")),
    ]
    parts = []
    for table, df, extract, key in specs:
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = variants.groupBy(extract.alias("fecha_extraccion"), key.alias("natural_key")).agg(
            F.sum("__n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
        )
        parts.append(per_key.where(F.col("n_rows") > 1).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_tariffs(sources: Sources) -> DataFrame:
    """Distinct tariffs per carrier code.

    The count is exact: each task reduces its rows to one per code and tariff,
    so there is little left to estimate.
    """
    feeds = usage_feeds(sources).select(clean("id_operador").alias("code"), "id_tarifa_aplicada")
    return feeds.distinct().groupBy("code").agg(F.count("id_tarifa_aplicada").cast("double").alias("est_distinct_tariffs"))


def approx_top_operators(sources: Sources, min_share: float = 0.01) -> DataFrame:
    """Carriers holding at least ``min_share`` of a feed's rows, with their share.

    Counts per (feed, code) are exact: partial aggregation leaves one row per
    code and task, so the heavy-hitter set comes out of a small table.
    """
    feeds = usage_feeds(sources).select("feed", clean("id_operador").alias("code"))
    counts = feeds.groupBy("feed", "code").agg(F.count(F.lit(1)).alias("__n"))
    total = F.sum("__n").over(Window.partitionBy("feed"))
    shares = counts.withColumn("est_share", F.col("__n") / total)
    return shares.where(F.col("code").isNotNull() & (F.col("est_share") >= min_share)).select("feed", "code", "est_share")


def approx_volume_quantiles(sources: Sources, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of data-session volume per carrier code."""
    sessions = deduplicated_usage_with_volume(sources)
    q = F.percentile_approx(F.col("volumen_kb").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("code").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("__q")).select(
        "code", "n_sessions", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def deduplicated_usage_with_volume(sources: Sources) -> DataFrame:
    """Distinct data sessions (first-registered row) with a non-null volume."""
    g = sources.table("byte_gprs_sv").select(
        F.col("id_sesion"), "id_operador", "total_volumen_kb", "fecha_registro"
    )
    first = pick_per_key(g, ["id_sesion"], [F.col("fecha_registro")], highest=False)
    return first.where(F.col("total_volumen_kb").isNotNull()).select(
        clean("id_operador").alias("code"), F.col("total_volumen_kb").alias("volumen_kb")
    )
