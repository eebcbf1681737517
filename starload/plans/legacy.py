"""The earlier warehouse design, kept for users still on it.

It has no history: the operator and tariff dimensions are plain snapshots,
shipments carry a status dimension instead of a status column, and usage is
keyed by service instead of exchange rate. Lookups and numbering reuse the
same operators as the current design.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.config import DAWN, OPEN
from starload.functions.dates import date_key, ntz_lit
from starload.functions.text import clean, clean_or, recode
from starload.operators.keys import assign_keys, int_range_bucket, text_prefix_bucket
from starload.operators.lookups import lookup_key, materialize, sized_broadcast
from starload.plans.dimensions import latest_extract
from starload.plans.facts import FactResult, number_facts, usage_feeds
from starload.plans.warehouse import named_step, quarantine
from starload.sources.readers import Sources
from starload.sources.sinks import publish, read_parts, write_part

# Long Spanish labels of the earlier tariff dimension.
V1_TRAFFIC_LABELS = {"GPRS": "Datos Móviles", "PORTAL": "Llamadas de Voz", "CAMEL": "Servicios Inteligentes"}
V1_CURRENCY_LABELS = {"EUR": "Euros", "SDR": "Derechos Especiales de Giro"}

# Shipment status labels of the earlier status dimension.
V1_STATUS_LABELS = {
    "PEN": "PENDIENTE DE ENVÍO",
    "ENV": "ENVIADO EXITOSAMENTE",
    "ERR": "ERROR DE TRANSMISIÓN",
    "RECH": "RECHAZADO POR SYNIVERSE",
}
V1_NO_STATUS = "SIN ESTADO"

# The three services of the earlier usage fact, key order.
V1_SERVICES = [(1, "GPRS - Datos Móviles"), (2, "PORTAL - Voz"), (3, "CAMEL - Eventos")]
_FEED_SERVICE = {"GPRS": 1, "PORTAL": 2, "CAMEL": 3}


def v1_operator_dimension(sources: Sources, extract: _dt.date | None = None) -> FactResult:
    """Operator snapshot: light cleaning, Spanish defaults, one row per distinct output row.

    Rows without a country id are set aside (reason ``NOT_NULL``).
    """
    ops, pais = sources.table("operadores"), sources.table("pais")
    extract = extract or latest_extract(ops)
    rows = ops.where(F.col("fecha_extraccion") == F.lit(extract).cast("date")).join(
        F.broadcast(pais.select(F.col("id_pais").alias("__pid"), "nombre_pais", "prefijo_telefonico")),
        F.col("id_pais") == F.col("__pid"),
        "left",
    )
    staged = rows.withColumn("reason", F.when(F.col("id_pais").isNull(), F.lit("NOT_NULL")))
    out = staged.where(F.col("reason").isNull()).select(
        clean("id_operador").alias("nk_id_operador"),
        F.coalesce("nombre_operador", F.lit("Desconocido")).alias("nombre_operador"),
        clean_or("status", "INACTIVO").alias("status"),
        clean("id_pais").alias("nk_id_pais"),
        F.coalesce("nombre_pais", F.lit("Desconocido")).alias("nombre_pais"),
        F.coalesce("prefijo_telefonico", F.lit("N/A")).alias("prefijo_telefonico"),
    ).distinct()
    attrs = ["nombre_operador", "status", "nk_id_pais", "nombre_pais", "prefijo_telefonico"]
    keyed = assign_keys(
        out, "sk_operador", [F.col("nk_id_operador")] + [F.col(c) for c in attrs], text_prefix_bucket(F.col("nk_id_operador"))
    )
    return FactResult(materialize(keyed.select("sk_operador", "nk_id_operador", *attrs)), staged.where(F.col("reason").isNotNull()))


def v1_tariff_dimension(sources: Sources, extract: _dt.date | None = None) -> DataFrame:
    """Tariff snapshot with long Spanish labels; nothing is set aside."""
    tarifas = sources.table("tarifas")
    extract = extract or latest_extract(tarifas)
    rows = tarifas.where(F.col("fecha_extraccion") == F.lit(extract).cast("date")).select(
        F.col("id_tarifa").alias("nk_id_tarifa"),
        recode(clean_or("tipo_trafico", "N/A"), V1_TRAFFIC_LABELS).alias("tipo_trafico"),
        F.coalesce(F.round("costo_unidad", 4), F.lit(0)).cast("decimal(10,4)").alias("costo_unidad"),
        recode(clean_or("moneda", "N/A"), V1_CURRENCY_LABELS).alias("moneda"),
        F.coalesce("fecha_inicio_vigencia", F.lit(DAWN).cast("date")).alias("fecha_inicio_vigencia"),
        F.coalesce("fecha_fin_vigencia", F.lit(OPEN).cast("date")).alias("fecha_fin_vigencia"),
    )
    keyed = assign_keys(rows, "sk_tarifa", [F.col("nk_id_tarifa")], int_range_bucket(F.col("nk_id_tarifa")))
    return materialize(
        keyed.select("sk_tarifa", "nk_id_tarifa", "tipo_trafico", "costo_unidad", "moneda",
                     "fecha_inicio_vigencia", "fecha_fin_vigencia")
    )


def v1_status_label(status) -> F.Column:
    return recode(clean_or(status, V1_NO_STATUS), V1_STATUS_LABELS)


def v1_status_dimension(sources: Sources) -> DataFrame:
    """Distinct cleaned and recoded shipment statuses; an empty log gives SIN ESTADO alone."""
    spark = sources.spark
    labels = sources.table("byte_envio_tap_log").select(v1_status_label("estado_envio").alias("estado_envio")).distinct()
    fallback = spark.createDataFrame([(V1_NO_STATUS,)], "estado_envio string")
    any_label = labels.select(F.lit(1).alias("__k")).limit(1)
    labels = labels.unionByName(fallback.withColumn("__k", F.lit(1)).join(any_label, "__k", "left_anti").drop("__k"))
    keyed = assign_keys(labels, "sk_estado_envio", [F.col("estado_envio")], text_prefix_bucket(F.col("estado_envio"), 1))
    return materialize(keyed.select("sk_estado_envio", "estado_envio"))


def v1_service_dimension(spark: SparkSession) -> DataFrame:
    """The three fixed services of the earlier usage fact."""
    return spark.createDataFrame(V1_SERVICES, "sk_servicio int, tipo_servicio string")


def v1_usage_fact(sources: Sources) -> FactResult:
    """Earlier-design usage fact keyed by date, operator, tariff and service.

    A null event time gives 19000101 whatever the calendar holds; rows whose
    amounts overflow the column types are set aside.
    """
    op = v1_operator_dimension(sources).table
    ta = v1_tariff_dimension(sources)
    feeds = usage_feeds(sources)
    zero4 = F.lit(0).cast("decimal(14,4)")
    staged = feeds.withColumns(
        {
            "sk_fecha": date_key("fecha_hora", 19000101).cast("int"),
            "monto_sdr": F.coalesce("monto_sdr", zero4),
            "monto_local_usd": F.coalesce("monto_local_usd", zero4),
            "sk_servicio": recode(F.col("feed"), {k: str(v) for k, v in _FEED_SERVICE.items()}).cast("int"),
        }
    )
    overflow = (
        F.col("volumen_kb").try_cast("decimal(12,2)").isNull()
        | F.col("duracion_min").try_cast("decimal(8,2)").isNull()
        | F.col("monto_sdr").try_cast("decimal(10,4)").isNull()
        | F.col("monto_local_usd").try_cast("decimal(10,4)").isNull()
    )
    staged = staged.withColumn("reason", F.when(overflow, F.lit("OUT_OF_RANGE")))
    passed = number_facts(staged.where(F.col("reason").isNull()).drop("reason"), 1, ["feed", "id_registro", "fecha_registro"], "sk_fecha")
    keyed = lookup_key(passed, clean("id_operador"), op, "nk_id_operador", "sk_operador")
    keyed = lookup_key(keyed, F.col("id_tarifa_aplicada"), ta, "nk_id_tarifa", "sk_tarifa")
    out = keyed.select(
        "id_hecho", "sk_fecha", "sk_operador", "sk_tarifa", "sk_servicio",
        F.col("volumen_kb").cast("decimal(12,2)").alias("volumen_kb"),
        F.col("duracion_min").cast("decimal(8,2)").alias("duracion_min"),
        F.col("monto_sdr").cast("decimal(10,4)").alias("monto_sdr"),
        F.col("monto_local_usd").cast("decimal(10,4)").alias("monto_local_usd"),
        F.col("cantidad_eventos").cast("int").alias("cantidad_eventos"),
    )
    return FactResult(out, staged.where(F.col("reason").isNotNull()))


def v1_shipment_fact(sources: Sources, run_time: _dt.datetime = _dt.datetime(2024, 7, 1)) -> DataFrame:
    """Earlier-design shipment fact: one date per log row (sent, else created, else ``run_time``)."""
    op = v1_operator_dimension(sources).table
    status = v1_status_dimension(sources)
    log = sources.table("byte_envio_tap_log")
    t = F.coalesce("fecha_envio_ftp", "fecha_creacion", ntz_lit(run_time))
    staged = log.select(
        "id_log", "fecha_registro", "nombre_archivo", "id_operador",
        date_key(t, None).cast("int").alias("sk_fecha"),
        v1_status_label("estado_envio").alias("__label"),
        F.coalesce("cantidad_cdrs_incluidos", F.lit(0)).alias("cantidad_cdrs_incluidos"),
        F.coalesce("monto_total_sdr", F.lit(0).cast("decimal(14,4)")).cast("decimal(12,4)").alias("monto_total_sdr"),
        F.coalesce("intento_transmision", F.lit(1)).alias("intento_transmision"),
        F.lit(1).alias("cantidad_envios"),
    )
    numbered = number_facts(staged, 1, ["id_log", "fecha_registro", "nombre_archivo"], "sk_fecha")
    keyed = lookup_key(numbered, clean("id_operador"), op, "nk_id_operador", "sk_operador")
    st = sized_broadcast(status.select(F.col("estado_envio").alias("__slabel"), F.col("sk_estado_envio").alias("__sk")))
    keyed = keyed.join(st, F.col("__label") == F.col("__slabel"), "left").withColumn(
        "sk_estado_envio", F.coalesce(F.col("__sk"), F.lit(-1)).cast("int")
    )
    return keyed.select(
        "id_hecho", "sk_fecha", "sk_operador", "sk_estado_envio", "cantidad_cdrs_incluidos", "monto_total_sdr",
        "intento_transmision", "cantidad_envios",
    )



def load_tables(sources: Sources, warehouse: str) -> DataFrame:
    """Build every table of the earlier design and replace them together; returns rows loaded and quarantined.

    Rows set aside are written with their reason. A failure names its step
    and leaves all earlier tables as they were.
    """
    jobs = {
        "dim_operador": lambda: v1_operator_dimension(sources),
        "dim_tarifa": lambda: v1_tariff_dimension(sources),
        "dim_servicio": lambda: v1_service_dimension(sources.spark),
        "dim_estado_envio": lambda: v1_status_dimension(sources),
        "fact_roaming": lambda: v1_usage_fact(sources),
        "fact_envio_tap": lambda: v1_shipment_fact(sources),
    }
    parts: dict[str, list[str]] = {}
    counts: list[tuple[str, int, int]] = []

    def store(table: str, rows: DataFrame) -> int:
        parts[table] = [write_part(rows, warehouse, table)]
        return read_parts(sources.spark, warehouse, parts[table]).count()

    def load(name: str) -> None:
        result = jobs[name]()
        if isinstance(result, FactResult):
            counts.append((name, store(name, result.table), store(quarantine(name), result.quarantine)))
        else:
            counts.append((name, store(name, result), 0))

    for name in jobs:
        named_step(name, lambda: load(name))
    publish(warehouse, parts)
    return sources.spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_quarantined bigint")
