"""Declared schemas of the source tables and column limits of the warehouse.

Sources are read with these schemas instead of inferring them, so a file
whose types drift fails at read time instead of loading wrong values.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "pais": _schema(("id_pais", S), ("nombre_pais", S), ("prefijo_telefonico", S)),
    "operadores": _schema(
        ("id_operador", S), ("nombre_operador", S), ("status", S), ("id_pais", S), ("fecha_extraccion", D)
    ),
    "tarifas": _schema(
        ("id_tarifa", I), ("tipo_trafico", S), ("costo_unidad", _dec(12, 6)), ("moneda", S),
        ("fecha_inicio_vigencia", D), ("fecha_fin_vigencia", D), ("fecha_extraccion", D),
    ),
    "tasa_de_cambio": _schema(
        ("id_tasa", I), ("moneda_origen", S), ("moneda_destino", S), ("factor_cambio", _dec(12, 6)),
        ("fecha_desde", TS), ("fecha_hasta", TS),
    ),
    "byte_gprs_sv": _schema(
        ("id_sesion", L), ("id_operador", S), ("id_tarifa_aplicada", I), ("fecha_hora_conexion", TS),
        ("total_volumen_kb", _dec(14, 2)), ("monto_sdr", _dec(14, 4)), ("monto_local_usd", _dec(14, 4)),
        ("apn", S), ("fecha_registro", TS),
    ),
    "byte_portal_sv": _schema(
        ("id_llamada", L), ("id_operador", S), ("id_tarifa_aplicada", I), ("fecha_hora_llamada", TS),
        ("duracion_facturada_min", _dec(10, 2)), ("monto_sdr", _dec(14, 4)), ("monto_local_usd", _dec(14, 4)),
        ("fecha_registro", TS),
    ),
    "byte_camel_sv": _schema(
        ("id_evento", L), ("id_operador", S), ("id_tarifa_aplicada", I), ("fecha_hora_evento", TS),
        ("monto_sdr", _dec(14, 4)), ("monto_local_usd", _dec(14, 4)), ("codigo_servicio", S),
        ("fecha_registro", TS),
    ),
    "byte_envio_tap_log": _schema(
        ("id_log", L), ("nombre_archivo", S), ("id_operador", S), ("fecha_creacion", TS),
        ("fecha_envio_ftp", TS), ("estado_envio", S), ("cantidad_cdrs_incluidos", I),
        ("monto_total_sdr", _dec(14, 4)), ("intento_transmision", I), ("detalle_error", S),
        ("fecha_registro", TS),
    ),
    "byte_tap_detalle": _schema(("id_registro", L), ("origen", S), ("nombre_archivo", S), ("monto_sdr", _dec(14, 4))),
    "byte_tap_respuesta": _schema(("id_respuesta", L), ("nombre_archivo", S), ("fecha_respuesta", TS), ("resultado", S)),
    "pago_operador": _schema(
        ("id_pago", L), ("id_operador", S), ("anio_mes", I), ("fecha_pago", D), ("monto_sdr", _dec(14, 4))
    ),
}

# The three usage feeds: feed label, table, record id, event time, and the
# feed's own measure column (volume for data, minutes for voice).
USAGE_FEEDS = [
    ("GPRS", "byte_gprs_sv", "id_sesion", "fecha_hora_conexion"),
    ("PORTAL", "byte_portal_sv", "id_llamada", "fecha_hora_llamada"),
    ("CAMEL", "byte_camel_sv", "id_evento", "fecha_hora_evento"),
]


class Col:
    """A warehouse column: type plus the limits a row must respect."""

    def __init__(self, name: str, dtype: T.DataType, max_len: int | None = None):
        self.name = name
        self.dtype = dtype
        self.max_len = max_len

    @property
    def ddl(self) -> str:
        return f"{self.name} {self.dtype.simpleString()}"


def _cols(*cols: Col) -> list[Col]:
    return list(cols)


# Target tables. Every column is required; text limits and decimal types
# are the warehouse's declared ones.
TARGETS: dict[str, list[Col]] = {
    "dim_tiempo": _cols(
        Col("sk_fecha", I), Col("fecha", D), Col("anio", I), Col("mes", I), Col("dia", I),
        Col("nombre_mes", S, 20), Col("dia_semana", S, 20), Col("trimestre", I), Col("anio_mes", I),
        Col("es_fin_semana", T.BooleanType()), Col("es_fin_mes", T.BooleanType()),
    ),
    "dim_operador": _cols(
        Col("sk_operador", I), Col("nk_id_operador", S, 10), Col("nombre_operador", S, 100),
        Col("status", S, 20), Col("nk_id_pais", S, 5), Col("nombre_pais", S, 100),
        Col("prefijo_telefonico", S, 10), Col("fecha_inicio_vigencia", D), Col("fecha_fin_vigencia", D),
    ),
    "dim_tarifa": _cols(
        Col("sk_tarifa", I), Col("nk_id_tarifa", I), Col("tipo_trafico", S, 30), Col("costo_unidad", _dec(10, 4)),
        Col("moneda", S, 3), Col("fecha_inicio_vigencia", D), Col("fecha_fin_vigencia", D),
    ),
    "dim_tasa_cambio": _cols(
        Col("sk_tasa", I), Col("nk_id_tasa", I), Col("moneda_origen", S, 3), Col("moneda_destino", S, 3),
        Col("factor_cambio", _dec(12, 6)), Col("fecha_desde", TS), Col("fecha_hasta", TS),
    ),
    "fact_roaming": _cols(
        Col("id_hecho", L), Col("sk_fecha", I), Col("sk_operador", I), Col("sk_tarifa", I), Col("sk_tasa", I),
        Col("volumen_kb", _dec(12, 2)), Col("duracion_min", _dec(8, 2)), Col("monto_sdr", _dec(10, 4)),
        Col("monto_local_usd", _dec(10, 4)), Col("cantidad_eventos", I),
    ),
    "fact_envio_tap": _cols(
        Col("id_hecho", L), Col("sk_fecha_creacion", I), Col("sk_fecha_envio", I), Col("sk_operador", I),
        Col("estado_envio", S, 30), Col("cantidad_cdrs_incluidos", I), Col("monto_total_sdr", _dec(12, 4)),
        Col("intento_transmision", I), Col("cantidad_envios", I),
    ),
}

# Date-key columns that must refer to the calendar (the unknown key -1 aside).
CALENDAR_KEYS: dict[str, list[str]] = {
    "fact_roaming": ["sk_fecha"],
    "fact_envio_tap": ["sk_fecha_creacion", "sk_fecha_envio"],
}


def target_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.dtype, False) for c in TARGETS[table]])


def target_columns(table: str) -> list[str]:
    return [c.name for c in TARGETS[table]]
