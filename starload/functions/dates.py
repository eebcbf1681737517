"""Date keys and calendar attributes, computed without a calendar join."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January first, as stored in dim_tiempo.nombre_mes.
MONTH_NAMES_ES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Spanish weekday names, ISO order (Monday first), as stored in dim_tiempo.dia_semana.
WEEKDAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def ntz_lit(value: _dt.date | _dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of any session or process time zone."""
    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date").cast("timestamp_ntz")


def wall_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, read as UTC.

    Differences of these are wall-clock durations whatever the session time
    zone, including across daylight-saving changes.
    """
    c = F.col(c) if isinstance(c, str) else c
    utc = F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECONDS"), c), F.lit("UTC")
    )
    return F.unix_micros(utc)


def wall_hour(c: str | Column) -> Column:
    """The start of a wall-clock timestamp's hour, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column, default: int | None = -1) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp; ``default`` when null."""
    c = _col(c)
    key = F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)
    return key if default is None else F.coalesce(key, F.lit(default))


def month_key(c: str | Column) -> Column:
    """``yyyyMM`` integer of a date or timestamp."""
    c = _col(c)
    return F.year(c) * 100 + F.month(c)


def month_key_of_date_key(c: str | Column) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` key; the unknown key -1 maps to 190001."""
    c = _col(c)
    return F.when(c == -1, F.lit(190001)).otherwise(F.floor(c / 100).cast("int"))


def date_of_key(c: str | Column) -> Column:
    """Date of a ``yyyyMMdd`` key (null when the key is not a real day)."""
    c = _col(c)
    return F.try_to_date(c.cast("string"), "yyyyMMdd")


def day_start(c: str | Column) -> Column:
    """Midnight of the day of a timestamp, as a timestamp without time zone."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def next_day_start(c: str | Column) -> Column:
    """Midnight after the day of a timestamp."""
    return F.date_add(F.to_date(_col(c)), 1).cast("timestamp_ntz")


def month_name_es(c: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_ES]), F.month(_col(c)))


def weekday_name_es(c: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_ES]), F.weekday(_col(c)) + 1)


def is_weekend(c: str | Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_col(c)) >= 5


def is_month_end(c: str | Column) -> Column:
    c = _col(c)
    return c == F.last_day(c)
