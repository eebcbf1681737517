"""Whether usage was charged as its tariff says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.config import UNKNOWN_KEY
from starload.operators.dedup import first_registered
from starload.operators.lookups import asof_segments, known_rows, range_lookup, sized_broadcast, version_lookup
from starload.sources.readers import Sources
from starload.sources.schemas import USAGE_FEEDS

# The column that a feed's tariffs are charged by; the other feed is charged by event.
_QUANTITIES = {"GPRS": "total_volumen_kb", "PORTAL": "duracion_facturada_min"}


def charged_records(sources: Sources) -> DataFrame:
    """Every usage record as first registered, with what its tariff counts: kilobytes, minutes or one event."""
    rows = None
    for feed, table, record_id, time in USAGE_FEEDS:
        quantity = F.col(_QUANTITIES[feed]) if feed in _QUANTITIES else F.lit(1)
        part = sources.table(table).select(
            F.lit(feed).alias("feed"), F.col(record_id).alias("id_registro"), "id_tarifa_aplicada", F.col(time).alias("fecha_hora"),
            quantity.cast("decimal(14,2)").alias("quantity"), "monto_sdr", "fecha_registro",
        )
        rows = part if rows is None else rows.unionByName(part)
    return first_registered(rows)


def exact_ratio(a: Column, b: Column, divisor: Column) -> Column:
    """``a * b / divisor`` rounded once, half away from zero, to 4 places.

    ``a`` has 2 places, ``b`` 4 and ``divisor`` 6. Decimal division would round
    before the last rounding, so the sum is done in whole numbers.
    """
    whole = lambda x, places, digits: (x * F.lit(10**places)).cast(f"decimal({digits},0)")
    product = whole(a, 2, 14) * whole(b, 4, 10)
    twice = whole(divisor, 6, 12) * F.lit(2).cast("decimal(1,0)")
    above = F.abs(product) * F.lit(20_000).cast("decimal(5,0)") + whole(divisor, 6, 12)
    rounded = ((above - above % twice) / twice).cast("decimal(28,0)")
    return (F.signum(product).cast("decimal(1,0)") * rounded * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(28,4)")


def tariff_rating_check(sources: Sources, tariffs: DataFrame, rates: DataFrame) -> DataFrame:
    """Each record's charge against its quantity at the unit cost valid that day.

    ``tariffs`` is a type-2 tariff dimension; of several versions that hold the
    event day the highest key counts. A cost in another currency is turned into
    SDR by the factor from SDR of the ``rates`` row that started last before the
    event, of equal starts the highest key. What lacks a time, tariff, quantity,
    charge or factor, or has a factor of 0, is UNRATED.
    """
    tariffs, bound = tariffs.where(F.col("sk_tarifa") != UNKNOWN_KEY), known_rows(tariffs)
    records = version_lookup(
        charged_records(sources), F.col("id_tarifa_aplicada"), F.to_date("fecha_hora"), tariffs, "nk_id_tarifa", "sk_tarifa",
        "fecha_inicio_vigencia", "fecha_fin_vigencia",
    )
    priced = records.join(sized_broadcast(tariffs.select("sk_tarifa", "costo_unidad", "moneda"), bound=bound), "sk_tarifa", "left")
    from_sdr = rates.where((F.col("moneda_origen") == "SDR") & (F.col("sk_tasa") != UNKNOWN_KEY))
    series = asof_segments(from_sdr, "fecha_desde", "sk_tasa", keys=["moneda_destino"])
    series = series.join(from_sdr.select("sk_tasa", "factor_cambio"), "sk_tasa")
    priced = range_lookup(priced, F.col("fecha_hora"), series, ["factor_cambio"], fact_keys=[F.col("moneda")], seg_keys=["moneda_destino"])

    factor = F.when(F.col("moneda") == "SDR", F.lit(1).cast("decimal(12,6)")).otherwise(F.col("factor_cambio"))
    rated = F.col("fecha_hora").isNotNull() & F.col("monto_sdr").isNotNull() & (factor != 0)
    expected = F.when(rated, exact_ratio(F.col("quantity"), F.col("costo_unidad"), F.nullif(factor, F.lit(0))))
    checked = priced.withColumn("expected_sdr", expected)
    checked = checked.withColumn("difference_sdr", (F.col("monto_sdr") - F.col("expected_sdr")).cast("decimal(29,4)"))
    difference = F.col("difference_sdr")
    verdict = F.when(difference > 0, "OVER").when(difference < 0, "UNDER").when(difference == 0, "OK").otherwise("UNRATED")
    return checked.select("feed", "id_registro", "sk_tarifa", "monto_sdr", "expected_sdr", "difference_sdr", verdict.alias("verdict"))
