"""Pre-publish checks of the full load, and compliance reports on usage.

The checks look at what the initial load would write before quarantine, so
data owners see every violation; the compliance reports join distinct usage
records to the master data that was in force on the event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import month_key
from starload.functions.text import clean
from starload.operators.lookups import range_lookup, sized_broadcast, version_lookup
from starload.operators.quality import violation_counts
from starload.plans import dimensions as D
from starload.plans.facts import Dims, shipment_fact_rows, usage_fact_rows
from starload.plans.source_reports import deduplicated_usage
from starload.plans.warehouse import reference_violations
from starload.sources.readers import Sources


def _initial_jobs(sources: Sources):
    op = D.operator_dimension_load(sources)
    ta = D.tariff_dimension_load(sources)
    ra = D.rate_dimension_load(sources)
    return op, ta, ra


def quarantine_summary(sources: Sources) -> DataFrame:
    """Source rows the full load set aside, per target table and first reason."""
    op, ta, ra = _initial_jobs(sources)
    dims = Dims(op.table, ta.table, ra.table)
    parts = [
        ("dim_operador", op.quarantine),
        ("dim_tarifa", ta.quarantine),
        ("dim_tasa_cambio", ra.quarantine),
        ("fact_roaming", usage_fact_rows(sources, dims, with_ids=False).quarantine),
        ("fact_envio_tap", shipment_fact_rows(sources, dims, with_ids=False).quarantine),
    ]
    out = None
    for name, q in parts:
        g = q.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "reason", "n_rows"
        )
        out = g if out is None else out.unionByName(g)
    return out


def warehouse_column_check(sources: Sources) -> DataFrame:
    """Column rule violations in the rows the full load produces, before quarantine."""
    op, ta, ra = _initial_jobs(sources)
    dims = Dims(op.table, ta.table, ra.table)
    staged = {
        "dim_tiempo": D.calendar_dimension(sources.spark),
        "dim_operador": op.staged,
        "dim_tarifa": ta.staged,
        "dim_tasa_cambio": ra.staged,
        "fact_roaming": usage_fact_rows(sources, dims, keep_all=True).staged,
        "fact_envio_tap": shipment_fact_rows(sources, dims, keep_all=True).staged,
    }
    out = None
    for name, df in staged.items():
        v = violation_counts(df, name).where(F.col("rule") != "NOT_IN_CALENDAR")
        out = v if out is None else out.unionByName(v)
    return out


def warehouse_reference_check(sources: Sources) -> DataFrame:
    """Fact keys without a dimension row in the facts the full load would write."""
    op, ta, ra = _initial_jobs(sources)
    dims = {
        "dim_tiempo": D.calendar_dimension(sources.spark),
        "dim_operador": op.table,
        "dim_tarifa": ta.table,
        "dim_tasa_cambio": ra.table,
    }
    fdims = Dims(op.table, ta.table, ra.table)
    usage = usage_fact_rows(sources, fdims, keep_all=True).staged
    ship = shipment_fact_rows(sources, fdims, keep_all=True).staged
    return reference_violations(usage, "fact_roaming", dims).unionByName(
        reference_violations(ship, "fact_envio_tap", dims)
    )


def usage_during_suspension(sources: Sources, history: DataFrame) -> DataFrame:
    """Traffic of carriers whose point-in-time status was suspended or inactive.

    ``history`` is the replayed operator dimension; each distinct record takes
    the version of its cleaned carrier code valid on the event day.
    """
    recs = deduplicated_usage(sources).where(F.col("fecha_hora").isNotNull())
    keyed = version_lookup(
        recs, clean("id_operador"), F.to_date("fecha_hora"), history, "nk_id_operador", "sk_operador",
        "fecha_inicio_vigencia", "fecha_fin_vigencia",
    )
    versions = sized_broadcast(history.select("sk_operador", "nk_id_operador", "status"))
    j = keyed.where(F.col("sk_operador") != -1).join(versions, "sk_operador")
    return (
        j.where(F.col("status").isin("SUSPENDIDO", "INACTIVO"))
        .groupBy("nk_id_operador", "status", month_key("fecha_hora").cast("int").alias("anio_mes"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("monto_sdr").cast("decimal(24,4)").alias("monto_sdr"))
    )


def expired_tariff_usage(sources: Sources) -> DataFrame:
    """Distinct records charged under a tariff not valid on the event day.

    The tariff row comes from the newest extract taken on or before the event
    day: no row is UNKNOWN_TARIFF, a day before its start NOT_YET_VALID, a day
    after its end EXPIRED.
    """
    tarifas = sources.table("tarifas")
    recs = deduplicated_usage(sources).where(F.col("fecha_hora").isNotNull() & F.col("id_tarifa_aplicada").isNotNull())
    days = tarifas.select(F.col("fecha_extraccion").alias("seg_start")).distinct()
    segs = days.select(
        "seg_start", F.lead("seg_start").over(Window.orderBy("seg_start")).alias("seg_end"), F.col("seg_start").alias("extract")
    )
    with_extract = range_lookup(recs, F.to_date("fecha_hora"), segs, ["extract"])
    rows = sized_broadcast(
        tarifas.select(
            F.col("fecha_extraccion").alias("__e"), F.col("id_tarifa").alias("__id"),
            F.col("fecha_inicio_vigencia").alias("__s"), F.col("fecha_fin_vigencia").alias("__f"),
        ).dropDuplicates(["__e", "__id"])
    )
    j = with_extract.join(
        rows, (F.col("extract") == F.col("__e")) & (F.col("id_tarifa_aplicada") == F.col("__id")), "left"
    )
    day = F.to_date("fecha_hora")
    reason = (
        F.when(F.col("__id").isNull(), F.lit("UNKNOWN_TARIFF"))
        .when(F.col("__s").isNotNull() & (day < F.col("__s")), F.lit("NOT_YET_VALID"))
        .when(F.col("__f").isNotNull() & (day > F.col("__f")), F.lit("EXPIRED"))
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy(F.col("id_tarifa_aplicada").alias("id_tarifa"), "reason")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("monto_sdr").cast("decimal(24,4)").alias("monto_sdr"))
    )

