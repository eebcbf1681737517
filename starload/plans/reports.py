"""Reports over the star: facts joined to their dimensions by surrogate key.

Every fact key has a dimension row (-1 is the unknown member), so the joins
are inner broadcast joins into small dimensions; the only shuffle of the
facts is the final partial-then-final aggregation. Windows run over the
aggregated tables, never over facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.lookups import known_rows, sized_broadcast
from starload.plans.star import Star


def _dim(df: DataFrame, *cols) -> DataFrame:
    return sized_broadcast(df.select(*cols), bound=known_rows(df))


def _usage_joined(star: Star, cal_cols=("anio_mes",), op_cols=(), ta_cols=(), ra_cols=()) -> DataFrame:
    f = star.fact_roaming
    if cal_cols:
        f = f.join(_dim(star.dim_tiempo, "sk_fecha", *cal_cols), "sk_fecha")
    if op_cols:
        f = f.join(_dim(star.dim_operador, "sk_operador", *op_cols), "sk_operador")
    if ta_cols:
        f = f.join(_dim(star.dim_tarifa, "sk_tarifa", *ta_cols), "sk_tarifa")
    if ra_cols:
        f = f.join(_dim(star.dim_tasa_cambio, "sk_tasa", *ra_cols), "sk_tasa")
    return f


def billing_by_country_service_month(star: Star) -> DataFrame:
    """What each partner country billed per traffic type and month."""
    f = _usage_joined(star, ("anio_mes",), ("nombre_pais",), ("tipo_trafico",))
    return f.groupBy("anio_mes", "nombre_pais", "tipo_trafico").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.sum("volumen_kb").alias("volumen_kb"),
        F.sum("duracion_min").alias("duracion_min"),
        F.sum("monto_sdr").alias("monto_sdr"),
        F.sum("monto_local_usd").alias("monto_local_usd"),
        F.sum("cantidad_eventos").cast("long").alias("cantidad_eventos"),
    )


def daily_operator_usage(star: Star) -> DataFrame:
    """Daily usage totals per partner carrier."""
    f = _usage_joined(star, ("fecha",), ("nk_id_operador",))
    return f.groupBy("fecha", "nk_id_operador").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.sum("volumen_kb").alias("volumen_kb"),
        F.sum("duracion_min").alias("duracion_min"),
        F.sum("monto_sdr").alias("monto_sdr"),
        F.sum("cantidad_eventos").cast("long").alias("cantidad_eventos"),
    )


def monthly_operator_settlement(star: Star) -> DataFrame:
    """Monthly SDR charged, USD as priced by the switch, and USD at the attached rate."""
    f = _usage_joined(star, ("anio_mes",), ("nk_id_operador",), (), ("moneda_destino", "factor_cambio"))
    rated = F.col("moneda_destino") == "USD"
    return f.groupBy("anio_mes", "nk_id_operador").agg(
        F.sum("monto_sdr").alias("monto_sdr"),
        F.sum("monto_local_usd").alias("monto_local_usd"),
        F.round(
            F.coalesce(F.sum(F.when(rated, F.col("monto_sdr") * F.col("factor_cambio"))), F.lit(0)), 4
        ).cast("decimal(24,4)").alias("usd_at_rate"),
        F.count_if(~rated).alias("n_unrated"),
    )


def _known_usage(star: Star, op_cols=("nk_id_operador",), cal_cols=("anio_mes",)) -> DataFrame:
    f = star.fact_roaming.where((F.col("sk_operador") != -1) & (F.col("sk_fecha") != -1))
    f = f.join(_dim(star.dim_tiempo, "sk_fecha", *cal_cols), "sk_fecha")
    return f.join(_dim(star.dim_operador, "sk_operador", *op_cols), "sk_operador")


def top_operators_by_month(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the highest SDR charges per month; ties share a rank."""
    monthly = _known_usage(star).groupBy("anio_mes", "nk_id_operador").agg(F.sum("monto_sdr").alias("monto_sdr"))
    w = Window.partitionBy("anio_mes").orderBy(F.col("monto_sdr").desc())
    return monthly.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def tariff_mix_by_operator(star: Star) -> DataFrame:
    """Share of each carrier's SDR charges by traffic type."""
    f = _usage_joined(star, (), ("nk_id_operador",), ("tipo_trafico",))
    g = f.groupBy("nk_id_operador", "tipo_trafico").agg(
        F.count(F.lit(1)).alias("n_facts"), F.sum("monto_sdr").alias("monto_sdr")
    )
    total = F.sum("monto_sdr").over(Window.partitionBy("nk_id_operador"))
    return g.withColumn(
        "share", F.when(total != 0, F.col("monto_sdr").cast("double") / total.cast("double"))
    )


def weekend_weekday_usage(star: Star) -> DataFrame:
    """Usage on weekends and weekdays per month, through the calendar's weekend flag."""
    f = star.fact_roaming.where(F.col("sk_fecha") != -1).join(
        _dim(star.dim_tiempo, "sk_fecha", "anio_mes", "es_fin_semana"), "sk_fecha"
    )
    return f.groupBy("anio_mes", "es_fin_semana").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.countDistinct("sk_fecha").alias("n_days"),
        F.sum("volumen_kb").alias("volumen_kb"),
        F.sum("duracion_min").alias("duracion_min"),
        F.sum("monto_sdr").alias("monto_sdr"),
    )


def country_revenue_share(star: Star) -> DataFrame:
    """Each partner country's share of the month's SDR charges."""
    f = star.fact_roaming.where(F.col("sk_fecha") != -1)
    f = f.join(_dim(star.dim_tiempo, "sk_fecha", "anio_mes"), "sk_fecha").join(
        _dim(star.dim_operador, "sk_operador", "nombre_pais"), "sk_operador"
    )
    g = f.groupBy("anio_mes", "nombre_pais").agg(F.sum("monto_sdr").alias("monto_sdr"))
    total = F.sum("monto_sdr").over(Window.partitionBy("anio_mes"))
    return g.withColumn("share", F.when(total != 0, F.col("monto_sdr").cast("double") / total.cast("double")))


def _daily_known(star: Star) -> DataFrame:
    return (
        _known_usage(star, cal_cols=("fecha",))
        .groupBy("nk_id_operador", "fecha")
        .agg(F.sum("volumen_kb").alias("volumen_kb"), F.sum("monto_sdr").alias("monto_sdr"))
    )


def carrier_day_grid(daily: DataFrame, last_day: _dt.date) -> DataFrame:
    """Every day from each carrier's first active day to ``last_day``, values 0 when idle."""
    first = daily.groupBy("nk_id_operador").agg(F.min("fecha").alias("__first"))
    started = first.where(F.col("__first") <= F.lit(last_day).cast("date"))
    grid = started.select("nk_id_operador", F.explode(F.sequence("__first", F.lit(last_day).cast("date"))).alias("fecha"))
    return grid.join(daily, ["nk_id_operador", "fecha"], "left").withColumn(
        "__active", F.col("volumen_kb").isNotNull().cast("int")
    )


def rolling_7day_operator_usage(star: Star, last_day: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """Seven-day trailing usage per carrier and day, idle days counted as 0."""
    g = carrier_day_grid(_daily_known(star), last_day)
    w = Window.partitionBy("nk_id_operador").orderBy("fecha").rowsBetween(-6, 0)
    return g.select(
        "nk_id_operador",
        "fecha",
        F.coalesce(F.sum("volumen_kb").over(w), F.lit(0)).cast("decimal(22,2)").alias("volumen_7d"),
        F.coalesce(F.sum("monto_sdr").over(w), F.lit(0)).cast("decimal(20,4)").alias("monto_sdr_7d"),
        F.sum("__active").over(w).cast("int").alias("n_active_days"),
    )


def daily_volume_anomalies(star: Star, last_day: _dt.date = _dt.date(2024, 6, 30), window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Carrier-days whose data volume departs more than ``threshold`` deviations from the previous ``window_days`` days."""
    g = carrier_day_grid(_daily_known(star), last_day).withColumn(
        "__v", F.coalesce(F.col("volumen_kb"), F.lit(0)).cast("double")
    )
    w = Window.partitionBy("nk_id_operador").orderBy("fecha").rowsBetween(-window_days, -1)
    scored = g.select(
        "nk_id_operador",
        "fecha",
        F.coalesce(F.col("volumen_kb"), F.lit(0)).cast("decimal(22,2)").alias("volumen_kb"),
        "__v",
        F.count(F.lit(1)).over(w).alias("__n"),
        F.avg("__v").over(w).alias("mean_28d"),
        F.stddev_pop("__v").over(w).alias("std_28d"),
    )
    judged = scored.where((F.col("__n") == window_days) & (F.col("std_28d") > 0)).withColumn(
        "z", (F.col("__v") - F.col("mean_28d")) / F.col("std_28d")
    )
    return judged.where(F.abs("z") > threshold).select("nk_id_operador", "fecha", "volumen_kb", "mean_28d", "std_28d", "z")


def month_over_month_growth(star: Star) -> DataFrame:
    """Month-over-month change of each carrier's SDR charges."""
    monthly = _known_usage(star).groupBy("nk_id_operador", "anio_mes").agg(F.sum("monto_sdr").alias("monto_sdr"))
    prev_key = F.when(F.col("anio_mes") % 100 == 12, F.col("anio_mes") + 89).otherwise(F.col("anio_mes") + 1)
    prev = monthly.select(
        F.col("nk_id_operador").alias("__nk"), prev_key.alias("__next"), F.col("monto_sdr").alias("__prev")
    )
    j = monthly.join(prev, (F.col("nk_id_operador") == F.col("__nk")) & (F.col("anio_mes") == F.col("__next")), "left")
    p = F.coalesce(F.col("__prev"), F.lit(0).cast("decimal(20,4)"))
    return j.select(
        "nk_id_operador",
        "anio_mes",
        "monto_sdr",
        p.cast("decimal(20,4)").alias("prev_monto_sdr"),
        F.when(p != 0, (F.col("monto_sdr") - p).cast("double") / p.cast("double")).alias("growth"),
    )


def unknown_key_usage(star: Star) -> DataFrame:
    """Facts that fell to unknown members, per fact table and key column."""
    specs = [
        ("fact_roaming", star.fact_roaming, ["sk_fecha", "sk_operador", "sk_tarifa", "sk_tasa"], "monto_sdr"),
        ("fact_envio_tap", star.fact_envio_tap, ["sk_fecha_creacion", "sk_fecha_envio", "sk_operador"], "monto_total_sdr"),
    ]
    out = None
    for table, fact, keys, amount in specs:
        aggs = []
        for k in keys:
            aggs += [
                F.count_if(F.col(k) == -1).alias(f"n_{k}"),
                F.coalesce(F.sum(F.when(F.col(k) == -1, F.col(amount))), F.lit(0)).cast("decimal(22,4)").alias(f"a_{k}"),
            ]
        stacked = fact.agg(*aggs).selectExpr(
            f"stack({len(keys)}, " + ", ".join(f"'{k}', n_{k}, a_{k}" for k in keys) + ") as (key_column, n_facts, amount_sdr)"
        )
        part = stacked.select(F.lit(table).alias("fact_table"), "key_column", F.col("n_facts").cast("long"), "amount_sdr")
        out = part if out is None else out.unionByName(part)
    return out


def usage_vs_tap_reconciliation(star: Star) -> DataFrame:
    """Per carrier and month, SDR value of usage against SDR value of TAP files sent."""
    usage = _usage_joined(star, ("anio_mes",), ("nk_id_operador",)).groupBy("nk_id_operador", "anio_mes").agg(
        F.sum("monto_sdr").alias("usage_sdr")
    )
    ship = (
        star.fact_envio_tap.where(F.col("estado_envio") == "ENV")
        .join(_dim(star.dim_tiempo, F.col("sk_fecha").alias("sk_fecha_creacion"), "anio_mes"), "sk_fecha_creacion")
        .join(_dim(star.dim_operador, "sk_operador", "nk_id_operador"), "sk_operador")
        .groupBy("nk_id_operador", "anio_mes")
        .agg(F.sum("monto_total_sdr").alias("shipped_sdr"), F.count(F.lit(1)).alias("n_files_sent"))
    )
    j = usage.join(ship, ["nk_id_operador", "anio_mes"], "full_outer")
    u = F.coalesce(F.col("usage_sdr"), F.lit(0)).cast("decimal(20,4)")
    s = F.coalesce(F.col("shipped_sdr"), F.lit(0)).cast("decimal(22,4)")
    return j.select(
        "nk_id_operador",
        "anio_mes",
        u.alias("usage_sdr"),
        s.alias("shipped_sdr"),
        F.coalesce(F.col("n_files_sent"), F.lit(0)).cast("long").alias("n_files_sent"),
        (u - s).cast("decimal(23,4)").alias("difference"),
    )


def shipment_status_summary(star: Star) -> DataFrame:
    """TAP transmission attempts per carrier, creation month and cleaned status."""
    f = star.fact_envio_tap.join(
        _dim(star.dim_tiempo, F.col("sk_fecha").alias("sk_fecha_creacion"), "anio_mes"), "sk_fecha_creacion"
    ).join(_dim(star.dim_operador, "sk_operador", "nk_id_operador"), "sk_operador")
    return f.groupBy("nk_id_operador", "anio_mes", "estado_envio").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum("cantidad_cdrs_incluidos").cast("long").alias("cantidad_cdrs"),
        F.sum("monto_total_sdr").cast("decimal(22,4)").alias("monto_total_sdr"),
    )
