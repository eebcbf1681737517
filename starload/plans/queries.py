"""Named jobs and reports, each a function of (spark, source folder) -> DataFrame.

These are the entry points a scheduler or notebook calls: each reads the
source tables under the given folder, runs one job with its documented
defaults and returns the result without collecting it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.config import OPEN
from starload.plans import analytics, checks
from starload.plans import dimensions as dims_
from starload.plans import legacy
from starload.plans import replay as rep
from starload.plans import rating, repairs, reports, settlement
from starload.plans import source_reports as src
from starload.plans import warehouse as wh
from starload.plans.parallel import run_concurrently
from starload.plans.facts import (
    Dims,
    load_progress,
    shipment_fact_increment,
    shipment_fact_rows,
    usage_fact_increment,
    usage_fact_rows,
)
from starload.plans.facts import usage_feed_ingest as _usage_feed_ingest
from starload.plans.star import initial_star, read_star
from starload.sources.readers import Sources
from starload.sources.schemas import target_columns
from starload.sources.sinks import new_run_dir, publish, read_table, replace_tables
from starload.sources.snapshot import remembered


def _star(spark: SparkSession, source_dir: str, with_ids: bool = False):
    return initial_star(Sources(spark, source_dir), with_ids=with_ids)


def _stored(spark: SparkSession, name: str, table: DataFrame, aside: DataFrame | None = None) -> DataFrame:
    """Write a job's table, and the rows that it set aside, to a folder of their own; returns the table."""
    where = new_run_dir(spark, name)
    replace_tables(where, {name: table} | ({} if aside is None else {wh.quarantine(name): aside}))
    return read_table(spark, where, name)


def _refreshed(spark: SparkSession, name: str, result: dims_.RefreshResult) -> DataFrame:
    return _stored(spark, name, result.table, result.quarantine)


# ----------------------------------------------------------------- star reports


def billing_by_country_service_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.billing_by_country_service_month(_star(spark, source_dir))


def daily_operator_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_operator_usage(_star(spark, source_dir))


def monthly_operator_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_operator_settlement(_star(spark, source_dir))


def top_operators_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_operators_by_month(_star(spark, source_dir))


def tariff_mix_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tariff_mix_by_operator(_star(spark, source_dir))


def weekend_weekday_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_weekday_usage(_star(spark, source_dir))


def country_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_revenue_share(_star(spark, source_dir))


def rolling_7day_operator_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_7day_operator_usage(_star(spark, source_dir))


def daily_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_volume_anomalies(_star(spark, source_dir))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_growth(_star(spark, source_dir))


def unknown_key_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unknown_key_usage(_star(spark, source_dir))


def usage_vs_tap_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.usage_vs_tap_reconciliation(_star(spark, source_dir))


def shipment_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipment_status_summary(_star(spark, source_dir))


# ----------------------------------------------------------------- dimensions


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims_.calendar_dimension(spark)


def operator_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_operador", *dims_.operator_dimension_load(Sources(spark, source_dir))[:2])


def tariff_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_tarifa", *dims_.tariff_dimension_load(Sources(spark, source_dir))[:2])


def rate_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_tasa_cambio", *dims_.rate_dimension_load(Sources(spark, source_dir))[:2])


def operator_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed(spark, "dim_operador", dims_.operator_dimension_refresh(Sources(spark, source_dir)))


def tariff_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed(spark, "dim_tarifa", dims_.tariff_dimension_refresh(Sources(spark, source_dir)))


def rate_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed(spark, "dim_tasa_cambio", dims_.rate_dimension_refresh(Sources(spark, source_dir)))


def latest_rate_per_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims_.latest_rate_per_pair(Sources(spark, source_dir).table("tasa_de_cambio"))


# ----------------------------------------------------------------- source profiling



def deduplicated_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.deduplicated_usage(Sources(spark, source_dir))


def hourly_usage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.hourly_usage_profile(Sources(spark, source_dir))


def arrival_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.arrival_lag_profile(Sources(spark, source_dir))


def duplicate_source_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.duplicate_source_records(Sources(spark, source_dir))


def unknown_operator_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.unknown_operator_codes(Sources(spark, source_dir))


def master_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.master_key_check(Sources(spark, source_dir))


def approx_distinct_tariffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.approx_distinct_tariffs(Sources(spark, source_dir))


def approx_top_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.approx_top_operators(Sources(spark, source_dir))


def approx_volume_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.approx_volume_quantiles(Sources(spark, source_dir))


def usage_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "usage_feed_ingest", *_usage_feed_ingest(Sources(spark, source_dir))[:2])


# ----------------------------------------------------------------- shipments


# ----------------------------------------------------------------- history


def _replayed(spark: SparkSession, source_dir: str, name: str, tables: list[str], job) -> DataFrame:
    """A replay's written result, computed once per source snapshot and application."""
    s = Sources(spark, source_dir)
    return remembered(s, tables, (name,), lambda: job(s, new_run_dir(spark, name)))


def operator_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed(spark, source_dir, "operator_history_replay", ["operadores", "pais"], rep.operator_history_replay)


def tariff_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed(spark, source_dir, "tariff_history_replay", ["tarifas"], rep.tariff_history_replay)


def rate_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed(spark, source_dir, "rate_history_replay", ["tasa_de_cambio"], rep.rate_history_replay)


# ----------------------------------------------------------------- facts


def _dims_at(s: Sources, day: _dt.date | None) -> Dims:
    op, ta, ra = run_concurrently(
        lambda: dims_.operator_dimension_load(s, day).table,
        lambda: dims_.tariff_dimension_load(s, day).table,
        lambda: dims_.rate_dimension_load(s, day).table,
    )
    return Dims(op, ta, ra)


def usage_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return _stored(spark, "fact_roaming", *usage_fact_rows(s, _dims_at(s, None))[:2])


def shipment_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return _stored(spark, "fact_envio_tap", *shipment_fact_rows(s, Dims(dims_.operator_dimension_load(s).table))[:2])


def _refreshed_dims(s: Sources, base: Dims, day: _dt.date = _dt.date(2024, 4, 1)) -> Dims:
    op, ta, ra = run_concurrently(
        lambda: dims_.operator_dimension_refresh_from(base.operador, s, day, day).table,
        lambda: dims_.tariff_dimension_refresh_from(base.tarifa, s, day, day).table,
        lambda: dims_.rate_dimension_refresh_from(base.tasa, s, day, day).table,
    )
    return Dims(op, ta, ra)


def usage_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    base = _dims_at(s, _dt.date(2024, 3, 1))
    state = usage_fact_rows(s, base, registered_before=_dt.date(2024, 3, 1)).table
    refreshed, progress = run_concurrently(lambda: _refreshed_dims(s, base), lambda: load_progress(state, "sk_fecha"))
    res, _ = usage_fact_increment(s, state, refreshed, _dt.date(2024, 4, 1), progress)
    return _stored(spark, "fact_roaming", res.table, res.quarantine)


def shipment_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    base = dims_.operator_dimension_load(s, _dt.date(2024, 3, 1)).table
    state = shipment_fact_rows(s, Dims(base), registered_before=_dt.date(2024, 3, 1)).table
    refreshed, progress = run_concurrently(
        lambda: dims_.operator_dimension_refresh_from(base, s, _dt.date(2024, 4, 1), _dt.date(2024, 4, 1)).table,
        lambda: load_progress(state, "sk_fecha_creacion"),
    )
    res, _ = shipment_fact_increment(s, state, Dims(refreshed), _dt.date(2024, 4, 1), progress)
    return _stored(spark, "fact_envio_tap", res.table, res.quarantine)


_USAGE_REPLAY_TABLES = ["byte_gprs_sv", "byte_portal_sv", "byte_camel_sv", "operadores", "pais", "tarifas", "tasa_de_cambio"]


def _replayed_usage(spark: SparkSession, source_dir: str) -> rep.ReplayedUsage:
    return _replayed(spark, source_dir, "usage_monthly_replay", _USAGE_REPLAY_TABLES, rep.replayed_usage)


def usage_monthly_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed_usage(spark, source_dir).facts.select(*target_columns("fact_roaming"))


def _usage_warehouse(spark: SparkSession, source_dir: str, name: str) -> tuple[str, Dims]:
    """A warehouse of its own over the replayed usage fact, whose files are not copied, and the last dimensions."""
    replayed, where = _replayed_usage(spark, source_dir), new_run_dir(spark, name)
    publish(where, {repairs.FACT: replayed.folders})
    return where, replayed.dims


def late_usage_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts appended for records that came too late for the monthly cycle."""
    where, dims = _usage_warehouse(spark, source_dir, "late_usage_backfill")
    return repairs.append_late_usage(rep.late_usage(Sources(spark, source_dir)), where, dims)


def unknown_operator_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usage fact after facts of the unknown carrier were given their real one."""
    where, dims = _usage_warehouse(spark, source_dir, "unknown_operator_repair")
    return repairs.repair_unknown_operators(spark, where, dims.operador)


def shipment_monthly_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.shipment_monthly_replay(Sources(spark, source_dir), new_run_dir(spark, "shipment_monthly_replay"))


def missed_late_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.missed_late_usage(Sources(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.load_reconciliation(Sources(spark, source_dir), usage_monthly_replay(spark, source_dir))


# ----------------------------------------------------------------- whole-star jobs


def warehouse_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.initial_load(Sources(spark, source_dir), new_run_dir(spark, "warehouse"))


_ALL_TABLES = [
    "byte_gprs_sv", "byte_portal_sv", "byte_camel_sv", "operadores", "pais", "tarifas", "tasa_de_cambio", "byte_envio_tap_log",
]


def warehouse_monthly_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each monthly run changed in each table of the star."""
    where = new_run_dir(spark, "warehouse_monthly_cycle")
    return wh.monthly_cycle(Sources(spark, source_dir), where, rep.FIRST_RUN_DAY, rep.MONTHLY_RUN_DAYS)


def _refreshed_warehouse(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    """The March star refreshed with the April sources; built once per source snapshot."""

    def build() -> tuple[str, DataFrame]:
        s = Sources(spark, source_dir)
        where = new_run_dir(spark, "warehouse")
        wh.initial_load(s, where, wh.DEFAULT_STATE)
        return where, wh.refresh(s, where, wh.DEFAULT_REFRESH)

    return remembered(Sources(spark, source_dir), _ALL_TABLES, ("refreshed_warehouse",), build)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed_warehouse(spark, source_dir)[1]


def load_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    where, _ = _refreshed_warehouse(spark, source_dir)
    return wh.watermarks(read_star(spark, where))


def warehouse_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    where = new_run_dir(spark, "warehouse")
    wh.initial_load(s, where)
    wh.refresh(s, where, wh.DEFAULT_REFRESH)
    return wh.star_key_check(read_star(spark, where))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.quarantine_summary(Sources(spark, source_dir))


def warehouse_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.warehouse_column_check(Sources(spark, source_dir))


def warehouse_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.warehouse_reference_check(Sources(spark, source_dir))


def usage_during_suspension(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.usage_during_suspension(Sources(spark, source_dir), operator_history_replay(spark, source_dir))


def expired_tariff_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.expired_tariff_usage(Sources(spark, source_dir))


# ----------------------------------------------------------------- earlier design


def v1_operator_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_operador", *legacy.v1_operator_dimension(Sources(spark, source_dir))[:2])


def v1_tariff_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_tarifa", legacy.v1_tariff_dimension(Sources(spark, source_dir)))


def v1_status_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_estado_envio", legacy.v1_status_dimension(Sources(spark, source_dir)))


def v1_usage_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "fact_roaming", *legacy.v1_usage_fact(Sources(spark, source_dir))[:2])


def v1_shipment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "fact_envio_tap", legacy.v1_shipment_fact(Sources(spark, source_dir)))


def v1_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.load_tables(Sources(spark, source_dir), new_run_dir(spark, "v1_warehouse"))


# ----------------------------------------------------------------- settlement


def tariff_rating_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usage record's charge against its quantity at the unit cost of its tariff."""
    rates = dims_.rate_dimension_load(Sources(spark, source_dir)).table
    return rating.tariff_rating_check(Sources(spark, source_dir), tariff_history_replay(spark, source_dir), rates)


def settlement_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return settlement.write_statements(Sources(spark, source_dir), new_run_dir(spark, "settlement"))


def tap_record_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return settlement.tap_record_reconciliation(Sources(spark, source_dir))


# ----------------------------------------------------------------- predictive


def shipment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipment_failure_model(Sources(spark, source_dir), new_run_dir(spark, "shipment_failure_model"))


def traffic_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.traffic_forecast(Sources(spark, source_dir))
