"""Laws of the load jobs: totals kept, refreshes idempotent, history well formed."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans import dimensions as D
from starload.plans import queries, replay
from starload.plans.facts import Dims, usage_fact_rows
from starload.plans.star import initial_star
from starload.sources.readers import Sources


def test_billing_totals_equal_fact_totals(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.001"))
    star = initial_star(s, with_ids=False)
    from starload.plans.reports import billing_by_country_service_month

    billed = billing_by_country_service_month(star).agg(F.sum("n_facts"), F.sum("monto_sdr"), F.sum("volumen_kb")).first()
    facts = star.fact_roaming.agg(F.count(F.lit(1)), F.sum("monto_sdr"), F.sum("volumen_kb")).first()
    assert tuple(billed) == tuple(facts)


def test_usage_fact_keeps_every_passing_row_once(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.001"))
    dims = Dims(D.operator_dimension_load(s).table, D.tariff_dimension_load(s).table, D.rate_dimension_load(s).table)
    res = usage_fact_rows(s, dims)
    n_src = sum(s.table(t).count() for t in ["byte_gprs_sv", "byte_portal_sv", "byte_camel_sv"])
    n_fact, n_ids, lo, hi = res.table.agg(F.count(F.lit(1)), F.countDistinct("id_hecho"), F.min("id_hecho"), F.max("id_hecho")).first()
    assert n_fact + res.quarantine.count() == n_src
    assert n_ids == n_fact and lo == 1 and hi == n_fact


def test_operator_refresh_twice_changes_nothing(spark, data_dir):
    s = Sources(spark, str(data_dir / "sf0.01"))
    first = D.operator_dimension_refresh(s)
    second = D.operator_dimension_refresh_from(first.table, s, dt.date(2024, 4, 1), dt.date(2024, 4, 1))
    assert second.inserted.count() == 0 and second.closed.count() == 0


def test_history_replay_has_one_open_version_per_carrier(spark, data_dir, tmp_path):
    s = Sources(spark, str(data_dir / "sf0.01"))
    hist = replay.operator_history_replay(s, str(tmp_path / "state"))
    open_rows = hist.where((F.col("fecha_fin_vigencia") == F.lit("2999-12-31").cast("date")) & (F.col("sk_operador") != -1))
    assert open_rows.groupBy("nk_id_operador").count().where("count > 1").count() == 0
    assert hist.select("sk_operador").distinct().count() == hist.count()
    # Resuming from the persisted steps gives the same history.
    again = replay.operator_history_replay(s, str(tmp_path / "state"))
    assert sorted(again.collect()) == sorted(hist.collect())


def test_missed_rows_explain_the_monthly_gap(spark, data_dir, tmp_path):
    s = Sources(spark, str(data_dir / "sf0.001"))
    loaded = replay.usage_monthly_replay(s, str(tmp_path / "replay"))
    missed = replay.missed_late_usage(s)
    rows = replay.usage_with_marks(s)
    # Rows past the mark in force that break a column limit are set aside by the load.
    aside = rows.where(F.col("__day").isNotNull() & (F.col("__day") > F.col("__mark")) & F.col("__bad").isNotNull()).count()
    source = rows.count()
    assert loaded.count() + missed.count() + aside == source
    assert loaded.groupBy("sk_fecha").count().count() > 0


def test_partitioned_star_round_trips(spark, data_dir, tmp_path):
    from starload.plans import warehouse
    from starload.plans.star import read_star

    s = Sources(spark, str(data_dir / "sf0.001"))
    where = str(tmp_path / "wh")
    loaded = {r.table_name: r.rows_loaded for r in warehouse.initial_load(s, where, warehouse.DEFAULT_STATE, partition_facts=True).collect()}
    report = {r.table_name: r.rows_inserted for r in warehouse.refresh(s, where, warehouse.DEFAULT_REFRESH, partition_facts=True).collect()}
    star = read_star(spark, where)
    assert star.fact_roaming.count() == loaded["fact_roaming"] + report["fact_roaming"]
    assert warehouse.star_key_check(star).count() == 0
    again = {r.table_name: (r.rows_inserted, r.rows_closed) for r in warehouse.refresh(s, where, warehouse.DEFAULT_REFRESH, partition_facts=True).collect()}
    assert all(v == (0, 0) for v in again.values())
