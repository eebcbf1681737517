"""Jobs over small source tables built here, with the odd rows each rule is about.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.plans import dimensions as D
from starload.plans.facts import Dims, shipment_fact_increment, shipment_fact_rows, usage_fact_increment, usage_fact_rows
from starload.sources.readers import Sources
from starload.sources.schemas import SOURCE_SCHEMAS

T = dt.datetime
DAY = dt.date


def _write(spark, root, table, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).write.parquet(str(root / f"{table}.parquet"))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("sources")
    _write(spark, root, "pais", [("ESP", "España", "+34"), (" fra\t", None, None)])
    _write(spark, root, "operadores", [
        (" op1\t", None, None, None, DAY(2024, 3, 1)),
        ("OP2", "Dos", "activo", "ESP", DAY(2024, 3, 1)),
        ("OP2", "Dos", "activo", "ESP", DAY(2024, 4, 1)),
        ("op1", "Uno", "suspendido", "ESP", DAY(2024, 4, 1)),
    ])
    _write(spark, root, "tarifas", [
        (1, "gprs", Decimal("1.000000"), "sdr", DAY(2023, 1, 1), None, DAY(2024, 3, 1)),
        (2, " sms ", Decimal("2.000000"), None, DAY(2023, 1, 1), DAY(2024, 1, 10), DAY(2024, 3, 1)),
        (1, "gprs", Decimal("1.000040"), "sdr", DAY(2023, 1, 1), None, DAY(2024, 4, 1)),
        (2, " sms ", Decimal("2.000050"), None, DAY(2023, 1, 1), DAY(2024, 1, 10), DAY(2024, 4, 1)),
        (3, None, Decimal("1.000000"), "EURO", DAY(2023, 1, 1), None, DAY(2024, 4, 1)),
    ])
    _write(spark, root, "tasa_de_cambio", [
        (1, "SDR", "USD", Decimal("1.300000"), T(2024, 1, 2), T(2024, 3, 14)),
        (2, "SDR", "USD", Decimal("1.310000"), T(2024, 3, 16), None),
        (3, "SDR", "EUR", Decimal("1.200000"), T(2024, 1, 5, 6), None),
        (4, None, "USD", None, T(2024, 1, 1), None),
    ])
    feed = "byte_gprs_sv"
    _write(spark, root, feed, [
        (1, " op1", 1, T(2024, 3, 14, 23, 59), Decimal("10.00"), Decimal("1.0000"), None, "apn", T(2024, 3, 15)),
        (2, "OP2", None, T(2024, 3, 15, 0, 0), None, None, Decimal("1.0000"), None, T(2024, 3, 15, 1)),
        (3, "OP2", 2, None, Decimal("1.00"), Decimal("1.0000"), Decimal("1.0000"), None, T(2024, 3, 15, 2)),
        (4, "OP2", 2, T(1970, 1, 1), Decimal("1.00"), Decimal("1.0000"), Decimal("1.0000"), None, T(2024, 3, 15, 3)),
        (5, "OP2", 2, T(2024, 3, 20), Decimal("1.00"), Decimal("1000000.0000"), Decimal("1.0000"), None, T(2024, 3, 20, 1)),
        (6, "op1", 1, T(2024, 4, 2, 12), Decimal("5.00"), Decimal("2.0000"), Decimal("2.0000"), None, T(2024, 4, 2, 13)),
        (7, "XXXXX", 1, T(2024, 3, 15, 12), Decimal("5.00"), Decimal("2.0000"), Decimal("2.0000"), None, T(2024, 4, 2, 13)),
    ])
    _write(spark, root, "byte_portal_sv", [])
    _write(spark, root, "byte_camel_sv", [])
    _write(spark, root, "byte_envio_tap_log", [
        (1, "F1", "OP2", T(2024, 3, 10, 5), None, "pen", None, None, None, None, T(2024, 3, 10, 6)),
        (2, "F2", "op1", T(2024, 4, 2, 5), None, "pen", 5, Decimal("3.0000"), None, None, T(2024, 4, 2, 6)),
        (3, "F3", "OP2", T(2024, 3, 11, 5), T(2024, 3, 11, 6), "x" * 31, 1, Decimal("1.0000"), 1, None, T(2024, 3, 11, 7)),
    ])
    return Sources(spark, str(root))


def test_operator_load_cleans_and_defaults(built):
    dim = D.operator_dimension_load(built, DAY(2024, 3, 1)).table
    row = dim.where("nk_id_operador = 'OP1'").first()
    assert (row.nombre_operador, row.status, row.nk_id_pais, row.nombre_pais, row.prefijo_telefonico) == (
        "OPERADOR DESCONOCIDO", "DESCONOCIDO", "N/D", "PAÍS DESCONOCIDO", "000"
    )
    assert (row.fecha_inicio_vigencia, row.fecha_fin_vigencia) == (DAY(1900, 1, 1), DAY(2999, 12, 31))


def test_tariff_refresh_compares_costs_at_four_places(built):
    base = D.tariff_dimension_load(built, DAY(2024, 3, 1)).table
    res = D.tariff_dimension_refresh_from(base, built, DAY(2024, 4, 1), DAY(2024, 4, 1))
    got = sorted((r.nk_id_tarifa, r.costo_unidad, r.fecha_inicio_vigencia, r.fecha_fin_vigencia) for r in res.table.collect())
    # Tariff 1 moves by 0.00004 and stays; tariff 2 had a finite end, so it opens again at 2.0001.
    assert (1, Decimal("1.0000"), DAY(2023, 1, 1), DAY(2999, 12, 31)) in got
    assert (2, Decimal("2.0001"), DAY(2024, 4, 1), DAY(2999, 12, 31)) in got
    assert res.closed.count() == 0
    reasons = {r.reason for r in res.quarantine.collect()}
    assert reasons == {"NOT_NULL"}


def test_full_usage_load_quarantines_overflow_and_clock_reset(built):
    dims = Dims(D.operator_dimension_load(built, DAY(2024, 4, 1)).table, D.tariff_dimension_load(built, DAY(2024, 3, 1)).table,
                D.rate_dimension_load(built).table)
    res = usage_fact_rows(built, dims)
    reasons = sorted(r.reason for r in res.quarantine.collect())
    assert reasons == ["NOT_IN_CALENDAR", "OUT_OF_RANGE"]
    facts = {r.id_hecho: r for r in res.table.collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5]
    by_amount = {(r.sk_fecha, r.monto_sdr): r for r in facts.values()}
    null_time = by_amount[(-1, Decimal("1.0000"))]
    assert (null_time.sk_tasa, null_time.sk_operador) == (-1, dims.operador.where("nk_id_operador = 'OP2'").first().sk_operador)
    unknown = [r for r in facts.values() if r.sk_operador == -1]
    assert len(unknown) == 1


def test_incremental_usage_load_uses_interval_rates_and_the_mark(spark, built):
    dims = Dims(D.operator_dimension_load(built, DAY(2024, 4, 1)).table, D.tariff_dimension_load(built, DAY(2024, 3, 1)).table,
                D.rate_dimension_load(built).table)
    state = usage_fact_rows(built, dims, registered_before=DAY(2024, 3, 15)).table
    assert state.count() == 0
    res, mark = usage_fact_increment(built, state, dims, DAY(2024, 4, 3))
    assert mark == 19000101
    rates = {r.sk_fecha: r.sk_tasa for r in res.table.collect()}
    sdr_usd = {r.nk_id_tasa: r.sk_tasa for r in dims.tasa.collect()}
    # 03-14 23:59 is after the first rate's last instant (03-14 00:00); 04-02 falls in the second.
    assert rates[20240314] == -1 and rates[20240402] == sdr_usd[2] and rates[20240315] == -1


def test_shipment_defaults_differ_between_full_and_incremental(built):
    op = D.operator_dimension_load(built, DAY(2024, 4, 1)).table
    full = shipment_fact_rows(built, Dims(op))
    row = full.table.where("sk_fecha_creacion = 20240310").first()
    assert (row.intento_transmision, row.sk_fecha_envio, row.estado_envio) == (0, -1, "PEN")
    assert [r.reason for r in full.quarantine.collect()] == ["TOO_LONG"]
    inc, _ = shipment_fact_increment(built, None, Dims(op), DAY(2024, 4, 3))
    row = inc.table.where("sk_fecha_creacion = 20240310").first()
    assert (row.intento_transmision, row.sk_fecha_envio, row.estado_envio) == (1, -1, "pen")


def test_high_water_mark_skips_loaded_days(built):
    dims = Dims(D.operator_dimension_load(built, DAY(2024, 4, 1)).table, D.tariff_dimension_load(built, DAY(2024, 3, 1)).table,
                D.rate_dimension_load(built).table)
    state = usage_fact_rows(built, dims, registered_before=DAY(2024, 3, 16)).table
    res, mark = usage_fact_increment(built, state, dims, DAY(2024, 4, 3))
    assert mark == 20240315
    # Record 7 (event 03-15, registered late) is never loaded; record 6 (04-02) and 5 (overflow, set aside) are past the mark.
    assert sorted(r.sk_fecha for r in res.table.collect()) == [20240402]
    assert [r.reason for r in res.quarantine.collect()] == ["OUT_OF_RANGE"]
    assert res.table.agg(F.min("id_hecho")).first()[0] == state.agg(F.max("id_hecho")).first()[0] + 1
