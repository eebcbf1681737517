"""Statements and reconciliation over a few rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from starload.plans import settlement
from starload.sources import Sources
from starload.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture
def sources(spark, tmp_path):
    at = lambda month, day=5: dt.datetime(2024, month, day)
    usage = lambda i, carrier, month, amount: dict(
        id_sesion=i, id_operador=carrier, fecha_hora_conexion=at(month), monto_sdr=Decimal(amount), fecha_registro=at(month, 6)
    )
    file = lambda i, name, status: dict(
        id_log=i, nombre_archivo=name, id_operador="a1 ", fecha_creacion=at(1), estado_envio=status, intento_transmision=1,
        fecha_registro=at(1),
    )
    line = lambda i, name, amount: dict(id_registro=i, origen="GPRS", nombre_archivo=name, monto_sdr=Decimal(amount))
    answer = lambda i, name, day, result: dict(id_respuesta=i, nombre_archivo=name, fecha_respuesta=at(1, day), resultado=result)
    paid = lambda i, month, amount: dict(id_pago=i, id_operador="A1", anio_mes=month, monto_sdr=Decimal(amount))
    rows = {
        "operadores": [dict(id_operador=" a1"), dict(id_operador="B2")],
        "byte_gprs_sv": [usage(1, "A1", 1, 10), usage(1, "A1", 1, 10), usage(2, "a1 ", 2, 5), usage(4, "A1", 1, 1), usage(5, "XX", 1, 7)],
        "byte_portal_sv": [],
        "byte_camel_sv": [],
        "byte_envio_tap_log": [file(1, "F1", "env"), file(2, "F2", "ENV"), file(3, "F3", "PEN")],
        "byte_tap_respuesta": [answer(1, "F1", 6, "RECH"), answer(2, "F1", 7, " acep"), answer(3, "F2", 6, "ACEP"), answer(4, "F2", 7, "RECH")],
        "byte_tap_detalle": [line(1, "F1", 10), line(1, "F1", 10), line(2, "F2", 6), line(4, "F1", 1), line(4, "F2", 1), line(9, "F1", 3), line(5, "F3", 7)],
        "pago_operador": [paid(1, 202401, 8), paid(1, 202401, 8), paid(2, 202402, 1), paid(3, None, 1)],
    }
    for name, made in rows.items():
        schema = SOURCE_SCHEMAS[name]
        values = [tuple(row.get(c) for c in schema.names) for row in made]
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return Sources(spark, str(tmp_path))


def test_statement_keeps_the_open_balance(sources, tmp_path):
    rows = settlement.write_statements(sources, str(tmp_path / "out")).orderBy("anio_mes").collect()
    assert [tuple(r) for r in rows] == [
        ("A1", 202401, 11, 2, 1, 14, 8, 6),
        ("A1", 202402, 5, 0, 0, 0, 1, 5),
    ]
    assert len(list((tmp_path / "out").glob("settlement_statement/*/partner=A1"))) == 1


def test_records_billed_wrongly_are_found(sources):
    rows = settlement.tap_record_reconciliation(sources).orderBy("id_registro").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (2, "AMOUNT_DIFFERS", "A1", 5, 6, 1),
        (4, "BILLED_TWICE", "A1", 1, 2, 2),
        (5, "NOT_BILLED", "XX", 7, 0, 0),
        (9, "NO_USAGE", None, 0, 3, 1),
    ]


def test_more_records_are_compared_in_more_tasks(sources, monkeypatch):
    monkeypatch.setattr(settlement, "FACT_GROUP_ROWS", 5)  # 5 usage rows and 7 billed lines
    found = settlement.tap_record_reconciliation(sources)
    assert found.rdd.getNumPartitions() == 3
    assert found.count() == 4
