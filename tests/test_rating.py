"""Charges against tariffs, over a few rows made up for the test."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from starload.plans import rating
from starload.sources import Sources
from starload.sources.schemas import SOURCE_SCHEMAS, target_schema

DAY, T = dt.date, dt.datetime
OPEN = DAY(2999, 12, 31)


def test_ratio_is_exact_and_rounded_once(spark):
    draw, rows = random.Random(1), []
    for _ in range(500):
        a, b, c = (Decimal(draw.randrange(10 ** draw.randint(1, n))) for n in (14, 10, 12))
        rows.append((draw.choice([1, -1]) * a / 100, b / 10_000, (c + 1) / 1_000_000))
    rows += [(Decimal("0.50"), Decimal("0.0001"), Decimal(1)), (Decimal("-0.50"), Decimal("0.0001"), Decimal(1))]  # halves
    rows += [(Decimal("999999999999.99"), Decimal("999999.9999"), Decimal("0.000001"))]
    made = spark.createDataFrame(rows, "a decimal(14,2), b decimal(10,4), c decimal(12,6)")
    with localcontext(prec=80):
        for r in made.select("*", rating.exact_ratio(F.col("a"), F.col("b"), F.col("c")).alias("ratio")).collect():
            assert r.ratio == (r.a * r.b / r.c).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_verdicts(spark, tmp_path):
    def session(i, tariff, time, quantity, charge, registered=T(2024, 5, 1)):
        number = lambda x: None if x is None else Decimal(x)
        return (i, "A1", tariff, time, number(quantity), number(charge), None, None, registered)

    noon = T(2024, 3, 10, 12)
    sessions = [
        session(1, 7, noon, 100, "1.0000"),  # in SDR: 100 * 0.01
        session(1, 7, noon, 100, "9.0000", T(2024, 5, 2)),  # a later delivery does not count
        session(2, 7, noon, 100, "1.0001"),
        session(3, 8, noon, 100, "2.0000"),  # in USD at 1.25: 100 * 0.03 / 1.25 = 2.4
        session(4, 8, T(2024, 3, 5), 100, "2.0000"),  # at the very start of the first rates: the higher key, 1.5
        session(5, 8, T(2024, 3, 4, 23), 100, "2.0000"),  # before any rate
        session(6, 9, noon, 100, "2.0000"),  # in EUR, whose factor is 0
        session(7, 7, None, 100, "1.0000"),
        session(8, 7, noon, None, "1.0000"),
        session(9, 7, noon, 100, None),
        session(10, None, noon, 100, "1.0000"),
        session(11, -1, noon, 100, "1.0000"),
        session(12, 7, T(2024, 4, 1), 100, "2.0000"),  # the next version of the tariff
    ]
    tables = {"byte_gprs_sv": sessions, "byte_portal_sv": [], "byte_camel_sv": [(50, "A1", 7, noon, Decimal("0.0100"), None, None, noon)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    cost = lambda key, nk, amount, currency, first=DAY(2024, 1, 1), last=OPEN: (key, nk, "GPRS", Decimal(amount), currency, first, last)
    tariffs = [
        cost(-1, -1, 0, "N/A"), cost(1, 7, "0.01", "SDR", last=DAY(2024, 3, 31)), cost(2, 8, "0.03", "USD"), cost(3, 9, "0.03", "EUR"),
        cost(4, 7, "0.02", "SDR", first=DAY(2024, 4, 1)),
    ]
    factor = lambda key, to, amount, day: (key, key, "SDR", to, Decimal(amount), T(2024, 3, day), T(2024, 3, day))
    rates = [factor(1, "USD", "1.4", 5), factor(2, "USD", "1.5", 5), factor(3, "USD", "1.25", 9), factor(4, "EUR", "0", 9), factor(5, "GBP", "3", 10)]
    found = rating.tariff_rating_check(
        Sources(spark, str(tmp_path)),
        spark.createDataFrame(tariffs, target_schema("dim_tarifa")), spark.createDataFrame(rates, target_schema("dim_tasa_cambio")),
    )
    got = {r.id_registro: (r.sk_tarifa, None if r.expected_sdr is None else float(r.expected_sdr), r.verdict) for r in found.collect()}
    assert got == {
        1: (1, 1.0, "OK"), 2: (1, 1.0, "OVER"), 3: (2, 2.4, "UNDER"), 4: (2, 2.0, "OK"), 5: (2, None, "UNRATED"), 6: (3, None, "UNRATED"),
        7: (-1, None, "UNRATED"), 8: (1, None, "UNRATED"), 9: (1, None, "UNRATED"), 10: (-1, None, "UNRATED"), 11: (-1, None, "UNRATED"),
        12: (4, 2.0, "OK"), 50: (1, 0.01, "OK"),
    }
