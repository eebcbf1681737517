import datetime as dt

from pyspark.sql import functions as F

from starload.functions import clean, clean_or, date_key, recode, strip_only
from starload.operators.dedup import first_registered
from starload.operators.quality import first_violation
from starload.plans.dimensions import calendar_dimension


def test_clean_strips_unicode_space_and_upper_cases(spark):
    rows = [(" op1\t",), (" ab c ",), (None,), ("",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(clean("v")).collect()]
    assert got == ["OP1", "AB C", None, ""]


def test_clean_or_defaults_null_but_keeps_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" x ",)], "v string")
    assert [r[0] for r in df.select(clean_or("v", "dflt")).collect()] == ["DFLT", "", "X"]


def test_strip_only_keeps_case(spark):
    df = spark.createDataFrame([("  +349",)], "v string")
    assert df.select(strip_only("v")).first()[0] == "+349"


def test_recode_passes_unmapped_values(spark):
    df = spark.createDataFrame([("GPRS",), ("SMS",), (None,)], "v string")
    got = [r[0] for r in df.select(recode(F.col("v"), {"GPRS": "GPRS - DATOS MÓVILES"})).collect()]
    assert got == ["GPRS - DATOS MÓVILES", "SMS", None]


def test_date_key_of_timestamp_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(date_key("t")).collect()] == [20240229, -1]


def test_calendar_counts_and_leap_day(spark):
    cal = calendar_dimension(spark)
    assert cal.count() == 4019
    assert cal.where("es_fin_semana").count() == 1148
    assert cal.where("es_fin_mes").count() == 132
    leap = cal.where("sk_fecha = 20240229").first()
    assert (leap.nombre_mes, leap.dia_semana, leap.trimestre, leap.es_fin_mes) == ("Febrero", "Jueves", 1, True)
    unknown = cal.where("sk_fecha = -1").first()
    assert (unknown.anio_mes, unknown.nombre_mes) == (190001, "DESCONOCIDO")


def test_wall_clock_durations_ignore_the_session_time_zone(spark):
    from starload.functions.dates import ntz_lit, wall_micros

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:20 does not exist in New York on 2024-03-10; wall-clock rows must not shift.
        df = spark.createDataFrame([("2024-03-10 01:30:00", "2024-03-10 02:20:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        row = df.select(
            ((wall_micros("b") - wall_micros("a")) / 60_000_000).alias("minutes"),
            (F.col("b") >= ntz_lit(dt.datetime(2024, 3, 10, 2, 20))).alias("on_or_after"),
        ).first()
        assert (row.minutes, row.on_or_after) == (50, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_amounts_are_out_of_range_where_the_cast_overflows(spark):
    amounts = ["999998", "999999.99994", "999999.99995", "1000000", "-999999.99994", "-999999.99995", None]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id int, a string")
    checked = rows.select("id", F.col("a").cast("decimal(14,5)").alias("monto_sdr")).withColumn(
        "reason", first_violation("fact_roaming", ["monto_sdr"], skip=["NOT_NULL"])
    )
    assert [r.id for r in checked.where("reason = 'OUT_OF_RANGE'").orderBy("id").collect()] == [2, 3, 5]


def test_usage_records_are_sorted_only_in_their_own_task(spark):
    rows = spark.createDataFrame(
        [("GPRS", 1, "late", 2), ("GPRS", 1, "first", 1), ("CAMEL", 1, "other", 3)], "feed string, id_registro long, v string, fecha_registro int"
    )
    kept = first_registered(rows, count_as="n")
    assert sorted(map(tuple, kept.collect())) == [("CAMEL", 1, "other", 3, 1), ("GPRS", 1, "first", 1, 2)]
    before_shuffle = kept._jdf.queryExecution().sparkPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
