"""Tables and replays in a store that only Spark can open."""

import datetime as dt
from pathlib import Path

import pytest

from starload.functions.dates import wall_hour
from starload.plans import replay
from starload.plans.reports import carrier_day_grid
from starload.sources import Sources, files, sinks


@pytest.fixture
def store(spark, tmp_path):
    """A mounted folder whose address no local file call understands."""
    name = f"s{abs(hash(tmp_path))}"
    spark.sparkContext._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./w", f"file://{tmp_path}")
    return f"viewfs://{name}/w"


def test_tables_are_replaced_and_extended_in_any_store(spark, store):
    ids = lambda table: sorted(r.id for r in sinks.read_table(spark, store, table).collect())
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert sinks.read_table(spark, store, "fact") is None
    sinks.replace_tables(store, {"fact": rows(1, 2), "other": rows(7)})
    sinks.write_part(rows(3), store, "fact")  # a job that stops before it publishes
    assert ids("fact") == [1, 2]
    part = sinks.write_part(rows(3), store, "fact")
    sinks.publish(store, {"fact": [*sinks.manifest(store)["fact"], part]})
    assert ids("fact") == [1, 2, 3] and ids("other") == [7]
    sinks.replace_tables(store, {"fact": rows(9)})
    assert ids("fact") == [9] and ids("other") == [7]
    assert not Path("viewfs:").exists()


def test_fingerprint_follows_a_changed_file(spark, store):
    files.replace_text(f"{store}/a", "x")
    before = files.fingerprint(f"{store}/a")
    files.replace_text(f"{store}/a", "longer")
    assert files.fingerprint(f"{store}/a") != before and files.read_text(f"{store}/a") == "longer"


def test_shipment_replay_gives_the_same_rows_in_any_store(spark, store, tmp_path, data_dir):
    sources, days = Sources(spark, str(data_dir / "sf0.001")), [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    run = lambda folder: sorted(map(str, replay.shipment_monthly_replay(sources, folder, run_days=days).collect()))
    remote = run(f"{store}/replay")
    assert remote and remote == run(str(tmp_path / "local"))


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hour = spark.sql("select timestamp_ntz'2024-03-10 02:20:00' as t").select(wall_hour("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2024-03-10 02:00:00"


def test_day_grid_leaves_out_carriers_that_start_later(spark):
    daily = spark.createDataFrame([("A", dt.date(2024, 6, 29), 1.0), ("B", dt.date(2024, 7, 2), 1.0)], "nk_id_operador string, fecha date, volumen_kb double")
    grid = carrier_day_grid(daily, dt.date(2024, 6, 30))
    assert sorted((r.nk_id_operador, r.fecha.day) for r in grid.select("nk_id_operador", "fecha").collect()) == [("A", 29), ("A", 30)]
