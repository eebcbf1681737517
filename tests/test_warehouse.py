"""The star changes as a whole, and nothing set aside is lost."""

import pytest
from pyspark.sql import functions as F

from starload.plans import legacy, queries, warehouse
from starload.plans.star import TABLES, read_star
from starload.sources import Sources
from starload.sources.sinks import manifest, read_table


def carrier_totals(spark, where):
    star = read_star(spark, where)
    joined = star.fact_roaming.join(star.dim_operador, "sk_operador")
    return sorted(map(tuple, joined.groupBy("nk_id_operador").agg(F.count("*"), F.sum("monto_sdr")).collect()))


def set_aside(spark, where, run_day=None):
    found = {}
    for name in TABLES[1:]:
        rows = read_table(spark, where, warehouse.quarantine(name))
        if "run_day" in rows.columns:
            rows = rows.where(F.col("run_day").eqNullSafe(F.lit(run_day)))
        elif run_day:
            rows = rows.limit(0)
        found[name] = rows.count()
    return found


def test_failed_jobs_change_nothing_and_quarantine_is_kept(spark, data_dir, tmp_path, monkeypatch):
    sources, where = Sources(spark, str(data_dir / "odd")), str(tmp_path / "wh")
    report = warehouse.initial_load(sources, where, warehouse.DEFAULT_STATE).collect()
    aside = {r.table_name: r.rows_quarantined for r in report if r.table_name != "dim_tiempo"}
    assert set_aside(spark, where) == aside and sum(aside.values()) > 0
    before, totals = manifest(where), carrier_totals(spark, where)

    def stops(*_):
        raise ValueError("no such feed")

    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "usage_fact_rows", stops)
        with pytest.raises(warehouse.LoadFailed, match="no such feed") as failure:
            warehouse.initial_load(sources, where)
    assert failure.value.step == "fact_roaming"

    def repeated(*args):
        result, mark = increment(*args)
        return result._replace(table=result.table.withColumn("id_hecho", F.lit(1).cast("long"))), mark

    increment = warehouse.usage_fact_increment
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "usage_fact_increment", repeated)
        with pytest.raises(warehouse.LoadFailed, match="fact_roaming"):
            warehouse.refresh(sources, where, warehouse.DEFAULT_REFRESH)
    assert manifest(where) == before and carrier_totals(spark, where) == totals

    report = warehouse.refresh(sources, where, warehouse.DEFAULT_REFRESH).collect()
    assert set_aside(spark, where, warehouse.DEFAULT_REFRESH.run_day) == {r.table_name: r.rows_quarantined for r in report}
    assert set_aside(spark, where) == aside


def test_earlier_design_is_replaced_on_each_run(spark, data_dir, tmp_path):
    sources, where = Sources(spark, str(data_dir / "odd")), str(tmp_path / "wh")
    contents = []
    for _ in range(2):
        report = legacy.load_tables(sources, where).collect()
        contents.append({name: sorted(map(str, read_table(spark, where, name).collect())) for name in manifest(where)})
    assert contents[0] == contents[1]
    assert [(r.table_name, r.rows_loaded) for r in report] == [(r.table_name, len(contents[0][r.table_name])) for r in report]
    assert len(report) == 6 and all(r.rows_loaded for r in report)


def test_dimension_jobs_keep_what_they_set_aside(spark, data_dir, tmp_path, monkeypatch):
    folder, made = str(data_dir / "odd"), []

    def new_folder(_, name):
        made.append(str(tmp_path / f"{len(made)}-{name}"))
        return made[-1]

    monkeypatch.setattr(queries, "new_run_dir", new_folder)
    found = {}
    for job in ("operator_dimension_refresh", "tariff_dimension_refresh", "rate_dimension_refresh", "usage_fact_load", "shipment_fact_load"):
        assert getattr(queries, job)(spark, folder).count() > 0
        name = made[-1].rsplit("-", 1)[1]
        found[job] = read_table(spark, made[-1], warehouse.quarantine(name))
        assert found[job].where("reason is null").isEmpty()
    assert found["usage_fact_load"].count() > 0 and found["operator_dimension_refresh"].count() > 0
