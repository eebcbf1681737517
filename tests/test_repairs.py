"""Late records, facts without a carrier, the monthly cycle and the quarantine register."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.operators.quality import first_violation
from starload.plans import repairs, replay, warehouse
from starload.plans.facts import usage_fact_increment
from starload.plans.star import TABLES, read_star
from starload.sources import Sources
from starload.sources.sinks import manifest, publish, read_table

RUN_DAYS = [dt.date(2024, m, 1) for m in (2, 3, 4)]
RECORD = ["feed", "id_registro"]


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return Sources(spark, str(data_dir / "odd"))


@pytest.fixture(scope="module")
def replayed(sources, tmp_path_factory):
    return replay.replayed_usage(sources, str(tmp_path_factory.mktemp("replay")), run_days=RUN_DAYS)


@pytest.fixture
def fact(replayed, tmp_path):
    """A warehouse over the replayed fact, whose files it shares."""
    publish(str(tmp_path), {repairs.FACT: replayed.folders})
    return str(tmp_path)


def totals(facts):
    return facts.agg(F.count("*"), F.countDistinct("id_hecho"), *[F.sum(c) for c in ("monto_sdr", "volumen_kb", "id_hecho", "sk_tasa")]).first()


def test_an_increment_reads_the_feeds_once(sources, replayed):
    """Numbering, lookups and the quarantine work on the new rows as stored, not on the feeds again."""
    result, _ = usage_fact_increment(sources, None, replayed.dims, RUN_DAYS[0])
    assert result.table.count() > 0
    for rows in (result.table, result.quarantine):
        assert not [name for name in rows.inputFiles() if "byte_" in name]


def test_late_records_are_appended_once(spark, sources, replayed, fact):
    late = replay.late_usage(sources, RUN_DAYS)
    before = manifest(fact)[repairs.FACT]
    added = repairs.append_late_usage(late, fact, replayed.dims)
    ids = added.agg(F.min("id_hecho"), F.max("id_hecho"), F.count("*")).first()
    top = replayed.facts.agg(F.max("id_hecho")).first()[0]
    assert ids[2] > 0 and (ids[0], ids[1]) == (top + 1, top + ids[2])
    assert manifest(fact)[repairs.FACT][: len(before)] == before

    # Every record with an event time is now in the fact or set aside, and none twice.
    rows = read_table(spark, fact, repairs.FACT)
    assert rows.groupBy(*RECORD, "id_hecho").count().where("count > 1").isEmpty()
    assert added.join(replayed.facts, RECORD, "left_semi").isEmpty()
    wanted = replay.usage_with_marks(sources, RUN_DAYS).where("fecha_hora is not null and __bad is null").select(*RECORD).distinct()
    assert wanted.join(rows, RECORD, "left_anti").isEmpty()
    aside = read_table(spark, fact, repairs.ASIDE)
    late_and_wrong = late.withColumn("sk_fecha", F.date_format("fecha_hora", "yyyyMMdd").cast("int")).where(
        first_violation("fact_roaming", ["sk_fecha"], skip=["NOT_NULL"]).isNotNull()
    )
    assert late_and_wrong.isEmpty() or aside.where("reason is not null").count() >= late_and_wrong.count()

    after = manifest(fact)
    assert repairs.append_late_usage(late, fact, replayed.dims).isEmpty()
    assert manifest(fact) == after


def test_the_search_for_late_records_runs_once(spark, sources, replayed, fact):
    late, found = replay.late_usage(sources, RUN_DAYS), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    repairs.append_late_usage(late.mapInArrow(counted, late.schema), fact, replayed.dims)
    assert found.value == late.count() > 0


def test_a_late_record_is_looked_for_among_its_day_only(spark, fact):
    plan = read_table(spark, fact, repairs.FACT).where(F.col("sk_fecha").isin([20240105])).select(*RECORD)
    shown = plan._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(sk_fecha" in shown or "PartitionFilters: [(sk_fecha" in shown


def test_known_carriers_are_given_back(spark, replayed, fact):
    before = replayed.facts
    parts = manifest(fact)[repairs.FACT]
    after = repairs.repair_unknown_operators(spark, fact, replayed.dims.operador)
    assert totals(after) == totals(before)
    kept = [p for p in parts if p.endswith("unknown=false")]
    assert kept and set(kept) <= set(manifest(fact)[repairs.FACT])

    versions = {}
    for v in replayed.dims.operador.where("sk_operador <> -1").collect():
        versions.setdefault(v.nk_id_operador, []).append((v.fecha_inicio_vigencia, v.sk_operador, v.fecha_fin_vigencia))
    new, repaired = {r.id_hecho: r.sk_operador for r in after.collect()}, 0
    for r in before.collect():
        expected = r.sk_operador
        if expected == -1:
            own = versions.get((r.id_operador or "").strip(" \t\n ").upper(), [])
            day = dt.datetime.strptime(str(r.sk_fecha), "%Y%m%d").date()
            valid = [key for first, key, last in own if first <= day <= last]
            expected = max(valid) if valid else min(own)[1] if own else -1
            repaired += expected != -1
        assert new[r.id_hecho] == expected
    assert repaired > 0

    published = manifest(fact)
    again = repairs.repair_unknown_operators(spark, fact, replayed.dims.operador)
    assert {r.id_hecho: r.sk_operador for r in again.collect()} == new and manifest(fact) == published


def contents(spark, where):
    star = read_star(spark, where)
    return {name: sorted(map(str, getattr(star, name).collect())) for name in TABLES}


def test_stopped_monthly_cycle_goes_on_where_it_was(spark, sources, replayed, tmp_path, monkeypatch):
    where, first = str(tmp_path / "star"), dt.date(2024, 1, 1)
    increment, calls = warehouse.shipment_fact_increment, []

    def stops_in_the_second_month(*args):
        calls.append(args)
        if len(calls) == 2:
            raise ValueError("no such log")
        return increment(*args)

    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "shipment_fact_increment", stops_in_the_second_month)
        with pytest.raises(warehouse.LoadFailed) as failure:
            warehouse.monthly_cycle(sources, where, first, RUN_DAYS)
    assert failure.value.step == "fact_envio_tap"
    assert [r[0] for r in read_table(spark, where, warehouse.RUNS).select("run_day").distinct().collect()] == RUN_DAYS[:1]

    runs = warehouse.monthly_cycle(sources, where, first, RUN_DAYS)
    assert runs.count() == 5 * len(RUN_DAYS) == runs.select("run_day", "table_name").distinct().count()
    found = contents(spark, where)
    assert found["fact_roaming"] == sorted(map(str, replayed.facts.select(*read_star(spark, where).fact_roaming.columns).collect()))
    assert found["dim_operador"] == sorted(map(str, replayed.dims.operador.collect()))
    inserted = {r[0]: r[1] for r in runs.groupBy("table_name").agg(F.sum("rows_inserted")).collect()}
    assert inserted["fact_roaming"] == len(found["fact_roaming"]) and inserted["fact_envio_tap"] == len(found["fact_envio_tap"]) > 0

    last = RUN_DAYS[-1]
    again = warehouse.refresh(sources, where, warehouse.RefreshParams(last, last, last, last))
    assert again.where("rows_inserted + rows_closed > 0").isEmpty()
