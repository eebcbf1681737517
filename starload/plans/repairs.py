"""Repairs of a published usage fact: late records, and facts without a known carrier.

The fact is kept with the origin of each row (feed, record id, carrier code
as delivered), in folders by whether the carrier is known and by day. So late
records are looked for among their own days only, and giving facts their carrier
rewrites none of those that have one. Every repair changes the fact in one
publish, or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.config import UNKNOWN_KEY
from starload.functions.dates import date_key
from starload.functions.text import clean
from starload.operators.lookups import known_rows, materialize, sized_broadcast, version_lookup
from starload.plans.facts import USAGE_ORIGIN, Dims, max_id, new_usage_facts
from starload.sources import files
from starload.sources.schemas import target_columns
from starload.sources.sinks import manifest, part_path, publish, read_parts, read_table, write_part

FACT = "fact_roaming"
ASIDE = "quarantine/fact_roaming"
_LAYOUT = ["unknown", "sk_fecha"]


def _laid_out(facts: DataFrame) -> DataFrame:
    # Rebalancing gives each day few files, and splits a busy one.
    return facts.withColumn("unknown", (F.col("sk_operador") == UNKNOWN_KEY).cast("string")).hint("rebalance", "sk_fecha")


def write_usage_facts(facts: DataFrame, folder: str) -> None:
    """Write facts with their origin in the layout that repairs rely on."""
    _laid_out(facts).write.mode("overwrite").partitionBy(*_LAYOUT).parquet(folder)
    if files.names(folder) == ["_SUCCESS"]:  # no rows, so no file that names the columns
        _laid_out(facts).limit(0).write.mode("overwrite").parquet(folder)


def usage_fact_folders(folder: str) -> list[str]:
    """The folders of facts with and without a known carrier, which are parts of a table of their own."""
    return [f"{folder}/{name}" for name in files.names(folder) if name.startswith("unknown=")] or [folder]


def _write(facts: DataFrame, warehouse: str) -> list[str]:
    part = write_part(_laid_out(facts), warehouse, FACT, _LAYOUT)
    return [f"{part}/{name}" for name in files.names(part_path(warehouse, part)) if name.startswith("unknown=")]


def append_late_usage(late: DataFrame, warehouse: str, dims: Dims) -> DataFrame:
    """Append those of the ``late`` feed rows whose records the fact lacks; returns the new facts with their origin.

    ``late`` holds one row for each record. A record is looked for on its event
    day, as its deliveries agree on the event. Rows that cannot load are set
    aside with their reason. What a run appended or set aside, a rerun finds.
    """
    spark, parts = late.sparkSession, manifest(warehouse)
    facts, aside = read_table(spark, warehouse, FACT), read_table(spark, warehouse, ASIDE)
    # Stored, as finding these few rows takes a search of all feeds.
    late = materialize(late.withColumn("__day", date_key("fecha_hora", None)))
    days = [r[0] for r in late.select("__day").distinct().collect()]  # one for each day at most
    record = ["feed", "id_registro", "__day"]
    loaded = facts.where(F.col("sk_fecha").isin(days)).select("feed", "id_registro", F.col("sk_fecha").alias("__day"))
    # Late records are few: facts are compared with them where they lie, and only those found are moved.
    known = loaded.join(sized_broadcast(late.select(record), bound=known_rows(late)), record, "left_semi")
    new = late.join(known, record, "left_anti").drop("__day")
    if aside is not None:
        new = new.join(aside.select("feed", "id_registro"), ["feed", "id_registro"], "left_anti")
    result = new_usage_facts(new, dims, max_id(facts) + 1, with_origin=True)
    appended = _write(result.table, warehouse)
    refused = write_part(result.quarantine, warehouse, ASIDE)
    changed = {FACT: [*parts[FACT], *appended]} if appended else {}
    if not read_parts(spark, warehouse, [refused]).isEmpty():
        changed[ASIDE] = [*parts.get(ASIDE, []), refused]
    if changed:
        publish(warehouse, changed)
    found = read_parts(spark, warehouse, appended) if appended else facts.limit(0)
    return found.select("feed", "id_registro", *target_columns(FACT))


def repair_unknown_operators(spark: SparkSession, warehouse: str, operators: DataFrame) -> DataFrame:
    """Give facts of the unknown carrier the one that their cleaned code names; returns the whole fact.

    The version valid on the event day counts (the highest key of several), else
    the carrier's first one, since traffic may come before a carrier enters the
    master. Other columns and facts stay as they are, and so do the files of
    facts with a known carrier.
    """
    parts = manifest(warehouse)[FACT]
    unknown = [part for part in parts if part.rstrip("/").endswith("unknown=true")]
    if unknown:
        versions = operators.where(F.col("sk_operador") != UNKNOWN_KEY)
        facts = read_parts(spark, warehouse, unknown).drop("sk_operador").withColumn("__code", clean("id_operador"))
        day = F.try_to_date(F.col("sk_fecha").cast("string"), "yyyyMMdd")
        keyed = version_lookup(
            facts, F.col("__code"), day, versions, "nk_id_operador", "sk_operador", "fecha_inicio_vigencia", "fecha_fin_vigencia"
        )
        first = versions.groupBy(F.col("nk_id_operador").alias("__code")).agg(
            F.min(F.struct("fecha_inicio_vigencia", "sk_operador"))["sk_operador"].alias("__first")
        )
        keyed = keyed.join(sized_broadcast(first, bound=known_rows(operators)), "__code", "left")
        key = F.when(F.col("sk_operador") != UNKNOWN_KEY, F.col("sk_operador")).otherwise(F.coalesce("__first", F.lit(UNKNOWN_KEY)))
        repaired = _write(keyed.withColumn("sk_operador", key).select(*target_columns(FACT), *USAGE_ORIGIN), warehouse)
        if any(part.endswith("unknown=false") for part in repaired):  # else none has found its carrier
            parts = [part for part in parts if part not in unknown] + repaired
            publish(warehouse, {FACT: parts})
    return read_parts(spark, warehouse, parts).select(*target_columns(FACT))
