"""What partner carriers owe: monthly statements, and usage matched with the TAP files that bill it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.config import FACT_GROUP_ROWS
from starload.functions.dates import month_key
from starload.functions.text import clean
from starload.operators.dedup import pick_per_key
from starload.plans.shipments import shipment_file_latest_state
from starload.plans.source_reports import deduplicated_usage
from starload.sources.readers import Sources
from starload.sources.schemas import USAGE_FEEDS
from starload.sources.sinks import publish, read_table, write_part


def settlement_statement(sources: Sources) -> DataFrame:
    """Per partner and month: usage charged, files sent and accepted, payments, and the balance still open.

    A file counts as accepted if its latest answer says so. Months follow the
    event for usage, the creation for files and the settled month for
    payments. The balance is what accepted files bill less what was paid, up
    to and including the month. Repeated source rows count once.
    """
    months = ["id_operador", "anio_mes"]
    charged = deduplicated_usage(sources).groupBy(clean("id_operador").alias("id_operador"), month_key("fecha_hora").cast("int").alias("anio_mes"))
    answers = pick_per_key(sources.table("byte_tap_respuesta"), ["nombre_archivo"], [F.col("fecha_respuesta"), F.col("id_respuesta")])
    accepted = answers.where(clean("resultado") == "ACEP").select("nombre_archivo", F.lit(1).alias("accepted"))
    billed = sources.table("byte_tap_detalle").distinct().groupBy("nombre_archivo").agg(F.sum("monto_sdr").alias("billed"))
    sent = shipment_file_latest_state(sources).join(accepted, "nombre_archivo", "left").join(billed, "nombre_archivo", "left")
    is_sent = F.col("final_status") == "ENV"
    is_accepted = is_sent & F.col("accepted").isNotNull()
    paid = sources.table("pago_operador").distinct().groupBy(clean("id_operador").alias("id_operador"), "anio_mes")

    sides = [
        charged.agg(F.sum("monto_sdr").alias("charged_sdr")),
        sent.groupBy("id_operador", month_key("fecha_creacion").cast("int").alias("anio_mes")).agg(
            F.count_if(is_sent).alias("n_files_sent"),
            F.count_if(is_accepted).alias("n_files_accepted"),
            F.sum(F.when(is_accepted, F.col("billed"))).alias("accepted_sdr"),
        ),
        paid.agg(F.sum("monto_sdr").alias("paid_sdr")),
    ]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    partners = sources.table("operadores").select(clean("id_operador").alias("id_operador")).distinct()
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,4)").alias(c)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    monthly = (
        rows.where(F.col("anio_mes").isNotNull())
        .join(partners, "id_operador", "left_semi")
        .groupBy(*months)
        .agg(amount("charged_sdr"), count("n_files_sent"), count("n_files_accepted"), amount("accepted_sdr"), amount("paid_sdr"))
    )
    so_far = Window.partitionBy("id_operador").orderBy("anio_mes")
    balance = F.sum(F.col("accepted_sdr") - F.col("paid_sdr")).over(so_far).cast("decimal(26,4)")
    return monthly.withColumn("open_balance_sdr", balance)


def write_statements(sources: Sources, warehouse: str) -> DataFrame:
    """Replace the table of statements, one folder for each partner so that it can be sent alone."""
    statements = settlement_statement(sources)
    by_partner = statements.withColumn("partner", F.col("id_operador")).repartition("partner")
    publish(warehouse, {"settlement_statement": [write_part(by_partner, warehouse, "settlement_statement", ["partner"])]})
    return read_table(sources.spark, warehouse, "settlement_statement").select(statements.columns)


def tap_record_reconciliation(sources: Sources) -> DataFrame:
    """Usage records that delivered TAP files do not bill exactly once and at their own amount.

    The first problem that applies: ``NO_USAGE`` (billed without a record),
    ``NOT_BILLED``, ``BILLED_TWICE`` (in several files), ``AMOUNT_DIFFERS``.
    Missing amounts count as 0. Records and billed lines are dealt by record
    into as many parts as their counted rows need, so that each is compared
    within one task of bounded size.
    """
    record = ["feed", "id_registro"]
    tables = [table for _, table, _, _ in USAGE_FEEDS] + ["byte_tap_detalle"]
    parts = math.ceil(sum(sources.table(t).count() for t in tables) / FACT_GROUP_ROWS) or 1
    usage = deduplicated_usage(sources, parts).select(
        *record, clean("id_operador").alias("id_operador"), F.col("monto_sdr").alias("usage_sdr"), F.lit(True).alias("used")
    )
    delivered = shipment_file_latest_state(sources).where("final_status = 'ENV'").select("nombre_archivo")
    details = sources.table("byte_tap_detalle").withColumnRenamed("origen", "feed")
    lines = details.join(delivered, "nombre_archivo", "left_semi").repartition(parts, *record).distinct()
    per_file = lines.groupBy(*record, "nombre_archivo").agg(F.sum("monto_sdr").alias("billed"))
    billed = per_file.groupBy(*record).agg(F.sum("billed").alias("billed_sdr"), F.count("*").alias("n_files"))
    zero = F.lit(0)
    both = usage.join(billed, record, "full_outer").withColumns(
        {
            "usage_sdr": F.coalesce("usage_sdr", zero).cast("decimal(14,4)"),
            "billed_sdr": F.coalesce("billed_sdr", zero).cast("decimal(24,4)"),
            "n_files": F.coalesce("n_files", zero).cast("long"),
        }
    )
    problem = (
        F.when(F.col("used").isNull(), "NO_USAGE")
        .when(F.col("n_files") == 0, "NOT_BILLED")
        .when(F.col("n_files") > 1, "BILLED_TWICE")
        .when(F.col("billed_sdr") != F.col("usage_sdr"), "AMOUNT_DIFFERS")
    )
    found = both.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return found.select(*record, "problem", "id_operador", "usage_sdr", "billed_sdr", "n_files")
