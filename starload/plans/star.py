"""The star schema as a bundle of DataFrames, built from sources or read back."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starload.plans.dimensions import (
    calendar_dimension,
    operator_dimension_load,
    rate_dimension_load,
    tariff_dimension_load,
)
from starload.plans.facts import Dims, shipment_fact_rows, usage_fact_rows
from starload.plans.parallel import run_concurrently
from starload.sources.readers import Sources
from starload.sources.sinks import read_table

TABLES = ["dim_tiempo", "dim_operador", "dim_tarifa", "dim_tasa_cambio", "fact_roaming", "fact_envio_tap"]


class Star(NamedTuple):
    dim_tiempo: DataFrame
    dim_operador: DataFrame
    dim_tarifa: DataFrame
    dim_tasa_cambio: DataFrame
    fact_roaming: DataFrame
    fact_envio_tap: DataFrame


def initial_star(sources: Sources, with_ids: bool = True) -> Star:
    """The star a full load writes, with every job's defaults, as lazy DataFrames.

    Quarantined rows are excluded. Reports that do not need fact ids pass
    ``with_ids=False`` and skip the numbering shuffle.
    """
    spark = sources.spark
    cal, op, ta, ra = run_concurrently(
        lambda: calendar_dimension(spark),
        lambda: operator_dimension_load(sources).table,
        lambda: tariff_dimension_load(sources).table,
        lambda: rate_dimension_load(sources).table,
    )
    dims = Dims(op, ta, ra)
    usage = usage_fact_rows(sources, dims, with_ids=with_ids).table
    ship = shipment_fact_rows(sources, dims, with_ids=with_ids).table
    return Star(cal, op, ta, ra, usage, ship)


def read_star(spark: SparkSession, warehouse: str) -> Star:
    """The star as last published under ``warehouse``."""
    parts = {}
    for t in TABLES:
        df = read_table(spark, warehouse, t)
        if df is None:
            raise FileNotFoundError(f"table {t} not found under {warehouse}")
        parts[t] = df
    return Star(**parts)
