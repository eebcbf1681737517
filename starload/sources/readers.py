"""Readers of the source system.

The operational tables arrive as Parquet (one folder or file per table) or
can be pulled over JDBC. Either way they are read with the declared schema
of :mod:`starload.sources.schemas`, so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.schemas import SOURCE_SCHEMAS


# The column that holds a source row whole, as JSON.
SOURCE_ROW = "source_row"
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def source_row(df: DataFrame) -> list[str]:
    """The column with whole source rows, if ``df`` has it: jobs carry it along to the rows that they set aside."""
    return [SOURCE_ROW] if SOURCE_ROW in df.columns else []


def rebuilt(rows: DataFrame, table: str) -> DataFrame:
    """Source rows of one table as they were, from the column that holds them whole."""
    return rows.select(F.from_json(SOURCE_ROW, SOURCE_SCHEMAS[table], _JSON).alias("row")).select("row.*")


class Sources:
    """Locates the source tables under one base path.

    ``Sources(spark, base)`` reads ``{base}/{table}.parquet`` (a file or a
    folder of part files) or, when that does not exist, ``{base}/{table}``.
    With ``whole_rows`` every table also holds each of its rows whole, as JSON.
    """

    def __init__(self, spark: SparkSession, base: str, whole_rows: bool = False):
        self.spark = spark
        self.base = base.rstrip("/")
        self.whole_rows = whole_rows

    def path(self, table: str) -> str:
        candidate = f"{self.base}/{table}.parquet"
        if "://" in candidate or os.path.exists(candidate):
            return candidate
        return f"{self.base}/{table}"

    def table(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(self.path(name))
        return rows.withColumn(SOURCE_ROW, F.to_json(F.struct(*rows.columns), _JSON)) if self.whole_rows else rows


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a source table over JDBC, split on a numeric column when given.

    A split read opens ``num_partitions`` parallel connections, each reading
    one range of ``partition_column``; without it the table comes through a
    single connection, which is only acceptable for small master data.
    """
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
