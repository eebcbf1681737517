"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starload.sources import files
from starload.sources.sinks import new_run_dir

# For each open scratch block the folders written in it.
_SCRATCH: list[list[str]] = []


@contextmanager
def scratch() -> Iterator[None]:
    """Delete, at the end of the block, the tables that were written in it and not kept."""
    _SCRATCH.append([])
    try:
        yield
    finally:
        for path in _SCRATCH.pop():
            files.delete(path)


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files, so they neither repeat the work nor depend on
    an executor that may be lost, and a rerun of a task sees the same rows.
    ``keep`` lets the table outlast a scratch block.
    """
    path = new_run_dir(df.sparkSession, name)
    if _SCRATCH and not keep:
        _SCRATCH[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
