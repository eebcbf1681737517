"""Writers of warehouse tables.

A warehouse is a folder with one small manifest that names, for each table,
the Parquet folders it consists of. Writing adds a folder that no reader sees;
publishing renames a new manifest into place, so any number of tables change
together or not at all, on any file system that Spark writes to. What a
stopped job has written stays out of the manifest, so a rerun never repeats
rows. One job at a time may publish to a warehouse.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starload.sources import files


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint dir.

    A cluster must name one that every executor reaches. Only a local-mode
    session (one machine) without it gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir (sparkContext.setCheckpointDir) to a folder that every executor shares"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/starload/{job}/{uuid.uuid4().hex}"


def manifest(warehouse: str) -> dict[str, list[str]]:
    """The folders of every published table, relative to the warehouse; empty if nothing is published."""
    content = files.read_text(f"{warehouse.rstrip('/')}/_CURRENT")
    return {} if content is None else json.loads(content)


def write_part(df: DataFrame, warehouse: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a folder of ``table`` that is not published yet; returns its relative path."""
    part = f"{table}/part-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = f"{warehouse.rstrip('/')}/{part}"
    writer.parquet(path)
    if files.names(path) == ["_SUCCESS"]:  # no rows, so no partition whose files name the columns
        df.limit(0).write.mode("overwrite").parquet(path)
    return part


def part_path(warehouse: str, part: str) -> str:
    """Where a part lies. A part named by a whole path stays there: so a warehouse takes over a table without a copy."""
    return part if part.startswith("/") or ":" in part.split("/")[0] else f"{warehouse.rstrip('/')}/{part}"


def read_parts(spark: SparkSession, warehouse: str, parts: Sequence[str]) -> DataFrame:
    """The rows of some written folders, published or not; a column that one lacks is null there."""
    found = [spark.read.parquet(part_path(warehouse, part)) for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def publish(warehouse: str, tables: Mapping[str, Sequence[str]]) -> None:
    """Let these tables consist of these folders, all at once; other tables stay as they are."""
    content = {**manifest(warehouse), **{name: list(parts) for name, parts in tables.items()}}
    files.replace_text(f"{warehouse.rstrip('/')}/_CURRENT", json.dumps(content, indent=1))


def replace_tables(warehouse: str, tables: Mapping[str, DataFrame]) -> None:
    """Write all tables, then publish them together in place of their earlier content."""
    publish(warehouse, {name: [write_part(df, warehouse, name)] for name, df in tables.items()})


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """The published content of a table, or None if there is none."""
    parts = manifest(warehouse).get(table)
    return read_parts(spark, warehouse, parts) if parts else None
