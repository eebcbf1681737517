"""Type-2 refresh, point-in-time lookups and history checks on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from starload.config import OPEN
from starload.operators.history import scd2_refresh, snapshot_diff
from starload.operators.keys import text_prefix_bucket
from starload.operators.lookups import version_lookup

D = dt.date
DIM = "sk int, nk string, status string, name string, start date, end date"


def _refresh(dim, source, run_day):
    return scd2_refresh(
        dim,
        source,
        nk="nk",
        sk="sk",
        start="start",
        end="end",
        open_value=F.lit(OPEN).cast("date"),
        valid_from=F.lit(run_day).cast("date"),
        close_at=F.date_sub(F.lit(run_day).cast("date"), 1),
        differs=lambda o, n: ~F.col(f"{o}status").eqNullSafe(F.col(f"{n}status")),
        tracked=["status"],
        order_bucket=text_prefix_bucket,
        next_key=int(dim.agg(F.max("sk")).first()[0]) + 1,
    )


def _base(spark):
    rows = [
        (-1, "N/A", "DESCONOCIDO", "N/A", D(1900, 1, 1), OPEN),
        (1, "A", "ACTIVO", "a", D(1900, 1, 1), OPEN),
        (2, "B", "ACTIVO", "b", D(1900, 1, 1), OPEN),
        (3, "C", "ACTIVO", "c", D(1900, 1, 1), OPEN),
    ]
    return spark.createDataFrame(rows, DIM)


def test_scd2_new_changed_renamed_and_missing(spark):
    source = spark.createDataFrame(
        [("A", "SUSPENDIDO", "a"), ("B", "ACTIVO", "b renamed"), ("D", "ACTIVO", "d")], "nk string, status string, name string"
    )
    res = _refresh(_base(spark), source, D(2024, 1, 16))
    got = {r.sk: (r.nk, r.status, r.start, r.end) for r in res.dimension.collect()}
    assert got[1] == ("A", "ACTIVO", D(1900, 1, 1), D(2024, 1, 15))
    assert got[4] == ("D", "ACTIVO", D(2024, 1, 16), OPEN)
    assert got[5] == ("A", "SUSPENDIDO", D(2024, 1, 16), OPEN)
    assert got[2] == ("B", "ACTIVO", D(1900, 1, 1), OPEN)
    assert got[3] == ("C", "ACTIVO", D(1900, 1, 1), OPEN)
    assert res.inserted.count() == 2 and res.closed.count() == 1
    again = _refresh(res.dimension, source, D(2024, 1, 16))
    assert again.inserted.count() == 0 and again.closed.count() == 0


def test_point_in_time_lookup_keeps_one_row_per_fact(spark):
    source = spark.createDataFrame(
        [("A", "SUSPENDIDO", "a"), ("B", "ACTIVO", "b"), ("C", "ACTIVO", "c"), ("D", "ACTIVO", "d")],
        "nk string, status string, name string",
    )
    dim = _refresh(_base(spark), source, D(2024, 1, 16)).dimension
    facts = spark.createDataFrame(
        [(1, "A", dt.datetime(2024, 1, 15, 23, 59)), (2, "A", dt.datetime(2024, 1, 16)), (3, "D", dt.datetime(2024, 1, 15))],
        "id int, nk string, t timestamp_ntz",
    )
    got = version_lookup(facts, F.col("nk"), F.to_date("t"), dim, "nk", "sk", "start", "end")
    assert sorted((r.id, r.sk) for r in got.collect()) == [(1, 1), (2, 5), (3, -1)]


def test_snapshot_diff_names_changed_columns(spark):
    a = spark.createDataFrame([("A", "x", 1), ("B", "y", 2), ("C", "z", 3)], "k string, s string, n int")
    b = spark.createDataFrame([("A", "x", 1), ("B", "y", 5), ("D", "w", 4)], "k string, s string, n int")
    got = {r.k: (r.change, r.changed_columns) for r in snapshot_diff(a, b, "k", ["s", "n"]).collect()}
    assert got == {"A": ("UNCHANGED", []), "B": ("CHANGED", ["n"]), "C": ("DELETED", []), "D": ("NEW", [])}
