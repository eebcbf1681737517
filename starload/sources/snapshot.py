"""Reuse of dimension builds across jobs run on one source snapshot.

A session that runs several jobs over the same source files would otherwise
rebuild (and re-persist) the same dimensions for each. Builds are remembered
per Spark application, job and arguments, and per source snapshot: the
modification time and size of every file read, so a changed source is never
served from memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

from starload.sources.files import fingerprint
from starload.sources.readers import Sources

T = TypeVar("T")

_BUILT: dict[tuple, object] = {}


def remembered(sources: Sources, tables: Iterable[str], key: tuple, build: Callable[[], T]) -> T:
    """``build()`` once per application, source snapshot of ``tables`` and ``key``."""
    app = sources.spark.sparkContext.applicationId
    full = (app, key, tuple(fingerprint(sources.path(t)) for t in tables))
    if full not in _BUILT:
        _BUILT[full] = build()
    return _BUILT[full]


def forget() -> None:
    """Drop every remembered build (their persisted data is released by Spark's cleaner)."""
    _BUILT.clear()
