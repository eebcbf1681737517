"""Run independent Spark jobs side by side.

Building a dimension is a chain of small Spark jobs whose latency, not their
work, dominates; independent dimensions are built from separate driver
threads so that their jobs share the cluster instead of queueing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_concurrently(*jobs: Callable[[], Any]) -> list[Any]:
    """Results of ``jobs`` in order; each runs in its own driver thread."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
