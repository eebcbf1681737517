"""Sums of counts by integer key, kept small inside a task before Spark adds them up."""

from __future__ import annotations

import numpy as np

# Entries that a task holds before it joins equal keys.
HELD = 2_000_000


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


class Tally:
    """Adds up counts; what is full of distinct keys is handed out early."""

    def __init__(self, held: int = HELD):
        self.held, self.size, self.parts = held, 0, []

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Count these keys; returns sums to pass on if too many distinct ones are held."""
        distinct, counts = np.unique(keys, return_counts=True)
        self.parts.append((distinct, counts))
        self.size += len(distinct)
        if self.size < self.held:
            return None
        keys, counts = self.rest()
        if len(keys) > self.held // 2:
            return keys, counts
        self.parts, self.size = [(keys, counts)], len(keys)
        return None

    def rest(self) -> tuple[np.ndarray, np.ndarray]:
        """All sums held, which are then forgotten."""
        parts, self.parts, self.size = self.parts, [], 0
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return summed(*map(np.concatenate, zip(*parts)))
