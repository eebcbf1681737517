"""Reusable DataFrame operators of the warehouse loads."""

from starload.operators.dedup import pick_per_key
from starload.operators.history import Scd2Result, classify_source, scd2_refresh, snapshot_diff
from starload.operators.keys import assign_keys, int_range_bucket, text_prefix_bucket, with_day_parts
from starload.operators.lookups import (
    asof_segments,
    closed_interval_segments,
    latest_key_per_nk,
    lookup_key,
    merge_touching,
    range_lookup,
    sized_broadcast,
    version_lookup,
)
from starload.operators.quality import (
    REASONS,
    Split,
    cast_to_target,
    duplicate_keys,
    first_violation,
    in_calendar,
    orphan_keys,
    split_by_constraints,
    violation_counts,
)

__all__ = [
    "pick_per_key",
    "Scd2Result",
    "classify_source",
    "scd2_refresh",
    "snapshot_diff",
    "assign_keys",
    "int_range_bucket",
    "text_prefix_bucket",
    "with_day_parts",
    "asof_segments",
    "closed_interval_segments",
    "latest_key_per_nk",
    "lookup_key",
    "merge_touching",
    "range_lookup",
    "sized_broadcast",
    "version_lookup",
    "REASONS",
    "Split",
    "cast_to_target",
    "duplicate_keys",
    "first_violation",
    "in_calendar",
    "orphan_keys",
    "split_by_constraints",
    "violation_counts",
]
