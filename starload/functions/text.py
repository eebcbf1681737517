"""Text cleaning and whole-value recoding.

Source text is raw: codes arrive in mixed case, padded with spaces, tabs or
no-break spaces. ``clean`` is the one normalisation every job applies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware so that tabs and no-break
# spaces are removed too (plain ``trim`` only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^[\s\u00A0\u2007\u202F\uFEFF]+|[\s\u00A0\u2007\u202F\uFEFF]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_only(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean(c: str | Column) -> Column:
    """Strip edge white space and upper-case; null stays null."""
    return F.upper(strip_only(c))


def clean_or(c: str | Column, default: str) -> Column:
    """``clean`` with a default for null input; an empty string stays empty."""
    return clean(F.coalesce(_col(c), F.lit(default)))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by the mapping; unmapped values pass through."""
    c = _col(c)
    if not mapping:
        return c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)
