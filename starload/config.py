"""Constants shared by the warehouse jobs."""

import datetime as _dt

# Validity bounds of the warehouse: the start of time and the open end.
DAWN = _dt.date(1900, 1, 1)
OPEN = _dt.date(2999, 12, 31)
DAWN_TS = _dt.datetime(1900, 1, 1)
OPEN_TS = _dt.datetime(2999, 12, 31)

# Calendar range loaded into dim_tiempo.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)

# Date key stored for an empty fact table's load progress.
EMPTY_MARK = 19000101

# Surrogate key of every unknown member.
UNKNOWN_KEY = -1

# Largest dimension-like table broadcast to every task; above it joins shuffle.
BROADCAST_MAX_ROWS = 2_000_000

# Fact rows that one task numbers together, about.
FACT_GROUP_ROWS = 500_000
