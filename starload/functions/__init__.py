"""Column expressions used by the load jobs; all run inside the JVM."""

from starload.functions.text import clean, clean_or, recode, strip_only
from starload.functions.dates import (
    date_key,
    month_key,
    month_key_of_date_key,
    date_of_key,
    day_start,
    next_day_start,
    month_name_es,
    weekday_name_es,
    is_weekend,
    is_month_end,
)

__all__ = [
    "clean",
    "clean_or",
    "recode",
    "strip_only",
    "date_key",
    "month_key",
    "month_key_of_date_key",
    "date_of_key",
    "day_start",
    "next_day_start",
    "month_name_es",
    "weekday_name_es",
    "is_weekend",
    "is_month_end",
]
