"""Source readers, declared schemas and warehouse table writers."""

from starload.sources.readers import Sources, read_jdbc
from starload.sources.schemas import SOURCE_SCHEMAS, TARGETS, USAGE_FEEDS, target_columns, target_schema
from starload.sources.sinks import new_run_dir, read_table, replace_tables, work_dir

__all__ = [
    "Sources",
    "read_jdbc",
    "SOURCE_SCHEMAS",
    "TARGETS",
    "USAGE_FEEDS",
    "target_columns",
    "target_schema",
    "new_run_dir",
    "read_table",
    "replace_tables",
    "work_dir",
]
