"""Sources and sinks: the raw export registry and readers, and the warehouse."""

from ordermart.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    TIME_COLUMNS,
    RawSource,
    RawTableError,
    read_raw_table,
    read_raw_tables,
)
from ordermart.sources.warehouse import (
    export_json,
    load_warehouse,
    register_views,
    replace_table,
    stored_tables,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "TIME_COLUMNS",
    "RawSource",
    "RawTableError",
    "export_json",
    "load_warehouse",
    "read_raw_table",
    "read_raw_tables",
    "register_views",
    "replace_table",
    "stored_tables",
]
