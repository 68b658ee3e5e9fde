"""Sources and sinks: input tables, delivered files, and the store jobs write to."""

from .store import Store, run_store, shared_dir
from .tables import INPUT_TABLES, read_eav, read_table, table_path

__all__ = [
    "INPUT_TABLES",
    "Store",
    "read_eav",
    "read_table",
    "run_store",
    "shared_dir",
    "table_path",
]
