"""Reading the input tables and the raw CSV exports."""

from salonlens.sources.tables import INPUT_SCHEMAS, read_table, storage_root

__all__ = ["INPUT_SCHEMAS", "read_table", "storage_root"]
