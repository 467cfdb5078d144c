"""Reading tables and writing stage outputs."""

from creditmesh.sources.stages import (
    read_stage,
    read_table,
    replace_table,
    table_versions,
    write_json,
    write_parquet,
    write_text,
)
from creditmesh.sources.tables import TableSet
from creditmesh.sources.warehouse import read_history, read_snapshot

__all__ = [
    "TableSet",
    "read_history",
    "read_snapshot",
    "read_stage",
    "read_table",
    "replace_table",
    "table_versions",
    "write_json",
    "write_parquet",
    "write_text",
]
