"""Declared table schemas, readers and writers."""

from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import read_table
from bizlens.sources.sinks import write_table, append_table

__all__ = ["SCHEMAS", "read_table", "write_table", "append_table"]
