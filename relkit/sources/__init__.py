"""Declared schemas, readers and snapshot locations."""

from relkit.sources.schemas import RAW_SCHEMAS
from relkit.sources.reader import read_table, read_stream, table_path
from relkit.sources.snapshots import SnapshotStore

__all__ = ["RAW_SCHEMAS", "read_table", "read_stream", "table_path", "SnapshotStore"]
