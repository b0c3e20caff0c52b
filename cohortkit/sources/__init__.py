"""Table and text sources and sinks."""

from cohortkit.sources.tables import SchemaMismatch, TableStore, cached, check_schema, read_table
from cohortkit.sources.text import read_lines, write_lines
from cohortkit.sources.versioned import RejectedBatch, VersionedTable, path_exists, reject_bad_keys

__all__ = [
    "RejectedBatch",
    "SchemaMismatch",
    "TableStore",
    "VersionedTable",
    "cached",
    "check_schema",
    "path_exists",
    "read_lines",
    "read_table",
    "reject_bad_keys",
    "write_lines",
]
