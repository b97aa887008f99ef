"""Reading and writing the hotel tables and feeds as Parquet."""

from hostelry.sources.tables import (
    SchemaMismatch,
    append_rows,
    apply_defaults,
    conform,
    load_tables,
    read_feed,
    read_table,
    table_path,
    verify_files,
    write_clustered,
    write_table,
)

__all__ = [
    "SchemaMismatch",
    "append_rows",
    "apply_defaults",
    "conform",
    "load_tables",
    "read_feed",
    "read_table",
    "table_path",
    "verify_files",
    "write_clustered",
    "write_table",
]
