"""Table sources and sinks: declared schemas, Parquet and CSV, shared work folders."""

from cohortix.sources.schemas import AB_TABLES, RIDE_TABLES, TABLES, TRAVEL_TABLES
from cohortix.sources.tables import load, load_many, read_csv, table_path, write_csv
from cohortix.sources.workspace import checkpoint_root, materialize, work_dir

__all__ = [
    "AB_TABLES",
    "RIDE_TABLES",
    "TABLES",
    "TRAVEL_TABLES",
    "checkpoint_root",
    "load",
    "load_many",
    "materialize",
    "read_csv",
    "table_path",
    "work_dir",
    "write_csv",
]
