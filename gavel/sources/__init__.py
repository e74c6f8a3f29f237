"""Reading, writing and storing auction tables."""

from gavel.sources.tables import read_table, read_tables
from gavel.sources.store import TableStore, work_dir

__all__ = ["TableStore", "read_table", "read_tables", "work_dir"]
