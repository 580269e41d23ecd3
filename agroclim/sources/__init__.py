"""Reading and writing: table folders, delivered files, JDBC and the snapshot store."""

from agroclim.sources.tables import read_table, TABLE_NAMES
from agroclim.sources.store import TableStore
from agroclim.sources.jdbc import read_jdbc_table, write_jdbc_table

__all__ = [
    "read_table",
    "TABLE_NAMES",
    "TableStore",
    "read_jdbc_table",
    "write_jdbc_table",
]
