"""Tables kept as immutable Parquet snapshots, so a table can be replaced in one step.

Parquet has no MERGE, UPDATE or DELETE, and overwriting a path that the
same plan reads would destroy the input.  Each table is therefore a folder
of numbered snapshots::

    <root>/<table>/snapshot-000001/   (Parquet files, _SUCCESS)
    <root>/<table>/snapshot-000002/

A replacement writes the next snapshot next to the current one.  Spark's
commit protocol writes ``_SUCCESS`` only after every task has committed, and
readers pick the highest-numbered snapshot that has it, so a failed or
half-written replacement is never read and the old snapshot stays intact.
Appends add files to the current snapshot through the same commit protocol.
Older snapshots are kept as history.

One writer per table at a time; on object stores the listing must be
consistent for the switch to be seen at once.

A partitioned table stays partitioned: replacements and appends follow the
folders of the current snapshot unless told otherwise.

A table can start from Parquet files that lie elsewhere: its first snapshot
then only names them, and appended rows are kept beside that note.  Those files
are read in place, never copied or changed.

A replacement may leave out partitions that stay as they are.  Its snapshot then
notes the folders of these partitions in earlier snapshots, where readers find
them; only what changed is written.  A snapshot can also carry the row changes
that led to it from the one before, for jobs that follow a table without
reading it anew.

A table may also carry id marks: empty files ``<table>/_id_marks/<n>``
recording that ids up to ``n`` were handed out.  They are never handed out
again, so a batch can reserve its ids before it is published.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "snapshot-"
_ORIGIN = "_origin"  # names the files that a snapshot starts from
_KEPT = "_kept"  # names the partitions that a snapshot shares with earlier ones, and the table's schema
_CHANGES = "_changes"  # holds the row changes that led to a snapshot
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """A folder of snapshot tables on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete snapshots of a table, ascending."""
        folder = self._Path(self.table_folder(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            child = status.getPath()
            child_name = child.getName()
            if status.isDirectory() and child_name.startswith(_PREFIX):
                if self._fs.exists(self._Path(child, "_SUCCESS")):
                    found.append(int(child_name[len(_PREFIX):]))
        return sorted(found)

    def _snapshot_path(self, name: str, version: int) -> str:
        return f"{self.table_folder(name)}/{_PREFIX}{version:06d}"

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return self._snapshot_path(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema=None, version: int | None = None) -> DataFrame:
        """The current snapshot of a table, or the one numbered ``version``."""
        path = self.current_path(name) if version is None else self._snapshot_path(name, version)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no snapshot under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        kept = self._note(path, _KEPT)
        if kept is not None:
            return self._read_partitions(path, schema or StructType.fromJson(json.loads(kept)["schema"]))
        origin = self._note(path, _ORIGIN)
        if origin is None:
            return reader.parquet(path)
        rows = reader.parquet(origin)
        added = any(not s.getPath().getName().startswith("_") for s in self._fs.listStatus(self._Path(path)))
        return rows.unionByName(reader.parquet(path)) if added else rows

    def _read_partitions(self, snapshot: str, schema: StructType) -> DataFrame:
        """The rows of a snapshot whose partitions lie in several snapshots' folders."""
        by_base = defaultdict(list)
        for folder in self._partition_folders(snapshot):
            by_base[folder.rpartition("/")[0]].append(folder)
        if not by_base:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return reduce(DataFrame.unionByName, [reader.option("basePath", base).parquet(*folders) for base, folders in by_base.items()])

    def _partition_folders(self, snapshot: str) -> list[str]:
        """All folders ``column=value`` that make up a snapshot, its own and those it shares."""
        kept = self._note(snapshot, _KEPT)
        origin = self._note(snapshot, _ORIGIN)
        return (json.loads(kept)["folders"] if kept else []) + [
            status.getPath().toString()
            for root in [snapshot, *([origin] if origin else [])]
            for status in self._files(root).listStatus(self._Path(root))
            if status.isDirectory() and "=" in status.getPath().getName()
        ]

    def _files(self, path: str):
        return self._Path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _note(self, snapshot: str, name: str) -> str | None:
        """The text of a snapshot's note ``name``, if it has one."""
        note = self._Path(snapshot, name)
        if not self._fs.exists(note):
            return None
        stream = self._fs.open(note)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_note(self, snapshot: str, name: str, text: str) -> None:
        stream = self._fs.create(self._Path(snapshot, name))
        stream.write(bytearray(text.encode()))
        stream.close()

    def start_from(self, name: str, path: str) -> None:
        """Let the Parquet file or folder at ``path`` be the table's first snapshot, if it has none yet."""
        if self.exists(name):
            return
        origin = self._Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        origin = origin.getFileSystem(conf).makeQualified(origin)
        folder = self._snapshot_path(name, 1)
        self._write_note(folder, _ORIGIN, origin.toString())
        self._fs.create(self._Path(folder, "_SUCCESS")).close()

    def partition_columns(self, name: str) -> list[str]:
        """Columns that the current snapshot's folders are named for, outermost first."""
        columns: list[str] = []
        path = self.current_path(name)
        kept = path and self._note(path, _KEPT)
        if kept:
            return [json.loads(kept)["column"]]
        path = path and (self._note(path, _ORIGIN) or path)
        while path:
            folder = self._Path(path)
            files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            inner = [s.getPath() for s in files.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
            columns += [p.getName().partition("=")[0] for p in inner[:1]]
            path = inner[0].toString() if inner else None
        return columns

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None, changes: DataFrame | None = None) -> str:
        """Write ``df`` as the table's next snapshot; it becomes current once complete.

        ``changes`` are the row changes from the present snapshot, to be kept with the new one.
        """
        if partition_by is None:
            partition_by = self.partition_columns(name)
        return self._write_snapshot(self._next_path(name), df, partition_by, changes)

    def replace_partitions(self, name: str, df: DataFrame, values: list, changes: DataFrame | None = None) -> str:
        """Make ``df`` the rows of the partitions ``values``; all other partitions keep their files.

        For tables partitioned by one column.  A partition without rows in ``df`` goes.
        """
        (column,) = self.partition_columns(name)
        rewritten = {f"{column}={_NULL_PARTITION if v is None else v}" for v in values}
        kept = [f for f in self._partition_folders(self.current_path(name)) if f.rpartition("/")[2] not in rewritten]
        path, schema = self._next_path(name), self.read(name).schema
        self._write_note(path, _KEPT, json.dumps({"column": column, "schema": schema.jsonValue(), "folders": kept}))
        return self._write_snapshot(path, df, [column], changes)

    def _next_path(self, name: str) -> str:
        """Path of the next snapshot, past any incomplete one that a failed attempt left."""
        folder = self._Path(self.table_folder(name))
        highest = 0
        if self._fs.exists(folder):
            for status in self._fs.listStatus(folder):
                child_name = status.getPath().getName()
                if child_name.startswith(_PREFIX):
                    highest = max(highest, int(child_name[len(_PREFIX):]))
        return self._snapshot_path(name, highest + 1)

    def _write_snapshot(self, path: str, df: DataFrame, partition_by: list[str], changes: DataFrame | None) -> str:
        """Notes and changes come first: the marker that Spark adds last then vouches for them, too."""
        if changes is not None:
            changes.write.parquet(f"{path}/{_CHANGES}")
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def changes(self, name: str, version: int) -> DataFrame | None:
        """The row changes that led to snapshot ``version``, if they were kept."""
        path = f"{self._snapshot_path(name, version)}/{_CHANGES}"
        return self.spark.read.parquet(path) if self._fs.exists(self._Path(path)) else None

    def append(self, name: str, df: DataFrame) -> str:
        """Add rows to the current snapshot, in its layout (creating the table when it has none)."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df)
        partition_by = self.partition_columns(name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def ensure(self, name: str, initial: DataFrame, partition_by: list[str] | None = None) -> None:
        """Create a table from ``initial`` if it does not exist yet."""
        if not self.exists(name):
            self.replace(name, initial, partition_by)

    def note_id_mark(self, name: str, value: int) -> None:
        """Record that ids up to ``value`` have been handed out in table ``name`` (a new empty file)."""
        mark = self._Path(f"{self.table_folder(name)}/_id_marks/{int(value):020d}")
        if not self._fs.exists(mark):
            self._fs.create(mark, False).close()

    def id_mark(self, name: str) -> int | None:
        """The highest id mark of table ``name``, or None."""
        folder = self._Path(f"{self.table_folder(name)}/_id_marks")
        if not self._fs.exists(folder):
            return None
        values = [int(status.getPath().getName()) for status in self._fs.listStatus(folder)
                  if status.getPath().getName().isdigit()]
        return max(values) if values else None
