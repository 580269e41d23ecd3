"""Loading a team's own kind of delivery from a description, without code of its own.

    events = Description(
        name="events", folder="/data/incoming/events", table="events",
        fields=(Field("event_id", "bigint"), Field("day", "date"), Field("value", "double", missing=-9999)),
        file_column="event_type",
    )
    load_described(TableStore(spark, "/data/warehouse"), events)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclim.functions import parsing
from agroclim.plans.pipeline import Dataset, LoadReport, load_dataset
from agroclim.sources.files import scan_lines
from agroclim.sources.store import TableStore

REPORTS = "load_reports"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class Field:
    """A tab-separated field: its column name, SQL type and the code that stands for a missing value."""

    name: str
    type: str
    missing: float | str | None = None

    def parse(self, text: Column) -> Column:
        """The typed value; NULL if missing or unreadable.  Days are written yyyyMMdd, numbers plainly."""
        if self.type == "date":
            value = parsing.parse_day(text)
        elif self.type == "string":
            value = text
        else:
            value = F.when(F.trim(text).rlike(_NUMBER), F.trim(text).try_cast(self.type))
        return value if self.missing is None else F.nullif(value, F.lit(self.missing).cast(self.type))


@dataclass(frozen=True)
class Description:
    """A folder of headerless ``*.txt`` files and the table they go to.

    ``file_column`` names the column that takes the file name up to its first '.'.
    """

    name: str
    folder: str
    fields: tuple[Field, ...]
    file_column: str
    table: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (*[f.name for f in self.fields], self.file_column)

    def clean(self, lines: DataFrame) -> DataFrame:
        """Typed rows of a line table (file_path, line)."""
        values = [f.parse(parsing.tab_field("line", i)).alias(f.name) for i, f in enumerate(self.fields)]
        name = F.substring_index(parsing.base_name("file_path"), ".", 1).alias(self.file_column)
        return lines.where("line <> ''").select(*values, name)


def load_described(store: TableStore, description: Description) -> LoadReport:
    """Load the described folder: rows that the table lacks are appended with fresh ids.

    The table is created if missing.  Every load adds a row to the table
    ``load_reports``: dataset, offered and loaded rows, and the time.
    """
    spark = store.spark
    lines = scan_lines(spark, description.folder)
    columns = description.columns
    table_schema = T.StructType([T.StructField("id", T.LongType()), *description.clean(lines).schema])
    store.ensure(description.table, spark.createDataFrame([], table_schema))
    dataset = Dataset(description.name, description.table, columns, ("id", *columns), description.clean)
    report = load_dataset(store, dataset, lines)
    row = spark.createDataFrame([(description.name, report.offered, report.loaded)], "dataset string, offered long, loaded long")
    store.append(REPORTS, row.withColumn("loaded_at", F.current_timestamp()))
    return report
