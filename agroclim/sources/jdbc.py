"""Database tables through Spark's JDBC source and sink.

Reads are split into ``num_partitions`` range scans of ``partition_column``
so that a large table is pulled by many tasks, not one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    custom_schema: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole database table, optionally in parallel ranges of a numeric column.

    ``custom_schema`` overrides column types, e.g. ``"date DATE"`` for a
    database that stores dates as text.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    *,
    num_partitions: int | None = None,
    column_types: str | None = None,
    properties: dict | None = None,
) -> None:
    """Write rows to a database table from the executors (``append``, ``overwrite`` or ``errorifexists``)."""
    if mode not in ("append", "overwrite", "errorifexists"):
        raise ValueError(f"unsupported write mode {mode!r}")
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
