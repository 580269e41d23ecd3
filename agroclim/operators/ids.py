"""Dense surrogate ids for new rows, continuing after the largest stored id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def largest_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column`` (0 for an empty table)."""
    return int(df.agg(F.max(column)).first()[0] or 0)


def stored_largest_id(store, table: str, column: str = "id") -> int:
    """Largest id of a store table that is stored or was reserved; new ids continue after it.

    Only rows above the store's id mark are looked at, as no id up to the mark
    is ever handed out again.
    """
    mark = store.id_mark(table)
    if mark is None:
        return largest_id(store.read(table), column)
    above = store.read(table).where(F.col(column) > F.lit(mark)).agg(F.max(column)).first()[0]
    return int(above) if above is not None else mark


def with_dense_ids(df: DataFrame, after: int, column: str = "id") -> DataFrame:
    """Number the rows of ``df`` exactly ``after + 1`` to ``after + n``.

    The rows are first checkpointed to the shared checkpoint folder, which fixes
    their partitions and order, so a retried task renumbers the same rows the
    same way.  Each partition then gets the running total of the row counts of
    the partitions before it -- a table with one row per partition, broadcast
    back -- and numbers its rows from there.  No step gathers the rows into
    one task.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    tagged = fixed.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(column, (F.lit(after) + F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )
