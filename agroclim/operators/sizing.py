"""Broadcast only what has been measured to be small, and deal large tables to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most bytes shipped to every executor as a broadcast side.
BROADCAST_BYTE_LIMIT = 64 << 20
# What a row takes besides its texts: its header and a word per column.
_ROW_BYTES, _COLUMN_BYTES = 16, 8
# Rows for one task to sort or group.
TASK_ROWS = 1 << 18


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` in memory, summed by each task over its own rows."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    row = F.lit(_ROW_BYTES + _COLUMN_BYTES * len(df.columns))
    for text in texts:
        row = row + text
    return int(df.agg(F.sum(row.cast("long"))).first()[0] or 0)


def broadcast_if_small(df: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it takes at most ``byte_limit`` bytes, else ``df`` for a shuffle join.

    Measuring runs one job; pass a checkpointed or cheap frame.
    """
    return F.broadcast(df) if measured_bytes(df) <= byte_limit else df


def deal_by(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``columns`` to tasks of about ``TASK_ROWS``.

    More rows then mean more tasks, not larger ones.  Left to itself, Spark
    merges shuffled partitions up to a number of compressed bytes, which can be
    millions of rows.
    """
    return df.repartition(max(1, -(-rows // TASK_ROWS)), *columns)
