"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agroclim.session import scratch_folder

BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the checkpoint folder and read back.

    Lost executors then cost no recomputation, and the planner knows the
    table's real size, so it broadcasts it in a join only if it is small.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after telling the session to hand Python tasks only a few MB at a time.

    By default Spark sends ten thousand rows at once, whose texts both sides then
    hold in memory.  A limit that the session already has stays.
    """
    conf = texts.sparkSession.conf
    if BATCH_LIMIT not in conf.getAll:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return texts
