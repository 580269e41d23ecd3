"""Set differences against stored tables, and unique-key checks.

Comparisons treat NULL as equal to NULL on every column, like SQL's
``EXCEPT DISTINCT``.  The incoming batch and the stored rows are tagged,
unioned and grouped on all columns: one hash aggregation with map-side
combining, so repeated rows and hot keys are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclim import schemas

OBSERVATION_KEY = ["station_code", "date"]


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each row once over ``columns`` (NULL equal to NULL)."""
    return df.select(*columns).distinct()


def compare_with_store(incoming: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of both sides over ``columns`` with flags ``in_batch`` and ``in_store``."""
    tagged = incoming.select(*columns, F.lit(True).alias("_b"), F.lit(False).alias("_s")).unionByName(
        stored.select(*columns, F.lit(False).alias("_b"), F.lit(True).alias("_s"))
    )
    return tagged.groupBy(*columns).agg(
        F.bool_or("_b").alias("in_batch"), F.bool_or("_s").alias("in_store")
    )


def rows_not_stored(incoming: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct incoming rows equal to no stored row on ``columns`` (NULL equal to NULL)."""
    compared = compare_with_store(incoming, stored, columns)
    return compared.where(F.col("in_batch") & ~F.col("in_store")).select(*columns)


def stored_rows_touching(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows whose key (NULL equal to NULL) occurs in the batch.

    The batch's keys are broadcast when they are measured to be small, so the
    stored table is filtered where it is scanned instead of being shuffled.
    """
    from agroclim.operators.sizing import broadcast_if_small

    keys = broadcast_if_small(incoming.select(*key))
    cond = None
    for k in key:
        c = stored[k].eqNullSafe(keys[k])
        cond = c if cond is None else cond & c
    return stored.join(keys, cond, "left_semi")


def key_versions(compared: DataFrame, key: list[str]) -> DataFrame:
    """Per key (NULL equal to NULL): distinct rows, new rows, and whether it is stored.

    ``compared`` is the output of :func:`compare_with_store`.  Columns: the key,
    n_versions, n_new, in_store.
    """
    new = F.col("in_batch") & ~F.col("in_store")
    return (
        compared.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_if(new).alias("n_new"),
            F.bool_or("in_store").alias("in_store"),
        )
    )


def new_observations(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned incoming observations not yet held by the stored table, each once.

    A stored row can only equal an incoming one if it has the same
    station-day, so only those stored rows are compared: the batch's keys are
    broadcast when measured small and the stored table is filtered at its scan.
    """
    from agroclim.session import checkpoint_root

    checkpoint_root(incoming.sparkSession)
    # Parsed and de-duplicated once: the size check, the broadcast keys and the comparison all read it.
    batch = distinct_rows(incoming, schemas.OBSERVATION_COLUMNS).checkpoint(eager=True)
    touched = stored_rows_touching(stored, batch, OBSERVATION_KEY)
    return rows_not_stored(batch, touched, schemas.OBSERVATION_COLUMNS)


def station_key_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Station-days that the new rows and the stored rows give two or more readings for.

    Candidates are the new rows plus every stored row; rows with a NULL date
    never conflict (SQL unique keys treat NULLs as distinct).
    Columns: station_code, date, n_versions, in_store.
    """
    compared = compare_with_store(incoming, stored, schemas.OBSERVATION_COLUMNS)
    return (
        key_versions(compared.where(F.col("date").isNotNull()), OBSERVATION_KEY)
        .where(F.col("n_versions") >= 2)
        .select(*OBSERVATION_KEY, "n_versions", "in_store")
    )


def station_conflict_details(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every candidate reading of each conflicting station-day, with where it comes from.

    ``parsed`` holds parsed station rows with file_path, line_no and arrived_at.
    Conflicting keys are those of :func:`station_key_conflicts`.  Each stored
    row of such a key is listed with source 'stored' and its id; each
    delivered line of such a key whose reading is not stored is listed with
    source 'delivered', its file, line and arrival.  All joins are equi-joins
    on the station-day key.
    """
    columns = schemas.OBSERVATION_COLUMNS
    keys = station_key_conflicts(parsed.select(*columns), stored).select(*OBSERVATION_KEY)
    stored_side = stored.join(keys, OBSERVATION_KEY, "left_semi").select(
        *columns,
        F.lit("stored").alias("source"),
        F.col("id"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
    )
    delivered = parsed.join(keys, OBSERVATION_KEY, "left_semi")
    held = stored.join(keys, OBSERVATION_KEY, "left_semi").select(*columns)
    cond = None
    for c in columns:
        e = delivered[c].eqNullSafe(held[c])
        cond = e if cond is None else cond & e
    delivered_side = delivered.join(held, cond, "left_anti").select(
        *columns,
        F.lit("delivered").alias("source"),
        F.lit(None).cast("long").alias("id"),
        "file_path",
        "line_no",
        "arrived_at",
    )
    return stored_side.unionByName(delivered_side)
