"""Taking back delivered files that turned out to be faulty after they were applied as corrections."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.functions.parsing import base_name, station_from_file_name
from agroclim.operators import clean
from agroclim.operators.corrections import latest_deliveries
from agroclim.operators.diff import OBSERVATION_KEY, rows_not_stored, stored_rows_touching
from agroclim.operators.sizing import broadcast_if_small
from agroclim.plans.loads import OBSERVATIONS, apply_changes
from agroclim.session import checkpoint_root
from agroclim.sources.store import TableStore


def shown_readings(rows: DataFrame, *more: str) -> DataFrame:
    """Per station-day, the measures (and ``more``) of the row with the greatest id, as ``reading``."""
    return rows.groupBy(*OBSERVATION_KEY).agg(F.max_by(F.struct(*schemas.MEASURES, *more), "id").alias("reading"))


def withdraw_files(store: TableStore, lines: DataFrame, is_withdrawn: Column, before: DataFrame) -> DataFrame:
    """Leave the observations as if the lines for which ``is_withdrawn`` is true had never been applied.

    ``lines`` are all station lines applied to the observations so far, and
    ``before`` the observations as they were until then, such as an earlier
    snapshot.  A day given by a withdrawn file gets the reading of the latest
    other delivery, else what was stored before, else none.  Rows that stay keep
    their ids, and a day that was deleted since stays deleted.  The table is
    replaced in one step; withdrawing the same files again changes nothing.

    Returns a row for each station-day whose reading changes: ``action``
    ('removed' or 'restored'), the old and new measures, and the file that the
    reading now comes from (NULL for one stored before).  Of several rows stored
    for a day it shows the one with the greatest id.
    """
    checkpoint_root(store.spark)
    columns, undated = schemas.STORED_OBSERVATION_COLUMNS, F.col("date").isNull()
    marked = lines.withColumn("withdrawn", F.coalesce(is_withdrawn, F.lit(False)))
    # A file gives readings for the station it is named for, so lines of stations without a withdrawn file are not parsed.
    station = station_from_file_name(base_name("file_path"))
    stations = broadcast_if_small(marked.where("withdrawn").select(station.alias("station")).distinct())
    concerned = marked.join(stations, station == stations["station"], "left_semi")
    parsed = clean.parse_station_lines(concerned, keep=("arrived_at", "file_path", "line_no", "withdrawn")).persist(StorageLevel.MEMORY_AND_DISK)
    faulty, others = parsed.where("withdrawn"), parsed.where("NOT withdrawn")
    stored, before = store.read(OBSERVATIONS).select(*columns), before.select(*columns)

    # Only days that a withdrawn file has a reading for can change.
    days = faulty.where(~undated).select(*OBSERVATION_KEY).distinct().checkpoint()
    held = stored_rows_touching(stored, days, OBSERVATION_KEY).checkpoint()
    rivals = others.join(broadcast_if_small(days), OBSERVATION_KEY, "left_semi")
    winners = latest_deliveries(rivals).select(*OBSERVATION_KEY, *schemas.MEASURES, "file_path")
    ids = held.groupBy(*OBSERVATION_KEY).agg(F.min("id").alias("id"))
    delivered = ids.join(winners, OBSERVATION_KEY).select(*columns, "file_path")
    earlier = stored_rows_touching(before, ids, OBSERVATION_KEY).join(winners, OBSERVATION_KEY, "left_anti")
    due = delivered.unionByName(earlier.withColumn("file_path", F.lit(None).cast("string"))).checkpoint()

    # Rows without a date go if no other file has them and they were not stored before.
    known = others.where(undated).select(*schemas.OBSERVATION_COLUMNS).unionByName(before.where(undated).select(*schemas.OBSERVATION_COLUMNS))
    gone = rows_not_stored(faulty.where(undated), known, schemas.OBSERVATION_COLUMNS).checkpoint()
    gone_rows = stored_rows_touching(stored.where(undated), gone, schemas.OBSERVATION_COLUMNS)

    now = held.unionByName(gone_rows).select("id", F.struct(*columns).alias("before"))
    then = due.select("id", F.struct(*columns).alias("after"))
    changes = now.join(then, "id", "full").select("before", "after").where("NOT before <=> after")

    old = shown_readings(held).withColumnRenamed("reading", "old")
    new = shown_readings(due, "file_path").withColumnRenamed("reading", "new")
    same = F.col("new").isNotNull()
    for m in schemas.MEASURES:
        same = same & F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}"))
    report = old.join(new, OBSERVATION_KEY, "left").where(~same).select(
        *OBSERVATION_KEY,
        F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("action"),
        *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for side in ("old", "new") for m in schemas.MEASURES],
        F.col("new.file_path").alias("from_file"),
    )
    apply_changes(store, OBSERVATIONS, changes)
    parsed.unpersist()
    return report
