"""Corrections by later deliveries: for each station-day the latest delivered reading wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.functions.parsing import DAY_FORMAT, MISSING_CODE
from agroclim.operators.diff import OBSERVATION_KEY

MEASURES = schemas.MEASURES


def latest_deliveries(parsed: DataFrame) -> DataFrame:
    """Per station-day (non-NULL date), the reading of the latest delivery and where it came from.

    Latest means the greatest arrival time, then file path, then line number.
    ``max_by`` is an aggregate with map-side combining, so a station-day
    delivered many times is reduced before the shuffle.  Columns: the key,
    the three measures, arrived_at, file_path, line_no.
    """
    order = F.struct("arrived_at", "file_path", "line_no")
    won = F.max_by(F.struct(*MEASURES, "arrived_at", "file_path", "line_no"), order)
    return (
        parsed.where(F.col("date").isNotNull())
        .groupBy(*OBSERVATION_KEY)
        .agg(won.alias("_w"))
        .select(*OBSERVATION_KEY, *[F.col(f"_w.{c}").alias(c) for c in MEASURES + ["arrived_at", "file_path", "line_no"]])
    )


def consolidated_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no and line of one clean file per station, in the delivered format.

    A file has a line for each day on which the station has a reading, by date:
    the reading of the latest delivery, with -9999 where a measure is missing.
    """
    in_time = Window.partitionBy("station_code").orderBy("date")
    measures = [F.coalesce(m, F.lit(MISSING_CODE)).cast("string") for m in MEASURES]
    return latest_deliveries(parsed).select(
        F.concat("station_code", F.lit(".txt")).alias("file_name"),
        F.row_number().over(in_time).alias("line_no"),
        F.concat_ws("\t", F.date_format("date", DAY_FORMAT), *measures).alias("line"),
    )


def correction_preview(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Station-days that applying the deliveries as corrections would change.

    status 'new' for a station-day not stored yet; 'corrected' when its stored
    reading differs from the winning one (or several stored rows would be
    merged into one).  Shows the stored reading (the row with the smallest id)
    beside the winning one and its file, line and arrival.
    """
    winners = latest_deliveries(parsed)
    per_key = (
        stored.where(F.col("date").isNotNull())
        .groupBy(*OBSERVATION_KEY)
        .agg(F.count(F.lit(1)).alias("n_stored"), F.min_by(F.struct(*MEASURES), "id").alias("old"))
    )
    joined = winners.join(per_key, OBSERVATION_KEY, "left")
    same = F.col("n_stored") == 1
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"old.{m}"))
    status = F.when(F.col("n_stored").isNull(), F.lit("new")).when(~same, F.lit("corrected"))
    return joined.select(
        *OBSERVATION_KEY,
        status.alias("status"),
        *[F.col(f"old.{m}").alias(f"stored_{m}") for m in MEASURES],
        *[F.col(m).alias(f"new_{m}") for m in MEASURES],
        "file_path",
        "line_no",
        "arrived_at",
    ).where(F.col("status").isNotNull())


def reading_versions(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each station-day's reading, with the time from which and until which it held.

    A history starts with the stored row, whose ``valid_from`` is NULL, and
    goes on with one reading per arrival time, the one with the greatest file
    path and line.  Only a reading that differs from the one before opens a
    version, so repeated deliveries add nothing.  Delivered and stored readings
    are dealt by station-day once, which serves the choice of the reading per
    arrival and the windows over them.
    """
    dated = F.col("date").isNotNull()
    delivered = parsed.where(dated).select(
        "arrived_at", F.lit(False).alias("is_stored"), "file_path", *OBSERVATION_KEY, F.col("line_no").cast("long").alias("place"), *MEASURES
    )
    first = stored.where(dated).select(F.lit(True).alias("is_stored"), *OBSERVATION_KEY, F.col("id").alias("place"), *MEASURES)
    readings = (
        delivered.unionByName(first, allowMissingColumns=True)
        .repartition(*OBSERVATION_KEY)
        .groupBy(*OBSERVATION_KEY, "arrived_at", "is_stored")
        .agg(F.max_by(F.struct(*MEASURES), F.struct("file_path", "place")).alias("reading"))
    )
    in_time = Window.partitionBy(*OBSERVATION_KEY).orderBy(F.col("arrived_at").asc_nulls_first())
    opened = readings.withColumn("_before", F.lag("reading").over(in_time)).where(~F.col("reading").eqNullSafe(F.col("_before")))
    return opened.select(
        *OBSERVATION_KEY,
        F.row_number().over(in_time).alias("version"),
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(in_time).alias("valid_to"),
        "reading.*",
    )
