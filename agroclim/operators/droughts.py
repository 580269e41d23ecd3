"""Droughts: runs of months that were drier than the station's own record for the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim.functions.calendar import month_of, year_of

# Months whose rain is taken together, and the readings that each of them needs.
SEASON_MONTHS = 3
MIN_READINGS = 15
# Years that must have a figure for a calendar month before one of them can be judged.
MIN_YEARS = 10
# A dry run is a drought once one of its months is so many standard deviations below the mean.
DROUGHT_INDEX = -1.0


def rain_index(obs: DataFrame) -> DataFrame:
    """station_code, month_number (months since year 0) and ``index``, the rain of three months against other years.

    The index is how many standard deviations the mean reading of the month and
    the two before it lies from the mean of the same months in all years.
    Readings are first reduced to one row per station and month, so a window
    never holds more than a station's months.
    """
    monthly = obs.where("date IS NOT NULL AND precipitation IS NOT NULL").groupBy(
        "station_code", (year_of("date") * 12 + month_of("date") - 1).alias("month_number")
    ).agg(F.count("*").alias("readings"), F.sum("precipitation").alias("rain"))
    season = Window.partitionBy("station_code").orderBy("month_number").rangeBetween(1 - SEASON_MONTHS, 0)
    rain = monthly.select(
        "station_code",
        "month_number",
        (F.sum("rain").over(season) / F.sum("readings").over(season)).alias("rain"),
        F.count_if(F.col("readings") >= MIN_READINGS).over(season).alias("full_months"),
    ).where(F.col("full_months") == SEASON_MONTHS)
    years = Window.partitionBy("station_code", F.col("month_number") % 12)
    judged = rain.select(
        "station_code",
        "month_number",
        ((F.count("*").over(years) >= MIN_YEARS) & (F.min("rain").over(years) < F.max("rain").over(years))).alias("known"),
        F.try_divide(F.col("rain") - F.avg("rain").over(years), F.stddev_pop("rain").over(years)).alias("index"),
    )
    return judged.where("known").drop("known")


def drought_periods(obs: DataFrame) -> DataFrame:
    """Each station's droughts: first and last month, length, lowest index and severity (the summed shortfall).

    A drought is a run of consecutive months with an index below zero, one of
    them at -1 or lower; a month that cannot be judged ends it.  NULL is a
    station of its own.
    """
    in_time = Window.partitionBy("station_code").orderBy("month_number")
    dry = rain_index(obs).where(F.col("index") < 0).withColumn("run", F.col("month_number") - F.row_number().over(in_time))
    runs = dry.groupBy("station_code", "run").agg(
        F.min("month_number").alias("first"),
        F.max("month_number").alias("last"),
        F.count("*").alias("months"),
        F.min("index").alias("lowest_index"),
        (-F.sum("index")).alias("severity"),
    )

    def first_day(month_number: str):
        return F.make_date(F.floor(F.col(month_number) / 12).cast("int"), F.col(month_number) % 12 + 1, F.lit(1))

    return runs.where(F.col("lowest_index") <= DROUGHT_INDEX).select(
        "station_code", first_day("first").alias("first_month"), first_day("last").alias("last_month"), "months", "lowest_index", "severity"
    )
