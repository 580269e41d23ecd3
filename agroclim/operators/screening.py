"""Sensor faults in temperatures that no fixed limit shows: values far from the station's own, and stuck sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim.functions.calendar import month_of
from agroclim.operators.sizing import broadcast_if_small, deal_by

TEMPERATURES = ["max_temp", "min_temp"]
# An outlier is more than so many median distances away from the median, given so many readings.
OUTLIER_DISTANCES = 9
MIN_READINGS = 30
# A sensor is stuck if it gives one value on so many days in a row.
STUCK_DAYS = 10


def outlying_values(readings: DataFrame) -> DataFrame:
    """station_code, measure, month and value of the temperatures far outside what the station has in that month.

    Equal values are counted before the shuffle, and both medians are taken
    from these counts: exact, and never larger than the number of different
    temperatures, however many readings a station has.
    """
    month = ["station_code", "measure", "month"]
    counts = readings.groupBy("station_code", "measure", month_of("date").alias("month"), "value").agg(F.count("*").alias("n"))
    group, half = Window.partitionBy(*month), F.lit(0.5)
    distances = counts.select(
        "*", F.sum("n").over(group).alias("readings"), F.abs(F.col("value") - F.percentile("value", half, F.col("n")).over(group)).alias("distance")
    )
    judged = distances.withColumn("usual", F.percentile("distance", half, F.col("n")).over(group))
    far = (F.col("usual") > 0) & (F.col("distance") > OUTLIER_DISTANCES * F.col("usual"))
    return judged.where((F.col("readings") >= MIN_READINGS) & far).select(*month, "value")


def temperature_faults(obs: DataFrame) -> DataFrame:
    """station_code, date, measure, value and problem ('outlier', else 'stuck') of all faulty temperatures.

    One row for a value that a station has several times on one day.  NULL is a
    station of its own; readings without a date are not judged.
    """
    readings = obs.where("date IS NOT NULL").unpivot(["station_code", "date"], TEMPERATURES, "measure", "value").where("value IS NOT NULL")
    outlying = outlying_values(readings).withColumnsRenamed({"station_code": "station", "measure": "of", "value": "far"}).checkpoint()
    same_value = ["station_code", "measure", "value"]
    in_time = Window.partitionBy(*same_value).orderBy("date")
    dealt = deal_by(readings, obs.count() * len(TEMPERATURES), *same_value)
    days = dealt.distinct().withColumn("run", F.unix_date("date") - F.row_number().over(in_time))
    days = days.withColumn("run_days", F.count("*").over(Window.partitionBy(*same_value, "run")))
    is_outlying = (
        F.col("station_code").eqNullSafe(F.col("station"))
        & (F.col("measure") == F.col("of"))
        & (month_of("date") == F.col("month"))
        & (F.col("value") == F.col("far"))
    )
    problem = F.when(F.col("far").isNotNull(), "outlier").when(F.col("run_days") >= STUCK_DAYS, "stuck")
    judged = days.join(broadcast_if_small(outlying), is_outlying, "left")
    return judged.select("station_code", "date", "measure", "value", problem.alias("problem")).where("problem IS NOT NULL")


def without_faults(obs: DataFrame, faults: DataFrame) -> DataFrame:
    """``obs`` with its faulty temperatures set to NULL, and what was wrong with each in ``<measure>_problem``."""
    rows = obs
    for measure in TEMPERATURES:
        known = faults.where(F.col("measure") == measure).select(
            F.col("station_code").alias("_station"), F.col("date").alias("_date"), F.col("value").alias("_value"), F.col("problem").alias(f"{measure}_problem")
        )
        same = F.col("station_code").eqNullSafe(F.col("_station")) & (F.col("date") == F.col("_date")) & (F.col(measure) == F.col("_value"))
        rows = rows.join(broadcast_if_small(known), same, "left").drop("_station", "_date", "_value")
    return rows.withColumns({m: F.when(F.col(f"{m}_problem").isNull(), F.col(m)) for m in TEMPERATURES})
