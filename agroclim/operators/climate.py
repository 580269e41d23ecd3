"""Long-term station statistics: extremes to expect, breaks in a record, and stations seen in any period."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclim.functions.calendar import month_of, year_of
from agroclim.operators.summaries import reading_problems

MIN_YEARS, MIN_DAYS = 10, 300
RETURN_YEARS = (10, 50, 100)
# Halvings of the interval that holds the scale; more would change nothing in a double.
_HALVINGS = 60

MIN_MONTHS = 12
BREAK_SCORE = 15.0

# Base-2 logarithm of a sketch's number of registers: 0.8 percent standard error in at most 16 KB.
SKETCH_SIZE = 14


def gumbel_scale(maxima: Column) -> Column:
    """Most likely scale of a Gumbel distribution for an array of doubles whose smallest is 0 and that aren't all equal.

    The scale is where scale - mean + weighted mean, with weights
    exp(-x / scale), is zero.  That grows with the scale, so halving finds it.
    """

    def total(of) -> Column:
        return F.aggregate(F.transform(maxima, of), F.lit(0.0), lambda s, x: s + x)

    mean = total(lambda x: x) / F.size(maxima)

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        weighted = total(lambda x: x * F.exp(-x / middle)) / total(lambda x: F.exp(-x / middle))
        too_low = middle - bounds["mean"] + weighted < 0
        return F.struct(
            F.when(too_low, middle).otherwise(bounds["low"]).alias("low"),
            F.when(too_low, bounds["high"]).otherwise(middle).alias("high"),
            bounds["mean"].alias("mean"),
        )

    start = F.struct(F.lit(0.0).alias("low"), mean.alias("high"), mean.alias("mean"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), start, halve, lambda b: (b["low"] + b["high"]) / 2)


def extreme_return_levels(obs: DataFrame) -> DataFrame:
    """Per station and measure: the heat (degrees C) and daily rain (cm) to expect once in 10, 50 and 100 years.

    A Gumbel distribution is fitted to the greatest values of well-covered
    years.  Implausible readings and rows without a date are left out, as are
    stations with under ten such years or with equal maxima only.
    """
    days = (
        obs.where(F.col("date").isNotNull() & (F.size(reading_problems()) == 0))
        .groupBy("station_code", "date")
        .agg(F.max("max_temp").alias("max_temp"), F.max("precipitation").alias("precipitation"))
    )
    values = F.array(
        F.struct(F.lit("max_temp").alias("measure"), (F.col("max_temp") / 10).alias("value")),
        F.struct(F.lit("precipitation").alias("measure"), (F.col("precipitation") / 100).alias("value")),
    )
    yearly = (
        days.select("station_code", year_of("date").alias("year"), F.inline(values))
        .groupBy("station_code", "measure", "year")
        .agg(F.count("value").alias("days"), F.max("value").alias("highest"))
        .where(F.col("days") >= MIN_DAYS)
    )
    fitted = (
        yearly.groupBy("station_code", "measure")  # one value a year
        .agg(F.count("*").alias("years"), F.min("highest").alias("least"), F.max("highest").alias("highest"), F.sort_array(F.collect_list("highest")).alias("maxima"))
        .where((F.col("years") >= MIN_YEARS) & (F.col("least") < F.col("highest")))
        .withColumn("maxima", F.transform("maxima", lambda x: x - F.col("least")))
        .withColumn("scale", gumbel_scale(F.col("maxima")))
    )
    likely = F.aggregate("maxima", F.lit(0.0), lambda s, x: s + F.exp(-x / F.col("scale"))) / F.col("years")
    located = fitted.withColumn("location", F.col("least") - F.col("scale") * F.log(likely))
    levels = [
        (F.col("location") - F.col("scale") * math.log(-math.log1p(-1 / years))).alias(f"level_{years}") for years in RETURN_YEARS
    ]
    return located.select("station_code", "measure", "years", "highest", "location", "scale", *levels)


def best_split(series: np.ndarray) -> int | None:
    """Where the mean of ``series`` shifts most clearly, or None if it doesn't."""
    n = len(series)
    if n < 2 * MIN_MONTHS or series.min() == series.max():
        return None
    centred = series - series.mean()
    before, sizes = np.cumsum(centred)[:-1], np.arange(1, n)
    # What two means explain of the squared distances from one mean.
    explained = before**2 * n / (sizes * (n - sizes))
    tried = explained[MIN_MONTHS - 1 : n - MIN_MONTHS]
    at = int(np.argmax(tried))
    return at + MIN_MONTHS if n * tried[at] / (centred**2).sum() > BREAK_SCORE else None


def periods_of(series: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the periods between breaks, in order."""
    found, open_spans = [], [(0, len(series))]
    while open_spans:
        start, end = open_spans.pop()
        split = best_split(series[start:end])
        if split is None:
            found.append((start, end))
        else:
            open_spans += [(start + split, end), (start, start + split)]
    return found


def station_record_breaks(obs: DataFrame) -> DataFrame:
    """Each station's record in periods between lasting shifts of its daily maximum, as after a replaced sensor.

    The series is monthly means without the seasons, so a station is a short
    array, and splitting it again and again is left to one task.
    """
    months = (
        obs.where(F.col("date").isNotNull() & F.col("max_temp").isNotNull())
        .groupBy("station_code", F.trunc("date", "month").alias("month"))
        .agg((F.avg("max_temp") / 10).alias("mean"))
    )
    usual = F.avg("mean").over(Window.partitionBy("station_code", month_of("month")))
    series = months.select("station_code", "month", (F.col("mean") - usual).alias("value"))

    def split(key: tuple, station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("month")
        values, month = station["value"].to_numpy(), station["month"].to_numpy()
        spans = periods_of(values)
        means = [values[a:b].mean() for a, b in spans]
        rows = [
            (key[0], i + 1, month[a], month[b - 1], b - a, means[i] - means[i - 1] if i else None) for i, (a, b) in enumerate(spans)
        ]
        return pd.DataFrame(rows, columns=["station_code", "period", "first_month", "last_month", "months", "shift"])

    schema = "station_code string, period int, first_month date, last_month date, months long, shift double"
    return series.groupBy("station_code").applyInPandas(split, schema)


def daily_stations(obs: DataFrame) -> DataFrame:
    """Per day: number of readings, and a sketch of the stations they came from, of bounded size."""
    used = obs.where(F.col("date").isNotNull() & F.col("station_code").isNotNull())
    return used.groupBy("date").agg(F.count("*").alias("readings"), F.hll_sketch_agg("station_code", SKETCH_SIZE).alias("stations"))


def stations_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row: readings and estimated number of different stations from ``first_day`` to ``last_day``, from daily sketches."""
    span = daily.where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    stations = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("stations")), F.lit(0).cast("long"))
    return span.agg(F.coalesce(F.sum("readings"), F.lit(0).cast("long")).alias("readings"), stations.alias("stations"))


def stations_per_year_span(daily: DataFrame) -> DataFrame:
    """Readings and estimated number of different stations for every span of whole years, from daily sketches.

    Days are merged to years first, and these to all spans that they lie in.
    """
    yearly = daily.groupBy(year_of("date").alias("year")).agg(F.sum("readings").alias("readings"), F.hll_union_agg("stations").alias("stations"))
    in_time = Window.orderBy("year")  # one row a year
    until = F.collect_list("year").over(in_time)
    since = F.collect_list("year").over(in_time.rowsBetween(0, Window.unboundedFollowing))
    spans = yearly.withColumns({"until": until, "since": since}).select(F.explode("until").alias("first_year"), "since", "readings", "stations")
    return spans.select("first_year", F.explode("since").alias("last_year"), "readings", "stations").groupBy("first_year", "last_year").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations")
    )
