"""Per-station time series: rankings, rolling sums, runs and gaps.

Window partitions are kept bounded: rows are first collapsed to one per
station and day (a station has at most one row per calendar day after that),
and top-k rankings use ``rank() <= k``, which Spark plans with a map-side
``WindowGroupLimit`` so only k candidates per task and group are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim.functions.calendar import month_of, year_of
from agroclim.operators.sizing import deal_by


def hottest_days_per_year(obs: DataFrame, top: int = 10) -> DataFrame:
    """Per year, the readings ranked ``top`` or better by daily maximum (ties at the boundary kept)."""
    used = obs.where(F.col("date").isNotNull() & F.col("max_temp").isNotNull()).select(
        year_of("date").alias("year"), "id", "station_code", "date", "max_temp"
    )
    # Ranks follow from how many readings each distinct temperature has; ties never meet in one task.
    hotter = Window.partitionBy("year").orderBy(F.desc("max_temp")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        used.groupBy("year", "max_temp")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("rank", (F.coalesce(F.sum("readings").over(hotter), F.lit(0)) + 1).cast("long"))
        .where(F.col("rank") <= top)
    )
    # At most ``top`` temperatures per calendar year.
    return used.join(F.broadcast(ranks), ["year", "max_temp"]).select(
        "year", F.col("rank").cast("int").alias("rank"), "id", "station_code", "date", "max_temp"
    )


def wettest_stations_per_year(obs: DataFrame, top: int = 5) -> DataFrame:
    """Per year, the stations ranked ``top`` or better by total precipitation (cm)."""
    totals = (
        obs.where(F.col("date").isNotNull() & F.col("precipitation").isNotNull())
        .groupBy(year_of("date").alias("year"), "station_code")
        .agg((F.sum("precipitation") / 100).alias("total_precipitation"))
    )
    order = Window.partitionBy("year").orderBy(F.desc("total_precipitation"))
    return (
        totals.withColumn("rank", F.rank().over(order))
        .where(F.col("rank") <= top)
        .select("year", F.col("rank").cast("int").alias("rank"), "station_code", "total_precipitation")
    )


def _daily(obs: DataFrame, *aggs) -> DataFrame:
    return obs.where(F.col("date").isNotNull()).groupBy("station_code", "date").agg(*aggs)


def rolling_precipitation(obs: DataFrame, days: int = 7) -> DataFrame:
    """Per station and stored day: precipitation over that day and the ``days - 1`` calendar days before.

    A range frame over the day number, so missing days add nothing.
    """
    daily = _daily(obs, F.sum("precipitation").alias("day_precipitation"))
    frame = (
        Window.partitionBy("station_code")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "station_code",
        "date",
        F.sum("day_precipitation").over(frame).cast("long").alias("precip_7d"),
        F.count("day_precipitation").over(frame).cast("int").alias("days_reported"),
    )


def heat_wave_runs(obs: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Per station, runs of at least ``min_days`` consecutive days with a maximum of ``threshold`` or more.

    Gaps-and-islands: for consecutive hot days, day number minus row number is
    constant, so it labels the run; runs are then ordinary groups.
    """
    hot = _daily(obs, F.max("max_temp").alias("max_temp")).where(F.col("max_temp") >= threshold)
    order = Window.partitionBy("station_code").orderBy("date")
    labelled = hot.withColumn("_run", F.unix_date("date") - F.row_number().over(order))
    return (
        labelled.groupBy("station_code", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("max_temp").alias("peak_max_temp"),
        )
        .where(F.col("days") >= min_days)
        .select("station_code", "start_date", "end_date", "days", "peak_max_temp")
    )


def station_gaps(obs: DataFrame) -> DataFrame:
    """Per station, each run of missing calendar days between two stored days."""
    days = obs.where(F.col("date").isNotNull()).select("station_code", "date").distinct()
    order = Window.partitionBy("station_code").orderBy("date")
    return (
        days.withColumn("_next", F.lead("date").over(order))
        .where(F.datediff("_next", "date") > 1)
        .select(
            "station_code",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "date") - 1).cast("int").alias("gap_days"),
        )
    )


def file_arrival_lag(parsed: DataFrame) -> DataFrame:
    """Per delivered station file: its days, first arrival, and days from newest reading to arrival.

    ``parsed`` holds parsed station rows with their file_path and arrived_at.
    """
    from agroclim.functions.calendar import utc_day

    return (
        parsed.groupBy("file_path", "station_code")  # the station is a function of the file name
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("oldest_date"),
            F.max("date").alias("newest_date"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .withColumn("lag_days", F.datediff(utc_day("arrived_at"), F.col("newest_date")).cast("int"))
        .select("file_path", "station_code", "n_rows", "oldest_date", "newest_date", "arrived_at", "lag_days")
    )


def duplicate_line_report(parsed: DataFrame) -> DataFrame:
    """Per station in the delivered files: files, lines, distinct readings, repeats and conflicting days.

    Lines are dealt once, by station and day; distinct readings and days are
    counted where they then are.
    """
    cols = ["date", "max_temp", "min_temp", "precipitation", "station_code"]
    per_row = deal_by(parsed.select(*cols), parsed.count(), "station_code", "date").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = per_row.groupBy("station_code", "date").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_lines")
    )
    per_station = per_day.groupBy("station_code").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_versions").alias("distinct_rows"),
        F.count_if(F.col("date").isNotNull() & (F.col("_versions") >= 2)).alias("conflicting_days"),
    )
    files = (
        parsed.select("station_code", "file_path").distinct().groupBy("station_code").agg(F.count(F.lit(1)).alias("files"))
    )
    return per_station.join(files, "station_code").select(
        "station_code",
        "files",
        "lines",
        "distinct_rows",
        (F.col("lines") - F.col("distinct_rows")).alias("repeated"),
        "conflicting_days",
    )


def filled_daily_series(obs: DataFrame, max_gap: int = 7) -> DataFrame:
    """Per station, every day from its first to its last, with short temperature gaps filled.

    Of several readings for a day the one with the greatest id counts.  A run
    of at most ``max_gap`` days without a temperature gets the values on the
    straight line between the reported days on both sides; longer runs and
    runs at either end stay NULL.  Precipitation is never filled.  NULL is a
    station of its own.  Windows see one row per station and stored day.
    """
    measures = ["max_temp", "min_temp", "precipitation"]
    temperatures = measures[:2]
    latest = _daily(obs, F.max_by(F.struct(*measures), "id").alias("_m")).select("station_code", F.col("date").alias("_stored"), "_m.*")
    forward = Window.partitionBy("station_code").orderBy("_stored")
    backward = Window.partitionBy("station_code").orderBy(F.desc("_stored"))

    def nearest(measure: str, side, end: int):
        """The nearest day with a value on one side, as (date, value)."""
        reported = F.when(F.col(measure).isNotNull(), F.struct(F.col("_stored").alias("date"), measure))
        return F.last(reported, ignorenulls=True).over(side.rowsBetween(Window.unboundedPreceding, end))

    # Neighbours are looked up among stored days; missing days are only added afterwards.
    around = deal_by(latest, obs.count(), "station_code").select(
        "*", F.lead("_stored").over(forward).alias("_next"), *[nearest(m, forward, 0).alias(f"_{m}_before") for m in temperatures]
    ).select("*", *[nearest(m, backward, -1).alias(f"_{m}_after") for m in temperatures])
    last_missing = F.coalesce(F.date_sub("_next", 1), F.col("_stored"))
    days = around.select("*", F.explode(F.sequence("_stored", last_missing)).alias("date"))

    def stored(measure: str):
        return F.when(F.col("date") == F.col("_stored"), F.col(measure))

    def filled(measure: str):
        before, after = F.col(f"_{measure}_before"), F.col(f"_{measure}_after")
        span = F.datediff(after["date"], before["date"])
        line = before[measure] + (after[measure] - before[measure]) * F.datediff("date", before["date"]) / span
        return F.when(stored(measure).isNotNull(), stored(measure).cast("double")).when(span <= max_gap + 1, line)

    was_filled = F.lit(False)
    for m in temperatures:
        was_filled = was_filled | (stored(m).isNull() & filled(m).isNotNull())
    return days.select(
        "station_code", "date", *[filled(m).alias(m) for m in temperatures], stored("precipitation").alias("precipitation"), was_filled.alias("filled")
    )


DAYS_PER_DECADE = 3652.5


def temperature_trends(obs: DataFrame) -> DataFrame:
    """Per station, the slope of the daily maximum over time once each calendar month's own mean is taken out.

    Within a month, deviations from its mean are what a covariance is made of,
    so the slope follows from one mergeable aggregation per station and month.
    It is NULL for a station whose readings all have one date.
    """
    used = obs.where(F.col("date").isNotNull() & F.col("max_temp").isNotNull()).select(
        "station_code", "date", month_of("date").alias("month"),
        F.datediff("date", F.lit("2000-01-01").cast("date")).cast("double").alias("day"),
        F.col("max_temp").cast("double").alias("temperature"),
    )
    monthly = used.groupBy("station_code", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("day").alias("mean_day"),
        F.regr_sxx("temperature", "day").alias("day_squares"),
        F.regr_sxy("temperature", "day").alias("products"),
    )
    n, mean_day = F.col("n"), F.col("mean_day")
    stations = monthly.groupBy("station_code").agg(
        F.sum("n").alias("readings"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("products").alias("products"),
        (F.sum(F.col("day_squares") + n * mean_day * mean_day) - F.sum(n * mean_day) * F.sum(n * mean_day) / F.sum("n")).alias("squares"),
    )
    slope = F.col("products") / F.col("squares") / 10 * DAYS_PER_DECADE
    return stations.select(
        "station_code", "readings", "first_date", "last_date",
        F.when(F.col("first_date") < F.col("last_date"), slope).alias("trend_per_decade"),
    )
