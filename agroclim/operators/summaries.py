"""Weather summaries over stored observations.

All are hash aggregations with partial (map-side) combining, so a station or
year that holds a large share of the rows costs one partial row per task
before the shuffle.  Units: temperatures in tenths of degrees C become
degrees C (/10), precipitation in tenths of mm becomes cm (/100); scaling
follows aggregation and nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclim.functions.calendar import month_of, year_of


def _weather_measures() -> list:
    return [
        (F.avg("max_temp") / 10).alias("avg_max_temp"),
        (F.avg("min_temp") / 10).alias("avg_min_temp"),
        (F.sum("precipitation") / 100).alias("total_precipitation"),
    ]


def yearly_weather_summary(obs: DataFrame) -> DataFrame:
    """Per calendar year over all stations (NULL dates form the NULL year)."""
    return obs.groupBy(year_of("date").alias("year")).agg(*_weather_measures())


def station_year_summary(obs: DataFrame) -> DataFrame:
    """Per station and calendar year, with the number of readings."""
    return obs.groupBy("station_code", year_of("date").alias("year")).agg(
        *_weather_measures(), F.count(F.lit(1)).alias("readings")
    )


def monthly_weather_summary(obs: DataFrame) -> DataFrame:
    """Per year and month over all stations, with readings and distinct stations."""
    return obs.groupBy(year_of("date").alias("year"), month_of("date").alias("month")).agg(
        *_weather_measures(),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_code").alias("stations"),
    )


def station_month_normals(obs: DataFrame) -> DataFrame:
    """Per station and calendar month across all years.

    Temperatures: mean of all readings of that month.  Precipitation: monthly
    totals per year first (year-months with at least one value), then their
    mean.  Two aggregation levels, the first one collapsing a station's rows
    per year-month before the second shuffle.
    """
    per_month = (
        obs.where(F.col("date").isNotNull())
        .groupBy("station_code", year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(
            F.sum("max_temp").alias("sum_max"),
            F.count("max_temp").alias("n_max"),
            F.sum("min_temp").alias("sum_min"),
            F.count("min_temp").alias("n_min"),
            F.sum("precipitation").alias("month_precipitation"),
        )
    )
    return per_month.groupBy("station_code", "month").agg(
        (F.sum("sum_max") / F.sum("n_max") / 10).alias("mean_max_temp"),
        (F.sum("sum_min") / F.sum("n_min") / 10).alias("mean_min_temp"),
        (F.avg("month_precipitation") / 100).alias("mean_precipitation"),
        F.count("month_precipitation").alias("years"),
    )


def frost_days(obs: DataFrame) -> DataFrame:
    """Per station and year: days with a minimum below 0 and days with a minimum at all."""
    return (
        obs.where(F.col("date").isNotNull())
        .groupBy("station_code", year_of("date").alias("year"))
        .agg(F.count_if(F.col("min_temp") < 0).alias("frost_days"), F.count("min_temp").alias("days_with_min"))
    )


def growing_degree_days(obs: DataFrame, base_c: float = 10.0) -> DataFrame:
    """Per station and year: sum of max(0, mean daily temperature - base), in degree-days."""
    used = obs.where(
        F.col("date").isNotNull() & F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull()
    )
    mean_c = (F.col("max_temp").cast("double") + F.col("min_temp").cast("double")) / 20
    return used.groupBy("station_code", year_of("date").alias("year")).agg(
        F.sum(F.greatest(mean_c - F.lit(base_c), F.lit(0.0))).alias("gdd"),
        F.count(F.lit(1)).alias("days_used"),
    )


def yearly_anomaly(obs: DataFrame, baseline_start: str = "1981-01-01", baseline_end: str = "2010-12-31") -> DataFrame:
    """Each year's mean daily maximum (degrees C) and its difference from a baseline period's mean.

    One aggregation gives each year's mean and its share of the baseline sums;
    the baseline is then a window total over the yearly rows (one per year).
    """
    used = obs.where(F.col("date").isNotNull() & F.col("max_temp").isNotNull())
    in_base = F.col("date").between(F.to_date(F.lit(baseline_start)), F.to_date(F.lit(baseline_end)))
    yearly = used.groupBy(year_of("date").alias("year")).agg(
        (F.avg("max_temp") / 10).alias("avg_max_temp"),
        F.sum(F.when(in_base, F.col("max_temp"))).alias("_base_sum"),
        F.count(F.when(in_base, F.col("max_temp"))).alias("_base_n"),
    )
    every_year = Window.partitionBy()
    baseline = F.sum("_base_sum").over(every_year) / F.sum("_base_n").over(every_year) / 10
    return yearly.select("year", "avg_max_temp", (F.col("avg_max_temp") - baseline).alias("anomaly"))


def missing_value_report(obs: DataFrame) -> DataFrame:
    """Per station: readings, and how many lack the date, each measure, or all measures."""
    return obs.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("date").isNull()).alias("no_date"),
        F.count_if(F.col("max_temp").isNull()).alias("no_max_temp"),
        F.count_if(F.col("min_temp").isNull()).alias("no_min_temp"),
        F.count_if(F.col("precipitation").isNull()).alias("no_precipitation"),
        F.count_if(
            F.col("max_temp").isNull() & F.col("min_temp").isNull() & F.col("precipitation").isNull()
        ).alias("all_missing"),
    )


def station_coverage(obs: DataFrame) -> DataFrame:
    """Per station: first and last day, span, distinct days and their share of the span."""
    days = obs.where(F.col("date").isNotNull()).select("station_code", "date").distinct()
    return (
        days.groupBy("station_code")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"))
        .withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("int"))
        .withColumn("completeness", F.col("days") / F.col("span_days"))
        .select("station_code", "first_date", "last_date", "span_days", "days", "completeness")
    )


def reading_problems(hi: int = 600, lo: int = -900) -> Column:
    """The physical limits that a reading breaks, in a fixed order; empty for a plausible one."""
    mx, mn, pr = F.col("max_temp"), F.col("min_temp"), F.col("precipitation")
    checks = [
        ("inverted", mx.isNotNull() & mn.isNotNull() & (mn > mx)),
        ("too_hot", (mx > hi) | (mn > hi)),
        ("too_cold", (mx < lo) | (mn < lo)),
        ("negative_precipitation", pr < 0),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )


def implausible_readings(obs: DataFrame, hi: int = 600, lo: int = -900) -> DataFrame:
    """Stored readings breaking physical limits, with the list of problems in a fixed order."""
    return obs.select(*obs.columns, reading_problems(hi, lo).alias("problems")).where(F.size("problems") > 0)


def approx_station_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact count and approximate median and 90th percentile of the daily maximum.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot station
    is summarised in parallel; the rank error is at most n / ``accuracy``.
    """
    return (
        obs.where(F.col("max_temp").isNotNull())
        .groupBy("station_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("max_temp", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "station_code",
            "n",
            F.col("_q")[0].cast("int").alias("p50_max_temp"),
            F.col("_q")[1].cast("int").alias("p90_max_temp"),
        )
    )


def approx_distinct_stations_per_year(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year: exact readings and a HyperLogLog++ estimate of distinct stations (relative sd ``rsd``)."""
    return (
        obs.where(F.col("date").isNotNull())
        .groupBy(year_of("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("station_code", rsd).alias("stations"),
        )
    )


def complete_measure_rows(obs: DataFrame) -> DataFrame:
    """One row per (reading, measure) where both the year and that measure are present."""
    stacked = obs.where(F.col("date").isNotNull()).select(
        year_of("date").alias("year"),
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("max_temp", "min_temp", "precipitation")]
            )
        ).alias("_m"),
    )
    return stacked.select("_m.measure", "year", "_m.value").where(F.col("value").isNotNull())


def stale_summary_years(fresh: DataFrame, stored: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Years whose stored summary disagrees with a fresh one.

    Both sides have one row per year (NULL year matched to NULL year), so the
    full outer join is small.  status: 'missing' (fresh year not stored),
    'orphan' (stored year without observations) or 'changed' (a measure
    differs by more than ``tolerance`` relative, or is NULL on one side only).
    """
    measures = ["avg_max_temp", "avg_min_temp", "total_precipitation"]
    f = fresh.select(F.col("year").alias("f_year"), F.lit(True).alias("has_fresh"), *[F.col(c).alias(f"fresh_{c}") for c in measures])
    s = stored.select(F.col("year").alias("s_year"), F.lit(True).alias("has_stored"), *[F.col(c).alias(f"stored_{c}") for c in measures])
    joined = f.join(s, f["f_year"].eqNullSafe(s["s_year"]), "full_outer")
    changed = F.lit(False)
    for c in measures:
        a, b = F.col(f"fresh_{c}"), F.col(f"stored_{c}")
        close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        changed = changed | (a.isNull() != b.isNull()) | (a.isNotNull() & b.isNotNull() & ~close)
    has_fresh = F.coalesce(F.col("has_fresh"), F.lit(False))
    has_stored = F.coalesce(F.col("has_stored"), F.lit(False))
    status = (
        F.when(has_fresh & ~has_stored, F.lit("missing"))
        .when(~has_fresh & has_stored, F.lit("orphan"))
        .when(changed, F.lit("changed"))
    )
    return joined.select(
        F.coalesce("f_year", "s_year").alias("year"),
        status.alias("status"),
        *[F.col(f"stored_{c}") for c in measures],
        *[F.col(f"fresh_{c}") for c in measures],
    ).where(F.col("status").isNotNull())


def year_measure_values(obs: DataFrame) -> DataFrame:
    """Per year and measure, each distinct value with the number of readings carrying it.

    These are the factors of a full outer join of the per-measure values on
    year: that join would list every combination (the product of the three
    distinct counts per year), while this lists each value once, in size
    bounded by the value domain.
    """
    return complete_measure_rows(obs).groupBy("year", "measure", "value").agg(F.count(F.lit(1)).alias("readings"))


def growing_season_summary(obs: DataFrame, first_month: int = 4, last_month: int = 9, base_c: float = 10.0) -> DataFrame:
    """Per station and year, the growing season's weather (April to September by default).

    Mean daily maximum and minimum (degrees C) and total precipitation (cm)
    over the season's readings, growing degree-days above ``base_c`` from
    readings with both temperatures, and the number of readings.  One
    aggregation, map-side combined.
    """
    season = obs.where(F.col("date").isNotNull() & month_of("date").between(first_month, last_month))
    both = F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull()
    mean_c = (F.col("max_temp").cast("double") + F.col("min_temp").cast("double")) / 20
    return season.groupBy("station_code", year_of("date").alias("year")).agg(
        *_weather_measures(),
        F.sum(F.when(both, F.greatest(mean_c - F.lit(base_c), F.lit(0.0)))).alias("gdd"),
        F.count(F.lit(1)).alias("readings"),
    )
