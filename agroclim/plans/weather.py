"""Weather analytics over the stored observations table (``station_obs``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.operators import summaries, timeseries
from agroclim.plans.sql_views import YEARLY_SUMMARY_OF_STORED_SQL
from agroclim.sources.tables import read_table


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_obs")


def yearly_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar year over all stations: mean daily max and min (degrees C), total precipitation (cm)."""
    return summaries.yearly_weather_summary(_obs(spark, folder))


YEARLY_WEATHER_SUMMARY_SQL = YEARLY_SUMMARY_OF_STORED_SQL


def station_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar year: means, total precipitation and readings."""
    return summaries.station_year_summary(_obs(spark, folder))


STATION_YEAR_SUMMARY_SQL = """
SELECT station_code, CAST(year(date) AS INTEGER) AS year, avg(max_temp) / 10 AS avg_max_temp,
       avg(min_temp) / 10 AS avg_min_temp, CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation,
       count(*) AS readings
FROM station_obs GROUP BY 1, 2
"""


def monthly_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and month over all stations: means, total precipitation, readings and stations."""
    return summaries.monthly_weather_summary(_obs(spark, folder))


MONTHLY_WEATHER_SUMMARY_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(max_temp) / 10 AS avg_max_temp, avg(min_temp) / 10 AS avg_min_temp,
       CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation,
       count(*) AS readings, count(DISTINCT station_code) AS stations
FROM station_obs GROUP BY 1, 2
"""


def station_month_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar month across years: typical max, min and monthly precipitation."""
    return summaries.station_month_normals(_obs(spark, folder))


STATION_MONTH_NORMALS_SQL = """
WITH m AS (
  SELECT station_code, year(date) AS y, CAST(month(date) AS INTEGER) AS month,
         sum(max_temp) AS sx, count(max_temp) AS nx, sum(min_temp) AS sn, count(min_temp) AS nn,
         sum(precipitation) AS p
  FROM station_obs WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT station_code, month, CAST(sum(sx) AS DOUBLE) / sum(nx) / 10 AS mean_max_temp,
       CAST(sum(sn) AS DOUBLE) / sum(nn) / 10 AS mean_min_temp,
       avg(p) / 100 AS mean_precipitation, count(p) AS years
FROM m GROUP BY 1, 2
"""


def hottest_days_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar year, the ten hottest stored readings by daily maximum (ties kept)."""
    return timeseries.hottest_days_per_year(_obs(spark, folder))


HOTTEST_DAYS_PER_YEAR_SQL = """
SELECT * FROM (
  SELECT CAST(year(date) AS INTEGER) AS year,
         CAST(rank() OVER (PARTITION BY year(date) ORDER BY max_temp DESC) AS INTEGER) AS rank,
         id, station_code, date, max_temp
  FROM station_obs WHERE date IS NOT NULL AND max_temp IS NOT NULL
) WHERE rank <= 10
"""


def wettest_stations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar year, the five stations with the most precipitation (ties kept)."""
    return timeseries.wettest_stations_per_year(_obs(spark, folder))


WETTEST_STATIONS_PER_YEAR_SQL = """
SELECT * FROM (
  SELECT year, CAST(rank() OVER (PARTITION BY year ORDER BY total_precipitation DESC) AS INTEGER) AS rank,
         station_code, total_precipitation
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, station_code,
               CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation
        FROM station_obs WHERE date IS NOT NULL AND precipitation IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5
"""


def rolling_7day_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """For every station and stored day, precipitation over that day and the six days before."""
    return timeseries.rolling_precipitation(_obs(spark, folder), days=7)


ROLLING_7DAY_PRECIPITATION_SQL = """
WITH d AS (SELECT station_code, date, sum(precipitation) AS p FROM station_obs
           WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT station_code, date,
       CAST(sum(p) OVER w AS BIGINT) AS precip_7d, CAST(count(p) OVER w AS INTEGER) AS days_reported
FROM d
WINDOW w AS (PARTITION BY station_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def heat_wave_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, runs of three or more consecutive days at 30 degrees C or more."""
    return timeseries.heat_wave_runs(_obs(spark, folder), threshold=300, min_days=3)


HEAT_WAVE_RUNS_SQL = """
WITH hot AS (SELECT station_code, date, max(max_temp) AS mx FROM station_obs
             WHERE date IS NOT NULL AND max_temp >= 300 GROUP BY 1, 2),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_code ORDER BY date) AS INTEGER) AS grp FROM hot)
SELECT station_code, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(mx) AS peak_max_temp
FROM g GROUP BY station_code, grp HAVING count(*) >= 3
"""


def frost_days_per_station_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar year, days with a minimum below freezing."""
    return summaries.frost_days(_obs(spark, folder))


FROST_DAYS_PER_STATION_YEAR_SQL = """
SELECT station_code, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (WHERE min_temp < 0) AS frost_days,
       count(min_temp) AS days_with_min
FROM station_obs WHERE date IS NOT NULL GROUP BY 1, 2
"""


def growing_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar year, growing degree-days above a 10 degrees C base."""
    return summaries.growing_degree_days(_obs(spark, folder), base_c=10.0)


GROWING_DEGREE_DAYS_SQL = """
SELECT station_code, CAST(year(date) AS INTEGER) AS year,
       sum(greatest((CAST(max_temp AS DOUBLE) + min_temp) / 20 - 10, 0.0)) AS gdd, count(*) AS days_used
FROM station_obs WHERE date IS NOT NULL AND max_temp IS NOT NULL AND min_temp IS NOT NULL GROUP BY 1, 2
"""


def yearly_anomaly_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's mean daily maximum against the 1981-2010 mean, over all stations."""
    return summaries.yearly_anomaly(_obs(spark, folder))


YEARLY_ANOMALY_VS_BASELINE_SQL = """
WITH u AS (SELECT * FROM station_obs WHERE date IS NOT NULL AND max_temp IS NOT NULL),
b AS (SELECT avg(max_temp) / 10 AS baseline FROM u WHERE date BETWEEN DATE '1981-01-01' AND DATE '2010-12-31')
SELECT CAST(year(date) AS INTEGER) AS year, avg(max_temp) / 10 AS avg_max_temp,
       avg(max_temp) / 10 - (SELECT baseline FROM b) AS anomaly
FROM u GROUP BY 1
"""


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, how many stored readings lack each measure or the date."""
    return summaries.missing_value_report(_obs(spark, folder))


MISSING_VALUE_REPORT_SQL = """
SELECT station_code, count(*) AS readings, count(*) FILTER (WHERE date IS NULL) AS no_date,
       count(*) FILTER (WHERE max_temp IS NULL) AS no_max_temp,
       count(*) FILTER (WHERE min_temp IS NULL) AS no_min_temp,
       count(*) FILTER (WHERE precipitation IS NULL) AS no_precipitation,
       count(*) FILTER (WHERE max_temp IS NULL AND min_temp IS NULL AND precipitation IS NULL) AS all_missing
FROM station_obs GROUP BY station_code
"""


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, first and last stored day and the share of days in between with a reading."""
    return summaries.station_coverage(_obs(spark, folder))


STATION_COVERAGE_SQL = """
SELECT station_code, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days, count(DISTINCT date) AS days,
       count(DISTINCT date) / (max(date) - min(date) + 1) AS completeness
FROM station_obs WHERE date IS NOT NULL GROUP BY station_code
"""


def station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, each run of consecutive missing days between its first and last stored day."""
    return timeseries.station_gaps(_obs(spark, folder))


STATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station_code, date FROM station_obs WHERE date IS NOT NULL),
n AS (SELECT station_code, date, lead(date) OVER (PARTITION BY station_code ORDER BY date) AS nxt FROM d)
SELECT station_code, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt - date > 1
"""


def implausible_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings breaking physical limits, with the list of problems."""
    return summaries.implausible_readings(_obs(spark, folder), hi=600, lo=-900)


IMPLAUSIBLE_READINGS_SQL = """
SELECT * FROM (
  SELECT id, station_code, date, max_temp, min_temp, precipitation,
         list_filter([CASE WHEN max_temp IS NOT NULL AND min_temp IS NOT NULL AND min_temp > max_temp THEN 'inverted' END,
                       CASE WHEN max_temp > 600 OR min_temp > 600 THEN 'too_hot' END,
                       CASE WHEN max_temp < -900 OR min_temp < -900 THEN 'too_cold' END,
                       CASE WHEN precipitation < 0 THEN 'negative_precipitation' END], lambda x: x IS NOT NULL) AS problems
  FROM station_obs
) WHERE len(problems) > 0
"""


def approx_station_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, approximate median and 90th percentile of the daily maximum (rank error under 1%)."""
    return summaries.approx_station_quantiles(_obs(spark, folder))


def approx_distinct_stations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar year, readings and an estimate of distinct reporting stations (within 5%)."""
    return summaries.approx_distinct_stations_per_year(_obs(spark, folder))


def complete_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For each measure separately, the readings where the year and that measure are present."""
    return summaries.complete_measure_rows(_obs(spark, folder))


COMPLETE_MEASURE_ROWS_SQL = """
SELECT 'max_temp' AS measure, CAST(year(date) AS INTEGER) AS year, max_temp AS value FROM station_obs
  WHERE date IS NOT NULL AND max_temp IS NOT NULL
UNION ALL
SELECT 'min_temp', CAST(year(date) AS INTEGER), min_temp FROM station_obs WHERE date IS NOT NULL AND min_temp IS NOT NULL
UNION ALL
SELECT 'precipitation', CAST(year(date) AS INTEGER), precipitation FROM station_obs
  WHERE date IS NOT NULL AND precipitation IS NOT NULL
"""


def observations_for_station(spark: SparkSession, folder: str, station: str = "KVA99900001") -> DataFrame:
    """All stored observations of one station (exact text match); the default is a sample station."""
    return _obs(spark, folder).where(F.col("station_code") == F.lit(station))


OBSERVATIONS_FOR_STATION_SQL = "SELECT * FROM station_obs WHERE station_code = 'KVA99900001'"


def observations_for_year(spark: SparkSession, folder: str, year: int = 1998) -> DataFrame:
    """All stored observations in one calendar year, as a date range the scan can prune on."""
    lo, hi = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    return _obs(spark, folder).where(F.col("date").between(F.lit(lo), F.lit(hi)))


OBSERVATIONS_FOR_YEAR_SQL = "SELECT * FROM station_obs WHERE date BETWEEN DATE '1998-01-01' AND DATE '1998-12-31'"


def observations_for_day(spark: SparkSession, folder: str, day: str = "1998-06-01") -> DataFrame:
    """All stored observations of one day."""
    return _obs(spark, folder).where(F.col("date") == F.lit(_dt.date.fromisoformat(day)))


OBSERVATIONS_FOR_DAY_SQL = "SELECT * FROM station_obs WHERE date = DATE '1998-06-01'"


def stale_summary_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years whose stored yearly summary differs from a fresh recomputation, or exists on one side only.

    A refresh is due when this is not empty; it also shows what a refresh would change.
    """
    fresh = summaries.yearly_weather_summary(_obs(spark, folder))
    return summaries.stale_summary_years(fresh, read_table(spark, folder, "year_summaries"))


STALE_SUMMARY_YEARS_SQL = f"""
WITH f AS ({YEARLY_SUMMARY_OF_STORED_SQL}),
j AS (
  SELECT f.year AS f_year, s.year AS s_year, f_row IS NOT NULL AS has_f, s_row IS NOT NULL AS has_s,
         s.avg_max_temp AS stored_avg_max_temp, s.avg_min_temp AS stored_avg_min_temp,
         s.total_precipitation AS stored_total_precipitation,
         f.avg_max_temp AS fresh_avg_max_temp, f.avg_min_temp AS fresh_avg_min_temp,
         f.total_precipitation AS fresh_total_precipitation
  FROM (SELECT *, true AS f_row FROM f) f
  FULL OUTER JOIN (SELECT *, true AS s_row FROM year_summaries) s ON f.year IS NOT DISTINCT FROM s.year
)
SELECT coalesce(f_year, s_year) AS year,
       CASE WHEN f_row_present AND NOT has_s THEN 'missing'
            WHEN NOT f_row_present AND has_s THEN 'orphan'
            ELSE 'changed' END AS status,
       stored_avg_max_temp, stored_avg_min_temp, stored_total_precipitation,
       fresh_avg_max_temp, fresh_avg_min_temp, fresh_total_precipitation
FROM (SELECT *, has_f AS f_row_present FROM j)
WHERE NOT (f_row_present AND has_s)
   OR (stored_avg_max_temp IS NULL) <> (fresh_avg_max_temp IS NULL)
   OR (stored_avg_min_temp IS NULL) <> (fresh_avg_min_temp IS NULL)
   OR (stored_total_precipitation IS NULL) <> (fresh_total_precipitation IS NULL)
   OR abs(stored_avg_max_temp - fresh_avg_max_temp) > 1e-9 * greatest(abs(stored_avg_max_temp), abs(fresh_avg_max_temp))
   OR abs(stored_avg_min_temp - fresh_avg_min_temp) > 1e-9 * greatest(abs(stored_avg_min_temp), abs(fresh_avg_min_temp))
   OR abs(stored_total_precipitation - fresh_total_precipitation)
        > 1e-9 * greatest(abs(stored_total_precipitation), abs(fresh_total_precipitation))
"""


def year_measure_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and measure, the distinct values with their reading counts (what each year's values combine from)."""
    return summaries.year_measure_values(_obs(spark, folder))


YEAR_MEASURE_VALUES_SQL = f"""
SELECT year, measure, value, count(*) AS readings FROM ({COMPLETE_MEASURE_ROWS_SQL}) GROUP BY year, measure, value
"""


def growing_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year, April to September: mean max and min, total precipitation, degree-days, readings."""
    return summaries.growing_season_summary(_obs(spark, folder))


GROWING_SEASON_SUMMARY_SQL = """
SELECT station_code, CAST(year(date) AS INTEGER) AS year, avg(max_temp) / 10 AS avg_max_temp,
       avg(min_temp) / 10 AS avg_min_temp, CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation,
       sum(CASE WHEN max_temp IS NOT NULL AND min_temp IS NOT NULL
                THEN greatest((CAST(max_temp AS DOUBLE) + min_temp) / 20 - 10, 0.0) END) AS gdd,
       count(*) AS readings
FROM station_obs WHERE date IS NOT NULL AND month(date) BETWEEN 4 AND 9 GROUP BY 1, 2
"""


def fill_missing_days(spark: SparkSession, folder: str, max_gap: int = 7) -> DataFrame:
    """Each station's record as an unbroken daily series, temperature gaps of up to ``max_gap`` days filled."""
    return timeseries.filled_daily_series(_obs(spark, folder), max_gap)


_REPORTED_DAYS_SQL = """
  SELECT station_code, date, {m} AS v, lead(date) OVER w AS next_date, lead({m}) OVER w AS next_v
  FROM latest WHERE {m} IS NOT NULL WINDOW w AS (PARTITION BY station_code ORDER BY date)
"""
_FILLED_DAYS_SQL = """
  SELECT station_code, date + CAST(i AS INTEGER) AS date, v + (next_v - v) * i / (next_date - date) AS v
  FROM (SELECT *, unnest(range(1, next_date - date)) AS i FROM {reported} WHERE next_date - date BETWEEN 2 AND 8)
"""
FILL_MISSING_DAYS_SQL = f"""
WITH latest AS (
  SELECT * FROM station_obs WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_code, date ORDER BY id DESC) = 1
),
days AS (SELECT station_code, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM latest GROUP BY station_code),
x AS ({_REPORTED_DAYS_SQL.format(m="max_temp")}),
n AS ({_REPORTED_DAYS_SQL.format(m="min_temp")}),
fx AS ({_FILLED_DAYS_SQL.format(reported="x")}),
fn AS ({_FILLED_DAYS_SQL.format(reported="n")})
SELECT d.station_code, d.date, CAST(coalesce(l.max_temp, fx.v) AS DOUBLE) AS max_temp,
       CAST(coalesce(l.min_temp, fn.v) AS DOUBLE) AS min_temp, l.precipitation,
       fx.date IS NOT NULL OR fn.date IS NOT NULL AS filled
FROM days d
LEFT JOIN latest l ON l.station_code IS NOT DISTINCT FROM d.station_code AND l.date = d.date
LEFT JOIN fx ON fx.station_code IS NOT DISTINCT FROM d.station_code AND fx.date = d.date
LEFT JOIN fn ON fn.station_code IS NOT DISTINCT FROM d.station_code AND fn.date = d.date
"""


def station_temperature_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, how fast the daily maximum changed per decade, with the seasons taken out."""
    return timeseries.temperature_trends(_obs(spark, folder))


STATION_TEMPERATURE_TRENDS_SQL = """
WITH u AS (SELECT station_code, date, max_temp / 10 AS t FROM station_obs WHERE date IS NOT NULL AND max_temp IS NOT NULL),
a AS (SELECT station_code, date, t - avg(t) OVER (PARTITION BY station_code, month(date)) AS anomaly FROM u)
SELECT station_code, count(*) AS readings, min(date) AS first_date, max(date) AS last_date,
       CASE WHEN min(date) < max(date) THEN regr_slope(anomaly, date - DATE '2000-01-01') * 3652.5 END AS trend_per_decade
FROM a GROUP BY station_code
"""
