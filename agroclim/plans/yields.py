"""Yield analytics over the stored yield table (``crop_yields``), alone and beside the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclim.operators import clean, summaries, yields
from agroclim.plans.sql_views import CURRENT_YIELDS_SQL, PARSED_YIELD_LINES_SQL, YEARLY_SUMMARY_OF_STORED_SQL, with_views
from agroclim.sources.tables import read_table


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return yields.current_yields(read_table(spark, folder, "crop_yields"))


def current_yields(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored figure per country, crop and year, with how many figures were stored."""
    return _current(spark, folder)


CURRENT_YIELDS_BY_SERIES_YEAR_SQL = CURRENT_YIELDS_SQL


def yield_change_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and crop, the change of each current yield from the previous year with a figure."""
    return yields.yield_change_by_series(_current(spark, folder))


YIELD_CHANGE_BY_SERIES_SQL = with_views(
    """SELECT country, crop, year, k_metric_tons, prev_year, prev_k_metric_tons,
              CAST(k_metric_tons AS BIGINT) - prev_k_metric_tons AS change,
              CASE WHEN prev_k_metric_tons <> 0
                   THEN 100.0 * (CAST(k_metric_tons AS BIGINT) - prev_k_metric_tons) / prev_k_metric_tons END AS change_pct
       FROM (SELECT *, lag(year) OVER w AS prev_year, lag(k_metric_tons) OVER w AS prev_k_metric_tons
             FROM cur WHERE year IS NOT NULL AND k_metric_tons IS NOT NULL
             WINDOW w AS (PARTITION BY country, crop ORDER BY year))""",
    cur=CURRENT_YIELDS_SQL,
)


def yield_share_by_crop_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, each crop's share of the total current yield over all countries."""
    return yields.yield_share_by_crop_year(_current(spark, folder))


YIELD_SHARE_BY_CROP_YEAR_SQL = with_views(
    """SELECT year, crop, total,
              CASE WHEN sum(total) OVER (PARTITION BY year) <> 0
                   THEN total / sum(total) OVER (PARTITION BY year) END AS share, countries
       FROM (SELECT year, crop, sum(k_metric_tons) AS total, count(DISTINCT country) AS countries
             FROM cur WHERE year IS NOT NULL AND k_metric_tons IS NOT NULL GROUP BY year, crop)""",
    cur=CURRENT_YIELDS_SQL,
)


def weather_vs_yield_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's and crop's current yearly yield beside that year's weather summary."""
    weather = summaries.yearly_weather_summary(read_table(spark, folder, "station_obs"))
    return yields.weather_vs_yield(_current(spark, folder), weather)


WEATHER_VS_YIELD_BY_YEAR_SQL = with_views(
    """SELECT c.country, c.crop, c.year, c.k_metric_tons, w.avg_max_temp, w.avg_min_temp, w.total_precipitation
       FROM cur c JOIN wx w ON c.year = w.year""",
    cur=CURRENT_YIELDS_SQL,
    wx=YEARLY_SUMMARY_OF_STORED_SQL,
)


def yield_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per crop, least squares of yearly yield on mean maximum temperature and total precipitation."""
    return yields.yield_weather_regression(weather_vs_yield_by_year(spark, folder))


def forecast_yields(spark: SparkSession, folder: str, min_figures: int = 5) -> DataFrame:
    """Next year's yield of every country and crop from its trend, with the error of such forecasts in the past."""
    return yields.forecast_yields(_current(spark, folder), min_figures)


FORECAST_YIELDS_SQL = with_views(
    """SELECT country, crop, count(*) AS figures, CAST(max(year) + 1 AS INTEGER) AS forecast_year,
              regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast, count(*) FILTER (WHERE known >= 5) AS tests,
              avg(abs(predicted - y)) FILTER (WHERE known >= 5) AS trend_error,
              avg(abs(before - y)) FILTER (WHERE known >= 5) AS naive_error
       FROM tested GROUP BY country, crop HAVING count(*) >= 5""",
    cur=CURRENT_YIELDS_SQL,
    figure="""SELECT country, crop, year, year - 2000 AS x, CAST(k_metric_tons AS DOUBLE) AS y
              FROM cur WHERE year IS NOT NULL AND k_metric_tons IS NOT NULL""",
    tested="""SELECT f.*, (SELECT count(*) FROM figure e WHERE e.country IS NOT DISTINCT FROM f.country
                             AND e.crop IS NOT DISTINCT FROM f.crop AND e.year < f.year) AS known,
                     (SELECT regr_intercept(e.y, e.x) + regr_slope(e.y, e.x) * f.x FROM figure e
                      WHERE e.country IS NOT DISTINCT FROM f.country AND e.crop IS NOT DISTINCT FROM f.crop AND e.year < f.year) AS predicted,
                     lag(y) OVER (PARTITION BY country, crop ORDER BY year) AS before
              FROM figure f""",
)


def unify_yield_series(spark: SparkSession, folder: str) -> DataFrame:
    """Yield series merged over the spellings of their names, with each year's latest figure."""
    parsed = clean.parse_yield_lines(read_table(spark, folder, "yield_lines"), keep=("arrived_at", "file_path", "line_no"))
    return yields.unify_yield_series(parsed, read_table(spark, folder, "crop_yields"))


UNIFY_YIELD_SERIES_SQL = with_views(
    """SELECT clean_country AS country, clean_crop AS crop, year, first(k_metric_tons ORDER BY age) AS k_metric_tons,
              count(DISTINCT k_metric_tons) AS figures,
              coalesce(list_sort(list(DISTINCT crop) FILTER (WHERE crop IS NOT NULL)), []) AS spellings
       FROM (SELECT *, row_number() OVER (ORDER BY delivered DESC, arrived_at DESC, file_path DESC, line_no DESC, id DESC) AS age,
                    nullif(trim(regexp_replace(country, '(?i)[.]txt$', '')), '') AS clean_country,
                    lower(nullif(trim(regexp_replace(crop, '(?i)[.]txt$', '')), '')) AS clean_crop
             FROM figure WHERE year IS NOT NULL AND k_metric_tons IS NOT NULL)
       GROUP BY clean_country, clean_crop, year""",
    parsed=PARSED_YIELD_LINES_SQL,
    figure="""SELECT country, crop, year, k_metric_tons, true AS delivered, arrived_at, file_path, line_no, NULL AS id FROM parsed
              UNION ALL SELECT country, crop, year, k_metric_tons, false, NULL, NULL, NULL, id FROM crop_yields""",
)
