"""Ingest reports: the delivered station and yield lines read, cleaned, listed and compared.

Station files are ``wx_data/<station>.txt`` (also ``.v2``, ``.late`` and
other re-deliveries of the same station) and yield files
``yld_data/<country>_<crop>_<anything>.txt``; only ``*.txt`` names are data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclim import schemas
from agroclim.operators import clean, diff
from agroclim.operators.copies import copied_stations
from agroclim.operators.ids import largest_id, with_dense_ids
from agroclim.operators.timeseries import duplicate_line_report as _duplicate_line_report
from agroclim.operators.timeseries import file_arrival_lag as _file_arrival_lag
from agroclim.operators.yields import yield_revisions as _yield_revisions
from agroclim.operators.summaries import yearly_weather_summary
from agroclim.plans.sql_views import PARSED_STATION_LINES_SQL, PARSED_YIELD_LINES_SQL, with_views
from agroclim.plans.pipeline import STATIONS, set_aside
from agroclim.session import scratch_folder
from agroclim.sources.store import TableStore
from agroclim.sources.tables import read_table


def _station_rows(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return clean.parse_station_lines(read_table(spark, folder, "station_lines"), keep)


def _yield_rows(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return clean.parse_yield_lines(read_table(spark, folder, "yield_lines"), keep)


def _stored_observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_obs")


def parse_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every station-file line as a typed observation row, repeats included."""
    return _station_rows(spark, folder)


PARSE_STATION_LINES_SQL = with_views(
    "SELECT date, max_temp, min_temp, precipitation, station_code FROM parsed",
    parsed=PARSED_STATION_LINES_SQL,
)


def parse_yield_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every yield-file line as a typed row with country and crop from the file name."""
    return _yield_rows(spark, folder)


PARSE_YIELD_LINES_SQL = with_views(
    "SELECT year, k_metric_tons, country, crop FROM parsed", parsed=PARSED_YIELD_LINES_SQL
)


def list_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered station files with their station, line count and arrival time."""
    return clean.station_files(read_table(spark, folder, "station_lines"))


LIST_STATION_FILES_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS station_code,
       count(*) AS lines, min(arrived_at) AS arrived_at
FROM station_lines
WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt')
GROUP BY file_path
"""


def list_yield_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered yield files with the country and crop of their names."""
    return clean.yield_files(read_table(spark, folder, "yield_lines"))


LIST_YIELD_FILES_SQL = """
WITH f AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS lines,
         min(arrived_at) AS arrived_at
  FROM yield_lines WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt') GROUP BY file_path
)
SELECT file_path, file_name, split_part(file_name, '_', 1) AS country,
       CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 2) END AS crop,
       lines, arrived_at
FROM f
"""


def distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observations from all station files, each distinct row once."""
    return diff.distinct_rows(_station_rows(spark, folder), schemas.OBSERVATION_COLUMNS)


DISTINCT_OBSERVATIONS_SQL = with_views(
    "SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code FROM parsed",
    parsed=PARSED_STATION_LINES_SQL,
)


def new_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observations from the station files that the observations table does not hold."""
    return diff.new_observations(_station_rows(spark, folder), _stored_observations(spark, folder))


NEW_OBSERVATIONS_SQL = with_views(
    """SELECT date, max_temp, min_temp, precipitation, station_code FROM parsed
       EXCEPT
       SELECT date, max_temp, min_temp, precipitation, station_code FROM station_obs""",
    parsed=PARSED_STATION_LINES_SQL,
)


def new_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned yield rows from the yield files that the yield table does not hold."""
    return diff.rows_not_stored(_yield_rows(spark, folder), read_table(spark, folder, "crop_yields"), schemas.YIELD_COLUMNS)


NEW_YIELDS_SQL = with_views(
    """SELECT year, k_metric_tons, country, crop FROM parsed
       EXCEPT
       SELECT year, k_metric_tons, country, crop FROM crop_yields""",
    parsed=PARSED_YIELD_LINES_SQL,
)


def station_key_conflicts(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Station-days that new and stored rows give more than one reading for: the load's validation.

    The keys are kept as the review table ``station_key_conflicts`` of the
    store at ``store_root`` (a fresh folder under the checkpoint root when
    omitted); the table is returned.
    """
    conflicts = diff.station_key_conflicts(_station_rows(spark, folder), _stored_observations(spark, folder))
    store = TableStore(spark, store_root or scratch_folder(spark, "store"))
    store.replace("station_key_conflicts", conflicts)
    return store.read("station_key_conflicts")


STATION_KEY_CONFLICTS_SQL = with_views(
    """SELECT station_code, date, count(*) AS n_versions, bool_or(in_store) AS in_store
       FROM (
         SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code, false AS in_store FROM new_rows
         UNION
         SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code, true AS in_store FROM station_obs
       ) c
       WHERE date IS NOT NULL
       GROUP BY station_code, date HAVING count(*) >= 2""",
    parsed=PARSED_STATION_LINES_SQL,
    new_rows="""SELECT date, max_temp, min_temp, precipitation, station_code FROM parsed
                EXCEPT SELECT date, max_temp, min_temp, precipitation, station_code FROM station_obs""",
)


def quarantine_bad_station_lines(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Set aside the station-file lines whose date or values cannot be read, with the reason.

    They are added to the table ``station_line_quarantine`` of the store at
    ``store_root`` (a fresh folder under the checkpoint root when omitted),
    which is returned.
    """
    store = TableStore(spark, store_root or scratch_folder(spark, "store"))
    set_aside(store, STATIONS.bad_lines_table, clean.bad_station_lines(read_table(spark, folder, "station_lines")))
    return store.read(STATIONS.bad_lines_table)


QUARANTINE_BAD_STATION_LINES_SQL = r"""
WITH raw AS (
  SELECT file_path, line_no, line, string_split(line, chr(9)) AS f
  FROM station_lines
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt') AND line <> ''
),
judged AS (
  SELECT file_path, line_no, line,
    CASE WHEN NOT coalesce(regexp_full_match(trim(f[1]), '[0-9]{8}'), false) OR starts_with(trim(f[1]), '0000')
              OR try_strptime(trim(f[1]), '%Y%m%d') IS NULL THEN 'bad_date'
         WHEN (f[2] IS NOT NULL AND NOT regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?'))
           OR (f[3] IS NOT NULL AND NOT regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?'))
           OR (f[4] IS NOT NULL AND NOT regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?'))
         THEN 'bad_value' END AS reason
  FROM raw
)
SELECT file_path, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""


def assign_observation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The new observation rows with dense ids continuing after the largest stored id."""
    stored = _stored_observations(spark, folder)
    fresh = diff.new_observations(_station_rows(spark, folder), stored)
    return with_dense_ids(fresh, largest_id(stored)).select(*schemas.STORED_OBSERVATION_COLUMNS)


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station in the delivered files: files, lines, distinct readings, repeats, conflicting days."""
    return _duplicate_line_report(_station_rows(spark, folder, keep=("file_path",)))


DUPLICATE_LINE_REPORT_SQL = with_views(
    """SELECT station_code, count(DISTINCT file_path) AS files, count(*) AS lines,
              (SELECT count(*) FROM (SELECT DISTINCT date, max_temp, min_temp, precipitation FROM parsed q
                                     WHERE q.station_code = p.station_code)) AS distinct_rows,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, max_temp, min_temp, precipitation FROM parsed q
                                     WHERE q.station_code = p.station_code)) AS repeated,
              (SELECT count(*) FROM (SELECT date FROM (SELECT DISTINCT date, max_temp, min_temp, precipitation
                                     FROM parsed q WHERE q.station_code = p.station_code AND date IS NOT NULL)
                                     GROUP BY date HAVING count(*) >= 2)) AS conflicting_days
       FROM parsed p GROUP BY station_code""",
    parsed=PARSED_STATION_LINES_SQL,
)


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered station file: days covered, arrival, and lag from its newest day to arrival."""
    return _file_arrival_lag(_station_rows(spark, folder, keep=("file_path", "arrived_at")))


FILE_ARRIVAL_LAG_SQL = with_views(
    """SELECT file_path, any_value(station_code) AS station_code, count(*) AS n_rows,
              min(date) AS oldest_date, max(date) AS newest_date, min(arrived_at) AS arrived_at,
              CAST(date_diff('day', max(date), CAST(timezone('UTC', min(arrived_at)) AS DATE)) AS INTEGER) AS lag_days
       FROM parsed GROUP BY file_path""",
    parsed=PARSED_STATION_LINES_SQL,
)


def yield_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Country, crop and year combinations for which the yield files give more than one figure."""
    return _yield_revisions(_yield_rows(spark, folder, keep=("file_path",)))


YIELD_REVISIONS_SQL = with_views(
    """SELECT country, crop, year, list_sort(list(DISTINCT k_metric_tons)) AS figures,
              count(DISTINCT file_path) AS files
       FROM parsed WHERE year IS NOT NULL AND k_metric_tons IS NOT NULL
       GROUP BY country, crop, year HAVING count(DISTINCT k_metric_tons) >= 2""",
    parsed=PARSED_YIELD_LINES_SQL,
)


def yearly_summary_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly weather summary computed straight from the station files, each distinct reading once."""
    return yearly_weather_summary(diff.distinct_rows(_station_rows(spark, folder), schemas.OBSERVATION_COLUMNS))


YEARLY_SUMMARY_FROM_FILES_SQL = with_views(
    """SELECT CAST(year(date) AS INTEGER) AS year, avg(max_temp) / 10 AS avg_max_temp,
              avg(min_temp) / 10 AS avg_min_temp, CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation
       FROM (SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code FROM parsed) GROUP BY 1""",
    parsed=PARSED_STATION_LINES_SQL,
)


def delivery_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries against delivered station files.

    Manifests (``manifest_*.csv`` in the station folder) list expected file
    names, one ``<file name>,<sequence>`` per line.  One row per file name that
    a manifest lists or that was delivered as a ``*.txt`` station file:
    whether it is listed, whether it arrived, and its line count (NULL if not
    delivered).  Listed-but-missing and delivered-but-unlisted files are the
    ones to chase.
    """
    return clean.manifest_check(read_table(spark, folder, "station_lines"))


DELIVERY_MANIFEST_CHECK_SQL = """
WITH listed AS (
  SELECT DISTINCT split_part(line, ',', 1) AS file_name FROM station_lines
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'manifest_.*[.]csv') AND line <> ''
),
delivered AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS lines FROM station_lines
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt') GROUP BY 1
)
SELECT coalesce(l.file_name, d.file_name) AS file_name, l.file_name IS NOT NULL AS listed,
       d.file_name IS NOT NULL AS delivered, d.lines
FROM listed l FULL OUTER JOIN delivered d ON l.file_name = d.file_name
"""


def station_conflict_details(spark: SparkSession, folder: str) -> DataFrame:
    """For each conflicting station-day, every candidate reading: stored rows with their id, delivered lines with their file."""
    parsed = _station_rows(spark, folder, keep=("file_path", "line_no", "arrived_at"))
    return diff.station_conflict_details(parsed, _stored_observations(spark, folder))


STATION_CONFLICT_DETAILS_SQL = with_views(
    """SELECT s.date, s.max_temp, s.min_temp, s.precipitation, s.station_code, 'stored' AS source, s.id,
              CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS INTEGER) AS line_no, CAST(NULL AS TIMESTAMPTZ) AS arrived_at
       FROM station_obs s JOIN conflicts k ON s.station_code = k.station_code AND s.date = k.date
       UNION ALL
       SELECT p.date, p.max_temp, p.min_temp, p.precipitation, p.station_code, 'delivered', CAST(NULL AS BIGINT),
              p.file_path, p.line_no, p.arrived_at
       FROM parsed p JOIN conflicts k ON p.station_code = k.station_code AND p.date = k.date
       WHERE NOT EXISTS (SELECT 1 FROM station_obs s WHERE s.station_code = p.station_code AND s.date = p.date
                           AND s.max_temp IS NOT DISTINCT FROM p.max_temp AND s.min_temp IS NOT DISTINCT FROM p.min_temp
                           AND s.precipitation IS NOT DISTINCT FROM p.precipitation)""",
    parsed=PARSED_STATION_LINES_SQL,
    new_rows="""SELECT date, max_temp, min_temp, precipitation, station_code FROM parsed
                EXCEPT SELECT date, max_temp, min_temp, precipitation, station_code FROM station_obs""",
    conflicts="""SELECT station_code, date FROM (
                   SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code FROM new_rows
                   UNION
                   SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code FROM station_obs
                 ) c WHERE date IS NOT NULL GROUP BY station_code, date HAVING count(*) >= 2""",
)


def copied_station_records(spark: SparkSession, folder: str, min_days: int = 30, min_share: float = 0.5) -> DataFrame:
    """Pairs of station codes whose files hold the same readings on at least half of their common days."""
    return copied_stations(_station_rows(spark, folder), min_days, min_share)


COPIED_STATION_RECORDS_SQL = with_views(
    """SELECT *, same_days / common_days AS share
       FROM (SELECT a.station_code AS station_a, b.station_code AS station_b, count(DISTINCT a.date) AS common_days,
                    count(DISTINCT CASE WHEN a.max_temp = b.max_temp AND a.min_temp = b.min_temp
                                         AND a.precipitation = b.precipitation THEN a.date END) AS same_days
             FROM r a JOIN r b ON a.date = b.date AND a.station_code < b.station_code GROUP BY ALL)
       WHERE same_days >= 30 AND same_days / common_days >= 0.5""",
    parsed=PARSED_STATION_LINES_SQL,
    r="""SELECT DISTINCT date, max_temp, min_temp, precipitation, station_code FROM parsed
         WHERE date IS NOT NULL AND max_temp IS NOT NULL AND min_temp IS NOT NULL AND precipitation IS NOT NULL""",
)
