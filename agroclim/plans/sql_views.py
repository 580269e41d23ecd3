"""Check SQL (DuckDB dialect) shared by several queries' tests.

These state the cleaning rules in plain SQL over the raw line tables, so that
the Spark jobs can be compared with an independent formulation.
"""

# Cleaned station rows of '*.txt' files: the rules of the station parser.
PARSED_STATION_LINES_SQL = r"""
WITH raw AS (
  SELECT file_path, line_no, line, arrived_at,
         regexp_extract(file_path, '[^/]*$') AS file_name,
         string_split(line, chr(9)) AS f
  FROM station_lines
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt') AND line <> ''
),
typed AS (
  SELECT file_path, line_no, line, arrived_at, file_name,
         CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{8}') AND NOT starts_with(trim(f[1]), '0000')
              THEN CAST(try_strptime(trim(f[1]), '%Y%m%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(f[2]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS max_temp,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(f[3]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS min_temp,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(f[4]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS precipitation
  FROM raw
)
SELECT date,
       nullif(max_temp, -9999) AS max_temp,
       nullif(min_temp, -9999) AS min_temp,
       nullif(precipitation, -9999) AS precipitation,
       split_part(file_name, '.', 1) AS station_code,
       file_path, line_no, arrived_at
FROM typed
"""

# Cleaned yield rows of '*.txt' files.
PARSED_YIELD_LINES_SQL = r"""
WITH raw AS (
  SELECT file_path, line_no, arrived_at, regexp_extract(file_path, '[^/]*$') AS file_name, string_split(line, chr(9)) AS f
  FROM yield_lines
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt') AND line <> ''
)
SELECT CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(trim(f[1]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(trim(f[2]), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS k_metric_tons,
       split_part(file_name, '_', 1) AS country,
       CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 2) END AS crop,
       file_path, line_no, arrived_at
FROM raw
"""

# The yearly summary of the stored observations.
YEARLY_SUMMARY_OF_STORED_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year,
       avg(max_temp) / 10 AS avg_max_temp,
       avg(min_temp) / 10 AS avg_min_temp,
       CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation
FROM station_obs GROUP BY 1
"""

# The latest stored figure per country, crop and year.
CURRENT_YIELDS_SQL = """
SELECT country, crop, year,
       arg_max_null(k_metric_tons, id) AS k_metric_tons,
       count(DISTINCT k_metric_tons) AS figures,
       count(*) AS n_rows
FROM crop_yields GROUP BY country, crop, year
"""


def with_views(body: str, **views: str) -> str:
    """Prefix ``body`` with named CTEs."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"
