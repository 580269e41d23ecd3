"""Schemas of the raw deliveries and of the stored tables.

Temperatures are tenths of a degree C, precipitation tenths of a mm and
yields thousands of metric tons; summaries are in degrees C and cm.
"""

from pyspark.sql import types as T

# Raw station file: four tab-separated text fields per line.
STATION_RAW = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("max_temp", T.StringType()),
        T.StructField("min_temp", T.StringType()),
        T.StructField("precipitation", T.StringType()),
    ]
)

# Raw yield file: two tab-separated text fields per line.
YIELD_RAW = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("k_metric_tons", T.StringType()),
    ]
)

# A delivered line with its file and arrival time (the line tables).
LINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MEASURES = ["max_temp", "min_temp", "precipitation"]

# Cleaned observation, in the column order the parsers produce.
OBSERVATION_COLUMNS = ["date", "max_temp", "min_temp", "precipitation", "station_code"]
OBSERVATION = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("max_temp", T.IntegerType()),
        T.StructField("min_temp", T.IntegerType()),
        T.StructField("precipitation", T.IntegerType()),
        T.StructField("station_code", T.StringType()),
    ]
)

# Stored observations table (station_obs).
STORED_OBSERVATION_COLUMNS = ["id", "station_code", "date", "max_temp", "min_temp", "precipitation"]
STORED_OBSERVATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("max_temp", T.IntegerType()),
        T.StructField("min_temp", T.IntegerType()),
        T.StructField("precipitation", T.IntegerType()),
    ]
)

# Cleaned yield row, in parser order.
YIELD_COLUMNS = ["year", "k_metric_tons", "country", "crop"]
YIELD = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("k_metric_tons", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("crop", T.StringType()),
    ]
)

# Stored yields table (crop_yields).
STORED_YIELD_COLUMNS = ["id", "year", "crop", "k_metric_tons", "country"]
STORED_YIELD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("crop", T.StringType()),
        T.StructField("k_metric_tons", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

# Yearly summary (year_summaries without its id).
SUMMARY_COLUMNS = ["year", "avg_max_temp", "avg_min_temp", "total_precipitation"]
STORED_SUMMARY_COLUMNS = ["id"] + SUMMARY_COLUMNS
SUMMARY = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("avg_max_temp", T.DoubleType()),
        T.StructField("avg_min_temp", T.DoubleType()),
        T.StructField("total_precipitation", T.DoubleType()),
    ]
)

# Request log of the observation and summary endpoints.
API_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
    ]
)
