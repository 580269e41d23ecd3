"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a deployment keeps side by side in one folder.
TABLE_NAMES = (
    "station_lines",   # raw lines of delivered station files
    "station_obs",     # stored observations
    "yield_lines",     # raw lines of delivered yield files
    "crop_yields",     # stored yields
    "year_summaries",  # stored yearly weather summary
    "api_requests",    # log of API requests
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly table ``name``'s file, for file-stream sources (which need a folder or glob)."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
