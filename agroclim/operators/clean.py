"""Cleaning delivered lines into typed rows, and setting aside lines that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.functions.parsing import (
    base_name,
    country_from_file_name,
    crop_from_file_name,
    is_number_text,
    is_txt_file,
    parse_day,
    parse_measure,
    station_from_file_name,
    tab_field,
)


def split_station_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines of '*.txt' station files, split into the four raw text fields.

    Keeps the line's own columns (file_path, line_no, line, arrived_at) next to
    date, max_temp, min_temp and precipitation as text.  A short line gives
    NULL fields; fields past the fourth are ignored.
    """
    return lines.where(is_txt_file("file_path") & (F.col("line") != "")).select(
        *lines.columns,
        *[tab_field("line", i).alias(name) for i, name in enumerate(schemas.STATION_RAW.fieldNames())],
    )


def clean_station_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observations from raw text fields plus ``file_path``.

    date: ``yyyyMMdd`` real calendar days only; measures: integer part of a
    plain decimal, with the missing-value code and junk as NULL.  Rows with
    NULL values are kept.  ``keep`` names extra columns to carry along.
    """
    return raw.select(
        parse_day("date").alias("date"),
        *[parse_measure(m).alias(m) for m in schemas.MEASURES],
        station_from_file_name(base_name("file_path")).alias("station_code"),
        *keep,
    )


def parse_station_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Station line table -> typed observation rows (date, max_temp, min_temp, precipitation, station_code)."""
    return clean_station_fields(split_station_lines(lines), keep)


def split_yield_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines of '*.txt' yield files with year and k_metric_tons as raw text."""
    return lines.where(is_txt_file("file_path") & (F.col("line") != "")).select(
        *lines.columns,
        tab_field("line", 0).alias("year"),
        tab_field("line", 1).alias("k_metric_tons"),
    )


def clean_yield_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed yield rows (year, k_metric_tons, country, crop) from raw text fields plus ``file_path``."""
    name = base_name("file_path")
    return raw.select(
        parse_measure("year", missing_code=None).alias("year"),
        parse_measure("k_metric_tons", missing_code=None).alias("k_metric_tons"),
        country_from_file_name(name).alias("country"),
        crop_from_file_name(name).alias("crop"),
        *keep,
    )


def parse_yield_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Yield line table -> typed yield rows."""
    return clean_yield_fields(split_yield_lines(lines), keep)


def judge_station_lines(lines: DataFrame) -> DataFrame:
    """Parse station lines once, keeping each line's own columns and a ``reason`` it is unreadable (or NULL).

    The reason is 'bad_date' when the date does not parse, else 'bad_value' when
    a present measure field is not a number.  Both the load (typed rows) and
    the quarantine (bad lines) are taken from this one pass, so the largest
    table is parsed only once.
    """
    typed = {"_date": parse_day("date"), **{f"_{m}": parse_measure(m) for m in schemas.MEASURES}}
    parsed = split_station_lines(lines).withColumns(typed)
    bad_value = F.lit(False)
    for m in schemas.MEASURES:
        bad_value = bad_value | (F.col(f"_{m}").isNull() & F.col(m).isNotNull() & ~is_number_text(m))
    return parsed.select(
        *[F.col(name).alias(name[1:]) for name in typed],
        station_from_file_name(base_name("file_path")).alias("station_code"),
        *lines.columns,
        F.when(F.col("_date").isNull(), F.lit("bad_date")).when(bad_value, F.lit("bad_value")).alias("reason"),
    )


def bad_lines_of(judged: DataFrame) -> DataFrame:
    """The unreadable lines of a judged line table: file_path, line_no, line, reason."""
    return judged.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def bad_station_lines(lines: DataFrame) -> DataFrame:
    """Station lines whose date or values cannot be read, with the reason.

    'bad_date' when the date does not parse; otherwise 'bad_value' when one of
    the measure fields is present but not a number (an empty field or 'M').
    The missing-value code and absent fields are fine.  Columns: file_path,
    line_no, line, reason.
    """
    return bad_lines_of(judge_station_lines(lines))


def station_files(lines: DataFrame) -> DataFrame:
    """One row per delivered '*.txt' station file: name, station, lines (empty ones too), first arrival."""
    return (
        lines.where(is_txt_file("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("arrived_at"))
        .select(
            "file_path",
            base_name("file_path").alias("file_name"),
            station_from_file_name(base_name("file_path")).alias("station_code"),
            "lines",
            "arrived_at",
        )
    )


def yield_files(lines: DataFrame) -> DataFrame:
    """One row per delivered '*.txt' yield file with the country and crop of its name."""
    name = base_name("file_path")
    return (
        lines.where(is_txt_file("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("arrived_at"))
        .select(
            "file_path",
            name.alias("file_name"),
            country_from_file_name(name).alias("country"),
            crop_from_file_name(name).alias("crop"),
            "lines",
            "arrived_at",
        )
    )


def manifest_check(lines: DataFrame) -> DataFrame:
    """File names listed in ``manifest_*.csv`` files and/or delivered as '*.txt', with line counts.

    Both sides are per-file aggregates, so the outer join is over file names only.
    """
    name = base_name("file_path")
    listed = (
        lines.where(name.startswith("manifest_") & name.endswith(".csv") & (F.col("line") != ""))
        .select(F.substring_index("line", ",", 1).alias("file_name"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    delivered = (
        lines.where(is_txt_file("file_path"))
        .groupBy(name.alias("file_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("delivered", F.lit(True))
    )
    return listed.join(delivered, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
        "lines",
    )
