"""Parsing of delivered text: fields, numbers, days and keys carried by file names.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value code of the station files.
MISSING_CODE = -9999

# A number as delivered: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same, capturing the integer part, which is what gets stored (truncation toward zero).
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]+)?\z"
# A day as delivered in station files (year 0000 is not a calendar year).
DAY_PATTERN = r"^(?!0000)[0-9]{8}\z"
DAY_FORMAT = "yyyyMMdd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_path(uri) -> Column:
    """A scanned file's path with its percent-encoding undone (``C3%20(1).txt`` is ``C3 (1).txt``)."""
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def base_name(path) -> Column:
    """File name of a path: the text after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_txt_file(path) -> Column:
    """True for paths whose file name ends in '.txt' (case-sensitive)."""
    return base_name(path).endswith(".txt")


def tab_field(line, index: int) -> Column:
    """Field ``index`` (0-based) of a tab-separated line; NULL when the line is shorter."""
    return F.get(F.split(_col(line), "\t", -1), index)


def is_number_text(text) -> Column:
    """True when the text, with spaces trimmed, is a number by the delivery rule."""
    return F.trim(_col(text)).rlike(NUMBER_PATTERN)


def parse_measure(text, missing_code: int | None = MISSING_CODE) -> Column:
    """Text to int: trimmed, integer part of a plain decimal, NULL on junk or overflow.

    ``missing_code`` (the sentinel of station files) also becomes NULL; pass
    ``None`` for files without a sentinel.
    """
    trimmed = F.trim(_col(text))
    # A cast ignores control characters at both ends, which make a text junk here.
    bare = (trimmed >= "+") & (trimmed < ":") & F.substring(trimmed, -1, 1).between("0", "9")
    # Only numbers with a fraction need the slower pattern: their integer part, or '' (which casts to NULL).
    fraction = F.regexp_extract(trimmed, INTEGER_PART_PATTERN, 1)
    value = F.when(trimmed.contains("."), fraction).when(bare, trimmed).try_cast("int")
    if missing_code is not None:
        value = F.nullif(value, F.lit(missing_code))
    return value


def parse_day(text) -> Column:
    """Text ``yyyyMMdd`` (spaces trimmed) to a date; NULL unless it is a real calendar day."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DAY_PATTERN), F.try_to_date(trimmed, DAY_FORMAT))


def station_from_file_name(file_name) -> Column:
    """Station code: the file name up to its first '.', kept literally."""
    return F.substring_index(_col(file_name), ".", 1)


def country_from_file_name(file_name) -> Column:
    """Country: first '_' piece of the file name (the whole name when there is no '_')."""
    return F.substring_index(_col(file_name), "_", 1)


def crop_from_file_name(file_name) -> Column:
    """Crop: second '_' piece of the file name, NULL when there is none."""
    return F.get(F.split(_col(file_name), "_", -1), 1)
