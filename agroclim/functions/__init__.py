"""Column -> Column building blocks."""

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
from agroclim.functions.calendar import (
    day_key_of_request,
    month_of,
    utc_day,
    year_key_of_request,
    year_of,
)

__all__ = [
    "base_name",
    "country_from_file_name",
    "crop_from_file_name",
    "is_number_text",
    "is_txt_file",
    "parse_day",
    "parse_measure",
    "station_from_file_name",
    "tab_field",
    "day_key_of_request",
    "month_of",
    "utc_day",
    "year_key_of_request",
    "year_of",
]
