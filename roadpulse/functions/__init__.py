"""Column expressions shared by all jobs: line handling, field parsing, geodesy, formatting."""

from roadpulse.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_M, haversine
from roadpulse.functions.parse import (
    parse_coordinate,
    parse_epoch_millis,
    parse_int32,
    parse_wall_time,
    parse_wall_time_fraction,
)
from roadpulse.functions.text import (
    field,
    fields_java,
    fields_keep_empty,
    message_key,
    message_line,
    strip_trailing_cr,
)
from roadpulse.functions.fmt import two_decimals, two_decimals_number

__all__ = [
    "EARTH_RADIUS_KM", "EARTH_RADIUS_M", "haversine",
    "parse_coordinate", "parse_epoch_millis", "parse_int32", "parse_wall_time",
    "parse_wall_time_fraction", "field", "fields_java", "fields_keep_empty",
    "message_key", "message_line", "strip_trailing_cr", "two_decimals",
    "two_decimals_number",
]
