"""Readers for message topics (as exported tables or live streams) and trajectory logs."""

from roadpulse.sources.feeds import (
    ARRIVAL_ORDER,
    FEED_SCHEMA,
    read_feed,
    read_feed_stream,
    read_table,
)
from roadpulse.sources.logs import read_log_lines, read_log_directory

__all__ = ["ARRIVAL_ORDER", "FEED_SCHEMA", "read_feed", "read_feed_stream", "read_table",
           "read_log_lines", "read_log_directory"]
