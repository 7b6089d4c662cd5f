"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL states exactly.

Each statement reads the tables as views named after them (``log_lines``,
``stored_trips``, the three topics) and returns the same rows as the plan
function named in ``STATEMENTS``. Tests compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# query name -> SQL file computing it
STATEMENTS = {
    "coerce_timestamps": "log_line_times.sql",
    "scan_trajectory_files": "trajectory_file_rows.sql",
    "log_sort_job": "log_file_manifest.sql",
    "sorted_log_export": "time_ordered_log_feed.sql",
    "log_file_audit": "log_file_audit.sql",
    "trip_table_audit": "stored_trip_problems.sql",
    "partition_load": "topic_partition_load.sql",
    "duplicate_message_report": "repeated_deliveries.sql",
}


def statement(file_name: str) -> str:
    """The SQL text of ``file_name``, with the shared usable-ping body filled in."""
    with open(os.path.join(SQL_DIR, file_name)) as handle:
        text = handle.read()
    if "{usable_log_pings}" in text:
        with open(os.path.join(SQL_DIR, "usable_log_pings.sql")) as handle:
            body = "\n".join(line for line in handle.read().splitlines() if not line.startswith("--"))
        text = text.replace("{usable_log_pings}", body)
    return text


def oracle_statements() -> dict[str, str]:
    """Query name -> complete SQL."""
    return {name: statement(file) for name, file in STATEMENTS.items()}
