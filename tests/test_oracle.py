"""Plan results equal the expected-result SQL run by DuckDB over the same tables."""

import math

import duckdb
import pandas as pd
import pytest

from roadpulse.plans import batch
from roadpulse.plans.oracle import oracle_statements

PLANS = {
    "coerce_timestamps": batch.log_times,
    "scan_trajectory_files": batch.trajectory_file_rows,
    "log_sort_job": batch.file_manifest,
    "sorted_log_export": batch.time_ordered_feed,
    "log_file_audit": batch.log_audit,
    "trip_table_audit": batch.stored_trip_problems,
    "partition_load": batch.partition_skew,
    "duplicate_message_report": batch.repeated_deliveries,
}
TABLES = ["log_lines", "stored_trips", "stored_pings", "plain_feed", "flagged_feed", "epoch_feed"]


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 12)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(frame: pd.DataFrame) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_equals_expected_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    expected = con.execute(oracle_statements()[name]).df()
    got = PLANS[name](spark, tables)
    assert list(expected.columns) == got.columns
    assert _rows(got.toPandas()) == _rows(expected)
