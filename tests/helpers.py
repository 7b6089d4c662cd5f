"""Building feed rows for tests and comparing DataFrames with expected rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.feeds import FEED_SCHEMA

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def feed_rows(spark: SparkSession, lines, topic: str = "t", start: dt.datetime = BASE) -> DataFrame:
    """One message per entry; an entry is a line (str), raw bytes, None (tombstone) or
    ``(line, partition, offset, seconds_after_start)``. Arrival follows list order by default."""
    rows = []
    for i, item in enumerate(lines):
        if isinstance(item, tuple):
            line, partition, offset, secs = item
        else:
            line, partition, offset, secs = item, 0, i, i
        value = None if line is None else (line if isinstance(line, bytes) else line.encode("utf-8"))
        key = None if value is None else value.split(b",")[0]
        rows.append((key, value, topic, partition, offset, start + dt.timedelta(seconds=secs)))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def close(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b


def rows_by(df: DataFrame, *key: str) -> dict:
    """Rows as dicts keyed by the value of ``key`` (a tuple when several columns)."""
    if len(key) == 1:
        return {r[key[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
