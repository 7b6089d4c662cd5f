"""Consecutive-ping pairs, their great-circle lengths and speeds.

A segment pairs a ping with the taxi's previous ping in the chosen order. Every
ping becomes the previous one for the next, even when its time repeats or
steps back; only the emitted speed requires elapsed time above zero. That is
why the pairing (``lag``) comes first and the filter after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import EARTH_RADIUS_M, haversine
from roadpulse.operators.pings import TAXI
from roadpulse.operators.sequence import with_previous
from roadpulse.sources.feeds import ARRIVAL_ORDER


def elapsed_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def with_previous_ping(pings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER,
                       keys: Sequence[str] = TAXI, bucket: str = "bucket") -> DataFrame:
    """Add ``prev_ts``, ``prev_longitude``, ``prev_latitude`` of the previous ping (null for the first)."""
    out = with_previous(pings, keys, order, bucket, ["ts", "longitude", "latitude"], name="prev")
    return (out.withColumn("prev_ts", F.col("prev.ts"))
            .withColumn("prev_longitude", F.col("prev.longitude"))
            .withColumn("prev_latitude", F.col("prev.latitude"))
            .drop("prev"))


def segment_distance_m(df: DataFrame) -> Column:
    """Metres from the previous ping to this one."""
    return haversine(lon1=F.col("prev_longitude"), lat1=F.col("prev_latitude"),
                     lon2=F.col("longitude"), lat2=F.col("latitude"), radius=EARTH_RADIUS_M)


def with_segment(pairs: DataFrame) -> DataFrame:
    """Add ``distance_m`` and ``elapsed_s`` to rows that have a previous ping."""
    return (pairs.filter(F.col("prev_ts").isNotNull())
            .withColumn("distance_m", segment_distance_m(pairs))
            .withColumn("elapsed_s", elapsed_seconds(F.col("ts"), F.col("prev_ts"))))


def speed_segments(pings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Segments with elapsed time above zero and their ``speed_mps``."""
    segs = with_segment(with_previous_ping(pings, order))
    return (segs.filter(F.col("elapsed_s") > 0)
            .withColumn("speed_mps", F.col("distance_m") / F.col("elapsed_s")))
