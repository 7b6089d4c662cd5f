"""Decoded pings in per-taxi order, ready for sequential work.

``arrival_pings`` decodes a topic, keeps the decoded rows with their broker
time, assigns each to an arrival-hour bucket and drops exported copies inside
the ``(taxi, bucket)`` partitioning that every later sequence step uses, so
removing copies costs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.decode import DECODERS, MESSAGE_ID
from roadpulse.operators.sequence import HOUR_MICROS, drop_adjacent_copies, split_hot_buckets, time_bucket
from roadpulse.sources.feeds import ARRIVAL_ORDER

TAXI = ["taxi_id"]
# Session setting: rows of one taxi in one hour above which that hour is split into minutes.
HOT_ROWS_SETTING = "roadpulse.sequence.hotRows"
# Event-time order: ping time, ties broken by arrival.
EVENT_ORDER = ["ts", *ARRIVAL_ORDER]


def decoded_pings(feed: DataFrame, layout: str, keep: tuple[str, ...] = ("timestamp",),
                  distinct: bool = True, **decode_options) -> DataFrame:
    """Decoded pings for aggregations, one per message when ``distinct`` (copies removed)."""
    decoded = DECODERS[layout](feed, keep=keep, **decode_options)
    pings = decoded.filter(F.col("reason").isNull()).drop("reason")
    return pings.dropDuplicates(MESSAGE_ID) if distinct else pings


def arrival_pings(feed: DataFrame, layout: str, bucket_micros: int = HOUR_MICROS,
                  hot_rows: int | None = None, **decode_options) -> DataFrame:
    """Decoded pings of ``feed`` (``plain``, ``flagged`` or ``epoch`` layout), one per message.

    Adds ``bucket``: the arrival hour (``bucket_micros``), a non-decreasing
    function of arrival order. With ``hot_rows``, hours in which one taxi has
    more rows than that are split into minutes (one extra counting pass);
    by default it comes from the session setting ``roadpulse.sequence.hotRows``.
    """
    decoded = DECODERS[layout](feed, keep=("timestamp",), **decode_options)
    pings = decoded.filter(F.col("reason").isNull() & F.col("taxi_id").isNotNull()).drop("reason")
    if hot_rows is None:
        setting = feed.sparkSession.conf.get(HOT_ROWS_SETTING, None)
        hot_rows = int(setting) if setting else None
    if hot_rows:
        pings = split_hot_buckets(pings, TAXI, "timestamp", hot_rows, coarse_micros=bucket_micros)
    else:
        pings = pings.withColumn("bucket", time_bucket("timestamp", bucket_micros))
    return drop_adjacent_copies(pings, TAXI, ARRIVAL_ORDER, "bucket", MESSAGE_ID)


def event_time_pings(feed: DataFrame, layout: str, bucket_micros: int = HOUR_MICROS,
                     hot_rows: int | None = None) -> DataFrame:
    """As :func:`arrival_pings`, bucketed by ping time for event-time order."""
    decoded = DECODERS[layout](feed, keep=("timestamp",))
    pings = decoded.filter(F.col("reason").isNull() & F.col("taxi_id").isNotNull()).drop("reason")
    if hot_rows is None:
        setting = feed.sparkSession.conf.get(HOT_ROWS_SETTING, None)
        hot_rows = int(setting) if setting else None
    if hot_rows:
        pings = split_hot_buckets(pings, TAXI, "ts", hot_rows, coarse_micros=bucket_micros)
    else:
        pings = pings.withColumn("bucket", time_bucket("ts", bucket_micros))
    return drop_adjacent_copies(pings, TAXI, EVENT_ORDER, "bucket", MESSAGE_ID)
