"""Decoders for the three message layouts and the log-line time parser.

Each decoder turns every message into either a typed ping (``reason`` null) or
a rejected row that keeps only ``partition``, ``offset`` and ``reason``, so a
malformed message is quarantined instead of failing the job. Decoding is a
narrow projection; only removing copied rows (same partition and offset)
needs a shuffle, and sequence jobs avoid even that (see ``pings``).

Layouts (comma-separated, no quoting):

* plain:   ``taxi_id, yyyy-M-d H:m:s, longitude, latitude`` (exactly 4 fields)
* flagged: ``taxi_id, time[.fraction], longitude, latitude, is_starting, is_ending``
* epoch:   ``taxi_id, epoch_millis, latitude, longitude, start_int, end_int``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import (
    field,
    fields_java,
    fields_keep_empty,
    message_key,
    message_line,
    parse_coordinate,
    parse_epoch_millis,
    parse_int32,
    parse_wall_time,
    parse_wall_time_fraction,
    strip_trailing_cr,
)

REASON_FIELD_COUNT = "field_count"
REASON_TIMESTAMP = "timestamp"
REASON_COORDINATE = "coordinate"
REASON_FLAG = "flag"

MESSAGE_ID = ["partition", "offset"]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message: exported copies share partition and offset."""
    return feed.dropDuplicates(MESSAGE_ID)


def _reject_or_keep(parsed: DataFrame, reason: Column, values: list[str],
                    head: list[str]) -> DataFrame:
    """Attach ``reason`` and null every value of a rejected row.

    Values are parsed once into columns first, so the reason and the masking
    refer to them instead of repeating the parsing expressions. The decoded row
    then passes through a one-element ``inline`` generator: Catalyst does not
    push later filters (``reason IS NULL``, flag tests) through a generator
    into the parsing projection, where they would re-run the split and the
    regular expressions once per use.
    """
    with_reason = parsed.withColumn("reason", reason)
    masked = [F.when(F.col("reason").isNull(), F.col(v)).alias(v) for v in values]
    return settle(with_reason.select(*head, *masked, "reason"))


def settle(df: DataFrame) -> DataFrame:
    """The same rows, with later filters kept from being pushed into the projection that made them.

    Parsing columns are costly expressions; a filter pushed below them would be
    rewritten to recompute them. A one-element ``inline`` generator is a cheap,
    deterministic boundary that Catalyst does not push such filters through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def plain_fields(feed: DataFrame) -> DataFrame:
    """``line`` and its ``fields`` (every comma, empty fields kept)."""
    return (feed.withColumn("line", message_line(F.col("value")))
            .withColumn("fields", fields_keep_empty(F.col("line"))))


def decode_plain(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plain lines: exactly 4 fields, strict wall-clock time, finite coordinates."""
    fs = F.col("fields")
    parsed = plain_fields(feed).select(
        "partition", "offset", *keep, F.size(fs).alias("n_fields"),
        field(fs, 1).alias("taxi_id"), parse_wall_time(field(fs, 2)).alias("ts"),
        parse_coordinate(field(fs, 3)).alias("longitude"),
        parse_coordinate(field(fs, 4)).alias("latitude"))
    reason = (F.when(F.col("n_fields") != 4, F.lit(REASON_FIELD_COUNT))
              .when(F.col("ts").isNull(), F.lit(REASON_TIMESTAMP))
              .when(F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit(REASON_COORDINATE)))
    return _reject_or_keep(parsed, reason, ["taxi_id", "ts", "longitude", "latitude"],
                           ["partition", "offset", *keep])


def decode_flagged(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flagged lines: at least 6 fields after dropping trailing empty ones; extras ignored.

    A flag is true only when its field reads ``true`` in any case, so ``1`` is false.
    """
    fs = F.col("fields")
    parsed = feed.withColumn("fields", fields_java(message_line(F.col("value")))).select(
        "partition", "offset", *keep, F.size(fs).alias("n_fields"),
        field(fs, 1).alias("taxi_id"), parse_wall_time_fraction(field(fs, 2)).alias("ts"),
        parse_coordinate(field(fs, 3)).alias("longitude"),
        parse_coordinate(field(fs, 4)).alias("latitude"),
        (F.lower(field(fs, 5)) == "true").alias("is_starting"),
        (F.lower(field(fs, 6)) == "true").alias("is_ending"))
    reason = (F.when(F.col("n_fields") < 6, F.lit(REASON_FIELD_COUNT))
              .when(F.col("ts").isNull(), F.lit(REASON_TIMESTAMP))
              .when(F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit(REASON_COORDINATE)))
    return _reject_or_keep(parsed, reason,
                           ["taxi_id", "ts", "longitude", "latitude", "is_starting", "is_ending"],
                           ["partition", "offset", *keep])


def decode_epoch(feed: DataFrame, keep: tuple[str, ...] = (), with_reported_speed: bool = False) -> DataFrame:
    """Epoch lines: integer epoch milliseconds, latitude before longitude, 32-bit integer flags.

    A flag is true when its integer is not zero. With ``with_reported_speed`` the
    integer of field 5 is also returned as ``reported_speed``: the field the
    statistics job reads as a speed.
    """
    fs = F.col("fields")
    parsed = feed.withColumn("fields", fields_java(message_line(F.col("value")))).select(
        "partition", "offset", *keep, F.size(fs).alias("n_fields"),
        field(fs, 1).alias("taxi_id"), parse_epoch_millis(field(fs, 2)).alias("ts"),
        parse_coordinate(field(fs, 3)).alias("latitude"),
        parse_coordinate(field(fs, 4)).alias("longitude"),
        parse_int32(field(fs, 5)).alias("start_flag"), parse_int32(field(fs, 6)).alias("end_flag"))
    reason = (F.when(F.col("n_fields") < 6, F.lit(REASON_FIELD_COUNT))
              .when(F.col("ts").isNull(), F.lit(REASON_TIMESTAMP))
              .when(F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit(REASON_COORDINATE))
              .when(F.col("start_flag").isNull() | F.col("end_flag").isNull(), F.lit(REASON_FLAG)))
    parsed = (parsed.withColumn("is_starting", F.col("start_flag") != 0)
              .withColumn("is_ending", F.col("end_flag") != 0)
              .withColumn("reported_speed", F.col("start_flag")))
    values = ["taxi_id", "ts", "latitude", "longitude", "is_starting", "is_ending"]
    if with_reported_speed:
        values.append("reported_speed")
    return _reject_or_keep(parsed, reason, values, ["partition", "offset", *keep])


DECODERS = {"plain": decode_plain, "flagged": decode_flagged, "epoch": decode_epoch}


def filter_field_count(feed: DataFrame, count: int = 4) -> DataFrame:
    """Messages whose line has exactly ``count`` comma-separated fields, whatever they hold."""
    f = plain_fields(feed)
    return f.filter(F.size("fields") == count).select("partition", "offset", "line")


def key_messages(feed: DataFrame) -> DataFrame:
    """``taxi_key``: raw text before the first comma; messages without a value have none."""
    return (feed.filter(F.col("value").isNotNull())
            .select("partition", "offset", message_key(message_line(F.col("value"))).alias("taxi_key")))


def key_counts(feed: DataFrame) -> DataFrame:
    """Messages per raw taxi key (copies once, retries separately)."""
    return key_messages(distinct_messages(feed)).groupBy("taxi_key").agg(F.count("*").alias("messages"))


def log_line_times(lines: DataFrame) -> DataFrame:
    """Every log line with ``ts`` parsed from field 2, or null when it does not parse."""
    fs = F.split(strip_trailing_cr(F.col("line")), ",", -1)
    return lines.select("file_name", "line_no", parse_wall_time(field(fs, 2)).alias("ts"))
