"""Trajectory log files: selection, typed scan, per-file times and the time-ordered feed.

Works on the lines table (``file_name``, ``line_no``, ``line``) that
``roadpulse.sources.read_log_directory`` builds from a folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import field, message_key, parse_coordinate, parse_wall_time, strip_trailing_cr
from roadpulse.operators.decode import settle
from roadpulse.operators.sequence import global_position, time_bucket, with_next, with_previous


def selected_file(name: Column) -> Column:
    """Files the directory scan takes: visible (no leading '_' or '.') and ending in '.txt'."""
    return name.endswith(".txt") & ~name.startswith("_") & ~name.startswith(".")


def scan_trajectory_files(lines: DataFrame) -> DataFrame:
    """Typed rows of the selected files; empty lines skipped, surplus fields ignored."""
    clean = strip_trailing_cr(F.col("line"))
    fs = F.split(F.col("clean"), ",", -1)
    return (lines.filter(selected_file(F.col("file_name")))
            .withColumn("clean", clean).filter(F.col("clean") != "")
            .select("file_name", "line_no", field(fs, 1).alias("taxi_id"),
                    field(fs, 2).alias("datetime"),
                    parse_coordinate(field(fs, 3)).alias("longitude"),
                    parse_coordinate(field(fs, 4)).alias("latitude")))


def log_pings(lines: DataFrame, selected_only: bool = True) -> DataFrame:
    """Usable lines: exactly 4 fields with a valid time and coordinates.

    Columns: file_name, line_no, line (CR removed), taxi_id, ts, longitude, latitude.
    """
    src = lines.filter(selected_file(F.col("file_name"))) if selected_only else lines
    fs = F.split(F.col("line"), ",", -1)
    parsed = (src.withColumn("line", strip_trailing_cr(F.col("line")))
              .select("file_name", "line_no", "line", F.size(fs).alias("n_fields"),
                      field(fs, 1).alias("taxi_id"), parse_wall_time(field(fs, 2)).alias("ts"),
                      parse_coordinate(field(fs, 3)).alias("longitude"),
                      parse_coordinate(field(fs, 4)).alias("latitude")))
    usable = ((F.col("n_fields") == 4) & F.col("ts").isNotNull() & F.col("taxi_id").isNotNull()
              & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return settle(parsed).filter(usable).drop("n_fields")


def file_manifest(lines: DataFrame) -> DataFrame:
    """Earliest valid time of each selected file, its rank, and its time-prefixed new name.

    Only field 2 matters; other fields and bad lines do not. Files without a
    valid time are left out. The rank is a global sort over one row per file.
    """
    fs = F.split(strip_trailing_cr(F.col("line")), ",", -1)
    times = (lines.filter(selected_file(F.col("file_name")))
             .select("file_name", parse_wall_time(field(fs, 2)).alias("ts")))
    earliest = (times.groupBy("file_name").agg(F.min("ts").alias("earliest_ts"))
                .filter(F.col("earliest_ts").isNotNull()))
    ranked = global_position(earliest, ["earliest_ts", "file_name"])
    return ranked.select(
        "file_name", "earliest_ts", "position",
        F.concat(F.date_format("earliest_ts", "yyyyMMdd_HHmmss"), F.lit("-"), F.col("file_name"))
        .alias("new_name"))


def time_ordered_feed(lines: DataFrame) -> DataFrame:
    """Usable pings of the selected files with their rank by time, taxi id, file and line."""
    pings = log_pings(lines).select("file_name", "line_no", "line", "ts", "taxi_id")
    ranked = global_position(pings, ["ts", "taxi_id", "file_name", "line_no"])
    return ranked.select("file_name", "line_no", "line", "position")


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, usable pings, time range, pings of other taxis, and whether it is selected."""
    usable = log_pings(lines, selected_only=False)
    own_id = F.substring_index(F.col("file_name"), ".", 1)
    per_file = usable.groupBy("file_name").agg(
        F.count("*").alias("usable"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum(F.when(F.col("taxi_id") != own_id, 1).otherwise(0)).cast("long").alias("foreign"))
    totals = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    return (totals.join(per_file, "file_name", "left")
            .select("file_name", "lines", F.coalesce("usable", F.lit(0)).cast("long").alias("usable"),
                    "first_ts", "last_ts", F.coalesce("foreign", F.lit(0)).cast("long").alias("foreign"),
                    selected_file(F.col("file_name")).alias("selected")))


def replay_messages(lines: DataFrame) -> DataFrame:
    """One message per line of the selected files: UTF-8 key (text before the first comma) and value."""
    clean = F.regexp_replace(F.col("line"), r"[\r\n]+\z", "")
    return (lines.filter(selected_file(F.col("file_name")))
            .withColumn("text", clean)
            .select("file_name", "line_no", F.encode(message_key(F.col("text")), "UTF-8").alias("key"),
                    F.encode(F.col("text"), "UTF-8").alias("value")))


# Each taxi's log pings by time; equal times by place in the files.
LOG_ORDER = ["ts", "file_name", "line_no"]


def trip_messages(lines: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Log pings as flagged messages: silences of more than ``max_gap_s`` seconds cut a taxi's track into trips.

    The first ping of a piece starts a trip and the last one ends it; a lone ping has neither flag. Returns
    file_name, line_no, ts, key (the taxi id) and value (the line with both flags), for the trip job's topic.
    """
    pings = log_pings(lines).withColumn("bucket", time_bucket("ts"))
    pings = with_next(with_previous(pings, ["taxi_id"], LOG_ORDER, "bucket", ["ts"]), ["taxi_id"], LOG_ORDER, "bucket", ["ts"])
    follows, goes_on = (F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) <= max_gap_s * 1_000_000, F.lit(False))
                        for later, earlier in (("ts", "prev.ts"), ("next.ts", "ts")))
    flags = [(~follows & goes_on).cast("string"), (follows & ~goes_on).cast("string")]
    return pings.select("file_name", "line_no", "ts", F.col("taxi_id").alias("key"), F.concat_ws(",", "line", *flags).alias("value"))
