"""Batch plans over the exported topics, log lines and keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import analytics, latest, logs, quality, stats, trips
from roadpulse.operators.decode import (
    decode_epoch,
    decode_flagged,
    decode_plain,
    distinct_messages,
    filter_field_count,
    key_counts,
    log_line_times,
)
from roadpulse.operators.jumps import jump_filtered_track
from roadpulse.operators.pings import arrival_pings, decoded_pings, event_time_pings
from roadpulse.operators.segments import speed_segments, with_previous_ping, with_segment
from roadpulse.sources.feeds import read_feed, read_table

PLAIN, FLAGGED, EPOCH = "plain_feed", "flagged_feed", "epoch_feed"
LAYOUT_OF = {PLAIN: "plain", FLAGGED: "flagged", EPOCH: "epoch"}


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_feed(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- decoding

def decoded_plain_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plain message decoded into a ping or a reject with its reason."""
    return decode_plain(distinct_messages(_feed(spark, tables_dir, PLAIN)))


def decoded_flagged_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagged message decoded into a ping with trip flags or a reject."""
    return decode_flagged(distinct_messages(_feed(spark, tables_dir, FLAGGED)))


def decoded_epoch_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every epoch message decoded into a ping with integer flags or a reject."""
    return decode_epoch(distinct_messages(_feed(spark, tables_dir, EPOCH)))


def four_field_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain messages whose line has exactly four fields."""
    return filter_field_count(distinct_messages(_feed(spark, tables_dir, PLAIN)))


def log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with its parsed time, or null."""
    return log_line_times(read_table(spark, tables_dir, "log_lines"))


def trajectory_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the visible .txt log files."""
    return logs.scan_trajectory_files(read_table(spark, tables_dir, "log_lines"))


def flagged_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per raw taxi key of the flagged topic."""
    return key_counts(_feed(spark, tables_dir, FLAGGED))


def _all_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [decode_plain(distinct_messages(_feed(spark, tables_dir, PLAIN)), keep=("topic", "timestamp")),
             decode_flagged(distinct_messages(_feed(spark, tables_dir, FLAGGED)), keep=("topic", "timestamp")),
             decode_epoch(distinct_messages(_feed(spark, tables_dir, EPOCH)), keep=("topic", "timestamp"))]
    cols = ["topic", "partition", "offset", "timestamp", "taxi_id", "ts", "reason"]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def decode_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded and rejected messages per topic and reason."""
    return quality.decode_outcomes(_all_decoded(spark, tables_dir))


# ---------------------------------------------------------------- plain-feed segments

def _plain_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_pings(_feed(spark, tables_dir, PLAIN), "plain")


def plain_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed segments of the plain feed in arrival order (the speed job's output)."""
    return speed_segments(_plain_pings(spark, tables_dir))


def previous_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plain ping with the previous ping of the same taxi by arrival."""
    pairs = with_previous_ping(_plain_pings(spark, tables_dir))
    return pairs.select("partition", "offset", "taxi_id", "ts", "longitude", "latitude",
                        "prev_ts", "prev_longitude", "prev_latitude")


def segment_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metres between each plain ping and its predecessor, whatever the elapsed time."""
    segs = with_segment(with_previous_ping(_plain_pings(spark, tables_dir)))
    return segs.select("partition", "offset", "taxi_id", "ts", "distance_m")


def log_segment_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds between consecutive log pings of each taxi, ordered by file and line."""
    pings = (logs.log_pings(read_table(spark, tables_dir, "log_lines"))
             .withColumn("bucket", F.struct("file_name", F.floor(F.col("line_no") / 100000))))
    segs = speed_segments(pings, order=["file_name", "line_no"])
    return segs.select("file_name", "line_no", "taxi_id", "ts", "longitude", "latitude",
                       "distance_m", "speed_mps")


def event_order_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-feed speeds with each taxi's pings in event-time order."""
    from roadpulse.operators.pings import EVENT_ORDER
    pings = event_time_pings(_feed(spark, tables_dir, PLAIN), "plain")
    segs = speed_segments(pings, order=EVENT_ORDER)
    return segs.select("partition", "offset", "taxi_id", "ts", "distance_m", "elapsed_s", "speed_mps")


def epoch_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds between consecutive epoch pings of each taxi by arrival."""
    segs = speed_segments(arrival_pings(_feed(spark, tables_dir, EPOCH), "epoch"))
    return segs.select("partition", "offset", "taxi_id", "ts", "elapsed_s", "distance_m", "speed_mps")


def plain_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running segment count, mean speed and total distance after every plain-feed segment."""
    out = stats.running_stats(plain_segments(spark, tables_dir))
    return out.select("partition", "offset", "taxi_id", "segment_count", "avg_speed_mps", "total_distance_m")


def reported_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running stats over epoch pings as the statistics job reads them: field 5 as speed, coordinate norm as distance."""
    pings = arrival_pings(_feed(spark, tables_dir, EPOCH), "epoch", with_reported_speed=True)
    pings = pings.withColumn("norm", stats.placeholder_distance(F.col("latitude"), F.col("longitude")))
    out = stats.running_stats(pings, speed="reported_speed", distance="norm",
                              names=("ride_count", "avg_speed", "total_distance"))
    return out.select("partition", "offset", "taxi_id", "ride_count", "avg_speed", "total_distance")


def plain_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report line of every running-statistics row of the plain feed."""
    out = stats.running_stats(plain_segments(spark, tables_dir))
    return out.select("partition", "offset",
                      stats.report_line(F.col("taxi_id"), F.col("avg_speed_mps"),
                                        F.col("total_distance_m")).alias("report"))


def last_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taxi's last plain ping by arrival."""
    return latest.last_position(decoded_pings(_feed(spark, tables_dir, PLAIN), "plain", distinct=False))


def jump_free_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain tracks after repeated removal of pings reached faster than 50 m/s."""
    return jump_filtered_track(event_time_pings(_feed(spark, tables_dir, PLAIN), "plain"))


def daily_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi and day: segments, metres and top speed of the plain feed."""
    return analytics.taxi_daily_distance(plain_segments(spark, tables_dir))


def hourly_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi and hour of day: mean segment speed."""
    return analytics.taxi_hourly_speed(plain_segments(spark, tables_dir))


def fleet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and reporting taxis per clock hour."""
    return analytics.fleet_hourly_activity(decoded_pings(_feed(spark, tables_dir, PLAIN), "plain"))


def silent_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive plain pings more than half an hour apart."""
    return analytics.reporting_gaps(with_previous_ping(_plain_pings(spark, tables_dir)))


def position_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments faster than 50 m/s."""
    return analytics.implausible_segments(plain_segments(spark, tables_dir))


def coverage_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and taxis per day and 0.01-degree cell."""
    return analytics.ping_density_grid(decoded_pings(_feed(spark, tables_dir, PLAIN), "plain"))


def speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi sketch median and 90th percentile of segment speed."""
    return analytics.speed_percentiles(plain_segments(spark, tables_dir))


# ---------------------------------------------------------------- flagged feed and trips

def _flagged_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_pings(_feed(spark, tables_dir, FLAGGED), "flagged")


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_metrics(_flagged_pings(spark, tables_dir))


def trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end ping of every completed trip of the flagged feed."""
    return trips.pair_trips(_flagged_pings(spark, tables_dir)).select(*trips.TRIP_COLUMNS)


def trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line km and km/h of every completed trip."""
    return _trips(spark, tables_dir).select(*trips.METRIC_COLUMNS)


def event_order_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip metrics with each taxi's pings in event-time order."""
    from roadpulse.operators.pings import EVENT_ORDER
    pings = event_time_pings(_feed(spark, tables_dir, FLAGGED), "flagged")
    return trips.trip_metrics(pings, order=EVENT_ORDER).select(*trips.METRIC_COLUMNS)


def latest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taxi's last completed trip."""
    return trips.latest_trip(_trips(spark, tables_dir))


def trip_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completed trip as its index document."""
    return trips.trip_documents(_trips(spark, tables_dir)).drop("timestamp")


def still_open_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis with a trip still open after the whole feed."""
    return trips.open_trips(decoded_pings(_feed(spark, tables_dir, FLAGGED), "flagged", distinct=False))


def idle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between consecutive trips of each taxi."""
    return trips.idle_gaps(_trips(spark, tables_dir))


def route_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driven length of each trip over all its pings."""
    return trips.trip_route_length(_flagged_pings(spark, tables_dir))


def trip_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi trip count, distances and mean speed."""
    return analytics.taxi_trip_summary(_trips(spark, tables_dir))


def daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet trips per day."""
    return analytics.daily_trip_stats(_trips(spark, tables_dir))


def od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by origin and destination cell."""
    return analytics.trip_od_grid(_trips(spark, tables_dir))


def trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by hour of day of their start."""
    return analytics.trip_hour_profile(_trips(spark, tables_dir))


def trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quantiles of trip distance and speed."""
    return analytics.trip_quantiles(_trips(spark, tables_dir))


def duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trip duration against distance."""
    return analytics.duration_regression(_trips(spark, tables_dir))


def busiest_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten flagged-topic keys with most messages."""
    return analytics.key_topk(key_counts(_feed(spark, tables_dir, FLAGGED)), 10)


def hourly_active_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: flagged pings and a sketch count of taxis."""
    return analytics.active_taxis(decoded_pings(_feed(spark, tables_dir, FLAGGED), "flagged"))


def ping_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged feed reduced to one row per (taxi_id, ts), last arrival winning."""
    return latest.upsert_pings(decoded_pings(_feed(spark, tables_dir, FLAGGED), "flagged", distinct=False))


def ping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping keys reported with differing positions or flags."""
    return latest.upsert_conflicts(decoded_pings(_feed(spark, tables_dir, FLAGGED), "flagged"))


def late_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi, pings stamped before an earlier-arriving ping."""
    return quality.late_arrivals(_flagged_pings(spark, tables_dir))


def id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged-feed taxi ids that differ only by spaces or leading zeros."""
    return quality.taxi_id_variants(decoded_pings(_feed(spark, tables_dir, FLAGGED), "flagged"))


def stored_trip_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trip rows that cannot be a trip result, with the problem."""
    return quality.trip_table_problems(read_table(spark, tables_dir, "stored_trips"))


def repaired_ping_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ping table with swapped coordinates put back, and how each was found."""
    feed = decoded_pings(_feed(spark, tables_dir, FLAGGED), "flagged", distinct=False)
    return quality.repair_swapped_coordinates(read_table(spark, tables_dir, "stored_pings"), feed)


# ---------------------------------------------------------------- all three topics

def _topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [_feed(spark, tables_dir, n) for n in (PLAIN, FLAGGED, EPOCH)])


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once with equal key and value, per topic."""
    return quality.repeated_messages(_topics(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and key skew per topic partition."""
    return quality.partition_load(_topics(spark, tables_dir))


def taxi_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and taxi: pings and first/last event and arrival times."""
    decoded = _all_decoded(spark, tables_dir).filter(F.col("reason").isNull())
    return quality.activity_span(decoded)


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quantiles of delivery delay per topic and broker day."""
    decoded = _all_decoded(spark, tables_dir).filter(F.col("reason").isNull())
    return quality.arrival_delays(decoded)


# ---------------------------------------------------------------- log files

def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files ordered by earliest valid time, with time-prefixed names."""
    return logs.file_manifest(read_table(spark, tables_dir, "log_lines"))


def time_ordered_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable log pings ranked by time: the merged chronological feed."""
    return logs.time_ordered_feed(read_table(spark, tables_dir, "log_lines"))


def log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, usable pings, time range, foreign pings, selection."""
    return logs.file_audit(read_table(spark, tables_dir, "log_lines"))


def speed_outlier_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with no, negative or impossible speed, and why."""
    return analytics.trip_speed_outliers(_trips(spark, tables_dir))


def utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi and day: trips, km and hours on trip."""
    return analytics.taxi_utilisation(_trips(spark, tables_dir))
