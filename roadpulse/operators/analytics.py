"""Fleet reports over pings, segments and trips.

All are grouped aggregations: Spark computes partial results per input
partition before shuffling, so their shuffles carry one row per group and
input partition, and a busy taxi or hour is combined map-side. Quantiles and
distinct counts use mergeable sketches (``percentile_approx``,
``approx_count_distinct``) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of percentile sketches: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of distinct-count sketches.
DISTINCT_RSD = 0.01


def taxi_daily_distance(segments: DataFrame) -> DataFrame:
    """Per taxi and calendar day of the later ping: segments, metres and top speed."""
    return (segments.groupBy("taxi_id", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("segments"), F.sum("distance_m").alias("distance_m"),
                 F.max("speed_mps").alias("max_speed_mps")))


def taxi_hourly_speed(segments: DataFrame) -> DataFrame:
    """Per taxi and hour of day: segments and their unweighted mean speed."""
    return (segments.groupBy("taxi_id", F.hour("ts").alias("hour"))
            .agg(F.count("*").alias("segments"), F.avg("speed_mps").alias("mean_speed_mps")))


def fleet_hourly_activity(pings: DataFrame) -> DataFrame:
    """Per clock hour: pings and distinct reporting taxis."""
    return (pings.groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("pings"), F.count_distinct("taxi_id").alias("taxis")))


def reporting_gaps(pairs: DataFrame, min_gap_s: float = 1800.0) -> DataFrame:
    """Pings more than ``min_gap_s`` seconds after the taxi's previous ping."""
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return (pairs.filter(F.col("prev_ts").isNotNull()).withColumn("gap_s", gap)
            .filter(F.col("gap_s") > min_gap_s)
            .select("partition", "offset", "taxi_id", "prev_ts", "ts", "gap_s"))


def implausible_segments(segments: DataFrame, max_speed_mps: float = 50.0) -> DataFrame:
    """Segments faster than any taxi can drive: position jumps."""
    return (segments.filter(F.col("speed_mps") > max_speed_mps)
            .select("partition", "offset", "taxi_id", "ts", "distance_m", "speed_mps"))


def grid_cell(degrees: str, cells_per_degree: int = 100):
    """Index of a 1/``cells_per_degree``-degree grid cell."""
    return F.floor(F.col(degrees) * F.lit(float(cells_per_degree))).cast("long")


def ping_density_grid(pings: DataFrame) -> DataFrame:
    """Pings and distinct taxis per day and 0.01-degree cell."""
    return (pings.groupBy(F.to_date("ts").alias("day"), grid_cell("longitude").alias("cell_x"),
                          grid_cell("latitude").alias("cell_y"))
            .agg(F.count("*").alias("pings"), F.count_distinct("taxi_id").alias("taxis")))


def trip_od_grid(trips: DataFrame) -> DataFrame:
    """Completed trips by origin and destination cell, with their mean straight-line length."""
    return (trips.groupBy(grid_cell("start_longitude").alias("from_x"),
                          grid_cell("start_latitude").alias("from_y"),
                          grid_cell("end_longitude").alias("to_x"),
                          grid_cell("end_latitude").alias("to_y"))
            .agg(F.count("*").alias("trips"), F.avg("distance_km").alias("mean_km")))


def trip_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips by hour of day of their start: count, mean distance, mean of known speeds."""
    return (trips.groupBy(F.hour("start_ts").alias("hour"))
            .agg(F.count("*").alias("trips"), F.avg("distance_km").alias("mean_km"),
                 F.avg("speed_kmh").alias("mean_speed_kmh")))


def key_topk(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most messages (ties by key), with their share of all keyed messages.

    The total is a scalar subquery; the top k is a distributed take-ordered.
    """
    total = counts.select(F.sum("messages")).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col("taxi_key").asc()).limit(k)
    return (top.withColumn("share", F.col("messages") / total)
            # At most k rows reach this window.
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.col("messages").desc(), F.col("taxi_key").asc())).cast("int"))
            .select("rank", "taxi_key", "messages", "share"))


def speed_percentiles(segments: DataFrame) -> DataFrame:
    """Per taxi: exact segment count and sketch median and 90th percentile of speed."""
    q = F.percentile_approx("speed_mps", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (segments.groupBy("taxi_id").agg(F.count("*").alias("segments"), q.alias("q"))
            .select("taxi_id", "segments", F.col("q")[0].alias("p50_speed_mps"),
                    F.col("q")[1].alias("p90_speed_mps")))


def active_taxis(pings: DataFrame) -> DataFrame:
    """Per clock hour: exact pings and a sketch count of distinct taxis."""
    return (pings.groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("pings"),
                 F.approx_count_distinct("taxi_id", DISTINCT_RSD).alias("taxis_approx")))


def trip_quantiles(trips: DataFrame) -> DataFrame:
    """Sketch quartiles and 99th percentile of trip distance and of known trip speeds."""
    values = trips.select(F.explode(F.array(
        F.struct(F.lit("distance_km").alias("measure"), F.col("distance_km").alias("v")),
        F.struct(F.lit("speed_kmh").alias("measure"), F.col("speed_kmh").alias("v")))).alias("m"))
    q = F.percentile_approx("m.v", [0.25, 0.5, 0.75, 0.99], PERCENTILE_ACCURACY)
    return (values.filter(F.col("m.v").isNotNull())
            .groupBy(F.col("m.measure").alias("measure"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("measure", "n", *[F.col("q")[i].alias(name)
                                      for i, name in enumerate(["p25", "p50", "p75", "p99"])]))


def duration_regression(trips: DataFrame) -> DataFrame:
    """Least-squares line duration_h = intercept + slope * distance_km over trips with duration > 0."""
    used = trips.filter(F.col("duration_ms") > 0).select(
        F.col("distance_km").alias("x"), (F.col("duration_ms") / F.lit(3_600_000.0)).alias("y"))
    return used.agg(
        F.count("*").alias("trips"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"))


def taxi_trip_summary(trips: DataFrame) -> DataFrame:
    """Per taxi: trips, total and longest straight-line km, mean of known speeds."""
    return (trips.groupBy("taxi_id")
            .agg(F.count("*").alias("trips"), F.sum("distance_km").alias("total_km"),
                 F.max("distance_km").alias("max_km"), F.avg("speed_kmh").alias("mean_speed_kmh")))


def daily_trip_stats(trips: DataFrame) -> DataFrame:
    """Per calendar day of the trip end: trips, taxis, total km and mean of known speeds."""
    return (trips.groupBy(F.to_date("end_ts").alias("day"))
            .agg(F.count("*").alias("trips"), F.count_distinct("taxi_id").alias("taxis"),
                 F.sum("distance_km").alias("total_km"), F.avg("speed_kmh").alias("mean_speed_kmh")))


def trip_speed_outliers(trips: DataFrame, max_speed_kmh: float = 150.0) -> DataFrame:
    """Completed trips whose speed cannot describe real driving, with the first reason found.

    'zero_duration' (no speed), 'negative_duration' (end stamped before start),
    'too_fast' (above ``max_speed_kmh``). Keeps them out of speed reports.
    """
    reason = (F.when(F.col("speed_kmh").isNull(), F.lit("zero_duration"))
              .when(F.col("speed_kmh") < 0, F.lit("negative_duration"))
              .when(F.col("speed_kmh") > max_speed_kmh, F.lit("too_fast")))
    return (trips.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("taxi_id", "end_partition", "end_offset", "start_ts", "end_ts",
                    "distance_km", "speed_kmh", "reason"))


def taxi_utilisation(trips: DataFrame) -> DataFrame:
    """Per taxi and calendar day of the trip end: trips, straight-line km, hours spent on trips
    (positive durations only) and the share of the day they cover."""
    hours = F.when(F.col("duration_ms") > 0, F.col("duration_ms") / F.lit(3_600_000.0)).otherwise(F.lit(0.0))
    return (trips.groupBy("taxi_id", F.to_date("end_ts").alias("day"))
            .agg(F.count("*").alias("trips"), F.sum("distance_km").alias("total_km"),
                 F.sum(hours).alias("trip_hours"))
            .withColumn("day_share", F.col("trip_hours") / F.lit(24.0)))
