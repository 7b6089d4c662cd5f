"""Data-quality reports: copies and retries, late pings, id variants, partition skew, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import EARTH_RADIUS_KM, haversine
from roadpulse.operators.analytics import PERCENTILE_ACCURACY
from roadpulse.operators.decode import MESSAGE_ID
from roadpulse.operators.pings import TAXI
from roadpulse.operators.sequence import with_running
from roadpulse.sources.feeds import ARRIVAL_ORDER


def repeated_messages(feed: DataFrame) -> DataFrame:
    """Groups of one topic's distinct messages with equal key and value bytes (null keys equal)."""
    distinct = feed.dropDuplicates(["topic", *MESSAGE_ID]).filter(F.col("value").isNotNull())
    return (distinct.groupBy("topic", "key", "value")
            .agg(F.count("*").alias("messages"), F.count_distinct("offset").alias("copies"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .filter(F.col("messages") > 1)
            .select("topic", "key", "value", "copies", "first_ts", "last_ts"))


def late_arrivals(pings: DataFrame) -> DataFrame:
    """Per taxi: pings, pings stamped before an earlier-arriving ping, and the largest such lag.

    The running maximum of earlier arrivals' times is a bucketed prefix maximum.
    """
    seen = with_running(pings, TAXI, ARRIVAL_ORDER, "bucket",
                        {"max_before": ("max", "ts")}, include_current=False)
    lateness = F.when(F.col("ts") < F.col("max_before"),
                      (F.unix_micros("max_before") - F.unix_micros("ts")) / F.lit(1e6))
    return (seen.withColumn("lateness_s", lateness).groupBy("taxi_id")
            .agg(F.count("*").alias("pings"), F.count("lateness_s").alias("late_pings"),
                 F.coalesce(F.max("lateness_s"), F.lit(0.0)).alias("max_lateness_s")))


def canonical_taxi_id(taxi_id):
    """Id without surrounding spaces and leading zeros ('0' if nothing is left)."""
    stripped = F.regexp_replace(F.trim(taxi_id), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def taxi_id_variants(pings: DataFrame) -> DataFrame:
    """Ids that collapse to the same canonical form as another id, with their ping counts."""
    ids = (pings.groupBy("taxi_id").agg(F.count("*").alias("pings"))
           .withColumn("canonical", canonical_taxi_id(F.col("taxi_id"))))
    # One row per distinct id: windows over canonical forms stay small.
    shared = F.count("*").over(Window.partitionBy("canonical"))
    return ids.withColumn("ids", shared).filter(F.col("ids") > 1).select("taxi_id", "canonical", "pings")


def partition_load(feed: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct keys, null keys, largest key share, offset range."""
    per_key = (feed.dropDuplicates(["topic", *MESSAGE_ID])
               .groupBy("topic", "partition", "key")
               .agg(F.count("*").alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")))
    keyed = F.col("key").isNotNull()
    return (per_key.groupBy("topic", "partition")
            .agg(F.sum("n").alias("messages"), F.count("key").alias("keys"),
                 F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
                 F.max(F.when(keyed, F.col("n"))).alias("top"),
                 F.min("lo").alias("first_offset"), F.max("hi").alias("last_offset"))
            .select("topic", "partition", F.col("messages").cast("long"), F.col("keys").cast("long"),
                    F.col("null_keys").cast("long"),
                    (F.coalesce(F.col("top"), F.lit(0)) / F.col("messages")).alias("top_key_share"),
                    "first_offset", "last_offset"))


def activity_span(pings: DataFrame) -> DataFrame:
    """Per topic and taxi: decoded pings, first and last ping time, first and last arrival."""
    return (pings.groupBy("topic", "taxi_id")
            .agg(F.count("*").alias("pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival")))


def decode_outcomes(decoded: DataFrame) -> DataFrame:
    """Messages per topic and outcome ('ok' or the reject reason)."""
    return (decoded.groupBy("topic", F.coalesce("reason", F.lit("ok")).alias("outcome"))
            .agg(F.count("*").alias("messages")))


def arrival_delays(pings: DataFrame) -> DataFrame:
    """Per topic and broker day: messages and sketch median and 99th percentile of delivery delay."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("ts")) / F.lit(1e6)
    q = F.percentile_approx("delay_s", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (pings.withColumn("delay_s", delay)
            .groupBy("topic", F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("messages"), q.alias("q"))
            .select("topic", "day", "messages", F.col("q")[0].alias("p50_delay_s"),
                    F.col("q")[1].alias("p99_delay_s")))


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def trip_table_problems(trips: DataFrame) -> DataFrame:
    """Stored trip rows that no trip computation can produce, with the first problem found."""
    d, s = F.col("trip_distance"), F.col("average_speed")
    problem = (F.when(d.isNull(), F.lit("null_distance"))
               .when(~_finite(d) | (d < 0), F.lit("bad_distance"))
               .when(s.isNotNull() & ~_finite(s), F.lit("non_finite_speed")))
    return trips.select("taxi_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def repair_swapped_coordinates(stored: DataFrame, feed_pings: DataFrame) -> DataFrame:
    """Stored ping rows with longitude and latitude put back in place where they were swapped.

    Evidence, in order: a feed ping with the same (taxi_id, timestamp) whose
    position is closer to the swapped pair than to the stored one ('feed'); else
    the swapped pair lies closer to the fleet's median position ('area').
    The median comes from the feed as a scalar sketch.
    """
    # One pass, one scalar subquery: the median position as a struct.
    center = feed_pings.select(F.struct(
        F.percentile_approx("longitude", 0.5, PERCENTILE_ACCURACY).alias("lon"),
        F.percentile_approx("latitude", 0.5, PERCENTILE_ACCURACY).alias("lat"))).scalar()
    center_lon, center_lat = center.getField("lon"), center.getField("lat")
    reported = (feed_pings.groupBy("taxi_id", F.col("ts").alias("timestamp"))
                .agg(F.max_by(F.struct("longitude", "latitude"),
                              F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("feed")))
    rows = stored.join(reported, ["taxi_id", "timestamp"], "left")

    def dist(lon, lat, to_lon, to_lat):
        return haversine(lon1=lon, lat1=lat, lon2=to_lon, lat2=to_lat, radius=EARTH_RADIUS_KM)

    lon, lat = F.col("longitude"), F.col("latitude")
    by_feed = dist(lat, lon, F.col("feed.longitude"), F.col("feed.latitude")) < dist(
        lon, lat, F.col("feed.longitude"), F.col("feed.latitude"))
    by_area = dist(lat, lon, center_lon, center_lat) < dist(lon, lat, center_lon, center_lat)
    method = (F.when(F.col("feed").isNotNull(), F.when(by_feed, F.lit("feed")))
              .otherwise(F.when(by_area, F.lit("area"))))
    swapped = method.isNotNull()
    return rows.select(
        "taxi_id", "timestamp",
        F.when(swapped, lat).otherwise(lon).alias("longitude"),
        F.when(swapped, lon).otherwise(lat).alias("latitude"),
        "is_starting", "is_ending",
        swapped.alias("was_swapped"), method.alias("evidence"))
