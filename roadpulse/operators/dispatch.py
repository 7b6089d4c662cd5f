"""Matching pickups with the taxis that were free near them.

A ping stands for its taxi until the taxi's next ping, or until it is too old. Pickups and standing pings
meet in short time slices and in cells of a three-dimensional grid around the globe, so neither the date
line nor the poles need a rule of their own; the exact time and distance decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import EARTH_RADIUS_M, haversine
from roadpulse.operators.pings import EVENT_ORDER, TAXI
from roadpulse.operators.sequence import with_next, with_running

SLICES_PER_AGE = 5  # a ping that stands as long as it may lies in one more slice than this


def grid_metres(longitude: Column, latitude: Column) -> list[Column]:
    """A position's distance from the middle of the earth along three axes, in metres."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return [EARTH_RADIUS_M * part for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_free_taxi(pings: DataFrame, max_age_s: int = 600, max_distance_m: float = 3000.0) -> DataFrame:
    """For every ping that starts a trip, the nearest other taxi that was free at that time.

    ``pings`` are flagged pings bucketed by event time (``event_time_pings``). A taxi is judged by its last
    ping up to the pickup's time: free if no trip is open after it, and a candidate if that ping is at most
    ``max_age_s`` old and ``max_distance_m`` away; of equally near taxis the smallest id is taken. Without a
    candidate, free_taxi_id, free_ts and distance_m are null.
    """
    slice_us, cell = max_age_s * 1_000_000 // SLICES_PER_AGE, 2 * max_distance_m
    marker = F.when(F.col("is_starting") | F.col("is_ending"), F.col("is_starting"))
    tracked = with_running(pings, TAXI, EVENT_ORDER, "bucket", {"busy": ("last", marker)})
    tracked = with_next(tracked, TAXI, EVENT_ORDER, "bucket", ["ts"], name="next")
    start, oldest = F.unix_micros("ts"), F.unix_micros("ts") + max_age_s * 1_000_000
    standing = (tracked.where(~F.coalesce("busy", F.lit(False)))
                .select(F.col("taxi_id").alias("free_taxi_id"), F.col("ts").alias("free_ts"), F.col("longitude").alias("free_longitude"),
                        F.col("latitude").alias("free_latitude"), start.alias("from_us"),
                        F.least(oldest, F.unix_micros("next.ts") - 1).alias("to_us"))
                .where("from_us <= to_us")
                .withColumn("slice", F.explode(F.sequence(F.floor(F.col("from_us") / slice_us), F.floor(F.col("to_us") / slice_us)))))
    for axis, metres in zip("xyz", grid_metres(F.col("free_longitude"), F.col("free_latitude"))):
        standing = standing.withColumn(axis, F.floor(metres / cell))

    pickups = pings.where("is_starting").select("partition", "offset", "taxi_id", "ts", "longitude", "latitude")
    reach = max_distance_m + 1  # a metre more, for rounding
    near = pickups.withColumn("slice", F.floor(F.unix_micros("ts") / slice_us))
    for axis, metres in zip("xyz", grid_metres(F.col("longitude"), F.col("latitude"))):
        near = near.withColumn(axis, F.explode(F.sequence(F.floor((metres - reach) / cell), F.floor((metres + reach) / cell))))

    distance = haversine(lon1=F.col("longitude"), lat1=F.col("latitude"), lon2=F.col("free_longitude"), lat2=F.col("free_latitude"), radius=EARTH_RADIUS_M)
    found = (near.join(standing, ["slice", "x", "y", "z"])
             .where((F.unix_micros("ts") >= F.col("from_us")) & (F.unix_micros("ts") <= F.col("to_us")) & (F.col("taxi_id") != F.col("free_taxi_id")))
             .withColumn("distance_m", distance).where(F.col("distance_m") <= max_distance_m))
    kept = ["partition", "offset", "taxi_id", "ts"]
    best = F.struct("distance_m", "free_taxi_id", "free_ts")
    # Pickups without a candidate come back through the same grouping, so no second join is needed.
    both = found.select(*kept, best.alias("best")).unionByName(pickups.select(*kept), allowMissingColumns=True)
    return both.groupBy(*kept).agg(F.min("best").alias("best")).select(*kept, "best.free_taxi_id", "best.free_ts", "best.distance_m")
