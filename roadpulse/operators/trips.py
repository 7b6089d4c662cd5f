"""Trips bounded by start and end markers.

Rule, per taxi in the chosen order: a ping with ``is_starting`` opens a trip,
replacing any open one (a ping with both flags is a start); a ping with only
``is_ending`` closes the open trip, if any; other pings change nothing.

A trip is open exactly when the previous *flagged* ping was a start, so the
pairing is a single ``lag`` over flagged pings: no state machine, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import EARTH_RADIUS_KM, EARTH_RADIUS_M, haversine, two_decimals_number
from roadpulse.operators.pings import TAXI
from roadpulse.operators.sequence import time_bucket, with_previous, with_running
from roadpulse.sources.feeds import ARRIVAL_ORDER

PING_COLUMNS = ["partition", "offset", "ts", "longitude", "latitude"]

TRIP_COLUMNS = ["taxi_id", "start_partition", "start_offset", "start_ts", "start_longitude",
                "start_latitude", "end_partition", "end_offset", "end_ts", "end_longitude",
                "end_latitude"]

HOUR_MS = 3_600_000.0


def flagged_only(pings: DataFrame) -> DataFrame:
    """Pings that carry a start or an end marker: the only ones that change trip state."""
    return pings.filter(F.col("is_starting") | F.col("is_ending"))


def pair_trips(pings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER,
               carry_extra: Sequence[str] = (), end_extra: Sequence[str] = ()) -> DataFrame:
    """One row per completed trip: the open start ping and the end ping that closes it.

    ``pings`` must carry the ``bucket`` column of the sequence operators.
    ``carry_extra`` columns of the start ping come along as ``start_<name>``,
    ``end_extra`` columns of the end ping as ``end_<name>``.
    """
    flagged = flagged_only(pings)
    carried = [*PING_COLUMNS, "is_starting", *carry_extra]
    paired = with_previous(flagged, TAXI, order, "bucket", carried, name="open")
    return completed_trips(paired, carry_extra, end_extra)


def completed_trips(paired: DataFrame, carry_extra: Sequence[str] = (), end_extra: Sequence[str] = ()) -> DataFrame:
    """The trips closed by flagged pings whose previous flagged ping of the taxi is the struct ``open``."""
    closes = (~F.col("is_starting") & F.col("is_ending")
              & F.coalesce(F.col("open.is_starting"), F.lit(False)))
    trips = paired.filter(closes)
    starts = [F.col(f"open.{c}").alias(f"start_{c}") for c in [*PING_COLUMNS, *carry_extra]]
    ends = [F.col(c).alias(f"end_{c}") for c in [*PING_COLUMNS, *end_extra]]
    keep = [c for c in trips.columns if c in ("timestamp", "bucket")]
    return trips.select("taxi_id", *starts, *ends, *keep)


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add straight-line ``distance_km`` and ``speed_kmh`` over the whole-millisecond duration.

    Speed is null for a zero duration and negative when the end is stamped
    before the start; pings between start and end add nothing.
    """
    distance = haversine(lon1=F.col("start_longitude"), lat1=F.col("start_latitude"),
                         lon2=F.col("end_longitude"), lat2=F.col("end_latitude"),
                         radius=EARTH_RADIUS_KM)
    duration_ms = ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1000).cast("long")
    return (trips.withColumn("distance_km", distance)
            .withColumn("duration_ms", duration_ms)
            .withColumn("speed_kmh", F.when(F.col("duration_ms") != 0,
                                            F.col("distance_km") / (F.col("duration_ms") / F.lit(HOUR_MS)))))


def trip_metrics(pings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Completed trips with their metrics, keyed by the end ping."""
    return with_trip_metrics(pair_trips(pings, order))


METRIC_COLUMNS = ["taxi_id", "end_partition", "end_offset", "start_ts", "end_ts",
                  "distance_km", "speed_kmh"]

END_ARRIVAL = ["timestamp", "end_partition", "end_offset"]


def latest_trip(trips: DataFrame) -> DataFrame:
    """Each taxi's trip whose end ping arrived last: the keyed trip table's content.

    A partial-then-final aggregation, so a busy taxi is combined map-side.
    """
    last = F.max_by(F.struct(F.col("distance_km").alias("trip_distance"),
                             F.col("speed_kmh").alias("average_speed")),
                    F.struct(*[F.col(c) for c in END_ARRIVAL]))
    return (trips.groupBy("taxi_id").agg(last.alias("t"))
            .select("taxi_id", "t.trip_distance", "t.average_speed"))


def trip_document(taxi_id, distance_km, speed_kmh):
    """JSON document of a trip: taxiId, tripDistance, averageSpeed with two decimals, nulls kept."""
    body = F.struct(taxi_id.alias("taxiId"),
                    two_decimals_number(distance_km).alias("tripDistance"),
                    two_decimals_number(speed_kmh).alias("averageSpeed"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def trip_documents(trips: DataFrame) -> DataFrame:
    """Every completed trip rendered as the document the search index receives."""
    return trips.select("end_partition", "end_offset", F.col("taxi_id").alias("doc_id"),
                        trip_document(F.col("taxi_id"), F.col("distance_km"), F.col("speed_kmh"))
                        .alias("document"), *[c for c in ("timestamp",) if c in trips.columns])


def open_trips(pings: DataFrame) -> DataFrame:
    """Taxis whose last flagged ping is a start: their trip is still open."""
    last = F.max_by(F.struct(*[F.col(c) for c in [*PING_COLUMNS, "is_starting"]]),
                    F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    return (flagged_only(pings).groupBy("taxi_id").agg(last.alias("f"))
            .filter(F.col("f.is_starting"))
            .select("taxi_id", F.col("f.partition").alias("start_partition"),
                    F.col("f.offset").alias("start_offset"), F.col("f.ts").alias("start_ts"),
                    F.col("f.longitude").alias("longitude"), F.col("f.latitude").alias("latitude")))


def idle_gaps(trips: DataFrame) -> DataFrame:
    """Seconds between a trip's start and the end of the taxi's previous trip (by end arrival)."""
    t = trips.withColumn("trip_bucket", time_bucket("timestamp"))
    prev = with_previous(t, TAXI, END_ARRIVAL, "trip_bucket", ["end_ts"], name="before")
    return (prev.filter(F.col("before").isNotNull())
            .select("taxi_id", "end_partition", "end_offset",
                    ((F.unix_micros("start_ts") - F.unix_micros("before.end_ts")) / F.lit(1e6))
                    .alias("idle_s")))


def trip_route_length(pings: DataFrame) -> DataFrame:
    """Driven length of each trip: consecutive-ping distances from its start ping to its end ping.

    Each ping is numbered by the flagged pings strictly before it, so a trip's end ping falls
    into one group with the unflagged pings since its start ping. The steps of that group add
    up to the trip's length: one sequence pass and one grouped sum, no join.
    """
    flagged = F.col("is_starting") | F.col("is_ending")
    marker = F.when(flagged, F.struct(*[F.col(c) for c in [*PING_COLUMNS, "is_starting"]]))
    walked = with_running(pings.withColumn("is_flag", flagged.cast("long")), TAXI, ARRIVAL_ORDER, "bucket", {
        "prev": ("last", F.struct("ts", "longitude", "latitude"), False),
        "run": ("sum", "is_flag", False),
        "open": ("last", marker, False),
    })
    step = haversine(lon1=F.col("prev.longitude"), lat1=F.col("prev.latitude"),
                     lon2=F.col("longitude"), lat2=F.col("latitude"), radius=EARTH_RADIUS_M)
    closes = (~F.col("is_starting") & F.col("is_ending")
              & F.coalesce(F.col("open.is_starting"), F.lit(False)))
    end = F.when(closes, F.struct(F.col("partition").alias("end_partition"), F.col("offset").alias("end_offset")))
    return (walked.groupBy("taxi_id", "run")
            .agg(F.max(end).alias("end"), (F.count("*") + 1).alias("pings"), F.sum(step).alias("route_m"))
            .filter(F.col("end").isNotNull()).select("taxi_id", "end.*", "pings", "route_m"))
