"""Report values on a small hand-worked feed, made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from roadpulse.functions import EARTH_RADIUS_M
from roadpulse.operators import analytics, quality
from roadpulse.operators.pings import EVENT_ORDER, arrival_pings, decoded_pings, event_time_pings
from roadpulse.operators.segments import speed_segments, with_previous_ping
from tests.helpers import close, feed_rows, rows_by

DEGREE = EARTH_RADIUS_M * 3.141592653589793 / 180  # metres along a meridian
DAY = dt.datetime(2026, 3, 2)
# Taxi 1 drives a thousandth of a degree in 10 s, waits an hour, jumps a degree in 10 s; its last ping is late.
LINES = ["1,2026-03-02 10:00:00,5.005,50.0005", "1,2026-03-02 10:00:10,5.005,50.0015", "1,2026-03-02 11:00:10,5.005,50.0015",
         "1,2026-03-02 11:00:20,5.005,51.0015", "01,2026-03-02 10:30:00,5.005,50.0005", " 1,2026-03-02 10:31:00,7.0,50.0",
         "2,2026-03-02 10:59:59,7.0,50.0", "1,2026-03-02 10:59:20,5.005,51.0015"]


@pytest.fixture(scope="module")
def feed(spark):
    return feed_rows(spark, LINES).cache()


def test_daily_and_hourly_speeds(feed):
    segments = speed_segments(arrival_pings(feed, "plain"))
    day = rows_by(analytics.taxi_daily_distance(segments), "taxi_id")["1"]
    assert day["segments"] == 3 and close(day["distance_m"], 1.001 * DEGREE, 1e-6) and close(day["max_speed_mps"], DEGREE / 10, 1e-6)
    hours = rows_by(analytics.taxi_hourly_speed(segments), "taxi_id", "hour")
    assert set(hours) == {("1", 10), ("1", 11)}
    assert close(hours["1", 10]["mean_speed_mps"], DEGREE / 10_000, 1e-6) and close(hours["1", 11]["mean_speed_mps"], DEGREE / 20, 1e-6)
    assert [r["offset"] for r in analytics.implausible_segments(segments).collect()] == [3]


def test_event_order_puts_late_pings_in_place(feed):
    segments = rows_by(speed_segments(event_time_pings(feed, "plain"), order=EVENT_ORDER), "offset")
    assert set(segments) == {1, 7, 2, 3}
    assert close(segments[7]["elapsed_s"], 3550.0) and close(segments[2]["elapsed_s"], 50.0)


def test_activity_gaps_and_coverage(feed):
    pings = decoded_pings(feed, "plain")
    activity = rows_by(analytics.fleet_hourly_activity(pings), "hour")
    assert {h.hour: (r["pings"], r["taxis"]) for h, r in activity.items()} == {10: (6, 4), 11: (2, 1)}
    gaps = analytics.reporting_gaps(with_previous_ping(arrival_pings(feed, "plain"))).collect()
    assert [(r["offset"], r["gap_s"]) for r in gaps] == [(2, 3600.0)]
    grid = rows_by(analytics.ping_density_grid(pings), "cell_x", "cell_y")
    assert {c: (r["pings"], r["taxis"]) for c, r in grid.items()} == {(500, 5000): (4, 2), (500, 5100): (2, 1), (700, 5000): (2, 2)}


def test_late_pings_and_id_variants(feed):
    late = rows_by(quality.late_arrivals(arrival_pings(feed, "plain")), "taxi_id")
    assert (late["1"]["pings"], late["1"]["late_pings"], late["1"]["max_lateness_s"]) == (5, 1, 60.0)
    assert late["2"]["late_pings"] == 0 and late["2"]["max_lateness_s"] == 0.0
    variants = rows_by(quality.taxi_id_variants(decoded_pings(feed, "plain")), "taxi_id")
    assert {t: (r["canonical"], r["pings"]) for t, r in variants.items()} == {"1": ("1", 5), "01": ("1", 1), " 1": ("1", 1)}


def test_trip_reports(spark):
    trips = spark.createDataFrame(
        [("1", DAY.replace(hour=8), DAY.replace(hour=9), 5.005, 50.005, 5.015, 50.005, 10.0, 10.0),
         ("1", DAY.replace(hour=8), DAY.replace(hour=8), 5.005, 50.005, 5.015, 50.005, 2.0, None),
         ("2", DAY.replace(hour=23), DAY + dt.timedelta(days=1), 6.0, 50.0, 6.0, 50.0, 30.0, 30.0)],
        "taxi_id string, start_ts timestamp, end_ts timestamp, start_longitude double, start_latitude double, "
        "end_longitude double, end_latitude double, distance_km double, speed_kmh double")
    taxi = rows_by(analytics.taxi_trip_summary(trips), "taxi_id")["1"]
    assert (taxi["trips"], taxi["total_km"], taxi["max_km"], taxi["mean_speed_kmh"]) == (2, 12.0, 10.0, 10.0)
    days = rows_by(analytics.daily_trip_stats(trips), "day")
    assert {d.day: (r["trips"], r["taxis"], r["total_km"]) for d, r in days.items()} == {2: (2, 1, 12.0), 3: (1, 1, 30.0)}
    hours = rows_by(analytics.trip_hour_profile(trips), "hour")
    assert {h: (r["trips"], r["mean_km"], r["mean_speed_kmh"]) for h, r in hours.items()} == {8: (2, 6.0, 10.0), 23: (1, 30.0, 30.0)}
    grid = rows_by(analytics.trip_od_grid(trips), "from_x", "to_x")
    assert grid[500, 501]["trips"] == 2 and grid[500, 501]["mean_km"] == 6.0 and grid[600, 600]["trips"] == 1
