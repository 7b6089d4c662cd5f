"""Fleet-wide operators on small hand-worked input, made up for these tests."""

from __future__ import annotations

import datetime as dt

from roadpulse.operators import fleet
from roadpulse.operators.pings import decoded_pings, event_time_pings
from tests.helpers import close, feed_rows, rows_by


def test_snapshots_interpolate_between_close_pings(spark):
    lines = ["1,2026-03-02 09:58:00,10.0,50.0", "1,2026-03-02 10:02:00,14.0,52.0", "1,2026-03-02 10:05:00,1.0,1.0",
             "1,2026-03-02 10:05:00,20.0,60.0", "1,2026-03-02 11:00:00,0.5,0.5", "1,2026-03-02 11:01:00,9.0,9.0",
             "2,2026-03-02 10:00:00,7.0,8.0", "3,2026-03-02 10:00:01,7.0,8.0", "broken"]
    got = rows_by(fleet.fleet_snapshots(event_time_pings(feed_rows(spark, lines), "plain")), "taxi_id", "at")
    day = dt.datetime(2026, 3, 2)
    expected = {("1", day.replace(hour=10)): (12.0, 51.0, False), ("1", day.replace(hour=10, minute=5)): (20.0, 60.0, True),
                ("1", day.replace(hour=11)): (0.5, 0.5, True), ("2", day.replace(hour=10)): (7.0, 8.0, True)}
    assert set(got) == set(expected)
    for key, (longitude, latitude, measured) in expected.items():
        row = got[key]
        assert close(row["longitude"], longitude) and close(row["latitude"], latitude) and row["measured"] == measured


def test_zones_follow_long_chains(spark):
    # A bent chain of 20 busy cells, one busy cell apart from it, and many quiet cells.
    chain = [(i, i % 2) for i in range(20)]
    busy = {c: 5 for c in [*chain, (40, 40)]}
    quiet = {(100 + 2 * i, 7): 1 for i in range(60)}
    starts = [((x + 0.5) / 100, (y + 0.5) / 100) for (x, y), n in (busy | quiet).items() for _ in range(n)]
    trips = spark.createDataFrame([*starts, (0.0, 0.0), (181.0, 1.0)], "start_longitude double, start_latitude double")
    got = rows_by(fleet.pickup_zones(trips), "cell_x", "cell_y")
    assert set(got) == set(busy)
    for key in chain:
        row = got[key]
        assert (row["zone_x"], row["zone_y"], row["zone_cells"], row["zone_pickups"]) == (0, 0, 20, 100)
    assert (got[40, 40]["zone_x"], got[40, 40]["zone_cells"]) == (40, 1)
    assert fleet.pickup_zones(trips.limit(0)).count() == 0


def test_forecast_rests_on_earlier_days_alone(spark):
    def line(day: int, hour: int, longitude: float) -> str:
        return f"1,2026-03-0{day} {hour:02}:00:00,{longitude},50.0,true,false"

    past = [line(2, 8, 10.0), line(2, 8, 10.01), line(3, 9, 10.0)]
    forecast = lambda lines: fleet.pickup_demand_forecast(decoded_pings(feed_rows(spark, lines), "flagged"))
    got = rows_by(forecast([*past, line(4, 8, 10.0), line(4, 8, 30.0)]), "area_x", "hour")
    other = rows_by(forecast([*past, line(4, 20, 10.0)]), "area_x", "hour")
    assert set(got) == {(100, hour) for hour in range(24)}
    assert got[100, 8]["actual"] == 1 and got[100, 9]["actual"] == 0
    assert all(close(got[key]["forecast"], other[key]["forecast"]) for key in got)
    assert close(sum(row["forecast"] for row in got.values()), 1.5)
    assert forecast(past[:2]).count() == 0


def test_history_prefers_messages_then_stored_rows(spark):
    at = dt.datetime(2026, 3, 2, 10)
    plain = decoded_pings(feed_rows(spark, ["1,2026-03-02 10:00:00,1.0,1.0", "1,2026-03-02 10:00:00,2.0,2.0"]), "plain")
    stored = spark.createDataFrame([("1", at, 3.0, 3.0), ("2", at, 4.0, 4.0), ("4", at, float("nan"), 4.0)],
                                   "taxi_id string, timestamp timestamp, longitude double, latitude double")
    log = spark.createDataFrame([(t, at, float(n), 5.0, "a.txt", n) for t, n in (("2", 1), ("3", 1), ("3", 2))],
                                "taxi_id string, ts timestamp, longitude double, latitude double, file_name string, line_no long")
    got = rows_by(fleet.ping_history({"plain": plain}, log, stored), "taxi_id")
    assert {t: (r["source"], r["longitude"], r["reports"]) for t, r in got.items()} == {
        "1": ("plain", 2.0, 3), "2": ("stored", 4.0, 2), "3": ("log", 2.0, 2)}
