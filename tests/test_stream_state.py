"""What a batch takes over from earlier ones, on small made-up tracks."""

import datetime as dt

from roadpulse.streaming import state as st
from tests.helpers import BASE, close

PING = "taxi_id string, timestamp timestamp, partition int, offset long, ts timestamp, longitude double, latitude double"


def _ping(taxi, offset, seconds, longitude, *more):
    at = BASE + dt.timedelta(seconds=seconds)
    return (taxi, at, 0, offset, at, longitude, 0.0, *more)


def test_segments_and_totals_go_on_from_earlier_rows(spark):
    earlier = spark.createDataFrame([_ping("a", 1, 0, 0.0, 2, 30.0, 500.0), _ping("idle", 2, 0, 0.0, 1, 1.0, 1.0)], st.STATS_SCHEMA)
    pings = spark.createDataFrame([_ping("a", 3, 100, 0.01), _ping("a", 4, 200, 0.02), _ping("new", 5, 0, 1.0)], PING)
    rows = st.walked_stats(pings, earlier)
    got = {r.offset: r for r in st.emitted(rows).collect()}
    step = 6371000 * 0.01 * 3.141592653589793 / 180
    assert got.keys() == {3, 4} and [got[i].segment_count for i in (3, 4)] == [3, 4]
    assert close(got[4].total_distance_m, 500 + 2 * step, 1e-6) and close(got[4].speed_sum, 30 + 2 * step / 100, 1e-6)
    kept = {r.taxi_id: (r.offset, r.segment_count) for r in st.last_rows(rows, st.STATS_SCHEMA).collect()}
    assert kept == {"a": (4, 4), "new": (5, 0)}


def test_an_open_trip_is_closed_by_a_later_batch(spark):
    earlier = spark.createDataFrame([_ping("a", 1, 50, 0.0, True, False)], st.OPEN_TRIP_SCHEMA)
    # The end has an earlier broker time than the start, but came in a later batch.
    pings = spark.createDataFrame([_ping("a", 2, 40, 0.01, False, True), _ping("b", 3, 60, 0.0, True, False)], f"{PING}, is_starting boolean, is_ending boolean")
    assert [(r.taxi_id, r.start_offset, r.end_offset) for r in st.closed_trips(pings, earlier).collect()] == [("a", 1, 2)]
    assert {r.taxi_id: r["__delete"] for r in st.open_trips(pings).collect()} == {"a": True, "b": False}
