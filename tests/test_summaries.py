"""Values of sketches, spans, conflicts and repairs on small inputs made up for these tests."""

from __future__ import annotations

import datetime as dt

from roadpulse.operators import analytics, quality
from roadpulse.operators.latest import upsert_conflicts
from tests.helpers import close, rows_by

NOON = dt.datetime(2026, 3, 2, 12)
PINGS = ("topic string, taxi_id string, partition int, offset long, timestamp timestamp, ts timestamp, "
         "longitude double, latitude double, is_starting boolean, is_ending boolean")


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def test_speed_and_delay_quantiles(spark):
    segments = spark.createDataFrame([("1", float(v)) for v in range(1, 11)] + [("2", 7.0)], "taxi_id string, speed_mps double")
    speeds = rows_by(analytics.speed_percentiles(segments), "taxi_id")
    assert speeds["1"] == {"taxi_id": "1", "segments": 10, "p50_speed_mps": 5.0, "p90_speed_mps": 9.0}
    assert speeds["2"]["p50_speed_mps"] == speeds["2"]["p90_speed_mps"] == 7.0
    arrivals = [("a", "1", 0, i, at(i), at(0), 5.0, 50.0, False, False) for i in range(1, 101)]
    arrivals.append(("a", "1", 0, 101, at(86_400), at(86_405), 5.0, 50.0, False, False))  # stamped after it arrived
    days = rows_by(quality.arrival_delays(spark.createDataFrame(arrivals, PINGS)), "day")
    assert {d.day: (r["messages"], r["p50_delay_s"], r["p99_delay_s"]) for d, r in days.items()} == {
        2: (100, 50.0, 99.0), 3: (1, -5.0, -5.0)}


def test_trip_quantiles_and_regression(spark):
    trips = spark.createDataFrame([(float(km), 360_000 * km + 1_800_000, 10.0 if km > 1 else None) for km in (1, 2, 3, 4)]
                                  + [(100.0, 0, None), (100.0, -5, -3.0)], "distance_km double, duration_ms long, speed_kmh double")
    found = rows_by(analytics.trip_quantiles(trips), "measure")
    assert [found["distance_km"][c] for c in ("n", "p25", "p50", "p75", "p99")] == [6, 2.0, 3.0, 100.0, 100.0]
    assert [found["speed_kmh"][c] for c in ("n", "p25", "p50", "p99")] == [4, -3.0, 10.0, 10.0]
    line = analytics.duration_regression(trips).first()
    assert line.trips == 4 and close(line.intercept, 0.5) and close(line.slope, 0.1) and close(line.r2, 1.0)


def test_busiest_keys_and_active_taxis(spark):
    counts = spark.createDataFrame([("b", 4), ("a", 4), ("c", 10), ("d", 2)], "taxi_key string, messages long")
    top = analytics.key_topk(counts, 3).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, "c", 10, 0.5), (2, "a", 4, 0.2), (3, "b", 4, 0.2)]
    pings = spark.createDataFrame([("1", at(0)), ("1", at(3599)), ("2", at(5)), ("1", at(3600))], "taxi_id string, ts timestamp")
    hours = rows_by(analytics.active_taxis(pings), "hour")
    assert {h.hour: (r["pings"], r["taxis_approx"]) for h, r in hours.items()} == {12: (3, 2), 13: (1, 1)}


def test_spans_outcomes_and_conflicts(spark):
    pings = spark.createDataFrame([("a", "1", 0, 0, at(9), at(5), 5.0, 50.0, False, False),
                                   ("a", "1", 0, 1, at(10), at(1), 5.0, 50.0, False, False),
                                   ("a", "1", 0, 2, at(11), at(5), 5.0, 50.0, True, False),
                                   ("a", "2", 0, 3, at(12), at(5), 5.0, 50.0, False, False),
                                   ("a", "2", 0, 4, at(13), at(5), 5.0, 50.0, False, False),
                                   ("b", "1", 0, 0, at(14), at(7), 5.0, 50.0, False, False)], PINGS)
    spans = {k: tuple(r.values())[2:] for k, r in rows_by(quality.activity_span(pings), "topic", "taxi_id").items()}
    assert spans == {("a", "1"): (3, at(1), at(5), at(9), at(11)), ("a", "2"): (2, at(5), at(5), at(12), at(13)),
                     ("b", "1"): (1, at(7), at(7), at(14), at(14))}
    assert [tuple(r) for r in upsert_conflicts(pings).collect()] == [("1", at(5), 2, 2)]
    decoded = spark.createDataFrame([("a", None), ("a", None), ("a", "timestamp"), ("b", "flag")], "topic string, reason string")
    assert {tuple(r) for r in quality.decode_outcomes(decoded).collect()} == {("a", "ok", 2), ("a", "timestamp", 1), ("b", "flag", 1)}


def test_swapped_coordinates_are_put_back(spark):
    feed = spark.createDataFrame([("a", "1", 0, i, at(i), at(i), 5.0, 50.0, False, False) for i in range(5)], PINGS)
    stored = spark.createDataFrame(
        [("1", at(0), 50.0, 5.0, False, False), ("1", at(1), 5.0, 50.0, False, True),
         ("9", at(0), 50.1, 5.1, True, False), ("9", at(1), 5.1, 50.1, False, False)],
        "taxi_id string, timestamp timestamp, longitude double, latitude double, is_starting boolean, is_ending boolean")
    got = rows_by(quality.repair_swapped_coordinates(stored, feed), "taxi_id", "timestamp")
    assert {k: (r["longitude"], r["latitude"], r["was_swapped"], r["evidence"]) for k, r in got.items()} == {
        ("1", at(0)): (5.0, 50.0, True, "feed"), ("1", at(1)): (5.0, 50.0, False, None),
        ("9", at(0)): (5.1, 50.1, True, "area"), ("9", at(1)): (5.1, 50.1, False, None)}
