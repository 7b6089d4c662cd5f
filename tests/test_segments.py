"""Segments and running statistics on the worked plain-ping example."""

import datetime as dt

from roadpulse.operators import stats
from roadpulse.operators.pings import arrival_pings
from roadpulse.operators.segments import speed_segments, with_previous_ping
from roadpulse.plans.batch import plain_segments
from tests.helpers import close, feed_rows

# Made-up plain pings in arrival order (the seq column of the worked example).
WORKED = ["1,2008-02-02 15:00:00,116.40,39.90", "2,2008-02-02 15:00:00,116.40,39.90",
          "1,2008-02-02 15:10:00,116.40,39.91", "2,2008-02-02 15:10:00,116.50,39.90",
          "1,2008-02-02 15:10:00,116.40,39.92", "1,2008-02-02 15:05:00,116.40,39.90",
          "1,2008-02-02 15:15:00,116.40,39.92", "1,2008-02-02 15:20:00,116.40",
          "1,2008-02-02 15:20:00,116.40,39.92,", "1,not-a-time,116.40,39.92",
          "1,2008-02-02 15:25:00,116.40,39.92"]


def _segments(spark, lines, **kw):
    return speed_segments(arrival_pings(feed_rows(spark, lines, **kw), "plain"))


def test_repeated_and_backward_times_still_become_previous(spark):
    segs = {r["offset"]: r for r in _segments(spark, WORKED).collect()}
    assert sorted(segs) == [2, 3, 6, 10]
    expected = {2: (1111.949266, 1.853249), 3: (8530.486833, 14.217478), 6: (2223.898533, 3.706498),
                10: (0.0, 0.0)}
    for offset, (metres, speed) in expected.items():
        assert abs(segs[offset]["distance_m"] - metres) < 1e-6
        assert abs(segs[offset]["speed_mps"] - speed) < 1e-6


def test_report_lines(spark):
    out = stats.running_stats(_segments(spark, WORKED))
    lines = [r["report"] for r in out.select(
        "offset", stats.report_line(out.taxi_id, out.avg_speed_mps, out.total_distance_m).alias("report"))
        .orderBy("offset").collect()]
    assert lines == ["TaxiId: 1, AvgSpeed: 1.85, TotalDistance: 1111.95",
                     "TaxiId: 2, AvgSpeed: 14.22, TotalDistance: 8530.49",
                     "TaxiId: 1, AvgSpeed: 2.78, TotalDistance: 3335.85",
                     "TaxiId: 1, AvgSpeed: 1.85, TotalDistance: 3335.85"]


def test_copies_do_not_emit_and_first_ping_has_no_previous(spark):
    # Made-up pings: an exported copy, then a later ping.
    rows = [("5,2026-03-02 10:00:00,1.0,1.0", 0, 1, 0), ("5,2026-03-02 10:00:00,1.0,1.0", 0, 1, 0),
            ("5,2026-03-02 10:01:00,1.0,1.001", 0, 2, 60)]
    pairs = {r["offset"]: r for r in with_previous_ping(
        arrival_pings(feed_rows(spark, rows), "plain")).collect()}
    assert len(pairs) == 2 and pairs[1]["prev_ts"] is None
    assert pairs[2]["prev_ts"] == dt.datetime(2026, 3, 2, 10, 0)


def test_bucket_size_does_not_change_results(spark, data_dir):
    from roadpulse.sources.feeds import read_feed
    feed = read_feed(spark, f"{data_dir}/sf0.001/plain_feed.parquet")
    coarse = speed_segments(arrival_pings(feed, "plain", bucket_micros=10 ** 15))
    fine = speed_segments(arrival_pings(feed, "plain", bucket_micros=60_000_000))
    a = {(r["partition"], r["offset"]): r["speed_mps"] for r in coarse.collect()}
    b = {(r["partition"], r["offset"]): r["speed_mps"] for r in fine.collect()}
    assert a.keys() == b.keys() and len(a) > 100
    assert all(close(a[k], b[k]) for k in a)


def test_running_stats_match_sequential_sums(spark, data_dir):
    segs = plain_segments(spark, f"{data_dir}/odd")
    out = stats.running_stats(segs).toPandas()
    distances = segs.toPandas().groupby("taxi_id").distance_m.sum()
    for taxi, g in out.groupby("taxi_id"):
        g = g.sort_values("segment_count")
        assert list(g.segment_count) == list(range(1, len(g) + 1))
        assert close(g.total_distance_m.iloc[-1], distances[taxi])


def test_splitting_hot_hours_does_not_change_results(spark, data_dir):
    from roadpulse.operators import trips
    from roadpulse.sources.feeds import read_feed
    feed = read_feed(spark, f"{data_dir}/sf0.001/flagged_feed.parquet")
    plain = arrival_pings(feed, "flagged")
    split = arrival_pings(feed, "flagged", hot_rows=3)
    assert split.select("bucket").distinct().count() > plain.select("bucket").distinct().count()
    builds = [(speed_segments, ["offset", "partition", "ts"]),
              (trips.trip_metrics, ["end_offset", "end_partition", "start_ts"])]
    for build, cols in builds:
        a = {tuple(r) for r in build(plain).select(*cols).collect()}
        b = {tuple(r) for r in build(split).select(*cols).collect()}
        assert a == b and len(a) > 10
    segs_a = {(r["partition"], r["offset"]): r["speed_mps"] for r in speed_segments(plain).collect()}
    segs_b = {(r["partition"], r["offset"]): r["speed_mps"] for r in speed_segments(split).collect()}
    assert all(close(segs_a[k], segs_b[k]) for k in segs_a)
