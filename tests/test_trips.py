"""Trip pairing, metrics, latest trip, documents, route length and open trips."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roadpulse.operators import latest, trips
from roadpulse.operators.pings import arrival_pings, decoded_pings
from tests.helpers import close, feed_rows

# Made-up flagged pings in arrival order, one rule per row.
WORKED = ["1,2008-02-02 08:00:00,116.40,39.90,false,true",   # end with no start
          "1,2008-02-02 08:10:00,116.40,39.80,true,false",   # opens
          "1,2008-02-02 08:30:00,116.40,39.90,TRUE,false",   # replaces the open start
          "1,2008-02-02 08:45:00,116.70,39.95,false,false",  # detour adds no distance
          "1,2008-02-02 09:00:00,116.40,40.00,false,true",   # closes row 3
          "1,2008-02-02 09:05:00,116.40,40.00,false,true",   # second end: ignored
          "1,2008-02-02 10:00:00,116.40,39.90,true,true",    # both flags: start wins
          "1,2008-02-02 10:30:00,116.40,40.00,0,1",          # '1' is false
          "1,2008-02-02 12:00:00,116.40,40.10,false,true,x",  # closes row 7
          "2,2008-02-02 08:00:00,116.40,39.90,true,false",
          "2,2008-02-02 08:00:00,116.40,40.00,false,true",   # zero duration
          "3,2008-02-02 09:00:00,116.40,39.90,true,false",
          "3,2008-02-02 08:00:00,116.40,40.00,false,true",   # end before start
          "4,2008-02-02 08:00:00,116.40,39.90,true,false"]   # never closed


def _pings(spark, lines=WORKED):
    return arrival_pings(feed_rows(spark, lines), "flagged")


def test_worked_trips(spark):
    got = {r["end_offset"]: r for r in trips.trip_metrics(_pings(spark)).collect()}
    assert sorted(got) == [4, 8, 10, 12]
    assert got[4]["start_ts"] == dt.datetime(2008, 2, 2, 8, 30)
    assert close(got[4]["distance_km"], 11.119493, 1e-6) and close(got[4]["speed_kmh"], 22.238985, 1e-6)
    assert close(got[8]["distance_km"], 22.238985, 1e-6) and close(got[8]["speed_kmh"], 11.119493, 1e-6)
    assert got[10]["speed_kmh"] is None
    assert close(got[12]["speed_kmh"], -11.119493, 1e-6)


def test_latest_trip_and_documents(spark):
    done = trips.trip_metrics(_pings(spark))
    docs = {r["taxi_id"]: r["trip_distance"] for r in trips.latest_trip(done).collect()}
    assert set(docs) == {"1", "2", "3"} and close(docs["1"], 22.238985, 1e-6)
    text = {r["end_offset"]: r["document"] for r in trips.trip_documents(done).collect()}
    assert text[8] == '{"taxiId":"1","tripDistance":22.24,"averageSpeed":11.12}'
    assert text[10] == '{"taxiId":"2","tripDistance":11.12,"averageSpeed":null}'
    assert text[12] == '{"taxiId":"3","tripDistance":11.12,"averageSpeed":-11.12}'
    assert json.loads(text[4])["tripDistance"] == 11.12


def test_open_trips_and_upsert(spark):
    pings = decoded_pings(feed_rows(spark, WORKED), "flagged", distinct=False)
    assert [r["taxi_id"] for r in trips.open_trips(pings).collect()] == ["4"]
    table = latest.upsert_pings(pings)
    assert table.count() == 13
    row = table.filter((F.col("taxi_id") == "2")).collect()
    assert len(row) == 1 and row[0]["latitude"] == 40.0 and row[0]["is_ending"]
    # Applying the reduction to its own output changes nothing.
    again = latest.upsert_pings(table.withColumnRenamed("timestamp", "ts")
                                .withColumn("timestamp", F.col("ts")).withColumn("partition", F.lit(0))
                                .withColumn("offset", F.lit(0)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_route_length_sums_every_step(spark):
    # Made-up trip around a one-degree square, then a detour between trips.
    lines = ["9,2026-03-02 10:00:00,0.0,0.0,true,false", "9,2026-03-02 10:01:00,0.0,1.0,false,false",
             "9,2026-03-02 10:02:00,1.0,1.0,false,false", "9,2026-03-02 10:03:00,1.0,0.0,false,true",
             "9,2026-03-02 10:04:00,5.0,5.0,false,false", "9,2026-03-02 10:05:00,1.0,0.0,true,false",
             "9,2026-03-02 10:06:00,1.0,0.0,false,true"]
    got = {r["end_offset"]: r for r in trips.trip_route_length(_pings(spark, lines)).collect()}
    one_degree = 111194.92664455873
    assert got[3]["pings"] == 4 and abs(got[3]["route_m"] - (one_degree + 111177.99068882648 + one_degree)) < 1.0
    assert got[6]["pings"] == 2 and got[6]["route_m"] == 0.0


def test_idle_gaps(spark):
    done = trips.trip_metrics(_pings(spark))
    gaps = {r["end_offset"]: r["idle_s"] for r in trips.idle_gaps(done).collect()}
    assert gaps == {8: 3600.0}


def test_speed_outliers_and_utilisation(spark):
    from roadpulse.operators import analytics
    done = trips.trip_metrics(_pings(spark))
    reasons = {r["end_offset"]: r["reason"] for r in analytics.trip_speed_outliers(done).collect()}
    assert reasons == {10: "zero_duration", 12: "negative_duration"}
    util = {r["taxi_id"]: r for r in analytics.taxi_utilisation(done).collect()}
    assert util["1"]["trips"] == 2 and close(util["1"]["trip_hours"], 0.5 + 2.0)
    assert util["3"]["trip_hours"] == 0.0 and close(util["1"]["day_share"], 2.5 / 24)


def test_duration_is_subtracted_before_it_is_cut_to_milliseconds(spark):
    from roadpulse.operators.trips import with_trip_metrics
    row = spark.sql("""select timestamp'2026-03-02 00:00:00.000900' start_ts, timestamp'2026-03-02 00:00:01.000100' end_ts,
                       0d start_longitude, 0d start_latitude, 0d end_longitude, 0d end_latitude""")
    assert with_trip_metrics(row).first().duration_ms == 999
