"""Stream jobs equal their batch forms however micro-batches fall, across a stop and restart."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import batch, outputs
from roadpulse.sources.feeds import read_feed_stream
from roadpulse.streaming import jobs
from tests.helpers import close


def _split_by_arrival(data_dir, name, target, parts=4):
    """Cut an exported topic into ``parts`` files of consecutive arrival ranges."""
    feed = pd.read_parquet(f"{data_dir}/sf0.001/{name}.parquet")
    feed = feed.sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)
    bounds = [len(feed) * i // parts for i in range(parts + 1)]
    chunks = []
    for i in range(parts):
        piece = feed.iloc[bounds[i]:bounds[i + 1]].copy()
        piece["timestamp"] = piece["timestamp"].astype("datetime64[us, UTC]")
        chunks.append(piece)
    os.makedirs(target, exist_ok=True)
    return chunks


def _drop(chunks, target, upto):
    for i in range(upto):
        path = os.path.join(target, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            chunks[i].to_parquet(path, index=False)


def _run_in_two_legs(spark, data_dir, scratch, name, job):
    """Run ``job`` on half the files, stop, add the rest and resume from the same checkpoint."""
    source = os.path.join(scratch, "topic")
    chunks = _split_by_arrival(data_dir, name, source)
    run = jobs.StreamRun(os.path.join(scratch, "run"))
    for upto in (2, 4):
        _drop(chunks, source, upto)
        result = job(read_feed_stream(spark, source, files_per_trigger=1), run)
    return run, result


def _same(left, right, key, cols):
    a = {tuple(r[k] for k in key): r for r in left.collect()}
    b = {tuple(r[k] for k in key): r for r in right.collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        for c in cols:
            assert close(a[k][c], b[k][c]), (k, c, a[k][c], b[k][c])


def test_trip_stream_equals_batch(spark, data_dir, scratch):
    run, _ = _run_in_two_legs(spark, data_dir, scratch, "flagged_feed", jobs.trip_stream)
    streamed = spark.read.parquet(run.output("trips"))
    expected = batch.trip_metrics(spark, f"{data_dir}/sf0.001")
    _same(streamed, expected, ["end_partition", "end_offset"], ["taxi_id", "start_ts", "end_ts", "distance_km", "speed_kmh"])
    assert streamed.count() == expected.count()


def test_speed_stream_equals_batch(spark, data_dir, scratch):
    run, _ = _run_in_two_legs(spark, data_dir, scratch, "plain_feed", jobs.speed_stream)
    streamed = spark.read.parquet(run.output("speeds"))
    expected = batch.plain_segments(spark, f"{data_dir}/sf0.001")
    _same(streamed, expected, ["partition", "offset"], ["taxi_id", "ts", "speed_mps"])
    assert streamed.count() == expected.count()


def test_statistics_stream_equals_batch_report(spark, data_dir, scratch):
    run, _ = _run_in_two_legs(spark, data_dir, scratch, "epoch_feed", jobs.running_stats_stream)
    streamed = spark.read.parquet(run.output("report_topic")).select(
        "partition", "offset", F.col("value").cast("string").alias("value"))
    segs = batch.epoch_segments(spark, f"{data_dir}/sf0.001")
    from roadpulse.operators import stats
    from roadpulse.operators.pings import arrival_pings
    from roadpulse.operators.segments import speed_segments
    from roadpulse.sources.feeds import read_feed
    pings = arrival_pings(read_feed(spark, f"{data_dir}/sf0.001/epoch_feed.parquet"), "epoch")
    rs = stats.running_stats(speed_segments(pings))
    expected = rs.select("partition", "offset", stats.report_line(
        F.col("taxi_id"), F.col("avg_speed_mps"), F.col("total_distance_m")).alias("value"))
    _same(streamed, expected, ["partition", "offset"], ["value"])
    assert streamed.count() == segs.count()


@pytest.mark.parametrize("job,name,query,key,cols", [
    (jobs.last_position_stream, "plain_feed", batch.last_positions, ["taxi_id"],
     ["partition", "offset", "ts", "longitude", "latitude"]),
    (jobs.daily_distance_stream, "plain_feed", batch.daily_distances, ["taxi_id", "day"],
     ["segments", "distance_m", "max_speed_mps"]),
])
def test_keyed_streams_equal_batch(spark, data_dir, scratch, job, name, query, key, cols):
    _run, table = _run_in_two_legs(spark, data_dir, scratch, name, job)
    _same(table.read(), query(spark, f"{data_dir}/sf0.001"), key, cols)


def test_trip_job_tables_equal_batch_sinks(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    stored_pings = spark.read.parquet(f"{tables}/stored_pings.parquet")
    stored_trips = spark.read.parquet(f"{tables}/stored_trips.parquet")

    def job(stream, run):
        return jobs.trip_job(stream, run, stored_pings=stored_pings, stored_trips=stored_trips)

    _run, (pings, trip_table, index) = _run_in_two_legs(spark, data_dir, scratch, "flagged_feed", job)
    _same(trip_table.read(), outputs.trip_table_after_upsert(spark, tables), ["taxi_id"],
          ["trip_distance", "average_speed"])
    _same(pings.read(), outputs.ping_table_after_upsert(spark, tables), ["taxi_id", "timestamp"],
          ["longitude", "latitude", "is_starting", "is_ending"])
    _same(index.read(), outputs.search_index_contents(spark, tables), ["doc_id"], ["document"])


def test_ping_upsert_stream_replay_changes_nothing(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    stored = spark.read.parquet(f"{tables}/stored_pings.parquet")

    def job(stream, run):
        return jobs.ping_upsert_stream(stream, run, stored_pings=stored)

    run, table = _run_in_two_legs(spark, data_dir, scratch, "flagged_feed", job)
    before = sorted(map(tuple, table.read().collect()))
    # A crash after the merge but before Spark committed the batch: the
    # checkpoint (made by this test) forgets the last commit, so the batch runs again.
    commits = os.path.join(run.checkpoint, "pings", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    source = os.path.join(scratch, "topic")
    jobs.ping_upsert_stream(read_feed_stream(spark, source, files_per_trigger=1), run, stored_pings=stored)
    assert sorted(map(tuple, table.read().collect())) == before
    _same(table.read(), outputs.ping_table_after_upsert(spark, tables), ["taxi_id", "timestamp"],
          ["longitude", "latitude", "is_starting", "is_ending"])


def test_a_table_of_part_files_streams_like_a_single_file(spark, data_dir, scratch):
    from roadpulse.plans import streams
    spark.read.parquet(f"{data_dir}/sf0.001/plain_feed.parquet").repartition(4).write.parquet(f"{scratch}/plain_feed.parquet")
    single = streams.last_positions_from_stream(spark, f"{data_dir}/sf0.001").collect()
    parts = streams.last_positions_from_stream(spark, scratch).collect()
    assert len(single) > 10 and sorted(map(tuple, single)) == sorted(map(tuple, parts))
