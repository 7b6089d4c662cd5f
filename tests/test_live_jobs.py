"""Live jobs and index delivery: restarts count nothing twice, and no document is lost."""

import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.pings import arrival_pings, decoded_pings
from roadpulse.operators.segments import speed_segments
from roadpulse.plans import batch, outputs, streams
from roadpulse.sinks.search_index import deliver, stored_documents
from roadpulse.sources.arrival import ordered_feed_stream
from roadpulse.sources.feeds import read_feed
from roadpulse.streaming import jobs
from roadpulse.streaming.service import message_account, start_fleet_service
from tests.helpers import close


def test_service_accounts_for_every_message_after_a_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    names = ("plain_feed", "epoch_feed", "flagged_feed")
    legs = []
    for name in names:  # the first leg sees the messages up to the median time, the second all of them
        feed = spark.read.parquet(f"{tables}/{name}.parquet")
        middle = feed.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
        feed.where(F.unix_micros("timestamp") <= middle).write.parquet(f"{scratch}/half/{name}.parquet")
    for folder in (f"{scratch}/half", tables):
        sources = [ordered_feed_stream(spark, f"{folder}/{name}.parquet", f"{scratch}/{name}", 1500) for name in names]
        service = start_fleet_service(*sources, f"{scratch}/service")
        for job in service.values():
            job.process_all()
            job.stop()
            job.await_termination()
        legs.append({r.job: r for r in message_account(spark, service).collect()})
    half, whole = legs
    results = [batch.plain_segments(spark, tables), batch.epoch_segments(spark, tables), batch.trip_metrics(spark, tables)]
    for job, name, layout, expected in zip(("speed", "statistics", "trips"), names, ("plain", "epoch", "flagged"), results):
        feed = read_feed(spark, f"{tables}/{name}.parquet")
        messages, row = feed.dropDuplicates(["partition", "offset"]).count(), whole[job]
        assert row.messages == messages == row.decoded + row.rejected and row.results == expected.count()
        assert row.decoded == decoded_pings(feed, layout).count()
        assert 0 < half[job].messages < messages


def test_account_of_jobs_that_have_read_nothing(spark, scratch):
    got = message_account(spark, {name: jobs.StreamRun(f"{scratch}/{name}") for name in ("speed", "statistics", "trips")}).collect()
    assert [tuple(r) for r in got] == [(name, 0, 0, 0, 0) for name in ("speed", "statistics", "trips")]


def _filing_sender(folder, fails):
    """A made-up search system: keeps each request as a file, and refuses each body a few times first."""
    def send(body):
        import hashlib
        import time
        name = hashlib.md5(body.encode()).hexdigest()
        tries = os.path.join(folder, f"{name}.tries")
        with open(tries, "a") as file:
            file.write("x")
        if os.path.getsize(tries) <= fails:
            raise OSError("refused")
        with open(os.path.join(folder, f"{time.time_ns()}-{name}.txt"), "w") as file:
            file.write(body)
    return send


def test_index_is_delivered_through_failures(spark, data_dir, scratch, monkeypatch):
    import json
    monkeypatch.setattr(jobs, "deliver", lambda docs, send: deliver(docs, send, request_documents=7, wait_s=0.01))
    os.makedirs(f"{scratch}/sent")
    tables = f"{data_dir}/sf0.001"
    run = jobs.StreamRun(f"{scratch}/run")
    stored = spark.read.parquet(f"{tables}/stored_trips.parquet")
    index = jobs.trip_index_stream(ordered_feed_stream(spark, f"{tables}/flagged_feed.parquet", run.output("source"), 600), run, stored,
                                   _filing_sender(f"{scratch}/sent", 2))
    held = {r.doc_id: r.document for r in index.read().collect()}
    received = {}
    for name in sorted(n for n in os.listdir(f"{scratch}/sent") if n.endswith(".txt")):
        lines = open(f"{scratch}/sent/{name}").read().splitlines()
        received |= {json.loads(action)["index"]["_id"]: document for action, document in zip(lines[::2], lines[1::2])}
    assert received == held and len(held) > 10
    final = outputs.trip_table_after_upsert(spark, tables)
    assert held == {r.doc_id: r.document for r in stored_documents(final).collect()}


def test_a_request_that_keeps_failing_stops_the_delivery(spark, scratch):
    docs = spark.createDataFrame([("1", "{}")], "doc_id string, document string")
    os.makedirs(f"{scratch}/sent")
    with pytest.raises(Exception, match="refused"):
        deliver(docs, _filing_sender(f"{scratch}/sent", 10 ** 6), attempts=2, wait_s=0.01)


def test_jump_alerts_equal_the_fast_segments(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    segments = speed_segments(arrival_pings(read_feed(spark, f"{tables}/tracker_feed.parquet"), "plain")).where("speed_mps > 50")
    want = {(r.partition, r.offset): r for r in segments.collect()}
    got = {(r.partition, r.offset): r for r in streams.jump_alerts_from_stream(spark, tables).collect()}
    assert got.keys() == want.keys() and want
    for key, row in got.items():
        assert all(close(row[c], want[key][c]) for c in ("prev_longitude", "prev_latitude", "distance_m", "speed_mps")) and row.prev_ts == want[key].prev_ts
