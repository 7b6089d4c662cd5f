"""Streaming plans: run a job over the exported topic (all present messages), return its final table.

Each run uses a new folder under the session's checkpoint root. Calling the
job functions in ``roadpulse.streaming.jobs`` with the same folder resumes a
stopped run from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import run_folder, ship_package
from roadpulse.sources.arrival import ordered_feed_stream
from roadpulse.sources.feeds import read_table
from roadpulse.streaming import jobs
from roadpulse.streaming.service import message_account, start_fleet_service


def _stream(spark: SparkSession, tables_dir: str, name: str, run: jobs.StreamRun) -> DataFrame:
    """An exported topic in arrival order, in batches of bounded size."""
    return ordered_feed_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", run.output(f"source-{name}"))


def _run(spark: SparkSession, job: str) -> jobs.StreamRun:
    ship_package(spark)
    return jobs.StreamRun(run_folder(spark, job))


@contextmanager
def _sized_for_cluster(spark: SparkSession):
    """Start new stream queries with one state partition per core of the cluster.

    A stateful query keeps the partition count it started with in its
    checkpoint; the session setting is restored once the query has run.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def speeds_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed job over the plain topic; prints every emitted speed and returns them."""
    run = _run(spark, "speed-job")
    with _sized_for_cluster(spark):
        jobs.speed_stream(_stream(spark, tables_dir, "plain_feed", run), run, echo=True)
    return (spark.read.parquet(run.output("speeds"))
            .select("partition", "offset", "taxi_id", "ts", "longitude", "latitude", "speed_mps"))


def reports_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics job over the epoch topic; returns the published report lines."""
    run = _run(spark, "stats-job")
    with _sized_for_cluster(spark):
        jobs.running_stats_stream(_stream(spark, tables_dir, "epoch_feed", run), run)
    return spark.read.parquet(run.output("report_topic")).select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def trips_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips computed on the flagged stream with per-taxi open-trip state."""
    run = _run(spark, "trip-stream")
    with _sized_for_cluster(spark):
        jobs.trip_stream(_stream(spark, tables_dir, "flagged_feed", run), run)
    return spark.read.parquet(run.output("trips")).select(
        "taxi_id", "end_partition", "end_offset", "start_ts", "end_ts", "distance_km", "speed_kmh")


def trip_job_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip job end to end; returns the final keyed trip table."""
    run = _run(spark, "trip-job")
    with _sized_for_cluster(spark):
        _pings, trip_table, _index = jobs.trip_job(
            _stream(spark, tables_dir, "flagged_feed", run), run,
            stored_pings=read_table(spark, tables_dir, "stored_pings"),
            stored_trips=read_table(spark, tables_dir, "stored_trips"), echo=True)
    return trip_table.read()


def ping_table_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged pings upserted per micro-batch into the stored ping table; returns its final content."""
    run = _run(spark, "ping-upsert")
    with _sized_for_cluster(spark):
        table = jobs.ping_upsert_stream(_stream(spark, tables_dir, "flagged_feed", run), run,
                                        stored_pings=read_table(spark, tables_dir, "stored_pings"))
    return table.read()


def last_positions_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taxi's last plain ping kept as streaming state; returns the keyed table."""
    run = _run(spark, "last-position")
    with _sized_for_cluster(spark):
        table = jobs.last_position_stream(_stream(spark, tables_dir, "plain_feed", run), run)
    return table.read().drop("timestamp")


def daily_distance_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi and day distance maintained on the plain stream; returns the keyed table."""
    run = _run(spark, "daily-distance")
    with _sized_for_cluster(spark):
        table = jobs.daily_distance_stream(_stream(spark, tables_dir, "plain_feed", run), run)
    return table.read()


def fleet_service_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the speed, statistics and trip jobs live until all messages are read; returns the account of each job."""
    run = _run(spark, "fleet-service")
    with _sized_for_cluster(spark):
        plain, epoch, flagged = (_stream(spark, tables_dir, name, run) for name in ("plain_feed", "epoch_feed", "flagged_feed"))
        service = start_fleet_service(plain, epoch, flagged, run.folder, read_table(spark, tables_dir, "stored_pings"),
                                      read_table(spark, tables_dir, "stored_trips"))
    try:
        for job in service.values():
            job.process_all()
    finally:
        for job in service.values():
            job.stop()
    return message_account(spark, service).select("job", "messages", "decoded", "rejected", "results")


def trip_index_from_stream(spark: SparkSession, tables_dir: str, send: Callable[[str], None] | None = None) -> DataFrame:
    """Keep the search index current from the flagged topic; returns the documents it holds."""
    run = _run(spark, "trip-index")
    with _sized_for_cluster(spark):
        index = jobs.trip_index_stream(_stream(spark, tables_dir, "flagged_feed", run), run, read_table(spark, tables_dir, "stored_trips"), send)
    return index.read().select("doc_id", "document")


def jump_alerts_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position jumps of the tracker topic, as the stream reports them."""
    run = _run(spark, "jump-alerts")
    with _sized_for_cluster(spark):
        jobs.jump_alert_stream(_stream(spark, tables_dir, "tracker_feed", run), run)
    return spark.read.parquet(run.output("alerts")).select(
        "partition", "offset", "taxi_id", "ts", "longitude", "latitude", "prev_ts", "prev_longitude", "prev_latitude", "distance_m", "speed_mps")
