"""The speed, statistics and trip jobs side by side, with an account of every message they read."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.streaming import jobs

#: Each job with the output that holds its results.
RESULTS = {"speed": "speeds", "statistics": "report_topic", "trips": "trips"}


def start_fleet_service(plain: DataFrame, epoch: DataFrame, flagged: DataFrame, folder: str, stored_pings: DataFrame | None = None,
                        stored_trips: DataFrame | None = None) -> dict[str, jobs.StreamRun]:
    """Start the three jobs on their topics; each goes on until it is stopped.

    The topics are streams of ``read_feed_stream`` (a live topic, whose options name the source and the starting
    offsets) or ``ordered_feed_stream``. Returns one handle for each job, by name, to await or stop it. Jobs that are
    started again with the same folder go on where they stopped.
    """
    runs = {name: jobs.StreamRun(f"{folder}/{name}") for name in RESULTS}
    jobs.speed_stream(plain, runs["speed"], available_now=False)
    jobs.running_stats_stream(epoch, runs["statistics"], available_now=False)
    jobs.trip_job(flagged, runs["trips"], stored_pings, stored_trips, available_now=False)
    return runs


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """An output's rows; None if no batch has written any."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def message_account(spark: SparkSession, runs: dict[str, jobs.StreamRun]) -> DataFrame:
    """For each job the messages read, decoded and rejected so far, and its results (segments, report lines or trips)."""
    rows = []
    for name, run in runs.items():
        counts, results = _written(spark, run.output("counts")), _written(spark, run.output(RESULTS[name]))
        account = spark.range(1).select(F.lit(name).alias("job"))
        for column in ("messages", "rejected"):
            total = counts.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0] if counts is not None else 0
            account = account.withColumn(column, F.lit(total).cast("long"))
        account = account.withColumn("results", F.lit(results.count() if results is not None else 0).cast("long"))
        rows.append(account.select("job", "messages", (F.col("messages") - F.col("rejected")).alias("decoded"), "rejected", "results"))
    return reduce(DataFrame.union, rows)
