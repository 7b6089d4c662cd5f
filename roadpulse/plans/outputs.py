"""Plans that write: keyed tables, the trip index, topics, quarantine tables, manifests and exports.

Outputs go to a new run folder under the session's checkpoint root unless an
output folder is given. Each plan returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import latest, logs, quality, trips
from roadpulse.operators.decode import DECODERS, distinct_messages
from roadpulse.operators.pings import arrival_pings, decoded_pings
from roadpulse.operators.sequence import time_bucket
from roadpulse.session import run_folder, ship_package
from roadpulse.sinks.console import print_rows
from roadpulse.sinks.keyed_table import KeyedTable
from roadpulse.sinks.search_index import bulk_lines, last_document_per_id
from roadpulse.sinks.topic import HEADERS_TYPE, consume, publish
from roadpulse.sources.feeds import read_feed, read_table
from roadpulse.streaming.jobs import INDEX_SCHEMA, PING_TABLE_SCHEMA, TAXI_BUCKETS, TRIP_TABLE_SCHEMA


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_feed(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def _folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, job)


# ---------------------------------------------------------------- keyed tables and index

def ping_table_after_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the ping table from the stored rows if absent, upsert the flagged feed, return the table."""
    table = KeyedTable(spark, f"{_folder(spark, 'ping-table', out_dir)}/taxi_data",
                       ["taxi_id", "timestamp"], PING_TABLE_SCHEMA)
    table.create_if_absent(read_table(spark, tables_dir, "stored_pings"))
    incoming = latest.upsert_pings(decoded_pings(_feed(spark, tables_dir, "flagged_feed"), "flagged",
                                                 distinct=False))
    table.merge(incoming, table.next_batch_id())
    return table.read()


def trip_table_after_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the trip table from the stored rows if absent, upsert each taxi's latest trip, return it."""
    table = KeyedTable(spark, f"{_folder(spark, 'trip-table', out_dir)}/average_speed_distance",
                       ["taxi_id"], TRIP_TABLE_SCHEMA, buckets=TAXI_BUCKETS)
    table.create_if_absent(read_table(spark, tables_dir, "stored_trips"))
    done = trips.trip_metrics(arrival_pings(_feed(spark, tables_dir, "flagged_feed"), "flagged"))
    table.merge(trips.latest_trip(done), table.next_batch_id())
    return table.read()


def search_index_contents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index every trip document by taxi id (bulk request files plus the index table); return the index."""
    folder = _folder(spark, "trip-index", out_dir)
    done = trips.trip_metrics(arrival_pings(_feed(spark, tables_dir, "flagged_feed"), "flagged"))
    docs = last_document_per_id(trips.trip_documents(done))
    bulk_lines(docs, "average_speed_distance").write.mode("overwrite").text(f"{folder}/bulk")
    index = KeyedTable(spark, f"{folder}/index", ["doc_id"], INDEX_SCHEMA, buckets=TAXI_BUCKETS)
    index.create_if_absent()
    index.merge(docs, index.next_batch_id())
    return index.read().select("doc_id", "document")


# ---------------------------------------------------------------- topics

def _replay_messages(lines: DataFrame) -> DataFrame:
    headers = F.array(
        F.struct(F.lit("file_name").alias("key"), F.encode("file_name", "UTF-8").alias("value")),
        F.struct(F.lit("line_no").alias("key"),
                 F.encode(F.col("line_no").cast("string"), "UTF-8").alias("value"))).cast(HEADERS_TYPE)
    return logs.replay_messages(lines).withColumn("headers", headers)


def replay_logs_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         topic: str = "taxi_trajectory", partitions: int = 8,
                         kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish every log line as a message keyed by taxi, each key's lines in file and line order.

    Returns the messages read back from the topic; with Kafka options, those that were sent.
    """
    messages = _replay_messages(read_table(spark, tables_dir, "log_lines"))
    path = f"{_folder(spark, 'replay', out_dir)}/topic"
    publish(messages, topic, ["file_name", "line_no"], path=path, partitions=partitions,
            kafka_options=kafka_options)
    topic_rows = messages if kafka_options else consume(spark, path)
    return topic_rows.select("file_name", "line_no", "key", "value")


def logs_to_trip_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: str = "taxi_data",
                       partitions: int = 8, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish the log pings to the trip job's topic, with the trip flags that the logs lack.

    Each taxi's messages lie in one partition in the order of its pings. Returns what the topic holds; with Kafka
    options, the messages that were sent.
    """
    messages = logs.trip_messages(read_table(spark, tables_dir, "log_lines"))
    messages = messages.withColumns({name: F.encode(name, "UTF-8") for name in ("key", "value")})
    path = f"{_folder(spark, 'log-trips', out_dir)}/topic"
    sent = publish(messages, topic, logs.LOG_ORDER, path=path, partitions=partitions, kafka_options=kafka_options, bucket=time_bucket("ts"))
    rows = sent if kafka_options else consume(spark, path)
    return rows.select("file_name", "line_no", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_file_and_echo(spark: SparkSession, tables_dir: str, file_name: str = "30077.txt",
                          out_dir: str | None = None, echo: bool = True) -> DataFrame:
    """Publish one log file's lines to a topic, then consume it from the earliest offset."""
    ship_package(spark)
    lines = read_table(spark, tables_dir, "log_lines").filter(F.col("file_name") == file_name)
    path = f"{_folder(spark, 'publish-echo', out_dir)}/topic"
    publish(_replay_messages(lines), "taxi_trajectory", ["file_name", "line_no"], path=path)
    consumed = consume(spark, path).filter(F.col("file_name") == file_name).select(
        F.element_at(F.filter("headers", lambda h: h["key"] == "line_no"), 1)["value"]
        .cast("string").cast("long").alias("line_no"),
        F.col("value").cast("string").alias("value"))
    if echo:
        print_rows(consumed)
    return consumed


# ---------------------------------------------------------------- quarantines, manifests, exports

def _decoded_tables(spark: SparkSession, tables_dir: str, name: str, layout: str) -> DataFrame:
    decoded = DECODERS[layout](distinct_messages(_feed(spark, tables_dir, name)))
    path = run_folder(spark, f"decoded-{layout}")
    outcome = F.when(F.col("reason").isNull(), "pings").otherwise("quarantine")
    decoded.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.schema(decoded.schema).parquet(f"{path}/outcome=*")


def plain_ping_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the plain topic into a table of pings and a quarantine table; returns the rows of both."""
    return _decoded_tables(spark, tables_dir, "plain_feed", "plain")


def flagged_ping_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the flagged topic into a table of pings and a quarantine table; returns the rows of both."""
    return _decoded_tables(spark, tables_dir, "flagged_feed", "flagged")


def epoch_ping_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the epoch topic into a table of pings and a quarantine table; returns the rows of both."""
    return _decoded_tables(spark, tables_dir, "epoch_feed", "epoch")


def trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the stored trips that cannot be trip results."""
    return write_trip_quarantine(spark, f"{tables_dir.rstrip('/')}/stored_trips.parquet", run_folder(spark, "trip-audit"))


def log_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the manifest of log files ordered by earliest time."""
    return write_file_manifest(spark, f"{tables_dir.rstrip('/')}/log_lines.parquet", run_folder(spark, "log-manifest"))


def log_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged log lines as text in time order; returns them with their positions."""
    feed = logs.time_ordered_feed(read_table(spark, tables_dir, "log_lines"))
    path = run_folder(spark, "log-export")
    feed.write.parquet(f"{path}/positions")
    feed = spark.read.schema(feed.schema).parquet(f"{path}/positions")
    feed.orderBy("position").select("line").write.text(f"{path}/all_sorted_data")
    return feed


def write_decoded(spark: SparkSession, feed_path: str, layout: str, out_dir: str) -> DataFrame:
    """Decode a topic export: pings to ``<out>/pings``, rejects with reason to ``<out>/quarantine``."""
    decoded = DECODERS[layout](distinct_messages(read_feed(spark, feed_path)))
    decoded = decoded.persist()
    decoded.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out_dir}/pings")
    (decoded.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    decoded.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def write_trip_quarantine(spark: SparkSession, stored_trips_path: str, out_dir: str) -> DataFrame:
    """Write stored trip rows that cannot be trip results, with their problem, to a quarantine table."""
    bad = quality.trip_table_problems(spark.read.parquet(stored_trips_path))
    bad.write.mode("overwrite").parquet(f"{out_dir}/trip_quarantine")
    return spark.read.parquet(f"{out_dir}/trip_quarantine")


def write_file_manifest(spark: SparkSession, log_lines_path: str, out_dir: str) -> DataFrame:
    """Write the log ordering manifest (input files are not touched)."""
    logs.file_manifest(spark.read.parquet(log_lines_path)).write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def write_sorted_export(spark: SparkSession, log_lines_path: str, out_dir: str) -> str:
    """Write all usable log lines as one headerless text output in time order.

    The output is range-partitioned: reading its part files in name order
    gives the lines in position order.
    """
    feed = logs.time_ordered_feed(spark.read.parquet(log_lines_path))
    target = f"{out_dir}/all_sorted_data"
    feed.orderBy("position").select("line").write.mode("overwrite").text(target)
    return target
