"""Message topics.

A topic arrives either as a table with the columns of Spark's Kafka source
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) or as a
live Kafka subscription. Arrival order is the broker timestamp, then partition,
then offset; a DataFrame has no order of its own, so jobs carry these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Columns that order a topic's messages by arrival.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def use_utc(spark: SparkSession) -> None:
    """Times in lines are UTC wall clock; parsing, days and hours follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """An exported topic: Parquet files with the Kafka source's columns."""
    use_utc(spark)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, *, file_glob: str | None = None,
                     files_per_trigger: int | None = None,
                     kafka_options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...) it reads
    the live topic from the earliest offset; otherwise it follows an exported topic,
    a folder of files (optionally only names matching ``file_glob``) or a single
    file, oldest first. The query's checkpoint records which messages were consumed.
    """
    use_utc(spark)
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load().select(*FEED_SCHEMA.fieldNames())
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    # A pattern that matches only the path itself: file streams take a single file only from a pattern.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
