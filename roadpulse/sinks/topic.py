"""Publishing messages to a topic and reading them back.

With Kafka options the rows go through Spark's Kafka sink (``key``, ``value``,
``headers``); the broker assigns offsets. Without them the topic is a folder of
Parquet files with the Kafka source's columns, offsets numbered per partition
in publishing order, so the same consumers read either.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.sequence import with_running

HEADERS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                         T.StructField("value", T.BinaryType())]))


def key_partition(key, partitions: int):
    """Partition of a message key: a stable hash modulo the partition count (null keys to 0)."""
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


def publish(messages: DataFrame, topic: str, order: Sequence[str], *, path: str | None = None,
            partitions: int = 8, kafka_options: dict[str, str] | None = None, bucket: Column | None = None) -> DataFrame:
    """Publish ``messages`` (``key``, ``value``, optional ``headers``) keeping ``order`` per partition.

    Rows are hash-partitioned by key and sorted by ``order`` inside each
    partition, so one key's messages reach one topic partition in order.
    Offline, offsets go on from those the folder already has, and a message whose
    ``order`` values were published before isn't published again, so a job can be
    repeated. ``bucket`` cuts a partition's messages into groups for numbering: it must not fall along ``order``,
    and by default is its first column. Returns the published rows with ``partition`` (and ``offset`` offline).
    """
    routed = messages.withColumn("partition", key_partition(F.col("key"), partitions))
    if kafka_options:
        out = (routed.repartition(partitions, "partition").sortWithinPartitions("partition", *order)
               .select("key", "value", *(["headers"] if "headers" in routed.columns else []))
               .write.format("kafka").option("topic", topic))
        for k, v in kafka_options.items():
            out = out.option(k, v)
        out.save()
        return routed
    earlier = _published(messages.sparkSession, path)
    if earlier is not None:
        sent = earlier.filter(F.col("topic") == topic).select(*[F.col(c).alias(f"__sent_{c}") for c in order])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__sent_{c}")) for c in order])
        routed = routed.join(sent, same, "left_anti")
    bucket = F.struct(*[F.col(c) for c in order[:1]]) if bucket is None else bucket
    numbered = with_running(routed.withColumn("__bucket", bucket), ["partition"], order, "__bucket",
                            {"__n": ("count", F.lit(1))})
    if earlier is None:
        numbered = numbered.withColumn("__next", F.lit(0))
    else:  # one row per topic partition
        ends = earlier.groupBy("partition").agg((F.max("offset") + 1).alias("__next"))
        numbered = numbered.join(F.broadcast(ends), "partition", "left")
    offset = F.col("__n") - 1 + F.coalesce("__next", F.lit(0))
    published = (numbered.withColumn("offset", offset).drop("__n", "__bucket", "__next")
                 .withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp()))
    published.write.mode("append").parquet(path)
    return published


def _published(spark: SparkSession, path: str) -> DataFrame | None:
    """The messages an offline topic already holds; None if its folder doesn't exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def consume(spark: SparkSession, path: str) -> DataFrame:
    """Every message of an offline topic from the earliest offset."""
    return spark.read.parquet(path)
