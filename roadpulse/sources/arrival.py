"""Exported topics as streams of bounded batches in arrival order.

The part files of an export hold messages in any order, and one file can be larger than a batch should be.
``deal_batches`` therefore copies the messages into a folder with one file for each stretch of arrival order. The
file stream takes files by their modification time, which is set to rise with arrival, so the stream's offsets are
positions in arrival order, however many files a trigger takes. It takes one for each core of the cluster: the steps
that every batch costs are then spread over more messages where more of them can be worked on at once. A live topic
needs none of this: Kafka keeps the order and ``maxOffsetsPerTrigger`` limits its batches.
"""

from __future__ import annotations

import time

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.sequence import global_position
from roadpulse.sources.feeds import ARRIVAL_ORDER, FEED_SCHEMA, read_feed, use_utc

FILE_MESSAGES = 250_000
# A task reads whole row groups: small ones let many tasks share the single file of a batch.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def _batches(spark: SparkSession, folder: str) -> tuple[object, dict[int, list]]:
    """The folder's file system, and the data files of each batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, list] = {}
    for status in files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/part-*")) or []:
        found.setdefault(int(status.getPath().getParent().getName().split("=")[1]), []).append(status)
    return files, found


def deal_batches(spark: SparkSession, path: str, folder: str, batch_messages: int = FILE_MESSAGES) -> int:
    """Copy the messages of an exported topic that ``folder`` doesn't hold yet into batches of one file; returns how many it added.

    New are messages with a higher offset than their topic partition has in the folder, so a later call goes on
    after an export has grown. Copies of a message (same partition and offset) are dealt once.
    """
    files, held = _batches(spark, folder)
    feed = read_feed(spark, path)
    if held:  # one row for each topic partition
        dealt = spark.read.schema(FEED_SCHEMA).parquet(folder).groupBy("partition").agg(F.max("offset").alias("dealt"))
        feed = feed.join(F.broadcast(dealt), "partition", "left").where(F.col("dealt").isNull() | (F.col("offset") > F.col("dealt")))
    # Only the columns of the order are sorted; of them, the driver gets the first message of each batch.
    places = global_position(feed.select(*ARRIVAL_ORDER).dropDuplicates(["partition", "offset"]), ARRIVAL_ORDER)
    starts = (places.where((F.col("position") - 1) % batch_messages == 0).orderBy("position")
              .select(F.unix_micros("timestamp"), "partition", "offset").collect())
    if not starts:
        return 0
    first = max(held, default=-1) + 1
    dealt = _with_batch(feed, [tuple(start) for start in starts[1:]], first)
    # One task writes each batch. Copies of a message are in the same batch, so the second step needs no shuffle.
    dealt = dealt.repartitionById(len(starts), F.col("batch")).dropDuplicates(["batch", "partition", "offset"])
    (dealt.select(*FEED_SCHEMA.fieldNames(), "batch").write.mode("append").option("parquet.block.size", str(ROW_GROUP_BYTES))
     .partitionBy("batch").parquet(folder))
    _set_times(*_batches(spark, folder), first)
    return len(starts)


def _with_batch(feed: DataFrame, starts: list[tuple[int, int, int]], first: int) -> DataFrame:
    """Add each message's ``batch``: ``first`` before the first of ``starts``, then one more from each of them on.

    A binary search finds the latest time at which a batch starts. Only messages of just that time are compared with
    the starts themselves, so a message costs about the same however many batches there are.
    """
    if not starts:
        return feed.withColumn("batch", F.lit(first))
    times = sorted({micros for micros, _, _ in starts})
    reached = [(0.0, None, first, [])]
    for place, time_us in enumerate(times, 1):
        reached.append((float(place), time_us, first + sum(s[0] < time_us for s in starts), [s[1:] for s in starts if s[0] == time_us]))
    reached = feed.sparkSession.createDataFrame(reached, "place double, start_us long, before int, begun array<struct<partition: int, offset: long>>")
    search = Bucketizer(splits=[float("-inf"), *map(float, times), float("inf")], inputCol="arrival_us", outputCol="place")
    arrival = F.coalesce(F.unix_micros("timestamp").cast("double"), F.lit(float("inf")))  # without a time: the last batch
    placed = search.transform(feed.withColumn("arrival_us", arrival))
    message = F.struct("partition", "offset")
    begun = F.when(F.unix_micros("timestamp") == F.col("start_us"), F.size(F.filter("begun", lambda start: start <= message))).otherwise(F.size("begun"))
    return placed.join(F.broadcast(reached), "place").select(*feed.columns, (F.col("before") + begun).alias("batch"))


def _set_times(files: object, batches: dict[int, list], first: int) -> None:
    """Let the modification times of the batches from ``first`` on rise with their numbers."""
    latest = max((status.getModificationTime() for batch, found in batches.items() if batch < first for status in found), default=0)
    start = max(latest, int(time.time() * 1000)) + 1
    for batch in sorted(b for b in batches if b >= first):
        for status in batches[batch]:
            files.setTimes(status.getPath(), start + batch - first, -1)
            if files.getFileStatus(status.getPath()).getModificationTime() != start + batch - first:
                raise OSError(f"{status.getPath()} doesn't keep the modification time it is given")


def stream_batches(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """The batches of a folder as a stream in arrival order, ``files_per_trigger`` of them at once."""
    use_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{folder}/batch=*")


def ordered_feed_stream(spark: SparkSession, path: str, folder: str, batch_messages: int | None = None) -> DataFrame:
    """Stream an exported topic in arrival order with at most ``batch_messages`` messages in each batch.

    By default that is ``FILE_MESSAGES`` for each core of the cluster.
    ``folder`` belongs to the stream: a job that resumes from its checkpoint names the same one.
    """
    deal_batches(spark, path, folder, batch_messages or FILE_MESSAGES)
    return stream_batches(spark, folder, 1 if batch_messages else spark.sparkContext.defaultParallelism)
