"""Bounded batches in arrival order give the same rows as one batch, over files in any order."""

from pyspark.sql import functions as F

from roadpulse.sources import arrival
from roadpulse.sources.arrival import deal_batches, ordered_feed_stream
from roadpulse.streaming import jobs
from tests.helpers import close


def test_batches_are_bounded_ordered_and_whole(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/plain_feed.parquet")
    feed.repartition(5, F.xxhash64("value")).write.parquet(f"{scratch}/topic")
    messages = feed.dropDuplicates(["partition", "offset"]).count()
    limit = messages // 6 + 1
    seen = []

    def look(batch, number):
        seen.append(batch.agg(F.count("*"), F.min(F.struct("timestamp", "partition", "offset")), F.max(F.struct("timestamp", "partition", "offset"))).first())

    stream = ordered_feed_stream(spark, f"{scratch}/topic", f"{scratch}/source", limit)
    stream.writeStream.foreachBatch(look).option("checkpointLocation", f"{scratch}/look").trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 6 and max(n for n, _, _ in seen) <= limit and sum(n for n, _, _ in seen) == messages
    assert all(tuple(before[2]) < tuple(after[1]) for before, after in zip(seen, seen[1:]))
    assert deal_batches(spark, f"{scratch}/topic", f"{scratch}/source", limit) == 0


def test_a_larger_cluster_takes_more_messages_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(arrival, "FILE_MESSAGES", 100)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(200 * cores + 50).select(F.lit(b"x").alias("value"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    rows.write.parquet(f"{scratch}/topic")
    seen = []
    stream = ordered_feed_stream(spark, f"{scratch}/topic", f"{scratch}/source")
    (stream.writeStream.foreachBatch(lambda batch, number: seen.append(tuple(batch.agg(F.min("offset"), F.max("offset"), F.count("*")).first())))
     .option("checkpointLocation", f"{scratch}/look").trigger(availableNow=True).start().awaitTermination())
    size = 100 * cores
    assert seen == [(0, size - 1, size), (size, 2 * size - 1, size), (2 * size, 2 * size + 49, 50)]


def test_a_grown_export_resumes_and_equals_one_batch(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/plain_feed.parquet")
    middle = feed.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.4)).first()[0]
    results = []
    for name, legs, limit in (("one", [feed], 10_000_000), ("many", [feed.where(F.unix_micros("timestamp") <= middle), feed], 700)):
        run = jobs.StreamRun(f"{scratch}/{name}")
        for i, leg in enumerate(legs):
            leg.repartition(3).write.parquet(f"{scratch}/{name}-topic-{i}")
            jobs.speed_stream(ordered_feed_stream(spark, f"{scratch}/{name}-topic-{i}", run.output("source"), limit), run)
        results.append({(r.partition, r.offset): r.speed_mps for r in spark.read.parquet(run.output("speeds")).collect()})
    one, many = results
    assert one.keys() == many.keys() and len(one) > 100 and all(close(one[k], many[k]) for k in one)


def test_many_tasks_can_share_the_file_of_a_batch(spark, scratch):
    import glob

    import pyarrow.parquet as pq
    rows = spark.range(200000).select(F.encode(F.sha2(F.col("id").cast("string"), 256), "UTF-8").alias("value"), F.lit(0).alias("partition"),
                                      F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    rows.write.parquet(f"{scratch}/topic")
    assert deal_batches(spark, f"{scratch}/topic", f"{scratch}/source") == 1
    file, = glob.glob(f"{scratch}/source/batch=0/part-*")
    assert pq.ParquetFile(file).num_row_groups > 2


def test_numbering_messages_costs_no_more_with_many_batches(spark):
    """Also where several batches start at one time."""
    order = [(second // 7 * 1_000_000, second % 3, second) for second in range(2000)]
    order.sort()
    rows = spark.createDataFrame(order, "us long, partition int, offset long").select("partition", "offset", F.timestamp_micros("us").alias("timestamp"))
    plans = []
    for size in (900, 3):
        starts = order[size::size]
        dealt = arrival._with_batch(rows, starts, 5)
        assert {(r.partition, r.offset): r.batch for r in dealt.collect()} == {(p, o): 5 + i // size for i, (_, p, o) in enumerate(order)}
        plans.append(len(dealt._jdf.queryExecution().optimizedPlan().toString()))
    assert plans[1] < 1.5 * plans[0]
