"""Keyed tables, the document index and offline topics."""

import json
import os

from pyspark.sql import functions as F

from roadpulse.sinks.keyed_table import DELETE, KeyedTable
from roadpulse.sinks.search_index import bulk_lines
from roadpulse.sinks.topic import consume, publish

SCHEMA = "k string, v long"


def _table(spark, scratch, buckets=8):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    return KeyedTable(spark, os.path.join(scratch, "t"), ["k"], schema, buckets=buckets)


def _content(table):
    return sorted((r["k"], r["v"]) for r in table.read().collect())


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    table = _table(spark, scratch)
    table.create_if_absent(spark.createDataFrame([(f"k{i}", i) for i in range(200)], SCHEMA))
    table.merge(spark.createDataFrame([("k1", 100), ("new", 7)], SCHEMA), batch_id=0)
    content = dict(_content(table))
    assert content["k1"] == 100 and content["new"] == 7 and content["k2"] == 2 and len(content) == 201
    written = [n for n in os.listdir(os.path.join(scratch, "t", f"v={1:012d}")) if n.startswith("bucket=")]
    assert 1 <= len(written) <= 2
    with open(os.path.join(scratch, "t", "_manifest", "1.json")) as handle:
        assert len(json.load(handle)["buckets"]) == 8


def test_merge_writes_its_own_rows_until_they_outgrow_the_stored_ones(spark, scratch):
    table = _table(spark, scratch, buckets=1)
    table.create_if_absent(spark.range(20000).select(F.concat(F.lit("k"), "id").alias("k"), F.col("id").alias("v")))
    written = []
    for batch in range(4):  # the third merge finds more rows added than the table began with
        first = batch * 15000
        table.merge(spark.range(first, first + (15000 if batch < 2 else 1)).select(F.concat(F.lit("k"), "id").alias("k"), (-F.col("id")).alias("v")), batch)
        written.append(spark.read.parquet(f"{scratch}/t/v={batch + 1:012d}").count())
    assert written == [15000, 15000, 30001, 1]
    assert dict(_content(table)) == {f"k{i}": -i for i in [*range(30001), 45000]}


def test_replayed_batch_and_deletes(spark, scratch):
    table = _table(spark, scratch)
    table.create_if_absent(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    batch = spark.createDataFrame([("a", 10, False), ("b", 0, True)], f"{SCHEMA}, {DELETE} boolean")
    table.merge(batch, batch_id=0)
    assert _content(table) == [("a", 10)]
    table.merge(batch, batch_id=0)          # the same batch again
    assert _content(table) == [("a", 10)]
    table.merge(spark.createDataFrame([("c", 3)], SCHEMA), batch_id=1)
    table.merge(spark.createDataFrame([("c", 3)], SCHEMA), batch_id=1)
    assert _content(table) == [("a", 10), ("c", 3)]
    assert sorted((r["k"], r["v"]) for r in table.read(below=2).collect()) == [("a", 10)]


def test_additive_merge_is_replay_safe(spark, scratch):
    table = _table(spark, scratch)
    table.create_if_absent()

    def add(stored, incoming):
        return stored.unionByName(incoming).groupBy("k").agg(F.sum("v").alias("v"))

    for batch_id in (0, 1, 1, 2):           # batch 1 delivered twice
        table.merge(spark.createDataFrame([("x", 5)], SCHEMA), batch_id, merge=add)
    assert _content(table) == [("x", 15)]


def test_bulk_lines_pair_actions_with_documents(spark):
    docs = spark.createDataFrame([("7", '{"taxiId":"7","tripDistance":1.00,"averageSpeed":null}')],
                                 "doc_id string, document string")
    lines = [r[0] for r in bulk_lines(docs, "average_speed_distance").collect()]
    assert lines == ['{"index":{"_index":"average_speed_distance","_id":"7"}}',
                     '{"taxiId":"7","tripDistance":1.00,"averageSpeed":null}']


def test_topic_keeps_key_order_within_a_partition(spark, scratch):
    rows = [(f"{k}".encode(), f"{k},{i}".encode(), "f.txt", i) for i in range(50) for k in (1, 2, 3)]
    messages = spark.createDataFrame(rows, "key binary, value binary, file_name string, line_no long")
    path = os.path.join(scratch, "topic")
    publish(messages, "taxi_trajectory", ["file_name", "line_no"], path=path, partitions=4)
    read = consume(spark, path).toPandas()
    for key, group in read.groupby(read["key"].map(bytes)):
        assert group["partition"].nunique() == 1
        ordered = group.sort_values("offset")
        assert list(ordered["line_no"]) == sorted(ordered["line_no"])
        assert list(ordered["offset"]) == sorted(set(ordered["offset"]))


def test_jdbc_statements():
    from roadpulse.sinks.jdbc import create_table_sql, merge_sql
    cols = [("taxi_id", "string"), ("timestamp", "timestamp"), ("longitude", "double"), ("is_ending", "boolean")]
    assert create_table_sql("taxi_data", cols, ["taxi_id", "timestamp"]) == (
        "CREATE TABLE IF NOT EXISTS taxi_data (taxi_id VARCHAR(255), timestamp TIMESTAMP, "
        "longitude DOUBLE PRECISION, is_ending BOOLEAN, PRIMARY KEY (taxi_id, timestamp))")
    assert merge_sql("taxi_data", "taxi_data_staging", [c for c, _ in cols], ["taxi_id", "timestamp"]) == (
        "INSERT INTO taxi_data (taxi_id, timestamp, longitude, is_ending) SELECT taxi_id, timestamp, "
        "longitude, is_ending FROM taxi_data_staging ON CONFLICT (taxi_id, timestamp) DO UPDATE SET "
        "longitude = EXCLUDED.longitude, is_ending = EXCLUDED.is_ending")


def test_staging_column_types_pass_sparks_parser():
    from pyspark.sql.types import StructType
    from roadpulse.sinks.jdbc import text_column_types
    types = text_column_types([("taxi_id", "string"), ("timestamp", "timestamp"), ("longitude", "double")])
    assert StructType.fromDDL(types).fieldNames() == ["taxi_id"]


def test_topic_continues_offsets_and_repeats_nothing(spark, scratch):
    def send(numbers):
        rows = [(f"taxi{n % 3}".encode(), str(n).encode(), "a.txt" if n else None, n) for n in numbers]
        publish(spark.createDataFrame(rows, "key binary, value binary, file_name string, line_no long"), "t",
                ["file_name", "line_no"], path=f"{scratch}/topic", partitions=2)
        return consume(spark, f"{scratch}/topic").collect()

    first = send(range(6))
    assert sorted(int(r.value) for r in send(range(6))) == list(range(6))
    rows = send(range(4, 12))
    assert sorted(int(r.value) for r in rows) == list(range(12))
    for partition in {r.partition for r in rows}:
        assert sorted(r.offset for r in rows if r.partition == partition) == list(range(sum(r.partition == partition for r in rows)))
    assert {(r.partition, r.offset, r.value) for r in first} <= {(r.partition, r.offset, r.value) for r in rows}
