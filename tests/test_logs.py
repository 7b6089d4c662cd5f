"""Log files: directory scan, per-file earliest time and manifest, ordered export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators import logs
from roadpulse.sources.logs import read_log_directory


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_manifest_from_directory(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up log files, including unreadable times, a wrong suffix and a hidden name.
    _write(folder, "2.txt", ["2,not-a-time,116.3,39.8", "2,2008-02-02 13:33:52,oops,39.8"])
    _write(folder, "1.txt", ["1,2008-02-02 15:46:08,116.5,39.9", "1,2008-02-02 15:36:08,116.5,39.9"])
    _write(folder, "10.txt", ["10,2008-02-02 15:36:08,116.4,39.9\r"])
    _write(folder, "3.txt", [])
    _write(folder, "4.txt", ["4,not-a-time,116.3,39.8"])
    _write(folder, "5.csv", ["5,2008-01-01 00:00:00,116.3,39.8"])
    _write(folder, "_6.txt", ["6,2008-01-01 00:00:00,116.3,39.8"])
    lines = read_log_directory(spark, folder)
    numbered = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    assert numbered[("1.txt", 2)] == "1,2008-02-02 15:36:08,116.5,39.9"
    assert ("_6.txt", 1) not in numbered
    manifest = [(r["file_name"], r["position"], r["new_name"])
                for r in logs.file_manifest(lines).orderBy("position").collect()]
    assert manifest == [("2.txt", 1, "20080202_133352-2.txt"), ("1.txt", 2, "20080202_153608-1.txt"),
                        ("10.txt", 3, "20080202_153608-10.txt")]


def test_selection_and_export_order(spark):
    # Made-up log lines across selected and ignored files.
    rows = [("a.txt", 1, "7,2026-03-02 10:00:05,1.0,2.0"), ("a.txt", 2, "7,2026-03-02 10:00:01,1.0,2.0\r"),
            ("b.txt", 1, "3,2026-03-02 10:00:01,1.0,2.0"), ("b.TXT", 1, "3,2026-03-02 09:00:00,1.0,2.0"),
            (".c.txt", 1, "3,2026-03-02 09:00:00,1.0,2.0"), ("a.txt", 3, ""),
            ("a.txt", 4, "7,2026-03-02 10:00:09,1.0"), ("a.txt", 0, "taxi_id,datetime,longitude,latitude")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    feed = {(r["file_name"], r["line_no"]): r["position"] for r in logs.time_ordered_feed(lines).collect()}
    assert feed == {("b.txt", 1): 1, ("a.txt", 2): 2, ("a.txt", 1): 3}
    scan = {(r["file_name"], r["line_no"]): r for r in logs.scan_trajectory_files(lines).collect()}
    assert set(scan) == {("a.txt", 0), ("a.txt", 1), ("a.txt", 2), ("a.txt", 4), ("b.txt", 1)}
    assert scan[("a.txt", 4)]["latitude"] is None and scan[("a.txt", 0)]["longitude"] is None
    audit = {r["file_name"]: r for r in logs.file_audit(lines).collect()}
    assert audit["a.txt"]["lines"] == 5 and audit["a.txt"]["usable"] == 2
    assert audit["a.txt"]["foreign"] == 2 and audit["b.TXT"]["selected"] is False
    assert audit["a.txt"]["first_ts"] == dt.datetime(2026, 3, 2, 10, 0, 1)


def test_global_position_is_dense_and_ordered(spark):
    from roadpulse.operators.sequence import global_position
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    ranked = global_position(df, ["k"]).collect()
    assert sorted((r["position"], r["k"]) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_line_numbers_survive_file_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    # Made-up file large enough to be read by several tasks once splits are small.
    lines = [f"77,2026-03-02 10:{i // 60 % 60:02d}:{i % 60:02d},{i}.5,1.0" for i in range(20000)]
    _write(folder, "77.txt", lines)
    _write(folder, "8.txt", ["8,2026-03-02 10:00:00,1.0,1.0"])
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "16384")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        read = read_log_directory(spark, folder)
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read.collect()}
    finally:
        spark.conf.set(key, previous)
    assert len(got) == 20001 and got[("8.txt", 1)].startswith("8,")
    assert all(got[("77.txt", i + 1)] == line for i, line in enumerate(lines))


def test_silences_cut_logs_into_trips(spark):
    from roadpulse.operators.logs import trip_messages
    times = {"a.txt": ["10:00:00", "10:30:00", "11:00:01", "11:00:02", "11:00:02", "12:00:00"], "b.txt": ["10:59:59", "13:00:00"]}
    lines = [(name, i, f"7,2026-03-02 {at},1.0,2.0" + "\r" * (i % 2)) for name, found in times.items() for i, at in enumerate(found)]
    lines += [("a.txt", 90, "7,no time,1,2"), ("a.txt", 91, "8,2026-03-02 10:00:00,1,2"), ("c.csv", 0, "7,2026-03-02 10:10:00,1,2")]
    got = {(r.file_name, r.line_no): r.value for r in trip_messages(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert {k: v.split(",")[-2:] for k, v in got.items()} == {
        ("a.txt", 0): ["true", "false"], ("a.txt", 1): ["false", "false"], ("b.txt", 0): ["false", "false"], ("a.txt", 2): ["false", "false"],
        ("a.txt", 3): ["false", "false"], ("a.txt", 4): ["false", "true"], ("a.txt", 5): ["false", "false"], ("b.txt", 1): ["false", "false"],
        ("a.txt", 91): ["false", "false"]}
    assert got["a.txt", 1] == "7,2026-03-02 10:30:00,1.0,2.0,false,false"


def test_trip_topic_is_ordered_and_alternates(spark, data_dir, scratch):
    from pyspark.sql import functions as F
    from roadpulse.operators.decode import decode_flagged
    from roadpulse.plans.outputs import logs_to_trip_topic
    count = logs_to_trip_topic(spark, f"{data_dir}/sf0.001", scratch).count()
    topic = spark.read.parquet(f"{scratch}/topic")
    rows = decode_flagged(topic, keep=("timestamp", "file_name", "line_no")).orderBy("partition", "offset").collect()
    assert len(rows) == count > 100 and all(r.reason is None for r in rows)
    assert topic.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()
    tracks = {}
    for row in rows:
        tracks.setdefault(row.taxi_id, []).append(row)
    for track in tracks.values():
        assert [(r.ts, r.file_name, r.line_no) for r in track] == sorted((r.ts, r.file_name, r.line_no) for r in track)
        flags = [r.is_starting for r in track if r.is_starting or r.is_ending]
        assert flags == [True, False] * (len(flags) // 2)
