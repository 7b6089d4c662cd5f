"""Writers: decoded pings and quarantine, trip quarantine, manifest, ordered text export."""

import glob
import os

from roadpulse.plans import outputs


def test_decoded_and_quarantine_tables(spark, data_dir, scratch):
    rejects = outputs.write_decoded(spark, f"{data_dir}/odd/plain_feed.parquet", "plain", scratch)
    pings = spark.read.parquet(f"{scratch}/pings")
    assert rejects.columns == ["partition", "offset", "reason"] and rejects.count() > 0
    assert set(r[0] for r in rejects.select("reason").distinct().collect()) <= {
        "field_count", "timestamp", "coordinate"}
    total = spark.read.parquet(f"{data_dir}/odd/plain_feed.parquet").dropDuplicates(["partition", "offset"]).count()
    assert pings.count() + rejects.count() == total


def test_trip_quarantine(spark, scratch):
    rows = [("a", None, 1.0), ("b", float("nan"), 1.0), ("c", -1.0, 1.0), ("d", 1.0, float("inf")),
            ("e", 1.0, None), ("f", 1.0, -5.0), ("g", 0.0, float("nan"))]
    path = os.path.join(scratch, "stored_trips.parquet")
    spark.createDataFrame(rows, "taxi_id string, trip_distance double, average_speed double") \
        .write.parquet(path)
    bad = {r["taxi_id"]: r["problem"] for r in outputs.write_trip_quarantine(spark, path, scratch).collect()}
    assert bad == {"a": "null_distance", "b": "bad_distance", "c": "bad_distance",
                   "d": "non_finite_speed", "g": "non_finite_speed"}


def test_manifest_and_ordered_export(spark, data_dir, scratch):
    lines_path = f"{data_dir}/sf0.001/log_lines.parquet"
    before = os.path.getmtime(lines_path)
    manifest = outputs.write_file_manifest(spark, lines_path, scratch)
    assert manifest.count() > 0 and os.path.getmtime(lines_path) == before
    target = outputs.write_sorted_export(spark, lines_path, scratch)
    written = []
    for part in sorted(glob.glob(f"{target}/part-*")):
        with open(part) as handle:
            written.extend(handle.read().splitlines())
    from roadpulse.plans.batch import time_ordered_feed
    expected = [r["line"] for r in time_ordered_feed(spark, f"{data_dir}/sf0.001").orderBy("position").collect()]
    assert written == expected and len(written) > 100


def test_publishing_a_file_twice_echoes_each_line_once(spark, scratch):
    lines = [("30077.txt", n, f"30077,2026-03-02 00:00:0{n},1.0,2.0") for n in range(5)] + [("7.txt", 1, "7,x")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch}/log_lines.parquet")
    for _ in range(2):
        rows = outputs.publish_file_and_echo(spark, scratch, out_dir=f"{scratch}/out", echo=False).collect()
        assert sorted((r.line_no, r.value) for r in rows) == [(n, line) for _, n, line in lines[:5]]
    sent = outputs.replay_logs_to_topic(spark, scratch, out_dir=f"{scratch}/replay").collect()
    assert sorted((r.file_name, r.line_no, r.key.decode()) for r in sent) == sorted(
        (name, n, line.split(",")[0]) for name, n, line in lines)
