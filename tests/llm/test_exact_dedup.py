"""Exact duplicates against brute force, with colliding keys and split buckets."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadpulse.llm.exact_dedup import chained, exact_duplicates, grow_directory


def brute_force(rows):
    norm = [(i, re.sub("[\x20\x09-\x0d]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm)


def test_matches_brute_force_also_with_colliding_keys(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\x0bb", "a b ", " a b", "a b", "x" * 5000] + [f"text {i}" for i in range(30)]
    rows = [(i, rng.choice(texts)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as key", "'y' as bucket", "1 as prefix")
    for key in (F.xxhash64, lambda text: F.shiftleft(F.length(text).cast("long"), 60)):
        got = exact_duplicates(frame, bucket_bytes=600, key=key).collect()
        assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a"), (3, "a"), (None, "b"), (None, "b")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 2, True), (0, 2, True), (3, 2, False), (3, 2, True)]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert grow_directory(np.array([1, 1, 1, 1]), 4).tolist() == [0, 0, 0, 0]
    assert grow_directory(np.array([9, 1, 1, 1]), 4).tolist() == [0, 1, 2, 2]
    assert grow_directory(np.array([1, 1, 1, 1, 3, 3, 3, 3]), 6).tolist() == [0, 0, 0, 0, 4, 4, 6, 6]


def test_entries_of_equal_key_are_told_apart_by_their_texts():
    rows = [(7, b"a", 5, 1), (7, b"b", None, 1), (7, b"a", 3, 2), (8, b"a", 1, 1), (7, b"b", 9, 1)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("key", "text", "keep_id", "group_size"), row)) for row in part]) for part in (rows[:2], rows[2:])]
    got = [tuple(row.values()) for batch in chained(iter(batches)) for row in batch.to_pylist()]
    assert got == [(7, b"a", 3, 3, 0), (7, b"b", 9, 2, 1), (8, b"a", 1, 1, 0)]
    assert sum(batch.num_rows for batch in chained(iter(batches), 1)) == 2 + 3
