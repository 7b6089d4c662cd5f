"""Exact duplicates through an extendible-hash index kept as files in the shared folder.

A text's key is a 64-bit hash. The directory starts with one bucket and doubles whenever a bucket
that holds too many bytes needs one more hash bit; the bucket then splits in two. Each task first
reduces the copies it reads to one entry per text, so only distinct texts fill buckets. Each bucket is
one range of keys with one owner task, which chains the entries of a key and tells their texts apart
by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_tasks, stored

BUCKET_BYTES = 64 << 20
TASK_BYTES = 32 << 20  # texts that a task holds before it passes its entries on
BATCH_BYTES = 8 << 20
ENTRY = "key long, text binary, keep_id long, group_size long"
#: A lone space needs no replacement, so only other runs of white space are looked for.
OTHER_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Null as empty, and each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), OTHER_SPACE, " ")


def grow_directory(cell_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each of 2**n hash prefixes, from the bytes of distinct texts under each.

    The directory doubles when an overfull bucket already uses all of its bits. A bucket is named
    by its first prefix.
    """
    most = int(np.log2(len(cell_bytes)))
    directory, depth_of, depth = [0], {0: 0}, 0
    full = [0]
    while full:
        bucket = full.pop()
        local = depth_of[bucket]
        span = len(cell_bytes) >> local
        if local == most or cell_bytes[bucket:bucket + span].sum() <= capacity:
            continue
        if local == depth:
            directory, depth = [b for b in directory for _ in range(2)], depth + 1
        upper = bucket + span // 2
        depth_of[bucket] = depth_of[upper] = local + 1
        cells = len(cell_bytes) >> depth
        directory[upper // cells:(bucket + span) // cells] = [upper] * (span // 2 // cells)
        full += [bucket, upper]
    return np.repeat(directory, len(cell_bytes) >> depth)


class Chains:
    """Entries by key; different texts of equal key follow each other in one chain."""

    def __init__(self) -> None:
        self.chains: dict[int, list[list]] = {}
        self.bytes = 0

    def add(self, key: int, text: bytes, keep_id: int | None, group_size: int) -> None:
        """Count copies of a text in its entry, or append an entry to the key's chain."""
        chain = self.chains.setdefault(key, [])
        for entry in chain:
            if entry[0] == text:
                entry[1] = keep_id if entry[1] is None else entry[1] if keep_id is None else min(entry[1], keep_id)
                entry[2] += group_size
                return
        chain.append([text, keep_id, group_size])
        self.bytes += len(text)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """All entries with their place in the chain."""
        rows, size = [], 0
        for key, chain in self.chains.items():
            for place, entry in enumerate(chain):
                rows.append((key, *entry, place))
                size += len(entry[0]) + 64
                if size > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = {"key": pa.int64(), "text": pa.binary(), "keep_id": pa.int64(), "group_size": pa.int64(), "chain": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types.values())], list(types))


def chained(batches: Iterator[pa.RecordBatch], most_bytes: float = float("inf")) -> Iterator[pa.RecordBatch]:
    """Merge the entries of a task; beyond most_bytes of texts it passes on what it has and starts anew."""
    held = Chains()
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("key", "text", "keep_id", "group_size"))):
            held.add(*row)
        if held.bytes > most_bytes:
            yield from held.batches()
            held = Chains()
    yield from held.batches()


def build_index(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of texts (doc_id, text, key) and return its entries.

    One entry per distinct text: key, text, keep_id (smallest doc_id), group_size and chain (its place
    among different texts of equal key).
    """
    sizes = texts.groupBy("key").agg(F.max(F.octet_length("text")).alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = max(1, (16 * total // bucket_bytes).bit_length())
    prefix = F.shiftrightunsigned("key", 64 - bits).cast("int")
    cells = np.zeros(1 << bits, np.int64)
    for row in sizes.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes")).toLocalIterator():
        cells[row.prefix] = row.bytes
    buckets = grow_directory(cells, bucket_bytes)
    directory = texts.sparkSession.createDataFrame([(i, int(b)) for i, b in enumerate(buckets)], "prefix int, bucket int")
    rows = texts.select("key", F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    entries = map_tasks(rows, lambda batches: chained(batches, TASK_BYTES), f"{ENTRY}, chain int").drop("chain")
    owned = entries.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix").repartition(len(set(buckets)), "bucket")
    index = map_tasks(owned.select("key", "text", "keep_id", "group_size"), chained, f"{ENTRY}, chain int")
    return stored(index.withColumn("text", F.col("text").cast("string")), "text-index")


def exact_duplicates(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES,
                     key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Find documents (doc_id, text) whose texts are equal but for the amount and kind of white space.

    Returns every row's doc_id with keep_id (the smallest doc_id of its group), group_size, kept
    (whether the row has that doc_id) and text_sha256 of the normalised text. Null texts equal empty
    ones. Rows without a doc_id are kept only if their whole group has none.
    """
    text = normalised(F.col("text"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("key", key("text"))
    index = build_index(texts, bucket_bytes)
    copied = index.where("group_size > 1").select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return (texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
            .join(copied.withColumn("copied", F.lit(True)), ["key", "text_sha256"], "left")
            .select("doc_id", F.when(F.col("copied"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
