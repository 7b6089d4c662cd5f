"""Removal of passages that an earlier document already has: Rabin-Karp windows counted in Spark.

Documents are dealt into batches by doc_id range, so every document of a lower batch comes before
every document of a higher one. Each batch sends its distinct window hashes, sorted and packed into
a few bytes each, to tasks that own a range of the hash space. An owner answers each batch with one
bit per hash: whether a lower batch has it too. A passage that a third of all documents share is one
hash per batch. Overlapping repeated windows then merge into maximal removal intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.windows import Words, blocks, whole_windows, window_hashes, words
from roadpulse.session import ship_package

WINDOW_WORDS = 13
BATCH_BYTES = 16 << 20
LAST = (1 << 63) - 1
RESULT = ("doc_id long, n_words long, n_removed long, "
          "removed array<struct<first_word:int, end_word:int>>, text string")


@dataclass
class Windows:
    """All windows of a batch: distinct hashes in order, and for each window its hash's place."""

    found: list[tuple]
    first: list[np.ndarray]
    distinct: np.ndarray
    place: np.ndarray
    repeated: np.ndarray


def _windows(table: pa.Table) -> Windows:
    """Hash the windows of a batch sorted by doc_id and mark those an earlier document here has."""
    ids = table["doc_id"].to_numpy()
    found, first, hashes, owners = [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(table["text"]):
        spans = words(block)
        starts, counts = whole_windows(spans, WINDOW_WORDS)
        hashes.append(window_hashes(spans.hashes, WINDOW_WORDS)[starts])
        owners.append(np.repeat(ids[block.first:block.first + len(block)], counts))
        first.append(starts)
        found.append((block, Words(spans.starts.astype(np.int32), spans.ends.astype(np.int32), None, spans.first)))
    distinct, earliest, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    owners = np.concatenate(owners)
    return Windows(found, first, distinct, place, owners > owners[earliest][place])


def _pack(values: np.ndarray) -> tuple[int, int, bytes]:
    """Sorted distinct values as the first one, a width, and gaps of that many bytes."""
    gaps = np.diff(values)
    width = 6 if not len(gaps) or gaps.max() < 1 << 48 else 8
    return int(values[:1].view(np.int64)[0]), width, gaps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(first: int, width: int, packed: bytes) -> np.ndarray:
    gaps = np.zeros((len(packed) // width, 8), np.uint8)
    gaps[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return np.cumsum(np.concatenate([np.array([first]).view(np.uint64), gaps.reshape(-1).view(np.uint64)]))


def _cuts(distinct: np.ndarray, slices: int) -> np.ndarray:
    """Where the sorted hashes pass from one slice of the hash space to the next."""
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    return np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]])


def _sent(slices: int):
    def send(table: pa.Table) -> pa.Table:
        """One row per slice of the hash space that this batch has hashes in."""
        distinct = _windows(table.sort_by("doc_id")).distinct
        cuts = _cuts(distinct, slices)
        rows = [(table["batch"][0].as_py(), i, *_pack(distinct[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["batch", "slice", "first", "width", "gaps"])
    return send


def _answered(table: pa.Table) -> pa.Table:
    """For each batch of one slice, a bit per hash: whether a lower batch sent the same hash."""
    rows = sorted(table.to_pylist(), key=lambda row: row["batch"])
    values = [_unpack(row["first"], row["width"], row["gaps"]) for row in rows]
    merged = np.concatenate(values)
    order = np.argsort(merged, kind="stable")
    merged = merged[order]
    seen = np.zeros(len(merged), bool)
    seen[order[1:]] = merged[1:] == merged[:-1]
    parts = np.split(seen, np.cumsum([len(v) for v in values])[:-1])
    kept = [(row["batch"], row["slice"], np.packbits(part).tobytes()) for row, part in zip(rows, parts) if part.any()]
    columns = list(zip(*kept)) or [[]] * 3
    return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int32(), pa.int32(), pa.binary()])], ["batch", "slice", "seen"])


def _cleaned(slices: int):
    def clean(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Cut the repeated windows out of a batch's texts."""
        texts = texts.sort_by("doc_id")
        windows = _windows(texts)
        cuts, seen = _cuts(windows.distinct, slices), np.zeros(len(windows.distinct), bool)
        for row in answers.to_pylist():
            a, b = cuts[row["slice"]:row["slice"] + 2]
            seen[a:b] = np.unpackbits(np.frombuffer(row["seen"], np.uint8), count=b - a)
        repeated = seen[windows.place] | windows.repeated
        parts, at = [], 0
        for (block, spans), first in zip(windows.found, windows.first):
            marked = first[repeated[at:at + len(first)]]
            at += len(first)
            parts.append(_cut(texts["doc_id"].slice(block.first, len(block)), block, spans, marked))
        return pa.concat_tables(parts) if parts else _cut_schema().empty_table()
    return clean


def _cut_schema() -> pa.Schema:
    interval = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])
    return pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                      ("removed", pa.list_(interval)), ("text", pa.string())])


def _cut(ids: pa.ChunkedArray, block, spans: Words, marked: np.ndarray) -> pa.Table:
    """Texts without the words that the marked windows cover, and those words' intervals."""
    total = len(spans.starts)
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, marked, 1)
    np.add.at(change, marked + WINDOW_WORDS, -1)
    removed = np.cumsum(change[:-1]) > 0
    owner = np.repeat(np.arange(len(block)), spans.counts)
    opens, closes = removed.copy(), removed.copy()
    opens[1:] &= ~(removed[:-1] & (owner[1:] == owner[:-1]))
    closes[:-1] &= ~(removed[1:] & (owner[1:] == owner[:-1]))
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    base = spans.first[owner[opens]] if len(opens) else opens
    intervals = pa.StructArray.from_arrays([pa.array((opens - base).astype(np.int32)), pa.array((closes - base).astype(np.int32))],
                                           ["first_word", "end_word"])
    removed_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, spans.first).astype(np.int32)), intervals)

    kept = np.flatnonzero(~removed)
    follows = np.zeros(len(kept), bool)
    follows[1:] = owner[kept[1:]] == owner[kept[:-1]]
    data = block.data.copy()
    data[spans.starts[kept[follows]] - 1] = 32  # the white space before a kept word becomes its one space
    step = np.zeros(len(data) + 1, np.int8)
    np.add.at(step, spans.starts[kept] - follows, 1)
    np.add.at(step, spans.ends[kept], -1)
    lengths = np.bincount(owner[kept], (spans.ends - spans.starts)[kept] + follows, len(block)).astype(np.int64)
    text = pa.Array.from_buffers(pa.string(), len(block), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.py_buffer(data[np.cumsum(step[:-1]) > 0])])
    gone = np.bincount(owner[removed], minlength=len(block))
    return pa.table([ids, pa.array(spans.counts.astype(np.int64)), pa.array(gone.astype(np.int64)), removed_lists, text], _cut_schema())


def _batched(documents: DataFrame, batch_bytes: int) -> tuple[DataFrame, int]:
    """Deal documents into doc_id ranges of about batch_bytes of text; a null doc_id comes last."""
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // batch_bytes + 1
    edges = []
    if count > 1:
        shares = [i / count for i in range(1, count)]
        edges = rows.agg(F.percentile_approx("doc_id", shares, max(10000, 20 * count))).first()[0]
    edges = sorted({float(edge) for edge in edges})
    if not edges:
        return rows.withColumn("batch", F.lit(0)), 1
    ranges = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="place", outputCol="range")
    dealt = ranges.transform(rows.withColumn("place", F.col("doc_id").cast("double")))
    return dealt.select("doc_id", "text", F.col("range").cast("int").alias("batch")), len(edges) + 1


def remove_repeated_passages(documents: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Remove every word of documents (doc_id, text) inside a 13-word window that also starts in a
    document with a smaller doc_id. Windows are judged on the input texts.

    Returns doc_id, n_words, n_removed, removed (word intervals, end exclusive) and text (the kept
    words joined by one space). Null texts count as empty; texts under 13 words stay whole. Rows
    with equal doc_ids don't remove each other's words. Rows without a doc_id come after all others.
    Two different windows are taken for equal with a probability of 2**-64.
    """
    ship_package(documents.sparkSession)
    dealt, slices = _batched(documents, batch_bytes)
    sent = dealt.groupBy("batch").applyInArrow(_sent(slices), "batch int, slice int, first long, width int, gaps binary")
    answers = sent.groupBy("slice").applyInArrow(_answered, "batch int, slice int, seen binary")
    cleaned = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(_cleaned(slices), RESULT)
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != LAST, F.col("doc_id")))
