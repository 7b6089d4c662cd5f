"""Document quality: gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.boosted_trees import BoostedTrees, fit
from roadpulse.llm.tables import map_batches
from roadpulse.llm.windows import Block, blocks, shingle_sets, words

SAMPLE_LABELS = 20_000  # labelled documents that training uses at most
BYTE_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".!?", b",;:", b"#$%&*@<>{}[]|\\/=+_~^",
              bytes(range(128, 256)))


def statistics(block: Block) -> np.ndarray:
    """One row of statistics per text: size, word lengths, repetition and shares of kinds of bytes.

    All are 0 for an empty text.
    """
    found = words(block)
    size, count = np.diff(block.offsets), found.counts
    lengths = (found.ends - found.starts).astype(np.float64)
    owner = np.repeat(np.arange(len(block)), count)
    mean = np.bincount(owner, lengths, len(block)) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.bincount(owner, lengths ** 2, len(block)) / np.maximum(count, 1) - mean ** 2, 0))
    longest = np.zeros(len(block))
    np.maximum.at(longest, owner, lengths)
    columns = [np.log1p(size), np.log1p(count), mean, spread, np.log1p(longest)]
    columns += [shingle_sets(found, n)[1] / np.maximum(np.maximum(count - n + 1, count > 0), 1) for n in (1, 5)]
    filled = np.flatnonzero(size)
    for kind in BYTE_KINDS:
        share = np.zeros(len(block))
        if len(filled):
            share[filled] = np.add.reduceat(np.isin(np.arange(256), list(kind)).astype(np.int32)[block.data], block.offsets[filled]) / size[filled]
        columns.append(share)
    return np.column_stack(columns)


def train_quality(documents: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Train on documents (doc_id, text) with labels (doc_id, quality of 0 or 1).

    A fixed pseudo-random sample of the labels is used, which bounds what is broadcast and collected.
    """
    sample = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_LABELS))

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch["text"]):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(statistics(block).reshape(-1)), 7 + len(BYTE_KINDS)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["quality"].slice(block.first, len(block)), rows], ["quality", "row"])

    found = map_batches(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text"),
                        measure, "quality int, row array<double>").toPandas()
    return fit(np.array(found["row"].tolist()).reshape(len(found), 7 + len(BYTE_KINDS)), found["quality"].to_numpy(np.float64))


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Score every whole text of documents (doc_id, text): doc_id and score, higher for better.

    Null texts count as empty and get a score like any other; ids may be missing or repeat.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)),
                                              pa.array(shared.value.probabilities(statistics(block)))], ["doc_id", "score"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, score double")
