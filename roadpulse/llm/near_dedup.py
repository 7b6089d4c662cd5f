"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, grouping.

1. Every text becomes the set of its distinct five-word shingles, a SuperMinHash signature and a
   fingerprint of the whole set. Texts with equal sets form one class, represented by its smallest
   doc_id, so a text that a third of the corpus repeats is compared once.
2. Signatures are cut into bands; classes whose band is equal meet in a bucket. At a similarity of
   0.75 two texts share at least one of 32 bands of 4 cells with a probability of 1 - 5e-6.
3. One member of each bucket is compared with all others: pairs whose signatures agree too little are
   dropped, the rest are confirmed on the full shingle sets, and the links are grouped by union-find.
   That settles most buckets, as their members then form one group.
4. Buckets that still hold several groups are cut into slices of bounded size. Tasks compare the full
   sets within each slice, then those outside a bucket's largest group with its other slices. A task
   returns at most one link for each text, so no table of pairs is ever made and no pair that shares a
   bucket stays uncompared, unless both texts are in one group already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import components
from roadpulse.llm.superminhash import CELLS, signatures
from roadpulse.llm.tables import map_batches, map_tasks, stored
from roadpulse.llm.windows import blocks, mix, shingle_sets, words

SHINGLE_WORDS = 5
BANDS = 32
HASH_BYTES = 5  # of a shingle's hash when two sets are compared
PERCENT = 75
SLICE_BYTES = 4 << 20  # of shingle hashes that a task compares at a time, on average
TEXT_BYTES = 1024  # what a text counts in a slice besides its hashes
#: Five standard deviations below the threshold: signatures this different never belong to a link.
LEAST_EQUAL_CELLS = int(CELLS * (PERCENT / 100 - 5 * (PERCENT / 100 * (1 - PERCENT / 100) / CELLS) ** 0.5))


def _binary(rows: np.ndarray) -> pa.Array:
    """Equal-length rows of numbers as an Arrow binary column."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint, band hashes and one byte per signature cell of each text."""
    for block in blocks(batch["text"]):
        elements, counts = shingle_sets(words(block, lower=True), SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(counts)), counts)
        prints = np.zeros((2, len(counts)), np.uint64)
        np.add.at(prints[0], owner, mix(elements))
        np.add.at(prints[1], owner, mix(elements ^ np.uint64(0x5851F42D4C957F2D)))
        cells = signatures(elements, counts)
        bands = np.zeros((len(counts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for column in np.split(cells.reshape(len(counts), BANDS, -1).astype(np.uint64), CELLS // BANDS, axis=2):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + column[:, :, 0])
        lists = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * BANDS,
                                         pa.array(bands.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].slice(block.first, len(block)), pa.array(counts.astype(np.int64)),
             pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), lists,
             _binary(cells.astype(np.uint8))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands", "cells"])


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of each text, cut to five bytes."""
    for block in blocks(batch["text"]):
        elements, counts = shingle_sets(words(block, lower=True), SHINGLE_WORDS)
        offsets = np.concatenate([[0], np.cumsum(counts) * HASH_BYTES]).astype(np.int32)
        upper = np.ascontiguousarray(elements.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
        column = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(upper)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)), column], ["doc_id", "elements"])


def _hashes(elements: pa.Scalar | pa.Array) -> np.ndarray:
    """The hashes of a set, or of an array of sets one after another, as numbers."""
    if isinstance(elements, pa.Scalar):
        cut = np.frombuffer(elements.as_buffer(), np.uint8)
    else:
        ends = np.frombuffer(elements.buffers()[1], np.int32)[elements.offset:elements.offset + len(elements) + 1]
        cut = np.frombuffer(elements.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    wide = np.zeros((len(cut) // HASH_BYTES, 8), np.uint8)
    wide[:, 8 - HASH_BYTES:] = cut.reshape(-1, HASH_BYTES)
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def _alike(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree in enough cells."""
    if batch.num_rows:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, CELLS) for c in ("cells_a", "cells_b"))
        batch = batch.filter(pa.array((a == b).sum(axis=1) >= LEAST_EQUAL_CELLS))
    yield batch.select(["a", "b"])


def _confirmed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    keep = []
    for a, b in zip(batch["elements_a"], batch["elements_b"]):
        a, b = _hashes(a), _hashes(b)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = np.count_nonzero(both[1:] == both[:-1])
        keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
    yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _slice_links(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Links between the groups of one slice: texts that ask are compared with those at home in it."""
    ids, group = texts["doc_id"].to_numpy(), texts["group_id"].to_numpy().copy()
    home = texts["home"].to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(texts["elements"]).to_numpy() // HASH_BYTES
    starts = np.cumsum(sizes) - sizes
    known, elements = np.unique(_hashes(texts["elements"]), return_inverse=True)
    marked, links = np.zeros(len(known), bool), []
    for i in np.flatnonzero(texts["asks"].to_numpy(zero_copy_only=False)).tolist():
        size = sizes[i]
        fits = (100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)) & home & (group != group[i])
        if not fits.any():
            continue
        own = elements[starts[i]:starts[i] + size]
        marked[own] = True
        shared = np.add.reduceat(marked[elements], starts, dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero(fits & (100 * shared >= PERCENT * (sizes + size - shared)))
        joined, first = np.unique(group[near], return_index=True)
        links += [(ids[i], ids[k]) for k in near[first]]
        group[np.isin(group, joined)] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each slice of a task, whose rows are sorted by bucket and slice."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, part = batch["bucket"].to_numpy(), batch["slice"].to_numpy()
        cuts = [0, *(np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1).tolist(), batch.num_rows]
        if waiting and (waiting[0]["bucket"][0], waiting[0]["slice"][0]) != (batch["bucket"][0], batch["slice"][0]):
            yield _slice_links(pa.concat_batches(waiting))
            waiting = []
        for first, end in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(first, end - first))
            if end < batch.num_rows:
                yield _slice_links(pa.concat_batches(waiting))
                waiting = []
    if waiting:
        yield _slice_links(pa.concat_batches(waiting))


def _with_both(pairs: DataFrame, details: DataFrame, column: str) -> DataFrame:
    """Add a column of both documents of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(details.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def near_duplicates(documents: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id linked directly or through others)
    and kept (whether the document is that one). Null texts and texts without words have no
    shingles and are linked with nothing. Rows without a doc_id come back ungrouped, with a null
    component_id, and kept; rows that repeat a doc_id share one result if their texts are similar, and
    links of only one of its texts are looked for otherwise. slice_bytes bounds what a task compares at
    a time and doesn't change the result.
    """
    described = stored(map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _describe,
                                   "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, cells binary"),
                       "signatures")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    heads = filled.join(classes.select("set_a", "set_b", F.col("class_id").alias("doc_id")),
                        ["set_a", "set_b", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    members = heads.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(crowded, "bucket"), "buckets")
    touched = stored(members.select("doc_id").distinct(), "candidates")
    cells = heads.join(touched, "doc_id", "left_semi").select("doc_id", "cells")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(touched, "doc_id", "left_semi")
    sets = stored(map_batches(texts, _sets, "doc_id long, elements binary").dropDuplicates(["doc_id"]), "shingles")
    groups = _grouped(members, touched, cells, sets, slice_bytes)
    linked = (classes.join(groups.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
              .select("set_a", "set_b", F.coalesce("group_id", "class_id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "set_a", "set_b").join(linked, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _grouped(members: DataFrame, touched: DataFrame, cells: DataFrame, sets: DataFrame, slice_bytes: int) -> DataFrame:
    """The group (doc_id, group_id) of every candidate after comparing the members of each bucket."""
    leading = members.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    others = members.join(leading, "bucket").where("doc_id != a")
    pairs = others.select("a", F.col("doc_id").alias("b")).distinct()
    alike = stored(map_batches(_with_both(pairs, cells, "cells"), _alike, "a long, b long"), "pairs")
    links = map_batches(_with_both(alike, sets, "elements"), _confirmed, "a long, b long")
    groups = _merged(touched.withColumn("group_id", F.col("doc_id")), stored(links, "links"))

    weight = F.sum(F.col("n_shingles") * HASH_BYTES + TEXT_BYTES)
    slices = others.groupBy("bucket").agg(F.ceil(weight / slice_bytes).alias("slices"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("slices"))
    others = others.select("bucket", "doc_id").join(slices, "bucket").withColumn("slice", own)
    unsettled = stored(_unsettled(others, groups), "slices")
    groups = _merged(groups, _compared(unsettled.select("*", F.col("outside").alias("asks"), F.lit(True).alias("home")), sets))

    unsettled = stored(_unsettled(unsettled.where("slices > 1").select(others.columns), groups), "slices")
    if unsettled.isEmpty():
        return groups
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    guests = unsettled.where("outside").withColumn("own", F.col("slice")).withColumn("slice", every).where("slice != own").drop("own")
    asked = guests.select("*", F.lit(True).alias("asks"), F.lit(False).alias("home")).unionByName(
        unsettled.select("*", F.lit(False).alias("asks"), F.lit(True).alias("home")))
    return _merged(groups, _compared(asked, sets))


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets with several groups, their group, and whether it isn't the bucket's largest."""
    placed = members.join(groups, "doc_id")
    sizes = placed.groupBy("bucket", "group_id").agg(F.count("*").alias("n"))
    several = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "group_id")).alias("largest"), F.count("*").alias("n_groups"))
               .where("n_groups > 1").select("bucket", F.col("largest.group_id").alias("largest")))
    return placed.join(several, "bucket").select(*members.columns, "group_id", (F.col("group_id") != F.col("largest")).alias("outside"))


def _compared(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links found by comparing the full sets within every slice."""
    rows = members.select("bucket", "slice", "doc_id", "group_id", "asks", "home").join(sets, "doc_id")
    sliced = rows.repartition("bucket", "slice").sortWithinPartitions("bucket", "slice")
    return stored(map_tasks(sliced, _sliced, "a long, b long"), "links")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after joining those with a link between their members."""
    if links.isEmpty():
        return groups
    names = [groups.select(F.col("doc_id").alias(c), F.col("group_id").alias(f"group_{c}")) for c in ("a", "b")]
    between = links.join(names[0], "a").join(names[1], "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    roots = components(between).withColumnRenamed("node", "group_id")
    return stored(groups.join(roots, "group_id", "left").select("doc_id", F.coalesce("root", "group_id").alias("group_id")), "groups")
