"""Benchmark questions inside documents, also with other numbers, names and units.

Every word becomes lower case without outer punctuation; numbers, names (capitalised words inside a
sentence) and units become typed placeholders. Documents and benchmark are cut into windows of eight
such words, joined by their hash. Matches that line up with a question must fill its placeholders
consistently: the same number or name in the question has one counterpart in the document.

Capitals only hint at names: a copy may be all in capitals or all in lower case. So each window is also
taken with its names as plain words, and with all its words plain. Other names than the question's are
not told from words where everything is in capitals or nothing is. A question's first word is taken both
as a word and as a name, since a document may have it after a comma or bracket. Questions under eight words
are looked for word by word as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_batches, stored
from roadpulse.llm.windows import Block, blocks, lower_case, span_hashes, whole_windows, window_hashes, words

WINDOW_WORDS = 8
LEAST_LITERALS = 4  # words of a window that are no placeholders
LEAST_WINDOWS = 6  # aligned windows (13 words) that make a match, or all of a shorter question
BROADCAST_WINDOWS = 1_000_000  # benchmark windows looked up in one pass over the documents
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent degree degrees").split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (0xA5A5A5A5A5A5A5A1, 0xA5A5A5A5A5A5A5A2, 0xA5A5A5A5A5A5A5A3))
BYTES = np.arange(256)
DIGITS, CAPITALS = (BYTES >= 48) & (BYTES < 58), (BYTES >= 65) & (BYTES < 91)
INNER = DIGITS | CAPITALS | (BYTES >= 97) & (BYTES < 123) | (BYTES >= 128)
SENTENCE_ENDS = np.isin(BYTES, list(b".!?:"))


@dataclass
class Windows:
    """Windows of a block: hash, first word, text, fillers of the placeholders (else 0), whether it is a template with names, and its words."""

    hashes: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    fillers: np.ndarray
    template: np.ndarray
    size: np.ndarray

    def where(self, keep: np.ndarray) -> Windows:
        return Windows(*(getattr(self, field.name)[keep] for field in fields(self)))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return words(Block(0, data, np.array([0, len(data)]))).hashes


def templates(block: Block, shorter: Iterable[int], questions: bool) -> Iterator[Windows]:
    """Windows of a block's words: with all placeholders, with names as plain words, and all plain.

    A window that reads the same in an earlier form is not repeated. Plain windows of the shorter sizes
    follow, for questions only those that are a whole text.
    """
    found, data, size = words(block), block.data, len(block.data)
    if not len(found.starts):
        return
    place = np.arange(size)
    inner = INNER[data]
    following = np.minimum.accumulate(np.where(inner, place, size)[::-1])[::-1]
    previous = np.maximum.accumulate(np.where(inner, place, -1))
    starts, ends = np.minimum(following[found.starts], found.ends), previous[found.ends - 1] + 1
    bare = starts < ends
    starts, ends = np.where(bare, starts, found.starts), np.where(bare, ends, found.ends)
    lower = span_hashes(lower_case(data), starts, ends)
    opening = np.ones(len(starts), bool)
    opening[1:] = SENTENCE_ENDS[data[found.ends[:-1] - 1]]
    opening[found.first[:-1][found.counts > 0]] = True
    digits = np.concatenate([[0], np.cumsum(DIGITS[data])])
    number = digits[ends] > digits[starts]
    name = ~number & CAPITALS[data[starts]] & ~opening
    unit = ~number & np.isin(lower, _unit_hashes())
    nothing = np.zeros(len(starts), bool)
    first, counts = whole_windows(found, WINDOW_WORDS)
    owner = np.repeat(np.arange(len(block)), counts)

    def marked(kind: np.ndarray, first: np.ndarray = first, size: int = WINDOW_WORDS) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind)])
        return sums[first + size] - sums[first]

    def form(number: np.ndarray, name: np.ndarray, unit: np.ndarray, keep: np.ndarray) -> Windows:
        at, filled = first[keep], number | name | unit
        hashes = window_hashes(np.select([number, name, unit], [NUMBER, NAME, UNIT], lower), WINDOW_WORDS)[at]
        fillers = np.where(filled, lower, 0).astype(np.uint64)[at[:, None] + np.arange(WINDOW_WORDS)]
        return Windows(hashes, at, owner[keep], fillers, np.full(len(at), name is not nothing), np.full(len(at), WINDOW_WORDS))

    usable = WINDOW_WORDS - marked(number | name | unit) >= LEAST_LITERALS
    nameless = WINDOW_WORDS - marked(number | unit) >= LEAST_LITERALS
    names = marked(name) > 0
    yield form(number, name, unit & ~name, usable)
    yield form(number, nothing, unit, nameless & names)
    yield form(nothing, nothing, nothing, (marked(number | name | unit) > 0) & (marked(number) < WINDOW_WORDS))
    if questions:
        begins = nothing.copy()
        begins[found.first[:-1][found.counts > 0]] = True
        begins &= ~number & CAPITALS[data[starts]]
        yield form(number, name | begins, unit & ~name & ~begins, (marked(begins) > 0) & (WINDOW_WORDS - marked(number | name | unit | begins) >= LEAST_LITERALS))
    for size in shorter:
        at, counts = whole_windows(found, size)
        owner_of = np.repeat(np.arange(len(block)), counts)
        keep = (marked(number, at, size) < size) & ((found.counts[owner_of] == size) | (not questions))
        at = at[keep]
        yield Windows(window_hashes(lower, size)[at] ^ np.uint64(size), at, owner_of[keep], np.zeros((len(at), WINDOW_WORDS), np.uint64),
                      np.zeros(len(at), bool), np.full(len(at), size))


def _windows(key: str, shorter: Iterable[int], wanted=None):
    """Rows (key, place, hash, fillers, template, size) of all windows of questions, or of those in documents whose hash is wanted."""
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch["text"]):
            for found in templates(block, shorter, wanted is None):
                if wanted is not None:
                    at = np.minimum(np.searchsorted(wanted.value, found.hashes), len(wanted.value) - 1)
                    found = found.where(wanted.value[at] == found.hashes)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found.first) + 1, dtype=np.int32) * WINDOW_WORDS),
                                                 pa.array(found.fillers.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch[key].slice(block.first, len(block)).take(pa.array(found.owner)), pa.array(found.first.astype(np.int64)),
                     pa.array(found.hashes.view(np.int64)), lists, pa.array(found.template), pa.array(found.size.astype(np.int32))],
                    [key, "place", "hash", "fillers", "template", "size"])
    return cut


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents (doc_id, text) that hold a question of the benchmark (item_id, text).

    Returns one row per document and question: doc_id, item_id and windows (how many line up). Null
    texts and questions made of numbers alone match nothing. Rows without an id are left out.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    known = stored(map_batches(items, _windows("item_id", range(1, WINDOW_WORDS)), "item_id long, place long, hash long, fillers array<long>, template boolean, size int"), "benchmark")
    shorter = [row.size for row in known.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]
    passes = known.count() // BROADCAST_WINDOWS + 1
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = None
    for turn in range(passes):
        rows = known.where(F.pmod("hash", F.lit(passes)) == turn).select("hash").distinct().toPandas()
        wanted = np.sort(rows["hash"].to_numpy(np.int64).view(np.uint64)) if len(rows) else np.zeros(1, np.uint64)
        found = map_batches(texts, _windows("doc_id", shorter, spark.sparkContext.broadcast(wanted)), "doc_id long, place long, hash long, fillers array<long>, template boolean, size int")
        hits = found if hits is None else hits.union(found)
    templated = known.where("template").select("item_id", "place").distinct().withColumn("templated", F.lit(True))
    places = stored(known.drop("template").join(templated, ["item_id", "place"], "left"), "benchmark-places")
    pairs = hits.drop("template", "size").join(places.select("hash", "item_id", F.col("place").alias("item_place"), F.col("fillers").alias("item_fillers"), "templated"), "hash")
    filled = F.filter(F.arrays_zip("item_fillers", "fillers"), lambda pair: pair["item_fillers"] != 0)
    lined = (pairs.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
             .agg(F.size(F.collect_set("item_place")).alias("windows"), F.size(F.collect_set(F.when(F.col("templated"), F.col("item_place")))).alias("templates"),
                  F.array_distinct(F.flatten(F.collect_set(filled))).alias("slots")))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item_fillers")))
    sizes = places.groupBy("item_id").agg(F.size(F.collect_set("place")).alias("all_windows"),
                                          F.size(F.collect_set(F.when(F.col("templated"), F.col("place")))).alias("all_templates"))
    whole = (F.col("windows") == F.col("all_windows")) | (F.col("all_templates") > 0) & (F.col("templates") == F.col("all_templates"))
    return (lined.where(consistent).join(sizes, "item_id").where((F.col("windows") >= LEAST_WINDOWS) | whole)
            .groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows")))
