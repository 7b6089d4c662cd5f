"""How the filters of a text corpus act on each other, in every order in which they could run.

Each document gets the set of filters that it fails. The first four look at one text; the fifth asks
whether an earlier document has the same text, which a left-semi join of the table with itself on hash,
exact text and smaller doc_id answers. The sets are then counted, at most 32 for each part of the
corpus, and all orders of the filters are worked out from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.pretokens import factorize_spans
from roadpulse.llm.tables import map_batches, stored
from roadpulse.llm.windows import blocks, words

#: A: few words. B: few distinct words. C: many capitals. D: symbols. E: the text of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")
IS_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _text_failures(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """One bit for each of the filters A to D that a text fails."""
    for block in blocks(batch["text"]):
        found = words(block)
        numbers, _ = factorize_spans(block.data, found.starts, found.ends)
        owner = np.repeat(np.arange(len(block)), found.counts)
        pairs = np.unique(owner * (len(numbers) + 1) + numbers) // (len(numbers) + 1)
        distinct = np.bincount(pairs, minlength=len(block))
        characters, capitals, symbols = (np.diff(np.concatenate([[0], np.cumsum(kind)])[block.offsets]) for kind in (
            (block.data & 0xC0) != 0x80, IS_CAPITAL[block.data], IS_SYMBOL[block.data]))
        failed = [found.counts < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * found.counts,
                  100 * capitals > MOST_CAPITALS_PERCENT * characters, symbols > 0]
        bits = sum(one.astype(np.int32) << i for i, one in enumerate(failed))
        ids, parts = (batch[name].slice(block.first, len(block)) for name in ("doc_id", "part"))
        yield pa.RecordBatch.from_arrays([ids, parts, pa.array(bits.astype(np.int32))], ["doc_id", "part", "failed"])


def repeated_texts(documents: DataFrame) -> DataFrame:
    """The doc_id of every document whose exact text a smaller doc_id has."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    # Only texts whose hash occurs again need to meet; stored, so that Spark knows how many those are.
    again = stored(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    rows = rows.join(again, "hash", "left_semi")
    first = rows.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    same = (rows["hash"] == first["hash"]) & (rows["text"] == first["text"]) & (first["first_id"] < rows["doc_id"])
    return rows.join(first, same, "left_semi").select("doc_id")


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by part and failed filters: part, letters, n, good and toxic."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    own, lone = (map_batches(rows.where(kind), _text_failures, "doc_id long, part string, failed int").withColumns({"good": F.lit(0), "toxic": F.lit(0)})
                 for kind in ("doc_id is not null", "doc_id is null"))
    no_part, none = F.lit(None).cast("string").alias("part"), F.lit(0)
    repeated = repeated_texts(rows).select("doc_id", no_part, F.lit(REPEATED).alias("failed"), none.alias("good"), none.alias("toxic"))
    marked = [F.coalesce((F.col(name) == 1).cast("int"), none).alias(alias) for name, alias in (("quality", "good"), ("toxic", "toxic"))]
    marks = labels.where("doc_id is not null").select(F.col("doc_id").cast("long"), no_part, none.alias("failed"), *marked)
    whole = (own.union(repeated).union(marks).groupBy("doc_id")
             .agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))
             .where("part is not null").drop("doc_id"))
    letters = F.concat_ws("", *[F.when(F.col("failed").bitwiseAND(1 << i) != 0, letter) for i, letter in enumerate(FILTERS)])
    counted = whole.union(lone.drop("doc_id")).groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return counted.select("part", letters.alias("letters"), "n", "good", "toxic")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Follow documents (doc_id, source, text) through the filters A to E in all 120 orders.

    One row for each part (a source; missing ones are the empty string), filter_order and step, with counts
    of documents: kept after the step, removed by it, redundant (failing its filter, but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed here, with quality or toxic 1
    in `labels`) and shapley (removed by this filter at any step, summed over all orders).

    Missing texts count as empty. Rows that repeat a doc_id are one document that fails what any of them
    fails, in the last of their parts. Rows without a doc_id are documents that repeat nothing.
    """
    counted = stored(failed_filters(documents, labels), "failed-filters")
    orders = ",".join("".join(order) for order in permutations(FILTERS))
    ordered = (counted.withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
               # The place of the filter that removes the documents: the first in the order that they fail.
               .withColumn("last", F.when(F.col("letters") == "", len(FILTERS) + 1).otherwise(
                   F.array_min(F.transform(F.split("letters", ""), lambda letter: F.position(letter, "filter_order")))))
               .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails, removed = F.contains("letters", letter), F.col("last") == F.col("step")

    def total(condition: Column, count: str | Column = "n") -> Column:
        return F.sum(F.when(condition, F.col(count) if isinstance(count, str) else count).otherwise(0)).cast("long")

    # Each of the failed filters comes first among them in an equal share of all orders.
    share = (F.col("n") * factorial(len(FILTERS)) / F.length("letters")).cast("long")
    return ordered.groupBy("part", "filter_order", "step").agg(
        total(F.col("last") > F.col("step")).alias("kept"), total(removed).alias("removed"), total(fails & (F.col("last") < F.col("step"))).alias("redundant"),
        total(F.col("letters") == letter).alias("unique_fails"), total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        total(fails, share).alias("shapley"))
