"""Connected components of a link table: union-find in each task, then label rounds across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored
from roadpulse.session import ship_package


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over one task's links: each node with the smallest node it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(ends[:len(a)].tolist(), ends[len(a):].tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    roots = np.array([root(x) for x in range(len(nodes))], np.int64)
    return nodes, nodes[roots]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Thin out each batch of links to its spanning forest."""
    for batch in batches:
        nodes, roots = forest(batch["a"].to_numpy(), batch["b"].to_numpy())
        keep = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array(roots[keep])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Every node of the links (long columns a and b) with its component's smallest node.

    Returns (node, root). Each round points every node to its smallest neighbour, follows those
    pointers to their ends by doubling, and contracts the links; the number of rounds grows with
    the logarithm of the longest path. A node with very many neighbours costs one partial minimum
    per task. Self-links and nulls are ignored; a node with no other link is absent.
    """
    ship_package(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    links = stored(links.mapInArrow(_forests, "a long, b long").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        parents = _follow(stored(parents, "parents"))
        labels = stored(_relabel(labels, "root", parents), "labels")
        links = _relabel(_relabel(links, "a", parents), "b", parents).where("a != b").distinct()
        links = stored(links, "links")
    return labels


def _relabel(frame: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace a column's nodes by their parents."""
    known = parents.select(F.col("node").alias(column), F.col("parent").alias("_parent"))
    return frame.join(known, column, "left").select(
        *[F.coalesce("_parent", column).alias(c) if c == column else F.col(c) for c in frame.columns])


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node to the end of its chain of parents by pointer doubling."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        jumped = stored(parents.join(up, "parent").select("node", F.col("_next").alias("parent"),
                                                          (F.col("_next") != F.col("parent")).alias("moved")), "parents")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents
