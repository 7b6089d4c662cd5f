"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

Every block of candidates has one list per dimension, sorted by that component. An anchor reads the
lists of its positive components from the top and those of its negative ones from the bottom, and
scores each row that it meets. No unmet row can score more than the components at the depth reached
add up to; as soon as that is less than the worst score still wanted, the block is done.

Anchors are taken in groups of bounded size, each of which meets all candidates in one pass. The
first pass finds an anchor's positives, the second the negatives within a window below each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_tasks, stored

BLOCK_ROWS = 1 << 15
GROUP_ANCHORS = 50_000  # anchors that are sent to all tasks at once
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class SortedLists:
    """Candidates of one block, in order of their ids, with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0).T.astype(np.int32)
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def reads(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows met at growing depth with their scores, and the most that an unmet row can score."""
        rows, depth = len(self.ids), 0
        step = max(16, rows // 64)
        unmet = np.ones(rows, bool)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        while unmet.any():
            deeper = min(rows, depth + step)
            if 0 < (len(up) + len(down)) * (deeper - depth) < 2 * np.count_nonzero(unmet):
                met = np.zeros(rows, bool)
                met[self.order[up, rows - deeper:rows - depth]] = True
                met[self.order[down, depth:deeper]] = True
                met &= unmet
            else:  # the lists have more entries there than rows are left, or the anchor is zero and has no lists
                met = unmet.copy()
            unmet &= ~met
            most = self.values[up, rows - deeper] @ anchor[up] + self.values[down, deeper - 1] @ anchor[down]
            found = np.flatnonzero(met)
            yield found, self.vectors[found] @ anchor, most if unmet.any() else -np.inf
            depth, step = deeper, 2 * step


class Best:
    """The highest scores with their ids, of equal ones the smallest ids."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """What a row must score to get in."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            if len(scores) > 50 * self.size:
                edge = np.partition(scores, -self.size)[-self.size]
                scores, ids = scores[scores >= edge], ids[scores >= edge]
            order = np.lexsort([ids, -scores])[:self.size]
            self.scores, self.ids = scores[order], ids[order]


def nearest_alike(lists: dict[int, SortedLists], anchor: tuple, best: list[Best]) -> None:
    """Add a block's rows of the anchor's label to its positives."""
    vec_id, label, vector = anchor[:3]
    if label in lists:
        for found, scores, most in lists[label].reads(vector):
            others = lists[label].ids[found] != vec_id
            best[0].add(scores[others], lists[label].ids[found][others])
            if most < best[0].least:
                break


def nearest_within(lists: dict[int, SortedLists], anchor: tuple, best: list[Best]) -> None:
    """Add a block's rows of other labels to the negatives of each of the anchor's windows."""
    block, (_, label, vector, windows) = lists[None], anchor
    for found, scores, most in block.reads(vector):
        other = (block.labels[found] != label) & (scores <= max(high for _, high in windows)) & (scores >= min(low for low, _ in windows))
        scores, ids = scores[other], block.ids[found][other]
        for (low, high), kept in zip(windows, best):
            inside = (scores >= low) & (scores <= high)
            kept.add(scores[inside], ids[inside])
        if all(most < max(low, kept.least) for (low, _), kept in zip(windows, best)):
            break


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers that floating point holds exactly; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), dimensions))
    matrix[np.repeat(np.arange(len(column)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return matrix


def _search(vectors: DataFrame, anchors: list[tuple], dimensions: int, by_label: bool, size: int,
            add: Callable[[dict[int, SortedLists], tuple, list[Best]], None]) -> DataFrame:
    """For each anchor and window the best rows of every task: anchor, window (places in the lists), score and id."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(size) for _ in (anchor[3] if len(anchor) > 3 else [0])] for anchor in shared.value]
        for ids, labels, matrix in _blocks(batches, dimensions):
            groups = np.unique(labels).tolist() if by_label else [None]
            lists = {label: SortedLists(*(x[labels == label] if by_label else x for x in (ids, labels, matrix))) for label in groups}
            for anchor, kept in zip(shared.value, best):
                add(lists, anchor, kept)
        rows = [(i, j, int(score), vec_id) for i, kept in enumerate(best) for j, one in enumerate(kept)
                for score, vec_id in zip(one.scores.tolist(), one.ids.tolist())]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [pa.int32(), pa.int32(), pa.int64(), pa.int64()])],
                                         ["anchor", "window", "score", "vec_id"])

    found = map_tasks(vectors, search, "anchor int, window int, score long, vec_id long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    held, rows = [], 0
    for batch in batches:
        held.append((batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], dimensions)))
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*held)))


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256, group_anchors: int = GROUP_ANCHORS) -> DataFrame:
    """Negatives of each row of embeddings (vec_id, label, embedding) that the condition `anchors` picks.

    A score is the inner product of two vectors whose components x became floor(scale * x). Higher scores
    come first, of equal ones the smaller vec_id. An anchor's positives are its first rows of the same label,
    and the negatives of a positive the first rows of other labels that score between `window` percent of it.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without a vec_id, label or vector take no part, nor do vectors with a missing or infinite component.
    A shorter vector counts as one that ends in zeros. Rows that repeat a vec_id are candidates of their own,
    but one anchor: the one with the smallest label and vector. An anchor is never its own positive.
    Inner products must stay below 2**53.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchors.alias("is_anchor"),
                             F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"))
    chosen = vectors.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*")
    count, (dimensions,) = chosen.count(), vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    groups, vectors = count // group_anchors + 1, vectors.drop("is_anchor")
    parts = []
    for group in range(groups):
        rows = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
        own = [(r.vec_id, r.label, np.array(r.vector + [0.0] * (dimensions - len(r.vector)))) for r in rows]
        parts.append(stored(_negatives(vectors, own, dimensions, positives, negatives, window), "negatives"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def _negatives(vectors: DataFrame, anchors: list[tuple], dimensions: int, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The result for one group of anchors."""
    spark = vectors.sparkSession
    alike = _search(vectors, anchors, dimensions, True, positives, nearest_alike)
    own: dict[int, list[tuple[int, int]]] = {}
    for row in alike.orderBy("anchor", "rank").collect():  # a few rows for each anchor of the group
        if row.score >= 0:  # below a negative score no window is left
            own.setdefault(row.anchor, []).append((row.vec_id, row.score))
    least, most = window
    wanted, pairs = [], []
    for i, found in own.items():
        pairs += [(len(wanted), j, anchors[i][0], positive_id, score) for j, (positive_id, score) in enumerate(found)]
        wanted.append((*anchors[i], [(-(-least * score // 100), most * score // 100) for _, score in found]))
    if not wanted:
        return spark.createDataFrame([], RESULT)
    near = _search(vectors, wanted, dimensions, False, negatives, nearest_within)
    pairs = spark.createDataFrame(pairs, "anchor int, window int, anchor_id long, positive_id long, positive_score long")
    return near.join(pairs, ["anchor", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                                        "positive_score", F.col("score").alias("negative_score"))
