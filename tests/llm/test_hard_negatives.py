"""Hard negatives against brute force over small invented vectors."""

import random
from math import floor, inf, isfinite, nan

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import hard_negatives
from roadpulse.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, every, positives=5, negatives=3):
    usable = [(i, label, [floor(256 * x) for x in vector]) for i, label, vector in rows
              if None not in (i, label, vector) and all(x is not None and isfinite(x) for x in vector)]
    result = set()
    for anchor, own, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in usable if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == own][:positives]:
            within = [x for x in scored if x[2] != own and 50 * -score <= 100 * -x[0] <= 95 * -score][:negatives]
            result |= {(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(within, 1)}
    return result


def test_matches_brute_force_in_small_blocks_and_groups(spark, monkeypatch):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):  # invented clusters; coarse components make ties
        label = rng.randrange(4)
        rows.append((i, label if i % 7 else (label + 1) % 4, [round(c + rng.gauss(0, 0.7), 1) for c in centres[label]]))
    rows += [(500, 1, None), (501, None, [1.0] * 6), (None, 1, [1.0] * 6), (502, 1, [1.0, None, 1.0]), (505, 1, [nan] * 6), (510, 2, [inf] * 6),
             (520, 2, []), (530, 2, [0.0] * 6), (540, 3, [2.0, -1.0]), (550, 9, [1.0] * 6)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "1 as vector", "2 as rank").repartition(3)
    for block, group in ((1 << 15, 1000), (40, 25)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        got = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, group_anchors=group).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force([(i, l, v and [spark_float(x) for x in v]) for i, l, v in rows], 10)


def spark_float(x):
    """A component as the table's single precision holds it."""
    return None if x is None else float(np.float32(x))


def test_lists_stop_early():
    rows = np.random.default_rng(1).integers(-100, 100, (5000, 2)).astype(float)
    lists, anchor = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), rows), np.array([3.0, -2.0])
    best, met = hard_negatives.Best(5), 0
    for found, scores, most in lists.reads(anchor):
        best.add(scores, lists.ids[found])
        met += len(found)
        if most < best.least:
            break
    assert met < 1000 and best.ids.tolist() == np.lexsort([np.arange(5000), -(rows @ anchor)])[:5].tolist()


def test_repeated_ids_and_empty_table(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 65536, 58880)] * 2
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
