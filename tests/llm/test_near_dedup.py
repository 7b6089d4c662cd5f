"""Near-duplicate grouping against brute force over small invented texts."""

import random

import numpy as np

from roadpulse.llm.components import components
from roadpulse.llm.near_dedup import near_duplicates
from roadpulse.llm.superminhash import EMPTY, signatures


def shingles(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "one two three")]
    for base in range(12):  # invented texts, each with a growing number of edits
        text = [rng.choice(vocabulary) for _ in range(120)]
        for copy in range(14):
            edited = list(text)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append((100 + base * 20 + copy, " ".join(edited)))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as n_shingles", "1 as kept")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert got == brute_force(rows)


def test_a_crowded_bucket_is_compared_across_its_slices(spark):
    rng = random.Random(11)
    base, rows = [f"b{i}" for i in range(160)], []
    for i in range(150):  # invented texts around one base: some link with it, others only with each other or nothing
        edited = list(base)
        for _ in range(rng.choice([1, 2, 5, 6, 7])):
            edited[rng.randrange(len(edited))] = f"x{rng.randrange(3)}"
        rows.append((i, " ".join(edited)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force(rows)
    assert len({root for _, root, _ in want.values()}) > 3
    for slice_bytes in (1 << 22, 20_000):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame, slice_bytes).collect()}
        assert got == want


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id) == [(7, 2, 7, True)] * 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(200)]
    star = [(5000, i) for i in range(1000, 1100)]
    got = {r.node: r.root for r in components(spark.createDataFrame(path + star + [(9, 9)], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{i: 1000 for i in range(1000, 1100)}, 5000: 1000}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 63, (2, 3000)).astype(np.uint64)
    sets = [np.concatenate([shared[:600], own[:100]]), np.concatenate([shared[:600], own[100:200]]), own[:1], own[:0]]
    got = signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
    assert abs((got[0] == got[1]).mean() - 600 / 800) < 0.15
    assert len(set(got[2] >> 25)) == 128 and (got[3] == EMPTY).all()
