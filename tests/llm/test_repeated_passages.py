"""Removal of repeated passages against brute force over small invented texts."""

import random

from roadpulse.llm.near_dedup import near_duplicates
from roadpulse.llm.repeated_passages import remove_repeated_passages


def brute_force(rows):
    split = {i: (t or "").split() for i, t in rows}
    first = {}
    for i in sorted(split):
        for a in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][a:a + 13]), i)
    result = {}
    for i, found in split.items():
        gone = set()
        for a in range(len(found) - 12):
            if first[tuple(found[a:a + 13])] < i:
                gone |= set(range(a, a + 13))
        result[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone), sorted(gone))
    return result


def test_matches_brute_force_in_one_or_many_batches(spark):
    rng = random.Random(3)
    words = ["é", "zwölf", "a", "b", "c", "d,", "E."] + [f"w{i}" for i in range(40)]
    passages = [[rng.choice(words) for _ in range(n)] for n in (13, 14, 30, 60)]
    rows = [(-5, None), (0, ""), (1, " \n "), (2, "one"), (3, " ".join(["a"] * 40)), (4, "\t".join(["a"] * 13))]
    for i in range(60):  # invented texts that share whole passages
        text = []
        for _ in range(rng.randrange(1, 5)):
            text += [rng.choice(words) for _ in range(rng.randrange(20))] + rng.choice(passages)
        rows.append((10 + i * 3, rng.choice(["", " "]) + rng.choice([" ", "\n", " \t "]).join(text)))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as batch", "2 as removed")
    for batch_bytes in (1 << 20, 700):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text, [k for s in r.removed for k in range(s.first_word, s.end_word)])
               for r in remove_repeated_passages(frame, batch_bytes).collect()}
        assert got == brute_force(rows)


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(20))
    got = remove_repeated_passages(spark.createDataFrame([(None, text), (4, text), (4, text)], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 20), (4, 0), (4, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_words_with_a_regular_build_are_told_apart(spark):
    a, b = "a", "b"
    for _ in range(10):  # two words of 1,024 letters that many simple hashes take for one
        a, b = a + b, b + a
    rows = [(1, " ".join([a] * 13)), (2, " ".join([b] * 13)), (3, " ".join([b] * 13))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(frame).collect()} == {1: 0, 2: 0, 3: 13}
    assert {r.doc_id: r.component_id for r in near_duplicates(frame).collect()} == {1: 1, 2: 2, 3: 2}
