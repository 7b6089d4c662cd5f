"""The filter audit against brute force over small invented texts."""

import re
from itertools import permutations

from roadpulse.llm.filter_audit import audit_filters


def brute_force(documents, labels):
    marks = {}
    for doc_id, quality, toxic in labels:
        good, bad = marks.get(doc_id, (0, 0))
        if doc_id is not None:
            marks[doc_id] = (max(good, quality == 1), max(bad, toxic == 1))
    fails = []
    for doc_id, source, text in documents:
        text = text or ""
        found = re.findall(r"[^ \t-\r]+", text)
        letters = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                   "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in documents)}
        fails.append((source or "", {k for k, v in letters.items() if v}, marks.get(doc_id, (0, 0))))
    result = {}
    for order in map("".join, permutations("ABCDE")):
        for part, letters, (good, toxic) in fails:
            for step, letter in enumerate(order, 1):
                row = result.setdefault((part, order, step), [0] * 7)
                last = next((i for i, x in enumerate(order, 1) if x in letters), 6)
                row[0] += last > step
                row[1] += last == step
                row[2] += letter in letters and last < step
                row[3] += letters == {letter}
                row[4] += last == step and good
                row[5] += last == step and toxic
                row[6] += 120 // len(letters) if letter in letters else 0
    return result


def test_counts_match_brute_force(spark):
    long, many = " ".join(f"word{i}" for i in range(230)), "same words again " * 80
    texts = [None, "", " \n", "short", "short", "short ", long, long, long + " é" * 100, long + " #", long.upper(), many, many, many + "|", "ÀÉ A", "a" * 49 + "A", "a" * 50 + "A", long]
    documents = [(i * 3 % 17 + 100 * (i == 17), ("x", "y", None, "")[i % 4], text) for i, text in enumerate(texts)] + [(None, "x", long), (None, None, "short")]
    labels = [(0, 1, 0), (3, 0, 1), (3, 1, None), (6, 1, 1), (9, None, 1), (10, 1, 0), (4000, 1, 1), (None, 1, 1)]
    frame = spark.createDataFrame(documents, "doc_id long, source string, text string").selectExpr("*", "1 as hash", "'q' as part", "2 as failed")
    got = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == brute_force(documents, labels) and len(got) == 3 * 600


def test_repeated_ids_are_one_document_and_empty_tables_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    twice = spark.createDataFrame([(1, "a", "x $"), (1, "b", "x")], "doc_id long, source string, text string")
    got = audit_filters(twice, labels).where("filter_order = 'DABCE' and step = 1").collect()
    assert [(r.part, r.removed, r.kept) for r in got] == [("b", 1, 0)]
    assert audit_filters(twice.limit(0), labels).count() == 0
