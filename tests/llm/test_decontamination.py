"""Benchmark questions in invented documents: exact, re-parameterised, inconsistent and unrelated."""

from roadpulse.llm.decontamination import contaminated_documents

QUESTION = "Yesterday the farmer Smith sold 12 apples to Jones for 30 dollars, and then Smith gave 12 more apples to charity."
CHANGED = "Yesterday the farmer Brown sold 77 apples to Green for 5 euros, and then Brown gave 77 more apples to charity."
INCONSISTENT = CHANGED.replace("gave 77", "gave 78")


def test_finds_exact_and_changed_questions_only(spark):
    filler = "it was a quiet evening in the village and nobody expected any news from the city at all "
    documents = [(1, filler + "unrelated words about apples and farmers"), (2, filler + QUESTION), (3, CHANGED), (4, INCONSISTENT), (5, filler * 5), (6, None), (7, ""),
                 (None, QUESTION), (8, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"), (9, QUESTION), (9, QUESTION)]
    benchmark = [(10, QUESTION), (11, "What is this?"), (12, None), (13, "one short question of eight words is here"), (None, filler), (14, "1 2 3 4 5 6 7 8 9 10")]
    got = contaminated_documents(spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as hash"),
                                 spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(2, 10), (3, 10), (9, 10)}


def test_finds_copies_in_capitals_or_lower_case(spark):
    accented = "mañana el niño canta una canción más allá del río según él"
    documents = [(1, "SOME TEXT BEFORE IT " + QUESTION.upper()), (2, QUESTION.lower()), (3, QUESTION.upper().replace("12", "77")), (4, "Y " + accented.upper()),
                 (6, "NOTHING OF THE KIND IS IN THIS TEXT THOUGH IT SHOUTS ALL THE TIME")]
    got = contaminated_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                                 spark.createDataFrame([(10, QUESTION), (11, accented)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 10), (2, 10), (3, 10), (4, 11)}


def test_finds_short_questions_anywhere_in_a_sentence(spark):
    names = "Did Anna Bell, Carl Dorn, Emil Falk and Gerd Hahn meet?"
    changeable = "Which of the 3 rivers near Paris is longest?"
    documents = [(1, "Question 4) Who wrote War and Peace? Nobody knew."), (2, "He asked, " + changeable), (3, "(a) " + names), (4, "Exercise 4) " + changeable.replace("3", "5").replace("Paris", "Rome")),
                 (5, "who wrote war and letters"), (6, "why"), (7, names.replace("Bell", "Berg"))]
    benchmark = [(10, "Who wrote War and Peace?"), (11, changeable), (12, names), (13, "Why?"), (14, "7")]
    got = contaminated_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 10), (2, 11), (3, 12), (4, 11), (6, 13)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert contaminated_documents(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
