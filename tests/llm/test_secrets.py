"""Secret scan on invented credentials and look-alikes; no value is real."""

import hashlib

from roadpulse.llm.secrets import candidates, common_words, find_secrets, train_secret_forest


def digest(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def test_forest_removes_look_alikes(spark):
    labelled = [(digest(i), before, "", None, secret) for i in range(60) for before, secret in (('token = "', True), ("commit ", False), ("password: ", True), ("", False))]
    findings = spark.createDataFrame(labelled, "candidate string, before string, after string, path string, secret boolean")
    texts = [(1, "a", f'this is a token = "{digest(900)}" here'), (2, "b", f"fixed in commit {digest(901)} today"), (3, None, None), (4, "c", ""), (5, "c", "word " * 50),
             (None, "d", f"password: {digest(902)}"), (6, "e", "x" * 5000)]
    documents = spark.createDataFrame(texts, "doc_id long, path string, text string").selectExpr("*", "1 as candidate")
    dictionary = common_words(documents)
    assert "word" in dictionary
    got = find_secrets(documents, train_secret_forest(findings, dictionary), dictionary).collect()
    assert {(r.doc_id, r.secret) for r in got} == {(1, True), (2, False), (None, True)}
    assert candidates(documents.where("doc_id > 99").drop("candidate")).count() == 0


def test_every_credential_of_a_word_is_a_candidate(spark):
    # All values are made up for this test.
    a, b, c = (digest(i)[:20] for i in (1, 2, 3))
    texts = [(1, f'{{"id":"{a}","secret":"{b}"}}'), (2, f"https://host/?key={a}&token={b}"), (3, f"tokens: {a},{b},{c}"), (4, f"run AUTH_TOKEN={a} now"), (5, "API_KEY=ab12cd34ef56"),
             (6, "x" * 100_000 + "1"), (7, ",".join([a] * 5000))]
    got = {}
    for row in candidates(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        got.setdefault(row.doc_id, []).append((row.candidate, row.before.strip()))
    assert got[1] == [(a, '{"id":"'), (b, '","secret":"')]
    assert got[2][-2:] == [(a, "https://host/?key="), (b, "&token=")]
    assert [found for found, _ in got[3]] == [a, b, c] and all("tokens:" in before for _, before in got[3])
    assert got[4] == [(a, "run AUTH_TOKEN=")] and got[5] == [("ab12cd34ef56", "API_KEY=")]
    assert len(got[6]) == 1 and len(got[7]) == 5000


def test_whatever_follows_a_label_is_a_candidate(spark):
    # All values are made up for this test.
    texts = {1: "password: Tr0ub4dor&3", 2: "the Password = P@ss9!kd#02mz$81kQ, keep it", 3: '{"user":"bo","secret":"a b","token":"x\'y!","n":1}', 4: "https://host/?token=abc&user=5&secret=d%21",
             5: "author: Smith wrote: nothing", 6: 'pwd ="hunter"', 7: "password:", 8: 'token = ""', 9: "secret=" + "ab!" * 30_000, 10: "my password is long"}
    got = {}
    for row in candidates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        got.setdefault(row.doc_id, []).append(row.candidate)
    assert got.pop(9) == ["ab!" * 30_000]
    assert got == {1: ["Tr0ub4dor&3"], 2: ["P@ss9!kd#02mz$81kQ"], 3: ["a", "x'y!"], 4: ["abc", "d%21"], 6: ["hunter"]}
