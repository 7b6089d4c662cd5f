"""Prefix token counts against the library on odd invented texts."""

import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadpulse.llm import token_counts
from roadpulse.llm.token_counts import PrefixCounter, count_prefixes, longest_prefix, read_pieces, tokens_of_prefix

PARTS = ["a", "b", " ", "  ", "é", "\n", "中", "文", "😀", "the", "ing", "'s", "1", "000", "▁", "\t", "http", ".", " return", " " * 20, "==", "<s>", "\x00", "<0x41>"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_prefix_matches_the_library(spark):
    rng, library = random.Random(2), SentencePieceProcessor(model_file=model_file())
    texts = [None, "", " ", "▁", "x" * 300] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 30))) for _ in range(150)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_tokens")
    counted = count_prefixes(frame, read_pieces(model_file())).repartition(3).persist()
    fitting = {r.doc_id: r.fitting_characters for r in longest_prefix(counted, 7).collect()}
    ten = {r[0]: r[1] for r in counted.select("doc_id", tokens_of_prefix(F.col("prefix_tokens"), F.lit(10))).collect()}
    rows = counted.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        want = [len(ids) for ids in library.encode([text[:k] for k in range(len(text) + 1)])]
        got = [0] + [int.from_bytes(row.prefix_tokens[i:i + 4], "big") for i in range(0, len(row.prefix_tokens), 4)]
        assert (got, row.n_tokens, row.n_bytes) == (want, want[-1], len(text.encode())), text
        assert fitting[row.doc_id] == max(k for k, n in enumerate(want) if n <= 7) and ten[row.doc_id] == want[min(10, len(text))]


def test_memories_start_anew(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_PAIRS", 3)
    counter, library = PrefixCounter(read_pieces(model_file())), SentencePieceProcessor(model_file=model_file())
    texts = sorted(["internationalisation", "international", "inter", "interested", "a", "zebra"])
    assert [list(x)[-1] for x in counter.counts([" " + t for t in texts])] == [len(ids) for ids in library.encode(texts)]


def test_missing_and_repeated_ids_and_empty_table(spark):
    pieces = read_pieces(model_file())
    rows = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in count_prefixes(rows, pieces).collect()) == [(0, 2), (4, 0), (4, 2)]
    assert count_prefixes(rows.limit(0), pieces).count() == 0
