"""Byte-level BPE and token records against the tokenizer libraries on odd invented texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from roadpulse.llm import byte_bpe
from roadpulse.llm.byte_bpe import decode, encode, read_ranks, round_trip
from roadpulse.llm.token_records import frame, frames, read_records, read_tokens, with_starts, write_tokens
from roadpulse.llm.windows import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'s", "'ll", "'re", "'", "''", "'S", "sup", "don't", "it's", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x85", "\x00", "é", "ß",
         "中文", "😀", "é", "½", "٣", "12", "a", "The", " the", "!?", "<|endoftext|>", "_", "x" * 70, "​", "﻿"]


def doubled_words():
    """Two different words of 1,024 letters that many simple hashes take for one."""
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    return a, b


def odd_texts():
    rng = random.Random(11)
    texts = [None, "", " ", "'", "'s", "a's", "'s's", " 's", "\n's", "''s", "'", "re", " " * 300, "ab" * 400, " ".join(doubled_words())]
    return texts + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 25))) for _ in range(400)]


@pytest.fixture(scope="module")
def rows(spark):
    texts = odd_texts()
    return dict(enumerate(texts)), spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")


def test_encoding_and_decoding_match_the_library(rows):
    texts, frame_ = rows
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in decode(encode(frame_, ranks), ranks).collect()}
    assert len(got) == len(texts) and got == {r.doc_id: r for r in round_trip(frame_, ranks).collect()}
    for key, text in texts.items():
        assert np.frombuffer(got[key].ids, "<u4").tolist() == library.encode_ordinary(text or ""), text
        assert got[key].decoded.decode() == (text or "")


def test_records_match_the_library_in_order(spark, rows, scratch):
    texts, frame_ = rows
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = f"{scratch}/tokens"
    write_tokens(frame_.repartition(5), path, folder, shard_bytes=2000)
    got = with_starts(read_tokens(spark, path, folder), spark.read.parquet(f"{folder}/index")).orderBy("doc_id").collect()
    start = 0
    assert [r.doc_id for r in got] == sorted(texts) and len({r.shard for r in got}) > 2
    for row in got:
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes())), texts[row.doc_id]
        start += len(ids)
    index = spark.read.parquet(f"{folder}/index")
    some = {r.doc_id: r.ids for r in read_records(spark, path, folder, index.where("doc_id % 7 = 0")).collect()}
    assert some == {r.doc_id: r.ids for r in got if r.doc_id % 7 == 0}


def test_damaged_records_are_noticed():
    data = b"".join(frame(body) + b"\n" for body in (b"one", b"", b"\n\n"))
    assert [body for _, body in frames(data)] == [b"one", b"", b"\n\n"]
    with pytest.raises(ValueError):
        list(frames(data[:9] + b"x" + data[10:]))


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(none, path, f"{scratch}/none")
    assert read_tokens(spark, path, f"{scratch}/none").count() == 0
    assert encode(none, {b"a": 0}).count() == 0


def test_a_task_remembers_pieces_across_blocks_and_starts_anew(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 40)
    monkeypatch.setattr(byte_bpe, "blocks", lambda column: blocks(column, 60))
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    batches = [pa.RecordBatch.from_pydict({"doc_id": pa.array(range(a, min(a + 50, len(texts)))), "text": pa.array(texts[a:a + 50], pa.string())})
               for a in range(0, len(texts), 50)]
    known = []

    def encoded():
        for row in byte_bpe._split(iter(batches)):
            known.append(row["known"][0].as_py())
            tokens = [library._core_bpe.encode_single_piece(bytes.fromhex(name)) for name in row["pieces"][0].as_py()]
            yield row.drop_columns(["pieces"]).append_column("tokens", pa.array([tokens], pa.list_(pa.list_(pa.int32()))))

    found = {r["doc_id"]: r["ids"] for batch in byte_bpe._assemble(encoded()) for r in batch.to_pylist()}
    assert known.count(0) > 2 and max(known) > 0
    assert {k: np.frombuffer(v, "<u4").tolist() for k, v in found.items()} == {k: library.encode_ordinary(t or "") for k, t in enumerate(texts)}


def test_the_pair_table_holds_exactly_the_pairs_that_join():
    rng = random.Random(3)
    tokens = {bytes([letter]) for letter in range(97, 103)} | {bytes(rng.choices(range(97, 103), k=rng.randrange(2, 6))) for _ in range(400)}
    ranks = {token: rank for rank, token in enumerate(sorted(tokens, key=lambda token: (len(token), token)))}
    starts, entries = byte_bpe.pair_table(ranks)
    found = {(a, b): entries[starts[ranks[a]] + ranks[b]] for a in ranks for b in ranks}
    joined = {pair: int(entry) >> 32 for pair, entry in found.items() if int(entry) & byte_bpe.LOW == ranks[pair[0]]}
    assert joined == {(a, b): ranks[a + b] for a in ranks for b in ranks if a + b in ranks} and len(joined) > 100
