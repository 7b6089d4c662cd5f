"""Token ids of a corpus as length-delimited binary records with checksums and an offset index.

A shard holds the documents of one doc_id range in order. A record is

    length   4 bytes   bytes of the body
    check    4 bytes   masked CRC-32 of the length field
    body               doc_id (8 bytes, the lowest value for a missing one), then the ids
    check    4 bytes   masked CRC-32 of the body
    newline  1 byte

all little-endian; ids take 2 bytes where the vocabulary has at most 65,536 entries, else 4. Data and
index are written and read through Spark, so any storage that Spark knows can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.pretokens import distinct_pieces, gather
from roadpulse.llm.windows import Block, blocks
from roadpulse.session import ship_package

END_ID = 2
SHARD_BYTES = 24 << 20
NO_ID = -(1 << 63)
KNOWN_PIECES = 400_000  # distinct pieces whose ids a task remembers before it starts anew


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """A record but for its newline, which the text writer adds."""
    length = struct.pack("<I", len(body))
    return b"%b%b%b%b" % (length, struct.pack("<I", masked(length)), body, struct.pack("<I", masked(body)))


def frames(data: bytes | memoryview, at: int = 0) -> Iterator[tuple[int, bytes | memoryview]]:
    """Offset and body of each record from the one at `at` on; fails on any damage."""
    while at < len(data):
        length, check = struct.unpack_from("<II", data, at)
        body = data[at + 8:at + 8 + length]
        if masked(data[at:at + 4]) != check or data[at + 8 + length:at + 13 + length] != struct.pack("<I", masked(body)) + b"\n":
            raise ValueError(f"damaged record at byte {at}")
        yield at, body
        at += length + 13


def byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else the next from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(byte if byte in visible else next(hidden)) for byte in range(256))


class PieceEncoder:
    """Ids of texts from a byte-level BPE tokenizer that is asked once for each distinct piece."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.model, self.letters = tokenizer.model, byte_letters()
        self.width = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.flat, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts, and where each text's ids start (one more than texts)."""
        numbers, first, distinct = distinct_pieces(block)
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            spelled = (piece.decode("latin-1").translate(self.letters) for piece in new)
            found = [[token.id for token in self.model.tokenize(piece)] for piece in spelled]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32)])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, piece_ends = gather(self.flat, self.offsets, places[numbers])
        return ids, piece_ends[first]


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                 shard_bytes: int = SHARD_BYTES) -> None:
    """Encode documents (doc_id, text) and write records to folder/data and their index to folder/index.

    The tokenizer is a byte-level BPE definition in JSON, read on the driver. Documents are written
    in ascending doc_id order, rows without a doc_id first; a null text has the end id alone.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(definition.value)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, first = encoder.encode(block)
                ids = ids.astype(encoder.width)
                end = np.array([end_id], encoder.width).tobytes()
                keys = batch["doc_id"].slice(block.first, len(block)).to_pylist()
                records = [frame(struct.pack("<q", NO_ID if key is None else key) + ids[a:b].tobytes() + end)
                           for key, a, b in zip(keys, first.tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(size // shard_bytes + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(f"{folder}/data")
    read_tokens(spark, tokenizer_path, folder).select("shard", "doc_id", "offset", "n_tokens").write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, tokenizer_path: str, folder: str) -> DataFrame:
    """Read and check all records: shard, position in it, doc_id, byte offset, n_tokens and ids.

    ids holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        width = PieceEncoder(file.read()).width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch["shard"].to_pylist(), batch["content"]):
                rows, before = [], 0
                for position, (offset, body) in enumerate(frames(memoryview(data.as_buffer()).cast("B"))):
                    key, ids = struct.unpack_from("<q", body)[0], np.frombuffer(body, width, offset=8)
                    rows.append((shard, position, None if key == NO_ID else key, offset, before, len(ids), ids.astype("<u4").tobytes()))
                    before += len(ids)
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    return _shards(spark, folder).mapInArrow(read, "shard int, position int, doc_id long, offset long, before long, n_tokens long, ids binary")


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/data")
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")


def read_records(spark: SparkSession, tokenizer_path: str, folder: str, wanted: DataFrame) -> DataFrame:
    """Read and check only the records that start at the places `wanted` (shard, offset) of the index.

    For shuffled reads: pick rows of the index in any way. Returns shard, offset, doc_id, n_tokens and ids, one row
    for each different place.
    """
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        width = PieceEncoder(file.read()).width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, offsets, data in zip(batch["shard"].to_pylist(), batch["offsets"].to_pylist(), batch["content"]):
                data, rows = memoryview(data.as_buffer()).cast("B"), []
                for offset in offsets:
                    _, body = next(frames(data, offset))
                    key, ids = struct.unpack_from("<q", body)[0], np.frombuffer(body, width, offset=8)
                    rows.append((shard, offset, None if key == NO_ID else key, len(ids), ids.astype("<u4").tobytes()))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "offset", "doc_id", "n_tokens", "ids"])

    places = wanted.groupBy("shard").agg(F.collect_set("offset").alias("offsets"))  # at most the records of one shard
    return _shards(spark, folder).join(places, "shard").select("shard", "offsets", "content").mapInArrow(
        read, "shard int, offset long, doc_id long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["shard", "position", "doc_id", "offset", "before", "n_tokens", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)], names)


def with_starts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add start: the ids of all records before each one, over all shards in order."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = totals.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start"))  # one row per shard
    return records.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("before"))
