"""Byte-level BPE with Spark's higher-order functions.

A task's documents are first reduced to their distinct pieces (see pretokens). A fold over each piece
then merges, again and again, the neighbouring parts whose union has the lowest rank. Ranks come from
a broadcast table of all pairs of tokens that join, found by adding two numbers. Decoding concatenates
the bytes of the ids.

Splitting, folding and assembling run in one task without a shuffle. Rows between these steps hold
only pieces that the task hasn't seen yet, and both ends remember up to KNOWN_PIECES of them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.pretokens import distinct_pieces, gather
from roadpulse.llm.tables import map_batches, map_tasks
from roadpulse.llm.windows import blocks

UNKNOWN = 1 << 30  # the id of a byte that is no token
NONE = (1 << 31) - 1  # the rank of parts that don't join
LOW = (1 << 32) - 1
KNOWN_PIECES = 1_000_000  # distinct pieces that a task remembers before it starts anew


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file of lines `base64 rank`."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose union is a token, for lookups by addition.

    The first array has a start for each id on the left; the id on the right is the distance from there to the
    pair's entry in the second array. An entry has the left id in its lower half and the union's rank above, or is -1.
    Starts are drawn until a left id's entries meet none of the others, those with most entries first.
    """
    rows: dict[int, list[tuple[int, int]]] = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                rows.setdefault(ranks[token[:i]], []).append((ranks[token[i:]], rank))
    span, rng = max(ranks.values()) + 1, np.random.default_rng(0)
    starts, entries = np.zeros(span, np.int64), np.full(8 * (span + sum(map(len, rows.values()))), -1)
    for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
        right, joined = np.array(row).T
        free = np.zeros(1, bool)
        while not free.any():
            tried = rng.integers(0, len(entries) - span, 16 if len(row) < 8 else 256)
            free = (entries[tried[:, None] + right] < 0).all(axis=1)
            if not free.any() and len(row) >= 8:
                entries = np.concatenate([entries, np.full(span, -1)])
        starts[left] = tried[free.argmax()]
        entries[starts[left] + right] = joined << 32 | left
    return starts, entries


def encode_piece(parts: Column, starts: Column, entries: Column) -> Column:
    """The token ids of one piece, given as its smallest parts (see _parted).

    A part's number has its id in the lower half and in the upper one the rank of the part joined to the
    next one, which is the joined part's id. Of equal ranks the leftmost merges first.
    """
    def part(left: Column, right: Column) -> Column:
        """A part's number from its id and the next part's, null for the last part."""
        entry = F.get(entries, (F.get(starts, left.cast("int")) + right).cast("int"))
        return F.when(entry.bitwiseAND(LOW) == left, entry).otherwise(left + (NONE << 32))

    def bound(value: Column, use) -> Column:
        """What `use` makes of a value that is worked out once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def merge(parts: Column, _: Column) -> Column:
        def join(place: Column) -> Column:
            """Join the part at a place to the next one, and rank the part before it anew."""
            before, after = (F.get(parts, at).bitwiseAND(LOW) for at in (place - 1, place + 2))
            new = F.shiftright(F.get(parts, place), 32)
            changed = F.when(place > 0, F.array(part(before, new), part(new, after))).otherwise(F.array(part(new, after)))
            return F.concat(F.slice(parts, 1, F.greatest(place - 1, F.lit(0))), changed, F.slice(parts, place + 3, F.size(parts)))

        lowest = F.array_min(F.transform(parts, lambda old, i: old.bitwiseAND(NONE << 32) + i))
        merged = bound(lowest.bitwiseAND(LOW).cast("int"), join)
        return F.when(F.array_min(parts) < NONE << 32, merged).otherwise(parts)

    found = F.when(F.size(parts) > 1, F.aggregate(F.slice(parts, 2, F.size(parts)), parts, merge)).otherwise(parts)
    return F.transform(found, lambda part: part.bitwiseAND(LOW))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: their ids, first pieces and piece numbers, and the new pieces.

    known is the number of pieces in the task's rows before, or 0 where numbers start anew.
    """
    known: dict[bytes, int] = {}
    for batch in batches:
        for block in blocks(batch["text"]):
            if len(known) > KNOWN_PIECES:
                known = {}
            before = len(known)
            own, first, distinct = distinct_pieces(block)
            numbers = np.array([known.setdefault(piece, len(known)) for piece in distinct], np.int32)
            names = [piece.hex().upper() for piece, number in zip(distinct, numbers.tolist()) if number >= before]
            ids = batch["doc_id"].slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([first.astype(np.int64).tobytes()], pa.binary()),
                 pa.array([numbers[own].tobytes()], pa.binary()), pa.array([before], pa.int64()), pa.array([names], pa.list_(pa.string()))],
                ["doc_ids", "first", "numbers", "known", "pieces"])


def _parted(ranks: dict[bytes, int]):
    """A function like _split that gives each new piece as its smallest parts: itself if it is a token, else its bytes.

    The parts are numbers as encode_piece has them.
    """
    every = [bytes([byte]) for byte in range(256)]
    singles = np.array([ranks.get(byte, UNKNOWN) for byte in every])
    joined = np.array([ranks.get(a + b, NONE) for a in every for b in every]) << 32

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _split(batches):
            pieces = [bytes.fromhex(name) for name in row["pieces"].values.to_pylist()]
            whole = np.array([ranks.get(piece, -1) for piece in pieces], np.int64)
            data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
            ends = np.cumsum([0, *map(len, pieces)])
            parts = singles[data]
            parts[:-1] |= joined[data[:-1] << 8 | data[1:]]
            parts[ends[1:] - 1] = singles[data[ends[1:] - 1]] | NONE << 32
            # Of a piece that is a token, only the first place stays.
            first, lengths = ends[:-1][whole >= 0], np.where(whole >= 0, 1, np.diff(ends))
            kept = np.repeat(whole < 0, np.diff(ends))
            kept[first], parts[first] = True, whole[whole >= 0] | NONE << 32
            bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(parts[kept]))
            column = pa.ListArray.from_arrays(pa.array([0, len(lists)], pa.int32()), lists)
            yield row.set_column(row.schema.get_field_index("pieces"), "pieces", column)

    return split


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of the pieces together again, some texts at a time."""
    flat, offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            known = batch["known"][row].as_py()
            if known == 0:
                flat, offsets = flat[:0], offsets[:1]
            if known != len(offsets) - 1:
                raise ValueError("rows of split texts arrived out of order")
            lists = batch["tokens"][row].values
            ends = lists.offsets.to_numpy().astype(np.int64)
            new = lists.values.to_numpy()[ends[0]:ends[-1]].astype(np.uint32)
            offsets = np.concatenate([offsets, ends[1:] - ends[0] + len(flat)])
            flat = np.concatenate([flat, new])
            numbers = np.frombuffer(batch["numbers"][row].as_buffer(), np.int32)
            first = np.frombuffer(batch["first"][row].as_buffer(), np.int64)
            keys = batch["doc_ids"][row].values
            for a in range(0, len(keys), 500):
                cut = first[a:a + 501]
                ids, ends = gather(flat, offsets, numbers[cut[0]:cut[-1]])
                bounds = ends[cut - cut[0]]
                column = pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([keys.slice(a, len(cut) - 1), pa.array(np.diff(bounds)), column], ["doc_id", "n_tokens", "ids"])


def _tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Blocks of texts with the ids of their new pieces."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    split = map_tasks(rows, _parted(ranks), "doc_ids array<long>, first binary, numbers binary, known long, pieces array<array<long>>")
    table = pa.table([pa.array([numbers], pa.list_(pa.int64())) for numbers in pair_table(ranks)], ["starts", "entries"])
    pairs = F.broadcast(documents.sparkSession.createDataFrame(table))
    tokens = F.transform("pieces", lambda parts: encode_piece(parts, F.col("starts"), F.col("entries")))
    return split.crossJoin(pairs).select("doc_ids", "first", "numbers", "known", tokens.alias("tokens"))


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode documents (doc_id, text): doc_id, n_tokens and ids (little-endian unsigned 32-bit).

    Null and empty texts have no ids. Every row is encoded by itself, so ids may be missing or repeat.
    """
    return map_tasks(_tokens(documents, ranks), _assemble, "doc_id long, n_tokens long, ids binary")


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode in one pass: the columns of encode and decode."""
    texts = _decoder(ranks)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in _assemble(batches):
            yield from texts(encoded)

    return map_tasks(_tokens(documents, ranks), both, "doc_id long, n_tokens long, ids binary, decoded binary")


def _decoder(ranks: dict[bytes, int]):
    """A function that adds the bytes of the ids to a batch of doc_id, n_tokens and ids."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    flat = np.frombuffer(b"".join(tokens), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(token) for token in tokens])])

    def texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a in range(0, batch.num_rows, 500):
            part = batch.slice(a, 500)
            counts = part["n_tokens"].to_numpy()
            data, ends = gather(flat, offsets, np.frombuffer(b"".join(part["ids"].to_pylist()), "<u4"))
            bounds = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "decoded"])

    return texts


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add decoded, the bytes of the ids, to a frame of doc_id, n_tokens and ids."""
    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), _decoder(ranks), "doc_id long, n_tokens long, ids binary, decoded binary")
