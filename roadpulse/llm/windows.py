"""Words of Arrow text columns and rolling hashes of their fixed-length word windows, in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. UTF-8 never uses those bytes inside another character, so byte runs equal
character runs. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
STEP = np.uint64(0xD6E8FEB86659FD93)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256)
LOWER[65:91] += 32
LONG_SPAN = 64  # bytes; longer spans are hashed one by one
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # of a little-endian number


def _lower_codes() -> np.ndarray:
    """The lower-case form of each character up to U+FFFF, where that has as many bytes in UTF-8; else the character."""
    codes = np.arange(1 << 16)
    for code in range(128, 1 << 16):
        low = chr(code).lower()
        if len(low) == 1 and ord(low) != code and (ord(low) < 1 << 11) == (code < 1 << 11) and 128 <= ord(low) < 1 << 16:
            codes[code] = ord(low)
    return codes


LOWER_CODES = _lower_codes()


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case, each character at its old place."""
    found = LOWER.astype(np.uint8)[data]
    two = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] < 0xE0))
    code = (data[two].astype(np.int64) & 31) << 6 | data[two + 1] & 63
    low = LOWER_CODES[code]
    found[two], found[two + 1] = 0xC0 | low >> 6, 0x80 | low & 63
    three = np.flatnonzero((data[:-2] >= 0xE0) & (data[:-2] < 0xF0))
    code = (data[three].astype(np.int64) & 15) << 12 | (data[three + 1].astype(np.int64) & 63) << 6 | data[three + 2] & 63
    low = LOWER_CODES[code]
    found[three], found[three + 1], found[three + 2] = 0xE0 | low >> 12, 0x80 | low >> 6 & 63, 0x80 | low & 63
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive texts: their bytes and where each text starts (one offset more than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte bounds, hash, and the first word of each text (one more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into runs of whole texts of about max_bytes (a longer text stands alone)."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, wherever it lies: eight bytes at a time, each mixed into what came before."""
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + STEP)
    wide = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = np.flatnonzero((lengths > 0) & (lengths <= LONG_SPAN))
    for done in range(0, LONG_SPAN, 8):
        left = left[lengths[left] > done]
        if not len(left):
            break
        part = wide[starts[left] + done] & FIRST_BYTES[np.minimum(lengths[left] - done, 8)]
        hashes[left] = mix((hashes[left] ^ part) * STEP)
    for i in np.flatnonzero(lengths > LONG_SPAN).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes


def words(block: Block, lower: bool = False) -> Words:
    """Find and hash the words of a block; lower folds A-Z first."""
    data, n = block.data, len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(block) + 1, np.int64))
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    gap = IS_SPACE[data]
    before = np.concatenate([[True], gap[:-1]]) | edge[:-1]
    after = np.concatenate([gap[1:], [True]]) | edge[1:]
    starts = np.flatnonzero(~gap & before)
    ends = np.flatnonzero(~gap & after) + 1
    hashes = span_hashes(LOWER.astype(np.uint8)[data] if lower else data, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of `size` values, also of those that cross texts."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * STEP + hashes[i:i + count]
    return mix(total)


def whole_windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that lie within one text, and the number of them in each text."""
    counts = np.maximum(found.counts - size + 1, 0)
    shift = np.repeat(found.first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + shift, counts


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `size`-word shingles, sorted within each text, and their number per text.

    A text with fewer words has its whole word sequence as its one shingle; without words, none.
    """
    first, counts = whole_windows(found, size)
    owner = np.repeat(np.arange(len(counts)), counts)
    hashes = window_hashes(found.hashes, size)[first]
    for short in range(1, size):
        rows = np.flatnonzero(found.counts == short)
        if len(rows):
            whole = window_hashes(found.hashes, short)[found.first[rows]] ^ np.uint64(short)
            owner, hashes = np.concatenate([owner, rows]), np.concatenate([hashes, whole])
    order = np.argsort(hashes)
    owner = owner[order]
    by_text = np.argsort(owner.astype(np.uint16) if len(counts) < 1 << 16 else owner, kind="stable")
    owner, hashes = owner[by_text], hashes[order][by_text]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))
