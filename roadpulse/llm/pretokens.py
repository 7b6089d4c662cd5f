"""The split pattern of byte-level BPE vocabularies, applied to blocks of texts in numpy.

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

In words: runs of letters, numbers or other characters, each with one space before it if there is
one; a contraction's ending by itself where the apostrophe starts a run; other white space, of
which the last character before a run stands alone.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import regex

from roadpulse.llm.windows import Block, span_hashes

SYMBOL, LETTER, NUMBER, SPACE = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or SYMBOL for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for start in range(0, len(kinds), 1 << 12):
        if 0xD800 <= start < 0xE000:
            continue  # surrogates are no characters
        every = "".join(map(chr, range(start, start + (1 << 12))))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for found in regex.finditer(pattern, every):
                kinds[start + found.start():start + found.end()] = kind
    return kinds


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    points = data[lead].astype(np.uint32)
    for length, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        at = np.flatnonzero(points >= low) if length == 2 else at[data[lead[at]] >= low]
        value = data[lead[at]].astype(np.uint32) & mask
        for i in range(1, length):
            value = value << 6 | data[lead[at] + i] & 0x3F
        points[at] = value
    return points


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where pieces start, with the end of the data, and the first piece of each text."""
    data = block.data
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(lead):
        return np.zeros(1, np.int64), np.zeros(len(block) + 1, np.int64)
    points = _code_points(data, lead)
    kinds = character_kinds()[points]
    edge = np.zeros(len(lead) + 1, bool)
    edge[np.searchsorted(lead, block.offsets)] = True
    starts = edge[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    before_run = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:-1])
    starts[before_run] = True
    starts[before_run[points[before_run] == 32] + 1] = False
    quotes = np.flatnonzero((points == 39) & starts)
    for ending in ENDINGS:
        fits = quotes[quotes + len(ending) < len(points)]
        for i, letter in enumerate(ending, 1):
            fits = fits[(points[fits + i] == ord(letter)) & ~edge[fits + i]]
        starts[fits + 1] = False
        after = fits + len(ending) + 1
        starts[after[after < len(points)]] = True
    begins = lead[starts]
    return np.append(begins, len(data)), np.searchsorted(begins, block.offsets)


def factorize_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number spans by their bytes; also the first span of each number."""
    def first_of(numbers: np.ndarray, count: int) -> np.ndarray:
        first = np.zeros(count, np.int64)
        first[numbers[::-1]] = np.arange(len(numbers))[::-1]
        return first

    numbers, distinct = pd.factorize(span_hashes(data, starts, ends))
    first = first_of(numbers, len(distinct))
    like, lengths = first[numbers], ends - starts
    same = (lengths == lengths[like]).all()
    if same:
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        same = np.array_equal(data[place + np.repeat(starts, lengths)], data[place + np.repeat(starts[like], lengths)])
    if not same:  # different bytes with one hash
        held = data.tobytes()
        numbers, distinct = pd.factorize(np.array([held[a:b] for a, b in zip(starts.tolist(), ends.tolist())], object))
        first = first_of(numbers, len(distinct))
    return numbers, first


def distinct_pieces(block: Block) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Pieces of a block as numbers of distinct pieces, the first piece of each text, and the distinct pieces."""
    bounds, first = pieces(block)
    if len(bounds) < 2:
        return np.zeros(0, np.int64), first, []
    numbers, where = factorize_spans(block.data, bounds[:-1], bounds[1:])
    data = block.data.tobytes()
    return numbers, first, [data[a:b] for a, b in zip(bounds[where].tolist(), bounds[where + 1].tolist())]


def gather(values: np.ndarray, offsets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists `numbers` of a flat list of lists; also where each one ends, from 0."""
    lengths = np.diff(offsets)[numbers]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[numbers] - ends[:-1], lengths)], ends
