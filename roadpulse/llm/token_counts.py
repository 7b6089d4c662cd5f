"""Exact token counts of every prefix of a text, by dynamic programming over a piece vocabulary.

BPE joins neighbouring pieces by the vocabulary's scores until nothing fits. Whether it ever joins
something across the border of two pieces depends on these two alone, so a row of pieces is the
encoding of a text exactly if each neighbouring pair is the encoding of its own text. Each prefix
therefore takes the one piece at its end that fits the last piece of the shorter prefix before it, and
one token more than that. With the counts of all prefixes stored, questions about truncation and token
budgets need no encoding. No piece has a space after another character, so texts are cut before each
run of spaces, and a task counts every distinct part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.pretokens import factorize_spans, gather
from roadpulse.llm.tables import map_batches, map_tasks
from roadpulse.llm.windows import Block, blocks

SPACE = "▁"  # how vocabularies write a space
KNOWN_PARTS = 400_000  # distinct parts whose counts a task remembers before it starts anew
KNOWN_PAIRS = 400_000
ENDING = 3
NEVER = float("-inf")  # the score of what is no piece


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece BPE model that texts can hold, with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))}


class PrefixCounter:
    """Token counts of all prefixes of short texts."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.long_endings: dict[str, set[int]] = {}  # lengths of longer pieces by their last ENDING characters
        for piece in pieces:
            if len(piece) > ENDING:
                self.long_endings.setdefault(piece[-ENDING:], set()).add(len(piece))
        self.endings: dict[str, list[int]] = {}
        self.joined: dict[str, tuple[list, list, list]] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def joins(self, piece: str) -> tuple[list[float], list[str], list[str]]:
        """How a piece comes about: the score of each join, and the first and last part before it and at the end.

        The best neighbours are joined, the first of equals, until no two make a piece. A text that is not one
        piece then has no parts.
        """
        if piece not in self.joined:
            parts, score = list(piece), self.pieces.get
            scores, firsts, lasts = [], [parts[0]], [parts[-1]]
            while len(parts) > 1:
                found = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                best = max(found)
                if best == NEVER:
                    break
                at = found.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                scores.append(best)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.joined[piece] = (scores + [NEVER], firsts, lasts) if len(parts) == 1 else ([], [], [])
        return self.joined[piece]

    def fit(self, left: str, right: str) -> bool:
        """Whether BPE leaves the border of two pieces alone; without a left one, whether the right one comes about."""
        scores_b, firsts, _ = self.joins(right)
        if not left or not scores_b:
            return bool(scores_b)
        scores_a, _, lasts = self.joins(left)
        a = b = 0
        while True:
            across = self.pieces.get(lasts[a] + firsts[b], NEVER)
            if across > scores_a[a] and across >= scores_b[b]:
                return False
            if scores_a[a] == scores_b[b] == NEVER:
                return True
            if scores_a[a] >= scores_b[b]:
                a += 1
            else:
                b += 1

    def lengths(self, ending: str) -> list[int]:
        """Lengths that the last piece of a text with this ending can have; one character always can stand alone."""
        if len(self.endings) > KNOWN_PAIRS:
            self.endings.clear()
        short = [n for n in range(2, len(ending) + 1) if ending[-n:] in self.pieces]
        found = self.endings[ending] = [*sorted(self.long_endings.get(ending, ()), reverse=True), *reversed(short), 1]
        return found

    def counts(self, texts: list[str]) -> Iterator[list[int]]:
        """For each text the tokens of its first character, the first two, and so on.

        A text takes over what it shares with the start of the one before it, so sorted texts go fastest.
        Characters without a piece take one token per byte.
        """
        pieces, fits, endings = self.pieces, self.fits, self.endings
        before, last, counts = "", [""], [0]
        for text in texts:
            if len(fits) > KNOWN_PAIRS:
                fits.clear()
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                ending = text[end - ENDING if end > ENDING else 0:end]
                for length in endings.get(ending) or self.lengths(ending):
                    if length > end:
                        continue
                    piece = text[end - length:end]
                    if length > ENDING and piece not in pieces:
                        continue
                    pair = (last[-length], piece)
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.fit(*pair)
                    if fit:
                        break
                counts.append(counts[-length] + (1 if length > 1 or piece in pieces else len(piece.encode())))
                last.append(piece)
            yield counts[1:]
            before = text


def _parts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where parts start, with the end of the data, and the first part of each text."""
    space = block.data == 32
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    begins = np.flatnonzero(starts)
    return np.append(begins, len(block.data)), np.searchsorted(begins, block.offsets)


def _counted(pieces: dict[str, float]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts come with one space before them, as the model adds it."""
        counter = PrefixCounter(pieces)
        known, flat, offsets = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                if len(known) > KNOWN_PARTS:
                    known, flat, offsets = {}, flat[:0], offsets[:1]
                bounds, first = _parts(block)
                numbers, where = factorize_spans(block.data, bounds[:-1], bounds[1:])
                data = block.data.tobytes()
                distinct = [data[a:b] for a, b in zip(bounds[where].tolist(), bounds[where + 1].tolist())]
                new = sorted(part for part in distinct if part not in known)
                known.update(zip(new, range(len(known), len(known) + len(new))))
                texts = [part.decode() for part in new]
                flat = np.concatenate([flat, np.fromiter(chain.from_iterable(counter.counts(texts)), np.int32)])
                offsets = np.concatenate([offsets, offsets[-1] + np.cumsum([len(text) for text in texts], dtype=np.int64)])
                places = np.array([known[part] for part in distinct], np.int64)
                yield _prefixes(batch, block, first, *gather(flat, offsets, places[numbers]))
    return count


def _prefixes(batch: pa.RecordBatch, block: Block, first: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Add what the parts before hold, and leave out the added first space of each text."""
    totals = np.concatenate([[0], np.cumsum(counts[ends[1:] - 1], dtype=np.int64)])
    before = totals[:-1] - np.repeat(totals[first[:-1]], np.diff(first))
    counts = counts + np.repeat(before, np.diff(ends))
    bounds = ends[first]
    inside = np.ones(len(counts), bool)
    inside[bounds[:-1][np.diff(bounds) > 0]] = False
    lengths = np.maximum(np.diff(bounds) - 1, 0)
    column = pa.Array.from_buffers(pa.binary(), len(block), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(4 * lengths)]).astype(np.int32)), pa.py_buffer(counts[inside].astype(">u4"))])
    ids, sizes = (batch[name].slice(block.first, len(block)) for name in ("doc_id", "n_bytes"))
    return pa.RecordBatch.from_arrays([ids, sizes, pa.array(np.diff(totals[first])), column], ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"])


def count_prefixes(documents: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Token counts of documents (doc_id, text) as a BPE model with byte fallback encodes them.

    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and prefix_tokens: the count of every prefix,
    four bytes for each character, read by tokens_of_prefix and longest_prefix. Null texts count as empty
    and have no tokens. Every row is counted by itself, so ids may be missing or repeat.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(SPACE), F.lit(" ")))).alias("text"))
    return map_tasks(rows, _counted(pieces), "doc_id long, n_bytes long, n_tokens long, prefix_tokens binary")


def tokens_of_prefix(prefix_tokens: Column, characters: Column) -> Column:
    """Tokens of a text's first characters, of the whole text if it has fewer."""
    place = F.least(characters, (F.octet_length(prefix_tokens) / 4).cast("int"))
    return F.when(place <= 0, 0).otherwise(F.conv(F.hex(F.substring(prefix_tokens, 4 * place - 3, F.lit(4))), 16, 10).cast("long"))


def longest_prefix(counted: DataFrame, budget: int) -> DataFrame:
    """Replace prefix_tokens by fitting_characters: the length of the longest prefix of at most `budget` tokens."""
    def fit(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for counts in batch["prefix_tokens"]:
            within = np.frombuffer(counts.as_buffer(), ">u4") <= budget if counts.is_valid else np.zeros(0, bool)
            found.append(len(within) - int(within[::-1].argmax()) if within.any() else 0)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens", "fitting_characters"])

    return map_batches(counted.select("doc_id", "n_bytes", "n_tokens", "prefix_tokens"), fit,
                       "doc_id long, n_bytes long, n_tokens long, fitting_characters long")
