"""SuperMinHash signatures of many sets at once.

Every element walks a random permutation of the signature's cells. Its j-th step offers the value
j + r, r in [0, 1), to one cell, and each cell keeps the lowest offer. Values of step j are below
those of step j + 1, so a set is finished as soon as all its cells are filled: large sets stop
after two or three steps an element. The share of equal cells estimates the Jaccard similarity
with less variance than independent hash functions give.
"""

from __future__ import annotations

import numpy as np

from roadpulse.llm.windows import mix

CELLS = 128
EMPTY = np.uint32(0xFFFFFFFF)
FRACTION_BITS = 25


def signatures(elements: np.ndarray, counts: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """One row of `cells` values per set; the sets lie one after another in `elements`.

    An empty set has EMPTY in all cells.
    """
    lowest = np.full((len(counts), cells), EMPTY, np.uint32)
    flat = lowest.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    swapped = np.zeros((len(elements), 0), np.int16)  # cells picked in earlier steps
    moved = np.zeros((len(elements), 0), np.int16)  # what each earlier step put into its picked cell
    for step in range(cells):
        if not len(elements):
            break
        random = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = (step + ((random >> np.uint64(32)) * np.uint64(cells - step) >> np.uint64(32))).astype(np.int16)
        cell = _held(swapped, moved, pick)
        here = _held(swapped, moved, np.full(len(pick), step, np.int16))
        offer = (np.uint64(step << FRACTION_BITS) | random & np.uint64((1 << FRACTION_BITS) - 1)).astype(np.uint32)
        np.minimum.at(flat, owner * cells + cell, offer)
        going = (lowest == EMPTY).any(axis=1)[owner]
        elements, owner = elements[going], owner[going]
        swapped = np.column_stack([swapped[going], pick[going]])
        moved = np.column_stack([moved[going], here[going]])
    return lowest


def _held(swapped: np.ndarray, moved: np.ndarray, index: np.ndarray) -> np.ndarray:
    """What each permutation holds at `index` after its earlier swaps."""
    steps = swapped.shape[1]
    if not steps:
        return index
    hits = swapped[:, ::-1] == index[:, None]
    latest = steps - 1 - hits.argmax(axis=1)
    return np.where(hits.any(axis=1), moved[np.arange(len(index)), latest], index)
