"""Signatures of shingle sets: two similar sets always share one.

With a Jaccard similarity of at least t, a set of n shingles has at most
d = floor((1 - t) * n) shingles that the other lacks. Take both sets in one
global order, rare shingles first. A prefix of d + 1 shingles then holds a
shared one. A rare shingle is indexed by itself. Frequent shingles are dealt
into cells by their hash and indexed as pairs within a cell: the prefix grows
until its rare shingles, plus the frequent ones beyond the first of each cell,
number d + 1. Whichever d of them the other set lacks, a shared rare shingle
or a shared pair remains.

The number of cells follows the size class of the set (powers of two), so that
pairs stay about as few as single shingles would be. It is below half the set's
size, so that the shared shingles of two similar sets outnumber the cells. A set
whose similar sets may fall into the next size class is indexed for both. Only a
set that a single shared shingle can make similar to another is indexed by its
frequent shingles one by one as well.
"""

from __future__ import annotations

import numpy as np

from latelake.llm.words import mixed


def most_missing(n: int, percent: int) -> int:
    """How many of n shingles a set lacks at most that is ``percent`` similar."""
    return n - -(-n * percent // 100)


def cell_pairs(shingles: np.ndarray, need: int, size_class: int) -> np.ndarray:
    """Signatures of the pairs that the frequent shingles add, for one size class."""
    cells = max(1, ((1 << size_class) - 1) // 2)
    cell = shingles % np.uint64(cells)
    repeats = np.ones(len(cell), np.int64)
    repeats[np.unique(cell, return_index=True)[1]] = 0
    length = int(np.searchsorted(np.cumsum(repeats), need)) + 1
    order = np.argsort(cell[:length], kind="stable")
    cell, prefix = cell[:length][order], shingles[:length][order]
    found, step = [], 1
    while step < length and (same := np.flatnonzero(cell[step:] == cell[:-step])).size:
        found.append(mixed(prefix[same] * np.uint64(3) + mixed(prefix[same + step]) + np.uint64(size_class)))
        step += 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set.

    ``shingles`` are distinct and ascending; ``frequent`` marks those of the
    frequent class. ``percent`` is the least similarity, 50 to 100.
    """
    n = len(shingles)
    need = most_missing(n, percent) + 1
    rare = shingles[~frequent][:need]
    if len(rare) == need:
        return rare
    own, largest = n.bit_length() - 1, (n * 100 // percent).bit_length() - 1
    single = shingles if need == n else rare
    return np.concatenate([single, *(cell_pairs(shingles[frequent], need - len(rare), k) for k in range(own, largest + 1))])
