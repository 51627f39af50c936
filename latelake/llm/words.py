"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Operators that compare or count words read whole Arrow batches with these
helpers instead of looping over words in Python. A word is a longest run of
bytes of one byte class; A-Z count as a-z. Hashes of different words are
taken as different: with 64 bits, two of a billion distinct words collide
with a chance of about 3%, and a false match needs several in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is still taken whole.
BLOCK_BYTES = 250_000

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240101).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)[_LOWER]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true within the given ranges of byte values."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Letters, digits and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))


@dataclass
class Words:
    """Words of a block of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and
    ``ends`` are byte positions in ``data``, the texts' joined bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the bounds of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes in ``column``, one row at least.

    After the last, Arrow gives back what it no longer uses; workers live long.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        used = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, used + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def words(texts: pa.Array, kind: np.ndarray) -> Words:
    """The words of each text: longest runs of the byte class ``kind``."""
    data, offsets = joined_bytes(texts)
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = kind[data]
    inside[-1] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def word_hashes(phrase: str, kind: np.ndarray) -> np.ndarray:
    """The hashes of one text's words."""
    return words(pa.array([phrase]), kind).hashes


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(total)


def shingle_sets(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` words of each text, ascending.

    A text with fewer words, but not none, has its whole sequence as its one
    run. Returns the runs' hashes and their bounds by text.
    """
    counts = np.diff(found.bounds)
    runs = run_hashes(found.hashes, length)
    starts = np.arange(len(runs))
    owner = found.owner()[: len(runs)]
    fits = starts + length <= found.bounds[1:][owner]
    owner, runs = owner[fits], runs[fits]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = [run_hashes(found.hashes[found.bounds[i] : found.bounds[i + 1]], counts[i])[0] ^ np.uint64(counts[i]) for i in short]
        owner, runs = np.concatenate([owner, short]), np.concatenate([runs, np.array(whole, np.uint64)])
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    owner, runs = owner[new], runs[new]
    return runs, np.searchsorted(owner, np.arange(len(counts) + 1))
