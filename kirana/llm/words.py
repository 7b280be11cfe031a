"""Words of many texts at once, as flat numpy arrays.

The Python operators of this package work on Arrow batches.  A batch's texts lie
end to end in one byte buffer, so splitting, hashing and comparing words needs a
few array operations for the whole batch and no Python object per word.  Texts are
UTF-8 and every separator is ASCII, so working on bytes gives the same words as
working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters from tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Odd multipliers, so that their powers can be undone modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

#: Values hashed at a time.
BLOCK = 1 << 16

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """Words of several texts: ``data[start[i]:end[i]]`` is word i.

    ``first[k]`` is the number of words before text k, with the total at the end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of the text that holds it."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return mix(spans(self.data, self.start, self.end, BYTE_BASE))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> Words:
    """Split texts at white space, or other bytes; a word never runs on into the next text."""
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number modulo 2**64, and of its inverse."""
    held = _powers.get(base)
    if held is None or len(held[0]) < size:
        size = 1 << max(16, int(size).bit_length())
        held = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                     for b in (base, pow(base, -1, 1 << 64)))
        _powers[base] = held
    return held


def spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Rolling hash of ``values[start[i]:end[i]]`` for every i, from running sums.

    ``start`` and ``end`` must ascend.  Values are summed in blocks, which bounds the memory
    for powers; a span's hash does not depend on where its block begins.
    """
    found = np.zeros(len(start), np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(values) + BLOCK, BLOCK))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            low, high = start[a], end[b - 1]
            up, down = powers(base, high - low + 1)
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=total[1:])
            found[a:b] = (total[end[a:b] - low] - total[start[a:b] - low]) * down[start[a:b] - low]
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in about log2(width) passes."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def chunks(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, upto - at)
        at = upto
