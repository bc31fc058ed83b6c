"""Words of Arrow text columns as 64-bit hashes, computed on whole batches with numpy.

A word is a run of characters other than space and the control characters 9 to
13. Texts are handled in slices of a quarter of a megabyte, so memory follows the slice
(or one longer text), not the batch. Hashes are polynomials over the UTF-8 bytes
modulo 2**64, mixed afterwards; window hashes are polynomials over word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # working arrays take about 60 times as much
PORTION_ROWS = 512

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(1, 257, dtype=np.uint64)  # never zero, so leading bytes count
_LOWER = _AS_IS.copy()
_LOWER[65:91] += np.uint64(32)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    base = _BASES[which]
    ups = np.full(1 << bits, base, np.uint64)
    downs = np.full(1 << bits, pow(base, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, wherever it stands."""
    ups, downs = _powers(max(16, int(len(values)).bit_length()), which)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * ups[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts])


def word_hashes(data: np.ndarray | list[str], starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
    """Hash of each word, A-Z lower-cased: of a list, or of spans of UTF-8 bytes."""
    if isinstance(data, list):
        coded = [w.encode() for w in data]
        ends = np.cumsum([len(w) for w in coded])
        starts = ends - [len(w) for w in coded]
        data = np.frombuffer(b"".join(coded), np.uint8)
    return _spans(_LOWER[data], starts, ends, 0)


@dataclass
class Slice:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``.

    ``hashes`` holds the words of all of them; those of text i are
    ``hashes[bounds[i]:bounds[i + 1]]``, at bytes ``starts`` to ``ends`` of ``data``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        at = np.arange(max(0, n - size + 1))
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return _spans(self.hashes, at, at + size, which), at + size <= last[: len(at)]

    def texts(self) -> np.ndarray:
        """Row of the batch that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1) + self.first, np.diff(self.bounds))


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task derives from them before it passes it on stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, PORTION_ROWS):
            yield batch.slice(first, PORTION_ROWS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, one after another, and where each text begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def slices(texts: pa.Array, lower: bool = False) -> Iterator[Slice]:
    """Words of a text column, a slice of texts at a time; ``lower`` folds A-Z to a-z."""
    data, bounds = text_bytes(texts)
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        part = data[bounds[row] : bounds[stop]]
        begins = bounds[row : stop + 1] - bounds[row]
        edge = np.zeros(len(part) + 1, bool)
        edge[begins] = True
        blank = _BLANK[part]
        word = ~blank
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= blank[:-1]
        after[:-1] |= blank[1:]
        starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
        hashes = _spans((_LOWER if lower else _AS_IS)[part], starts, ends, 0)
        yield Slice(row, part, starts, ends, np.searchsorted(starts, begins), hashes)
        row = stop


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``size`` neighbouring values, by doubling."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return pick(values[:-rest], values[rest:]) if rest else values
