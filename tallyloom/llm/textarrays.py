"""Texts of an Arrow batch as flat numpy arrays: bytes, words, hashes and shingles.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.  Hashes are
64 bits wide and depend on the content only, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

# Bytes that are turned into arrays at once; a longer text is taken whole.
SLICE = 1 << 18
_BASE = 0x5851F42D4C957F2D
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def release_memory() -> None:
    """Return unused memory, Arrow's and all other, to the system: workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def frees_memory(make: Callable) -> Callable:
    """``make`` for mapInArrow, returning unused memory after each task."""

    @wraps(make)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from make(batches)
        release_memory()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_WORD_CODES = _CODES[_LOWER]


@lru_cache(4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64, or of its inverse."""
    size = max(SLICE, 1 << (n - 1).bit_length()) + 1 if n else 1
    return _powers(size, pow(_BASE, -1, 1 << 64) if inverse else _BASE)[:n]


def slices(column: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive rows, about ``limit`` at a time; a null is empty.

    Gives the first row, the bytes, and where each row starts among them (and the last ends).
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
        row = to


def prefix_sums(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Polynomial prefix hashes: a range's hash is the difference times an inverse power."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=out[1:])
    return out


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and ends."""
    inside = np.append(~_SPACE[data], False)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | cut))
    return starts, np.flatnonzero(before & (~inside | cut))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of the bytes in each span."""
    sums = prefix_sums(data, codes)
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span with A-Z in lower case."""
    return span_hashes(data, starts, ends, _WORD_CODES)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each row's first word (and the last row's end)."""
    starts, ends = word_spans(data, bounds)
    return word_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingles(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each row's first run.

    A row with fewer words gives one run of all of them; a row without words gives none.
    """
    n = len(word_hashes)
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    at = np.append(0, np.cumsum(runs))
    start = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    last = np.repeat(first[1:], runs)
    total = np.zeros(len(start), dtype=np.uint64)
    for k in range(size):
        there = start + k < last
        total = total * np.uint64(_BASE) + np.where(there, word_hashes[np.minimum(start + k, max(n - 1, 0))] if n else 0, np.uint64(k + 1))
    return mix(total), at


def distinct_shingles(column: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its sorted distinct shingle hashes."""
    for row, data, bounds in slices(column):
        hashes, at = shingles(*words(data, bounds), size)
        for i in range(len(bounds) - 1):
            own = np.sort(hashes[at[i] : at[i + 1]])
            yield row + i, own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def line_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and characters of every line without white space at its ends, and each row's first line.

    Lines end at line feeds; an empty row is one empty line.
    """
    feeds = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.append(bounds[:-1], feeds + 1), kind="stable")
    # A row's end is no line feed, so the k-th line starts after k - 1 line feeds and rows.
    ends = np.sort(np.append(bounds[1:], feeds), kind="stable")
    inside = np.flatnonzero(~_SPACE[data])
    first = np.searchsorted(inside, starts)
    last = np.searchsorted(inside, ends)
    a = np.where(last > first, np.append(inside, 0)[first], 0)
    b = np.where(last > first, np.append(inside, 0)[last - 1] + 1, 0)
    hashes = word_hashes(data, a, b)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    rows = np.append(0, np.cumsum(np.diff(np.searchsorted(feeds, bounds)) + 1))
    return hashes, chars[b] - chars[a], rows
