"""Vectorised reading of text columns inside Spark tasks: a column's UTF-8 bytes
as one numpy array, its words, and hashes of words and word windows.

Words are maximal runs of bytes other than the blanks 0x20 and 0x09 to 0x0D.
Hashes are 64-bit and seeded by constants, so equal words hash alike in every
task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024
_random = np.random.default_rng(20240229)
BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
ODD = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """The bytes of a run of texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Read a string column; a null counts as an empty text."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


class Words(NamedTuple):
    """Words of a run of texts: their hashes, byte spans, and the index of each
    text's first word (with one final entry, the number of words)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice's texts stay near ``most_bytes`` (a
    longer single text makes its own slice), which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and (total + size > most_bytes or i - start == most_rows):
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def words(texts: Texts, lower: bool = False) -> Words:
    """Find and hash the words; ``lower`` makes A-Z hash like a-z."""
    data = LOWER[texts.data] if lower else texts.data
    inside = ~IS_BLANK[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    letters = data[inside]
    at = (np.cumsum(inside) - 1)[starts] if len(starts) else starts
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    codes = BYTE_CODE[letters] * _powers(int(lengths.max(initial=0)))[place]
    hashes = mix(np.add.reduceat(codes, at)) if len(at) else np.zeros(0, np.uint64)
    return Words(hashes, starts, starts + lengths, np.searchsorted(starts, texts.bounds))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n + 1, ODD[0]), dtype=np.uint64)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of a text.  Returns the hashes
    and the index of each window's first word; shorter texts have none."""
    n = len(found.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total += found.hashes[i:n - size + 1 + i] * ODD[i + 1]
    end = np.repeat(found.bounds[1:], np.diff(found.bounds))
    first = np.flatnonzero(np.arange(n - size + 1) + size <= end[:n - size + 1])
    return mix(total[first]), first


def owner(bounds: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The text that each byte or word index lies in."""
    return np.searchsorted(bounds, index, side="right") - 1


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct ``size``-word shingles, as (hashes, bounds),
    ascending within a text.  A text with fewer words has its whole word sequence
    as its one shingle; a text without words has none."""
    hashes, first = windows(found, size)
    text = owner(found.bounds, first)
    counts = np.diff(found.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([
            mix(np.sum(found.hashes[a:b] * ODD[1:b - a + 1], keepdims=True) + np.uint64(b - a))[0]
            for a, b in zip(found.bounds[short], found.bounds[short + 1], strict=True)], np.uint64)
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


class RollingHash:
    """Hashes of any byte ranges of ``data``, each in constant time.  Each ``base`` gives
    other hashes."""

    def __init__(self, data: np.ndarray, base: int = 0) -> None:
        size = 1 << max(20, int(len(data)).bit_length())
        self.back = _geometric(pow(int(ODD[base]), -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * _geometric(int(ODD[base]), size)[:len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:size + n] - self.sums[:n]) * self.back[:n])


@lru_cache(maxsize=4)
def _geometric(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)
