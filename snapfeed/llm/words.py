"""Words and word hashes of whole Arrow batches of texts, vectorised in numpy.

A word is a run of bytes other than space and the control characters from
tab to carriage return. The functions here look at a batch's UTF-8 buffer as
one array of bytes, so a task never makes a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Multiplier of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of a batch: their hash, text number, and place in ``data``.

    ``first[i]`` is the number of the first word of text ``i``; the last
    entry is the number of words in the batch.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets of each text.

    A null text has no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_utf8())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of parts of ``data``, equal where the bytes are."""
    up, down = _Powers.upto(len(data) + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
        return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def words_of(texts: pa.Array, lower: bool) -> Words:
    """Split a batch of texts into words; ``lower`` turns A-Z to a-z first."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    solid = ~_SPACE[data]
    # A word also starts and ends where its text does.
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's number of every run of ``size`` words in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = _Powers.upto(len(words.hash) + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(len(words.hash) + 1, np.uint64)
        np.cumsum(words.hash * up[:len(words.hash)], out=total[1:])
        text = words.text
        at = np.flatnonzero(text[:n] == text[size - 1:])
        return mix((total[at + size] - total[at]) * down[at] + np.uint64(size)), at


def gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes that lay runs of ``length`` items from ``start`` end to end."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def slices(texts: pa.Array, most_bytes: int = 250_000):
    """Cut a batch into runs of texts of about ``most_bytes``, so that the
    working arrays, many times as large, stay small. A longer text
    makes a run of its own."""
    data, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end
