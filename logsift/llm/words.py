"""Word hashes of whole Arrow batches of text, without a Python object per word.

Texts stay in the batch's UTF-8 buffer. A word is a maximal run of bytes from a
given set, so every character outside ASCII is either wholly inside or outside a
word. Work memory is bounded by ``CHUNK`` bytes of text, or by one word if that is
longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20

# Bytes that are no white space (0x20 and 0x09 to 0x0D).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Digits, lower-case letters and everything outside ASCII.
LOWER_ALNUM = np.zeros(256, bool)
LOWER_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct stay distinct)."""
    x = np.asarray(x, np.uint64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, CHUNK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), CHUNK + 1)


class Words(NamedTuple):
    """One entry per word: index of its text, byte range in the slice, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Slice(NamedTuple):
    """Consecutive texts of a batch: their bytes, and where each begins and ends."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def slices(texts: pa.Array, limit: int = CHUNK) -> Iterator[Slice]:
    """Cut a string array into runs of texts of about ``limit`` bytes; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield Slice(at, offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]])
        at = to


class Stretches:
    """Hashes of any stretches of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        up, self.down = (_UP, _DOWN) if n <= CHUNK else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:n], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        """Equal for equal bytes and salts, wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + np.asarray(salt).astype(np.uint64))


def split_words(part: Slice, inside: np.ndarray, fold: bool = False) -> Words:
    """The words of a slice; ``fold`` lower-cases A to Z first."""
    data, offsets = part.data, part.offsets
    if fold:
        data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)
    member = inside[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:-1] = member[:-1] & member[1:]
    follows[offsets] = False  # words never cross texts
    start = np.flatnonzero(member & ~follows[:-1])
    end = np.flatnonzero(member & ~follows[1:]) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK, "right")))
        low = start[at]
        hashes[at:to] = Stretches(data[low : end[to - 1]]).hash(start[at:to] - low, end[at:to] - low)
        at = to
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hashes)


def hash_word(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return Stretches(data).hash(np.array([0]), np.array([len(data)]))[0]


def rolling(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``k`` words within a text."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + words.hash[i : n + i]
    at = np.flatnonzero(words.text[:n] == words.text[k - 1 :])
    return at, mix(total[at])


def per_text(part: Slice, words: Words) -> np.ndarray:
    """Index of each text's first word, and the number of words at the end."""
    return np.searchsorted(words.text, np.arange(len(part.offsets)))
