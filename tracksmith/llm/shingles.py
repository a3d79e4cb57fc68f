"""Vectorised word and shingle hashes of whole texts.

Words are maximal runs of characters other than blank and the control
characters tab to carriage return, with A-Z lower-cased.  All of these are
single bytes in UTF-8, so words are found in the encoded text.  A word's hash
is the difference of two running sums over the bytes of a block of texts,
which costs a few NumPy passes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1024)
        for name, base in (("up", _WORD_BASE), ("down", _WORD_BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def word_places(texts: list[str | None], separator: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts, first byte of each word, byte after it, offsets).

    Text i has the words offsets[i] to offsets[i + 1]; ``separator`` marks the
    byte values between words.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts))
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    between = separator[data]
    before = np.concatenate(([True], between[:-1]))
    starts = np.flatnonzero(before & ~between)
    ends = np.flatnonzero(between & ~before)
    return data, starts, ends, np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every word, with A-Z read as a-z."""
    up, down = _power_tables(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence when it is shorter."""
    width = min(width, len(words))
    if width == 0:
        return np.empty(0, dtype=np.uint64)
    n = len(words) - width + 1
    h = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        h = (h + words[k: k + n]) * _STEP
        h ^= h >> np.uint64(32)
    return mix(h)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles."""
    return np.unique(window_hashes(words, width))


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Split a list of texts into index ranges of about BLOCK_BYTES characters each."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= BLOCK_BYTES // 2:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def text_words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Word hashes of each text in turn."""
    for a, b in blocks(texts):
        data, starts, ends, offsets = word_places(texts[a:b])
        hashes = hash_words(data, starts, ends)
        for i in range(b - a):
            yield hashes[offsets[i]: offsets[i + 1]]
