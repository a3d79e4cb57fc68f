"""Counting quotient filters: compact, lossless counters of 64-bit keys.

``permute`` spreads packed keys evenly over all 64-bit values and ``restore``
brings them back, so a filter loses nothing.  A filter keeps its keys in order.
The leading bits of a key name its shard, the next ones are its quotient, and
the rest is its remainder.  Quotients are stored as the number of keys of each,
remainders in full, and counts beside them.  Filters of one shard are merged by
merging their ordered keys.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracksmith.llm.shingles import mix

_UNDO_LAST = np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
_UNDO_FIRST = np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))

permute = mix


def _unshift(x: np.ndarray, bits: int) -> np.ndarray:
    """The values y with x = y ^ (y >> bits), for bits of at least 22."""
    return x ^ (x >> np.uint64(bits)) ^ (x >> np.uint64(2 * bits))


def restore(x: np.ndarray) -> np.ndarray:
    """The keys that ``permute`` turned into ``x``."""
    return _unshift(_unshift(_unshift(x, 31) * _UNDO_LAST, 27) * _UNDO_FIRST, 30)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in few bytes.

    The lowest byte of each comes first, then the next one of each, as far as
    any is set.  Bytes of one rank are alike, so they compress well.
    """
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote."""
    out, width = np.zeros((n, 8), dtype=np.uint8), data[0]
    if width:
        stored = pa.decompress(data[1:], width * n, "zstd")
        out[:, :width] = np.frombuffer(stored, dtype=np.uint8).reshape(width, n).T
    return out.view("<u8").reshape(-1)


class QuotientFilter(NamedTuple):
    """One shard's keys, as stored."""

    shard: int
    n: int
    runs: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, shard: int, shard_bits: int) -> QuotientFilter:
        """The filter of ordered distinct ``keys`` that all begin with the bits of ``shard``."""
        n = len(keys)
        quotient_bits = n.bit_length() - 1
        below = keys - np.uint64(shard << (64 - shard_bits) if shard_bits else 0)
        rest = 64 - shard_bits - quotient_bits
        quotients = (below >> np.uint64(rest)).astype(np.int64) if quotient_bits else np.zeros(n, np.int64)
        remainders = below & np.uint64((1 << rest) - 1)
        return cls(shard, n, pack(np.bincount(quotients, minlength=1 << quotient_bits)), pack(remainders), pack(counts))

    def keys(self, shard_bits: int) -> np.ndarray:
        """The ordered keys."""
        quotient_bits = self.n.bit_length() - 1
        runs = unpack(self.runs, 1 << quotient_bits).astype(np.int64)
        out = unpack(self.remainders, self.n)
        if quotient_bits:
            out = out | np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(64 - shard_bits - quotient_bits)
        return out + np.uint64(self.shard << (64 - shard_bits) if shard_bits else 0)


def filters(keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> list[QuotientFilter]:
    """Ordered distinct ``keys`` with their counts as one filter per shard that has any."""
    starts = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits) if shard_bits else np.zeros(1, np.uint64)
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return [QuotientFilter.of(keys[a:b], counts[a:b], shard, shard_bits)
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
