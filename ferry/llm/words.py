"""Hashes of the words of many texts at once, on NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Lower-cases A-Z and turns ASCII white space into spaces; all other bytes stay.
PLAIN = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK_BYTES = 2_000_000
_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[32] = 0
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n, kept for the next call."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 65_536), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows whose sizes sum up to about ``limit``; a larger row stands alone."""
    first = 0
    while first < len(sizes):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), limit, "right")))
        yield slice(first, last)
        first = last


def _running_hash(joined: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[joined] * _power("up", _BASE, len(joined)))])


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power("down", pow(_BASE, -1, _MASK + 1), len(sums))[starts])


def span_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to, not including, its end."""
    return _between(_running_hash(joined), starts, ends)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and where each text's words begin (one more entry than texts).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    joined = np.frombuffer((b" " + b" ".join(texts) + b" ").translate(PLAIN), np.uint8)
    edge = np.flatnonzero(np.diff(joined != 32))
    starts, ends = edge[::2] + 1, edge[1::2] + 1
    hashes = span_hashes(joined, starts, ends)
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_starts)
