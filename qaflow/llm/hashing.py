"""64-bit hashes of the white-space separated words of many texts at once, and of their shingles."""

from __future__ import annotations

import numpy as np

_DRAW = np.random.Generator(np.random.PCG64(20_011))
_BYTE = _DRAW.integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = int(_DRAW.integers(0, 2 ** 63)) * 2 + 1
_PLACE = _DRAW.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

TEXT_END = 10  # the byte that closes each text in ``joined``


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(texts: list[bytes]) -> np.ndarray:
    """The texts with A-Z lower-cased and their words one space apart, each text closed by a line feed."""
    return np.frombuffer(b"".join(b" ".join(t.lower().split()) + b"\n" for t in texts), np.uint8)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    global _powers
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 2 ** 64)
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)])) for b in (_BASE, inverse))
    return _powers


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``joined`` texts in order, and the number of words of each text."""
    up, down = _power_tables(len(data) + 1)
    inside = (data != 32) & (data != TEXT_END)      # other control bytes belong to words
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[:len(data)])])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    closes = np.flatnonzero(data == TEXT_END)
    return hashes, np.diff(np.searchsorted(starts, closes), prepend=0)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; a shorter text is one shingle, an empty one none."""
    hashes, counts = word_hashes(joined(texts))
    ends = np.cumsum(counts)
    run = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        run += hashes[i:len(run) + i] * _PLACE[i]
    run = mixed(run)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
        if n >= size:
            sets.append(np.unique(run[end - n:end - size + 1]))
        else:
            whole = (hashes[end - n:end] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)
            sets.append(mixed(whole) if n else whole[:0])
    return sets


def in_portions(texts: list[bytes], size: int = 1 << 20):
    """Slices (from, to) of the texts that hold about ``size`` bytes each, or one longer text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) + 1
        if held >= size:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


class StringHashes:
    """64-bit hashes of any strings within ``data``; equal strings have equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[:len(data)])])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.down[starts])

    def of_length(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every place on."""
        n = len(self.total) - size
        return mixed((self.total[size:] - self.total[:n]) * self.down[:n])
