"""Word shingles of a text as hashed sets, and their MinHash signatures.

Words are stretches of anything but ASCII blanks, with A-Z lower-cased. All
hashing is done on whole arrays of bytes and words.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the step and of its inverse, as far as the longest text so far."""
    up = _powers(_STEP, 1 << 16)
    down = _powers(_BACK, 1 << 16)

    @classmethod
    def cover(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_STEP, 2 * n), _powers(_BACK, 2 * n)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    _Tables.cover(len(raw) + 1)
    solid = np.concatenate(([False], ~_BLANK[raw], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _Tables.up[:len(raw)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _Tables.down[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is
    one shingle as a whole, a text without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = _mixed(total + words[i:i + n])
    return np.unique(total)


class MinHash:
    """Signatures of ``size`` hashes, the same in every process."""

    def __init__(self, size: int):
        numbers = _mixed(np.arange(1, 2 * size + 1, dtype=np.uint64) * _STEP)
        self.factors = (numbers[:size] | np.uint64(1))[:, None]
        self.shifts = numbers[size:][:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2**64 - 1, np.uint64)
        for at in range(0, len(shingles), 2048):
            part = shingles[None, at:at + 2048] * self.factors
            part += self.shifts
            np.minimum(least, part.min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)
