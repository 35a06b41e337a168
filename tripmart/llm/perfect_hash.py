"""A minimal perfect hash over 64-bit keys.

Keys are thrown into a bit array twice their number. Those that land alone set
their bit; the others go on to the next, smaller array. A key's slot is the
number of bits set before its own, so n keys fill slots 0 to n - 1 exactly, at
about four bits a key, and a lookup inspects two arrays on average. How many bits are
set before each 64-bit word is stored too, so a stored hash is ready for lookups as it is.
"""

from __future__ import annotations

import numpy as np

from tripmart.llm.text import mix

_STEP = 0x9E3779B97F4A7C15


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that its slot does not depend on."""
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    def __init__(self, sizes: np.ndarray, words: np.ndarray, before: np.ndarray):
        """sizes: length of each bit array in turn; words: all arrays, packed; before: bits set before each word."""
        self.sizes, self.words, self.before = sizes, words, before

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """keys: distinct unsigned 64-bit integers."""
        sizes, arrays = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls._at(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            arrays.append(alone)
            sizes.append(size)
            keys = keys[~alone[at]]
            if len(sizes) > 200:
                raise ValueError("keys repeat")
        words = np.packbits(np.concatenate(arrays), bitorder="little").view("<u8") if arrays else np.empty(0, "<u8")
        count = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(sizes, np.int64), words, count.cumsum() - count)

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((level + 1) * _STEP % (1 << 64))
        return (mix(keys + step) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for other keys any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = offset + self._at(keys[left], level, size)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) > 0
            out[left[hit]] = (self.before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            left, offset = left[~hit], offset + size
        return out
