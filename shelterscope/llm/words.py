"""Words of a text as 64-bit codes, the ground on which texts are compared."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
# Words whose code a task remembers.
_MEMORY = 1_000_000


class WordCodes(dict):
    """``codes(text)`` gives a code per lowercase word, equal on every machine."""

    def __missing__(self, word: str) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code

    def codes(self, text: str | None) -> np.ndarray:
        if len(self) > _MEMORY:
            self.clear()
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every run of ``size`` words; a shorter text is one run."""
    n = max(len(codes) - size + 1, min(len(codes), 1))
    out = np.zeros(n, np.uint64)
    for i in range(min(size, len(codes))):
        out = mix(out + codes[i : i + n] + np.uint64(i + 1))
    return out
