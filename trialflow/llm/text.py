"""Words and word hashes shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII letters and digits stay, every other ASCII character parts words.
_PART = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of the whole text as UTF-8; a null text has none.

    ASCII punctuation and white space part words, so added marks, changed case
    or changed spacing leave the words as they are.
    """
    return (text or "").lower().encode("utf-8", "replace").translate(_PART).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Polynomial (Karp-Rabin) hash of every window of ``width`` tokens."""
    n = len(tokens) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _BASE + tokens[i : i + n]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
