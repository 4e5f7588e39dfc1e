"""Fast hashes of all words in a batch of texts."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashed_words(texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last two bytes of every word, and the number of words of each text.

    ``letters`` says for each byte what it counts as; 0 separates words.
    """
    data = letters[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(data > 0))
    first, last = edges[::2] + 1, edges[1::2]
    # A word's hash is a polynomial in its bytes: a difference of running sums, shifted to the word's start.
    # Both long arrays are worked on in place, as they take eight times the memory of the texts.
    sums = np.cumprod(np.full(len(data), BASE))
    np.cumsum(np.multiply(sums, data, out=sums), out=sums)
    word = sums[last] - sums[first - 1]
    sums[:] = INVERSE
    word = mixed(word * np.cumprod(sums, out=sums)[first])
    ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    return word, data[last].astype(np.uint64) * np.uint64(256) + data[last - 1], np.diff(np.searchsorted(first, ends), prepend=0)
