"""Hashing texts into sets of word n-grams (shingles)."""

from __future__ import annotations

import numpy as np

_SEED = np.random.Generator(np.random.PCG64(20))
#: A random number for each byte, with capital A to Z as their small letters.
BYTES = _SEED.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
#: The bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PLACES = _SEED.integers(1, 2**63, 64, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of a public integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word of a UTF-8 text, and where the words start and end, in bytes.

    ``between`` says for each byte whether it separates words.
    """
    raw = np.frombuffer(text, np.uint8)
    gap = np.concatenate([[True], between[raw], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    # Each byte counts by its place in its word, so equal words are equal wherever they stand.
    place = np.arange(len(raw)) - np.repeat([0, *starts], np.diff([0, *starts, len(raw)]))
    values = mix(BYTES[raw] + place.astype(np.uint64) * BASE)
    values[between[raw]] = 0
    return mix(np.add.reduceat(values, starts)), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words in order; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * PLACES[i]
    return mix(total)
