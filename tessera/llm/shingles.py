"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
WORDS = 5

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that similar ones come out unlike."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


POWERS = np.cumprod(np.full(4096, 0x5851F42D4C957F2D, np.uint64))
PLACES = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - begins
    inside = ~SPACES[data]
    place = np.flatnonzero(inside) - np.repeat(begins, sizes)
    values = (data[inside].astype(np.uint64) + np.uint64(1)) * POWERS[place % len(POWERS)]
    return mix(np.add.reduceat(values, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each UTF-8 text.

    Letters A to Z count as small. A text with fewer words than a shingle has one
    made of them all; one without words has none.
    """
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return [np.empty(0, np.uint64)] * len(texts)
    words = word_hashes(data, begins, ends)
    limits = np.searchsorted(begins, np.cumsum([len(t) + 1 for t in texts]))
    windows = len(words) - WORDS + 1
    shingles = mix(sum(words[i:windows + i] * PLACES[i] for i in range(WORDS))) if windows > 0 else words[:0]
    sets, low = [], 0
    for high in limits.tolist():
        if high - low >= WORDS:
            sets.append(np.unique(shingles[low:high - WORDS + 1]))
        elif high > low:
            sets.append(mix(np.sum(words[low:high] * PLACES[:high - low], keepdims=True) + np.uint64(high - low)))
        else:
            sets.append(shingles[:0])
        low = high
    return sets
