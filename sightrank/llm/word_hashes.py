"""Hashes of the words of a text, worked out for all words at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd 64-bit multipliers of the hashes below.
ODD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
#: Characters of a word whose places count; a longer word's places start again.
PLACES = 1 << 12


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    letters = np.fromiter((chr(i).isalnum() for i in range(1 << 16)), bool, 1 << 16)
    letters[-1] = True  # stands for every character beyond
    powers = np.full(PLACES, ODD[0], np.uint64)
    return letters, np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; equal values stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(ODD[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(ODD[2])
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word in order: runs of letters and digits, without regard to case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters, powers = _tables()
    inside = letters[np.minimum(codes, (1 << 16) - 1)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    firsts = np.cumsum(lengths) - lengths
    places = (np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)) & (PLACES - 1)
    return mixed(np.add.reduceat(codes[inside] * powers[places], firsts))


def runs_of_words(words: np.ndarray, length: int, gap: int = 1) -> np.ndarray:
    """A hash of each run of ``length`` words that stand ``gap`` apart."""
    count = len(words) - (length - 1) * gap
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(ODD[0]) + words[i * gap : i * gap + count]
    return mixed(total + np.uint64(gap))
