"""Hashed character n-grams of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are taken together up to this many characters; a longer text is taken alone.
CHARACTERS = 2_000_000


def slices(texts: Sequence[str]) -> Iterator[slice]:
    """Consecutive runs of texts of about CHARACTERS characters, which bound memory."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > CHARACTERS:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def hashed_ngrams(texts: Sequence[str], n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket (below 2**``bits``) of every n-gram of all texts, and where each text's n-grams start.

    A text is set between spaces, so that even the empty text has an n-gram; ``starts`` has one entry more than ``texts``.
    """
    pad = " " * (n - 1)
    codes = np.frombuffer("".join(f" {t}{pad} " for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    size = np.fromiter((len(t) + n + 1 for t in texts), np.int64, len(texts))
    ends = np.cumsum(size)
    grams = codes[:len(codes) - n + 1].copy()
    for i in range(1, n):
        grams *= np.uint32(0x01000193)
        grams += codes[i:len(codes) - n + 1 + i]
    # Fibonacci hashing spreads nearby values.
    grams *= np.uint32(0x9E3779B1)
    grams >>= np.uint32(32 - bits)
    inside = np.ones(len(codes), bool)
    for i in range(1, n):
        inside[ends - i] = False
    return grams[inside[:len(grams)]], np.concatenate([[0], np.cumsum(size - n + 1)])


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, given where each starts."""
    return np.add.reduceat(values, starts[:-1], dtype=np.float64) if len(starts) > 1 else np.zeros(0)
