"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

# ASCII letters in lower case, digits and all bytes of other characters; the rest divides words.
FOLD = np.zeros(256, np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum():
        FOLD[_b] = ord(chr(_b).lower()) if _b < 128 else _b


def folded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, 0 between words, and where each text begins (and the last ends)."""
    data = [(t or "").encode() for t in texts]
    starts = np.cumsum([0, *(len(d) + 1 for d in data)])
    return FOLD[np.frombuffer(b"\0".join([*data, b""]), np.uint8)], starts


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash values whose every bit depends on every bit of ``x``."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in order, and the index of its text."""
    letters, starts = folded(texts)
    inside = letters > 0
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    first = np.searchsorted(at, begins)
    depth = np.arange(len(at)) - np.repeat(first, np.diff([*first, len(at)]))
    powers = np.cumprod(np.full(int(depth.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.add.reduceat(letters[at].astype(np.uint64) * powers[depth], first)
    return mixed(sums), np.searchsorted(starts, begins, "right") - 1
