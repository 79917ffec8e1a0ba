"""Words as small integers, so that NumPy can work on whole blocks of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


BETWEEN = b"."  # stands between texts; never part of a word
# ASCII letters, digits and all other characters' bytes; the rest divides words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class WordNumbers(dict):
    """Numbers words (bytes) in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def split_words(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in lower case (A-Z), with ``BETWEEN`` between two texts."""
    return b" . ".join([t.lower().translate(WORD_BYTES) for t in texts]).split()


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
