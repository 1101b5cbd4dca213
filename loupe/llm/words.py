"""Word hashes shared by the operators that look at words inside Python tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ascii_lower(word: str) -> str:
    """The word with A-Z in lower case and all else as it is."""
    return word.lower() if word.isascii() else word.translate(LOWER)


class WordHashes(dict):
    """64-bit hashes of lower-cased words, kept for the words met last."""

    LIMIT = 400_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(ascii_lower(word).encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
