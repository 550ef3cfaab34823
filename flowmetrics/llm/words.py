"""Words of a text and their 64-bit hashes, for use inside Arrow tasks.

Texts travel as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` splits at space, tab, line feed, vertical tab, form feed
and carriage return only, whatever the locale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from sys import getsizeof

import numpy as np
import pyarrow as pa

LONG_WORD = 200  # longer ones seldom come again


class WordCache(dict):
    """Word -> its ``value``, worked out when first asked for and kept while there is room."""

    room, size = 48_000_000, 0  # bytes

    def value(self, word):
        raise NotImplementedError

    def __missing__(self, word):
        value = self.value(word)
        if len(word) <= LONG_WORD:
            self.size += getsizeof(word) + getsizeof(value) + 100  # the entry itself
            if self.size > self.room:
                self.clear()
                self.size = 0
            self[word] = value
        return value


class WordHashes(WordCache):
    """Word -> 64-bit hash."""

    def value(self, word: bytes) -> int:
        return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def kept_by_worker(kind: type, *args):
    """``kind(*args)``, which a Python worker keeps from task to task until an operator asks for another."""
    return kind(*args)


def word_hashes() -> WordHashes:
    return kept_by_worker(WordHashes)


def byte_letters() -> dict[int, str]:
    """Byte -> the character by which byte-level vocabularies write it.

    Visible Latin-1 characters stand for their own byte, and those from 256 on
    for the other bytes in order.
    """
    hidden = [b for b in range(256) if not chr(b).isprintable() or b in (0x20, 0xA0, 0xAD)]
    return {b: chr(b) for b in range(256)} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words, in order."""
    n = len(hashes) - width + 1
    total = np.full(max(n, 0), np.uint64(width))
    for i in range(width if n > 0 else 0):
        total = scramble(total + hashes[i:i + n])
    return total


def texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow binary column one by one; null counts as empty."""
    for value in column:
        yield value.as_py() or b""
